import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chainlens import reports
from chainlens.plans import ingest as I
from chainlens.plans.store import TableStore
from chainlens.sources import tables as T
from chainlens.sources.streams import read_stream
from chainlens.streaming import live

COLS = ["buyer_address", "product_id", "price_wei", "quantity", "event_timestamp", "block_number",
        "transaction_hash", "log_index"]


def _rows(df, cols=COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replay_and_split_ranges_converge(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    logs, blocks = T.read_logs(spark, folder), T.read_blocks(spark, folder)
    expected = _rows(reports.decode_purchases(spark, folder))
    whole = TableStore(spark, f"{scratch}/whole")
    I.ingest_logs(spark, logs, blocks, whole, 0, None)
    I.ingest_logs(spark, logs, blocks, whole, 0, None)
    split = TableStore(spark, f"{scratch}/split")
    mid = logs.agg(F.percentile_approx("block_number", 0.5)).first()[0]
    I.ingest_logs(spark, logs, blocks, split, 0, mid)
    I.ingest_logs(spark, logs, blocks, split, mid - 500, None)
    for store in (whole, split):
        got = I.read_purchases(store)
        assert _rows(got) == expected
        ids = sorted(r.id for r in got.select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
        assert sorted(map(tuple, I.read_rejected(store).collect())) == sorted(
            map(tuple, reports.rejected_logs(spark, folder).collect()))
        raw_cols = ["block_number", "transaction_hash", "log_index", "contract_address", "topics", "data"]
        assert _rows(I.read_raw_logs(store), raw_cols) == _rows(reports.stored_raw_logs(spark, folder), raw_cols)


def test_stream_with_restart_equals_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    src = f"{scratch}/src"
    os.makedirs(f"{src}/logs.parquet")
    table = pq.read_table(f"{folder}/logs.parquet")
    parts = 5
    for i in range(parts):
        lo, hi = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        pq.write_table(table.slice(lo, hi - lo), f"{src}/logs.parquet/part-{i}.parquet")
    # Replay the first file again later in arrival order.
    pq.write_table(table.slice(0, table.num_rows // parts), f"{src}/logs.parquet/part-9.parquet")
    store = TableStore(spark, f"{scratch}/tables")
    ckpt = f"{scratch}/ckpt"
    blocks = T.read_blocks(spark, folder)
    stream = read_stream(spark, src, "logs", max_files_per_trigger=2)
    live.ingest_logs_stream(spark, stream, blocks, store, ckpt)
    # Restart from the checkpoint with one more file: only the new file is processed.
    pq.write_table(table.slice(0, 10), f"{src}/logs.parquet/part-10.parquet")
    live.ingest_logs_stream(spark, read_stream(spark, src, "logs", max_files_per_trigger=2), blocks, store, ckpt)
    assert _rows(I.read_purchases(store)) == _rows(reports.decode_purchases(spark, folder))
    progress = I.read_progress(store).orderBy("batch_id").collect()
    assert [p.batch_id for p in progress] == list(range(len(progress)))
    assert progress[-1].rows_read == 10 and progress[-1].rows_stored == 0
