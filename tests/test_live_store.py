"""Several streams and the sales views over one store. All logs are made up for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.constants import PURCHASE_TOPIC, STORE_ADDRESS
from chainlens.operators import logs as L
from chainlens.operators import sales as S
from chainlens.plans import ingest as I
from chainlens.plans.store import TableStore
from chainlens.sources.streams import read_stream
from chainlens.streaming import live

GENESIS = 1_735_689_600
DAY = 43_200


def log(block, tx, buyer=1, product=1, paid=5, data=None):
    data = data or f"0x{paid:064x}{2:064x}{GENESIS + 2 * block:064x}"
    return block, f"0x{tx:064x}", 0, STORE_ADDRESS, [PURCHASE_TOPIC, f"0x{buyer:064x}", f"0x{product:064x}"], data


#: The second file brings an earlier copy of sale 3 by another buyer, a repeat, and a broken log twice.
FILES = [
    [log(10, 1), log(DAY + 5, 2, buyer=2), log(2 * DAY, 3, buyer=3, product=2), log(11, 9, data="0x12")],
    [log(20, 3, buyer=4, product=3, paid=7), log(10, 1), log(DAY + 9, 4, product=6), log(11, 9, data="0x12")],
    [log(3 * DAY, 5, buyer=2, paid=10**20)],
]


@pytest.fixture()
def world(spark, scratch):
    blocks = spark.range(4 * DAY).select(F.col("id").alias("block_number"), (GENESIS + 2 * F.col("id")).alias("timestamp"))
    products = spark.createDataFrame([(i, f"product {i}", 1) for i in range(1, 4)], "product_id int, name string, price int").select(
        "product_id", "name", F.col("price").cast(schemas.WEI).alias("base_price_wei"))

    def arrive(source, *files):
        os.makedirs(f"{scratch}/{source}/logs.parquet", exist_ok=True)
        for i in files:
            rows = [dict(zip(schemas.LOGS.fieldNames(), row)) for row in FILES[i]]
            table = pa.Table.from_pylist(rows).set_column(2, "log_index", pa.array([0] * len(rows), pa.int32()))
            pq.write_table(table, f"{scratch}/{source}/logs.parquet/{len(os.listdir(f'{scratch}/{source}/logs.parquet'))}.parquet")
        return read_stream(spark, f"{scratch}/{source}", "logs", max_files_per_trigger=1)

    return TableStore(spark, f"{scratch}/tables", key_parts=4), blocks, products, arrive


def plain(rows):
    return [tuple(row) for row in rows.collect()]


def check(spark, store, blocks, products, files):
    """The views and tables of the store equal the batch reports over all logs that have arrived."""
    logs = spark.createDataFrame([row for i in files for row in FILES[i]], schemas.LOGS)
    purchases = L.decode_purchases(logs, blocks, with_ids=False)
    views = live.sales_views(store, products)
    assert plain(views["daily_sales"]) == plain(S.daily_sales(purchases))
    assert plain(views["hourly_activity"]) == plain(S.hourly_activity(purchases))
    assert plain(views["buyer_activity"]) == plain(S.buyer_activity(purchases))
    assert plain(views["product_performance"]) == plain(S.product_performance(purchases, products))
    assert I.read_rejected(store).count() == L.rejected_logs(logs, blocks).count()


def test_streams_share_a_store_and_its_views(spark, scratch, world):
    store, blocks, products, arrive = world
    live.live_sales_store(spark, arrive("a", 0), blocks, products, store, f"{scratch}/first")
    check(spark, store, blocks, products, [0])
    # The first stream goes on from its checkpoint.
    live.live_buyer_activity(spark, arrive("a", 1), blocks, store, f"{scratch}/first")
    check(spark, store, blocks, products, [0, 1])
    # Another stream reads some of the same logs and new ones; its batches are numbered from 0 again.
    totals = live.live_sales_store(spark, arrive("b", 0, 2), blocks, products, store, f"{scratch}/second")
    check(spark, store, blocks, products, [0, 1, 2])
    assert {row.report: row.transactions for row in totals.collect()} == {
        "daily_sales": 5, "buyer_activity": 5, "hourly_activity": 5, "product_performance": 4}
    progress = I.read_progress(store).groupBy("stream").agg(F.sum("rows_read"), F.sum("rows_stored")).collect()
    assert sorted(tuple(row[1:]) for row in progress) == [(5, 1), (8, 4)]
    assert sorted(row.id for row in I.read_purchases(store).collect()) == [1, 2, 3, 4, 5]


def test_a_small_merge_reads_few_keys_and_leaves_nothing_cached(spark, scratch, world):
    _, blocks, _, _ = world
    store = TableStore(spark, f"{scratch}/keys", key_parts=64)
    I.merge_logs(spark.createDataFrame([log(i, i) for i in range(640)], schemas.LOGS), blocks, store)
    seen, read = [], I.Snapshot.read

    def spy(snapshot, name, schema, parts=None):
        rows = read(snapshot, name, schema, parts)
        if name == "purchases_keys":
            seen.append(rows)
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(I.Snapshot, "read", spy)
        I.merge_logs(spark.createDataFrame([log(5, 5), log(700, 700)], schemas.LOGS), blocks, store)
    assert 0 < len(seen[0].inputFiles()) <= 2 and seen[0].count() < 64
    assert I.read_purchases(store).count() == 641
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_crowded_parts_of_the_keys_are_gathered(spark, scratch, world, monkeypatch):
    _, blocks, _, _ = world
    monkeypatch.setattr("chainlens.plans.parts.MOST_FOLDERS", 2)
    store = TableStore(spark, f"{scratch}/crowded", key_parts=1)
    for i in range(5):
        I.merge_logs(spark.createDataFrame([log(i, i), log(50 - i, 99)], schemas.LOGS), blocks, store)
    assert len(store.parts.snapshot().folders["purchases_keys"][0]) <= 3
    assert sorted(row.block_number for row in I.read_purchases(store).collect()) == [0, 1, 2, 3, 4, 46]


def test_backfill_keeps_finished_ranges(spark, scratch, world, monkeypatch):
    _, blocks, _, _ = world
    store = TableStore(spark, f"{scratch}/backfill")
    logs = spark.createDataFrame([log(5, 1), log(150, 2), log(390, 3)], schemas.LOGS)
    ingest, calls = I.ingest_logs, []

    def breaks_off(*args, **options):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("storage failed")
        return ingest(*args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(I, "ingest_logs", breaks_off)
        with pytest.raises(OSError):
            I.backfill_block_ranges(spark, logs, blocks, store, head=400, width=100, ranges_at_once=2)
    assert sorted(row.block_number for row in I.read_purchases(store).collect()) == [5, 150]
    rest = I.backfill_block_ranges(spark, logs, blocks, store, head=400, width=100, ranges_at_once=2)
    assert sorted((row.from_block, row.to_block, row.stored) for row in rest.collect()) == [(151, 250, 0), (251, 350, 0), (351, 400, 1)]
