"""Merges into tables kept in parts by block range. All logs are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from chainlens import reports, schemas
from chainlens.constants import PURCHASE_TOPIC, STORE_ADDRESS
from chainlens.plans import ingest as I
from chainlens.plans.store import TableStore

GENESIS = 1_735_689_600


def _log(block, tx, paid=5):
    topics = [PURCHASE_TOPIC, f"0x{0xAB:064x}", f"0x{1:064x}"]
    return block, f"0x{tx:064x}", 0, STORE_ADDRESS, topics, f"0x{paid:064x}{1:064x}{GENESIS + 2 * block:064x}"


@pytest.fixture()
def merge(spark, scratch):
    store = TableStore(spark, scratch, part_blocks=100)
    blocks = spark.range(1000).select(F.col("id").alias("block_number"), (GENESIS + 2 * F.col("id")).alias("timestamp"))

    def run(*logs):
        counts = I.merge_logs(spark.createDataFrame(list(logs), schemas.LOGS), blocks, store)
        return store, counts

    run.root, run.blocks = scratch, blocks
    return run


def _files(store):
    return {part: path for part, (path,) in store.parts.snapshot().folders[I.PURCHASES].items()}


def test_only_changed_parts_are_rewritten(merge):
    store, _ = merge(_log(10, 1), _log(250, 2), _log(910, 3))
    before = _files(store)
    merge(_log(260, 4))
    after = _files(store)
    assert {part for part in after if after[part] != before[part]} == {2}
    merge(_log(260, 4), _log(10, 1))
    assert _files(store) == after


def test_large_parts_keep_their_files_when_rows_are_added(merge, monkeypatch):
    monkeypatch.setattr(I, "FULL_PART", 2)
    store, _ = merge(_log(10, 1), _log(20, 2), _log(250, 3))
    before = _files(store)
    merge(_log(15, 4), _log(260, 5))
    folders = store.parts.snapshot().folders[I.PURCHASES]
    assert folders[0][0] == before[0] and len(folders[0]) == 2
    assert len(folders[2]) == 1 and folders[2][0] != before[2]
    # An earlier copy of a stored sale takes its place, so its part is written anew.
    merge(_log(5, 2))
    assert len(store.parts.snapshot().folders[I.PURCHASES][0]) == 1
    rows = I.read_purchases(store).collect()
    assert sorted((r.block_number, int(r.transaction_hash, 16), r.id) for r in rows) == [(5, 2, 2), (10, 1, 1), (15, 4, 4), (250, 3, 3), (260, 5, 5)]
    assert I.read_sales_sums(store).where("kind = 'hour'").agg(F.sum("purchases")).first()[0] == 5


def test_rebuilding_does_not_group_the_raw_logs_again(spark, merge, monkeypatch):
    store, _ = merge(_log(10, 1), _log(250, 2), _log(20, 3))
    monkeypatch.setattr(I.L, "_first_copy", lambda *_: 1 / 0)
    rebuilt = I.rebuild_purchases_from_raw(spark, store).collect()
    assert sorted((r.id, r.block_number) for r in rebuilt) == [(1, 10), (2, 20), (3, 250)]


def test_rows_of_one_input_file_are_kept_in_many_tasks(spark, merge, monkeypatch):
    sizes, keep = [], I._Merge.keep

    def spy(self, rows):
        kept = keep(self, rows)
        if "sale" in rows.columns or "reason" in rows.columns:
            sizes.append(kept.groupBy(F.spark_partition_id()).count().count())
        return kept

    monkeypatch.setattr(I._Merge, "keep", spy)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore(spark, f"{merge.root}/one-file", part_blocks=100)
        spark.createDataFrame([_log(i, i) for i in range(100)], schemas.LOGS).coalesce(1).write.parquet(f"{merge.root}/logs")
        I.merge_logs(spark.read.schema(schemas.LOGS).parquet(f"{merge.root}/logs"), merge.blocks, store)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert min(sizes) > 1


def test_earlier_copy_replaces_one_in_a_distant_part(merge):
    store, _ = merge(_log(910, 1), _log(911, 2))
    _, counts = merge(_log(10, 1), _log(950, 2))
    assert counts["stored"] == 0
    assert sorted((r.block_number, int(r.transaction_hash, 16)) for r in I.read_purchases(store).collect()) == [(10, 1), (911, 2)]
    merge(_log(10, 2))
    assert set(_files(store)) == {0}


def test_smallest_data_wins_within_a_block_in_any_order(merge):
    store, _ = merge(_log(10, 1, paid=7))
    merge(_log(10, 1, paid=6))
    merge(_log(10, 1, paid=8))
    assert [r.price_wei for r in I.read_purchases(store).collect()] == [6]


def test_superseded_files_go_and_current_ones_stay(merge):
    store, _ = merge(_log(10, 1))
    first = _files(store)[0]
    merge(_log(11, 2))
    assert os.path.isdir(first)
    merge(_log(12, 3))
    assert not os.path.isdir(first) and os.path.isdir(_files(store)[0])


def test_merge_that_breaks_off_changes_nothing(merge, monkeypatch):
    store, _ = merge(_log(10, 1))
    with monkeypatch.context() as patch:
        patch.setattr(store, "replace", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(_log(10, 2), _log(500, 3))
    assert I.read_purchases(store).count() == I.read_raw_logs(store).count() == 1
    _, counts = merge(_log(10, 2), _log(500, 3))
    assert counts["stored"] == counts["raw"] == 2


def test_batches_end_in_the_same_tables_as_one_run(spark, data_root):
    folder = f"{data_root}/odd"
    parts = reports.maintain_log_store(spark, folder)
    totals = parts.agg(F.sum("raw_logs"), F.sum("purchases"), F.count_distinct("part"), F.count("*")).first()
    assert totals[0] == reports.stored_raw_logs(spark, folder).count()
    assert totals[1] == reports.decode_purchases(spark, folder).count()
    assert totals[2] == totals[3]


def test_tasks_of_a_merge_grow_in_number_and_not_in_size(spark, merge, monkeypatch):
    monkeypatch.setattr(I, "TASK_ROWS", 20, raising=False)
    largest, keep = [], I._Merge.keep

    def spy(self, rows):
        kept = keep(self, rows)
        if "sale" in rows.columns or "contract_address" in rows.columns:
            sizes = [row["count"] for row in kept.groupBy(F.spark_partition_id()).count().collect()]
            largest.append(max(sizes, default=0))
        return kept

    monkeypatch.setattr(I._Merge, "keep", spy)
    for first in (0, 500):
        store, counts = merge(*[_log(i, i) for i in range(first, first + 500)])
        assert counts["stored"] == counts["raw"] == 500
    # By default, 8 tasks would get over 60 rows each.
    assert len(largest) == 4 and max(largest) < 45
    rows = I.read_purchases(store).orderBy("block_number").select("id", "block_number").collect()
    assert [tuple(row) for row in rows] == [(i + 1, i) for i in range(1000)]
