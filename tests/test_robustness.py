"""Series that cross midnight, odd words in logs, and jobs that broke off before."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens import reports, schemas
from chainlens.functions import columns as C
from chainlens.operators import metrics as M
from chainlens.plans import ingest as I
from chainlens.plans.store import TableStore
from chainlens.sources import tables as T

BEFORE_MIDNIGHT = dt.datetime(2025, 1, 1, 23, 59, 45)


def _samples(spark, values, metric="indexer_events_indexed_total", step=15):
    rows = [(metric, "indexer", "i1", None, BEFORE_MIDNIGHT + dt.timedelta(seconds=step * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.SAMPLES)


def test_counter_reset_at_midnight_is_seen_without_a_bucket_bound(spark):
    assert [r.resets for r in M.counter_resets(_samples(spark, [9, 3, 4])).collect()] == [1]


def test_gap_over_midnight_is_seen_without_a_bucket_bound(spark):
    assert M.scrape_gaps(_samples(spark, [1, 2], step=60)).count() == 1


def test_counts_of_gaps_and_resets_match_a_plain_window(spark, data_root):
    folder = f"{data_root}/sf0.01"
    samples = T.read_samples(spark, folder).dropDuplicates(["metric", "job", "instance", "le", "ts"])
    samples.createOrReplaceTempView("plain_samples")
    resets = """
        SELECT count_if(value < before) FROM (
          SELECT value, lag(value) OVER (PARTITION BY metric, job, instance, le ORDER BY ts) AS before
          FROM plain_samples WHERE NOT isnan(value) AND (metric LIKE '%_total' OR metric LIKE '%_count' OR metric LIKE '%_bucket' OR metric LIKE '%_sum'))"""
    assert reports.counter_resets(spark, folder).agg(F.sum("resets")).first()[0] == spark.sql(resets).first()[0]


def test_words_that_are_no_time_or_no_number_give_null(spark):
    word = lambda n: f"{n:064x}"
    rows = [(word(1_735_689_600),), (word(2**45),), (word(2**62),), (word(2**200 + 5),)]
    got = spark.createDataFrame(rows, "w string").select(C.from_epoch(C.word_to_long("w"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2025, 1, 1), None, None, None]


def test_data_that_ends_in_a_line_break_is_not_hex(spark):
    rows = [("0x" + "0" * 64,), ("0x" + "0" * 64 + "\n",)]
    assert [r[0] for r in spark.createDataFrame(rows, "d string").select(C.is_hex_data("d", 1)).collect()] == [True, False]


def test_replace_works_after_a_write_that_broke_off(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(1))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/v000002")
    assert store.read("t", spark.range(0).schema).count() == 1
    store.replace("t", spark.range(3))
    assert store.read("t", spark.range(0).schema).count() == 3


def test_backfill_of_a_store_that_holds_rows_counts_only_new_ones(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    logs, blocks, store = T.read_logs(spark, folder), T.read_blocks(spark, folder), TableStore(spark, scratch)
    I.ingest_logs(spark, logs, blocks, store, 0, 8_000_000)
    before = I.read_purchases(store).count()
    report = I.backfill_block_ranges(spark, logs, blocks, store)
    stored = report.agg(F.sum("stored")).first()[0]
    assert before > 0 and stored == I.read_purchases(store).count() - before > 0


@pytest.mark.parametrize("name", ["daily_sales", "hourly_activity", "product_performance"])
def test_live_view_equals_its_report(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    rows = lambda df: sorted(map(repr, df.collect()))
    live = getattr(reports, f"live_{name}")(spark, folder)
    assert rows(live) == rows(getattr(reports, name)(spark, folder).select(live.columns))
