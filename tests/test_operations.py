"""Running the indexer and the store's books: coverage, delays, scrapes, statements and recorded passes."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens import reports, schemas
from chainlens.functions.columns import eth_to_wei, wei_to_eth
from chainlens.operators import  logs, metrics
from chainlens.plans import ingest
from chainlens.plans.store import TableStore
from chainlens.sources import tables
from chainlens.sources.streams import read_stream
from chainlens.streaming import live

START = dt.datetime(2025, 1, 1)


def _poll(second, run, head, start, end=None, events=None, fetch=None, write=None, instance="a"):
    at = START + dt.timedelta(seconds=second)
    return (instance, run, at, head, start, end, events, fetch, write)


def _scrapes(rows):
    """All samples, worked out scrape by scrape."""
    out, rows = {}, sorted(set(rows), key=lambda row: row[2])
    bounds = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, math.inf]
    for instance in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == instance]
        tick = own[0][2].replace(second=0, microsecond=0)
        while tick <= own[-1][2]:
            seen = [row for row in own if row[2] <= tick]
            run = [row for row in own if seen and row[1] == seen[-1][1]]
            if seen and tick <= run[-1][2]:
                run = [row for row in run if row[2] <= tick]
                done = [row for row in run if row[5] is not None and row[6] is not None]
                last = run[-1]
                values = {
                    ("indexer_events_indexed_total", None): sum(row[6] for row in done),
                    ("indexer_blocks_processed_total", None): sum(row[5] - row[4] + 1 for row in done),
                    ("indexer_chain_head", None): last[3],
                    ("indexer_lag_blocks", None): last[3] - last[4],
                    ("indexer_current_block", None): done[-1][5] if done else 0,
                }
                fetched = [row[7] for row in run if row[5] is not None and row[7] is not None]
                written = [row[8] for row in run if row[8] is not None]
                for name, seconds in (("index", fetched), ("db_write", written)):
                    values |= {(f"indexer_{name}_duration_seconds_bucket", le): sum(x <= le for x in seconds) for le in bounds}
                    values[f"indexer_{name}_duration_seconds_sum", None] = sum(seconds)
                    values[f"indexer_{name}_duration_seconds_count", None] = len(seconds)
                out |= {(metric, "indexer", instance, le, tick): round(float(value), 6) for (metric, le), value in values.items()}
            tick += dt.timedelta(seconds=15)
    return out


def test_statement_ends_with_the_balance(spark, data_root):
    days = reports.daily_store_statement(spark, f"{data_root}/odd").collect()
    totals = reports.store_totals(spark, f"{data_root}/odd").first()
    assert days[-1].closing_wei == totals.balance_wei
    assert sum(day.gross_wei for day in days) == totals.total_revenue_wei
    assert all(a.closing_wei == b.opening_wei and (b.day - a.day).days == 1 for a, b in zip(days, days[1:]))


def test_recorded_passes_count_everything_once(spark, data_root, scratch, monkeypatch):
    folder, source = f"{data_root}/odd", f"{scratch}/source"
    os.makedirs(f"{source}/logs.parquet")
    rows = pq.read_table(f"{folder}/logs.parquet")
    third = rows.num_rows // 3
    for i in (2, 0, 1):
        pq.write_table(rows.slice(i * third, third if i < 2 else None), f"{source}/logs.parquet/{i}.parquet")
    store, blocks = TableStore(spark, f"{scratch}/tables"), tables.read_blocks(spark, folder)

    def run():
        stream = read_stream(spark, source, "logs", max_files_per_trigger=1)
        live.ingest_poll_records(spark, stream, blocks, store, f"{scratch}/checkpoint")

    append, failures = TableStore.append, iter([False, True])

    def fail_once(self, name, *args, **options):
        if next(failures, False):
            raise OSError("storage failed")
        return append(self, name, *args, **options)

    monkeypatch.setattr(TableStore, "append", fail_once)
    with pytest.raises(Exception, match="storage failed"):
        run()
    run()
    records = live.read_poll_records(store)
    top = rows["block_number"].to_pandas().max()
    events = logs.store_logs(tables.read_logs(spark, folder)).count()
    head = max(top, blocks.agg(F.max("block_number")).first()[0])
    assert tuple(live.poll_record_totals(records).first()) == (events, top + 1, head, top)
    assert sorted(row.run_id for row in records.collect()) == [1, 2, 2]
    assert ingest.read_purchases(store).count() == reports.decode_purchases(spark, folder).count()


def test_ether_converts_back_to_wei(spark):
    amounts = [0, 1, 10**18 - 1, 10**18, 123_456_789_012_345_678_901, 10**38 - 1]
    rows = spark.createDataFrame([(Decimal(x),) for x in amounts], "wei decimal(38,0)")
    assert [int(row[0]) for row in rows.select(eth_to_wei(wei_to_eth("wei"))).collect()] == amounts


def test_panel_range_ends_at_the_latest_panel_sample(spark):
    def sample(metric, minute, value, job="indexer"):
        return (metric, job, "a", None, START + dt.timedelta(minutes=minute), value)

    rows = [
        sample("indexer_chain_head", 0, 1.0), sample("indexer_chain_head", 20, 2.0), sample("indexer_lag_blocks", 1, 3.0),
        sample("indexer_chain_head", 30, math.nan), sample("chain_head_block", 90, 9.0, "geth"),
    ]
    got = metrics.latest_panel_values(spark.createDataFrame(rows, schemas.SAMPLES)).collect()
    assert [(row.metric, row.value) for row in got] == [("indexer_chain_head", 2.0)]
