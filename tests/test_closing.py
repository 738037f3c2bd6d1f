"""Monthly closing, repairs, sales by deployment and service levels against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from brute_force import TOPIC, decode, load, reason

from chainlens import reports, schemas
from chainlens.operators import logs as L
from chainlens.operators import metrics as M

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def decodable(odd):
    """Rows of any contract's purchase logs that can be decoded."""
    headers = {row["block_number"] for row in load(odd, "blocks")}
    return [row for row in load(odd, "logs") if row["address"] and row["topics"] and row["topics"][0].lower() == TOPIC and reason(row, headers) is None]


def _wei(row):
    return int(row["data"][2:66], 16)


def test_sales_by_deployment(spark, odd, decodable):
    first = {}
    for row in decodable:
        key = row["address"].lower(), row["transaction_hash"], row["log_index"]
        first[key] = min(first.get(key, row), row, key=lambda row: (row["block_number"], row["data"]))
    sales, seen = defaultdict(list), {}
    for (contract, tx, index), row in first.items():
        time, buyer = int(row["data"][130:194], 16), row["topics"][1][-40:].lower()
        sales[contract].append((buyer, _wei(row), EPOCH + dt.timedelta(seconds=time)))
        place = time, row["block_number"], index, tx, contract
        seen[buyer] = min(seen.get(buyer, place), place)
    want = {
        (contract, len(rows), sum(row[1] for row in rows), min(row[2] for row in rows), max(row[2] for row in rows),
         len({row[0] for row in rows}), sum(place[-1] == contract for place in seen.values()))
        for contract, rows in sales.items()
    }
    assert {tuple(row) for row in reports.sales_by_deployment(spark, odd).collect()} == want
    assert len(want) > 1


def _levels(rows):
    """Seconds by instance, day and colour, spell by spell."""
    by_instance = defaultdict(lambda: defaultdict(list))
    for instance, ts, value in rows:
        by_instance[instance][ts].append(value)
    seconds = defaultdict(lambda: [0.0] * 4)

    def add(instance, colour, start, end):
        while start < end:
            midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
            seconds[instance, start.date()][colour] += (min(end, midnight) - start).total_seconds()
            start = min(end, midnight)

    for instance, samples in by_instance.items():
        times = sorted(samples)
        for offset in range((times[-1].date() - times[0].date()).days + 1):
            seconds[instance, times[0].date() + dt.timedelta(days=offset)]
        for start, end in zip(times, times[1:]):
            value = max((value for value in samples[start] if not math.isnan(value)), default=None)
            until = start if value is None else min(end, start + dt.timedelta(minutes=5))
            add(instance, 0 if value is None else (value >= 5) + (value >= 10), start, until)
            add(instance, 3, until, end)
    return {key: pytest.approx(row) for key, row in seconds.items()}


def _same_levels(report, rows):
    got = {(row[0], row[1]): list(row[2:]) for row in report.collect()}
    assert got and got == _levels(rows)


def test_service_levels(spark, odd):
    rows = [(row["instance"], row["ts"], row["value"]) for row in load(odd, "samples") if row["metric"] == M.LAG_GAUGE]
    _same_levels(reports.service_level_report(spark, odd), rows)


def test_service_levels_over_midnight_and_silent_days(spark):
    at = dt.datetime(2025, 3, 1, 23, 58)
    minutes = [(0, 1.0), (1, 7.0), (1, math.nan), (1, 12.0), (5, math.nan), (6, 5.0), (3000, math.nan), (3001, 0.0)]
    rows = [("a", at + dt.timedelta(minutes=minute, microseconds=3), value) for minute, value in minutes] + [("b", at, math.nan)]
    samples = spark.createDataFrame([(M.LAG_GAUGE, "indexer", instance, None, ts, value) for instance, ts, value in rows], schemas.SAMPLES)
    _same_levels(M.service_levels(samples), rows)
