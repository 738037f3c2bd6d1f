import datetime as dt

import pytest

from chainlens import schemas
from chainlens.operators import metrics as M

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _samples(spark, rows):
    return spark.createDataFrame(rows, schemas.SAMPLES)


def _counter(points, instance="i1", metric="indexer_events_indexed_total"):
    return [(metric, "indexer", instance, None, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]


@pytest.mark.parametrize(
    "points,expected",
    [
        ([(0, 100), (15, 104), (30, 108), (45, 2), (60, 6)], 14.0),
        ([(5, 10), (20, 13), (35, 16), (50, 19)], 12.0),
        ([(30, 1), (45, 5), (60, 9)], 9.0),
    ],
)
def test_events_per_minute_hand_cases(spark, points, expected):
    grid = (T0.replace(tzinfo=dt.timezone.utc).timestamp(), T0.replace(tzinfo=dt.timezone.utc).timestamp() + 60, 15.0)
    rows = M.events_per_minute(_samples(spark, _counter(points)), grid=grid).collect()
    at_60 = [r.value for r in rows if r.t == T0 + dt.timedelta(seconds=60)]
    assert at_60 == [pytest.approx(expected)]


def test_single_sample_gives_no_rate(spark):
    grid = (T0.replace(tzinfo=dt.timezone.utc).timestamp(), T0.replace(tzinfo=dt.timezone.utc).timestamp() + 60, 15.0)
    assert M.events_per_minute(_samples(spark, _counter([(30, 5)])), grid=grid).count() == 0


def _buckets(cumulative_by_t):
    rows = []
    for s, buckets in cumulative_by_t:
        for le, v in buckets:
            rows.append(("indexer_index_duration_seconds_bucket", "indexer", "i1", le, T0 + dt.timedelta(seconds=s), float(v)))
    return rows


@pytest.mark.parametrize(
    "final,expected",
    [
        ([(0.1, 50), (0.25, 90), (0.5, 100), (float("inf"), 100)], 0.375),
        ([(10.0, 50), (float("inf"), 100)], 10.0),
        ([(0.1, 0), (float("inf"), 0)], None),
    ],
)
def test_latency_quantile_hand_cases(spark, final, expected):
    # Two scrapes 300 s apart starting from zero, so each bucket's rate is proportional to its final count.
    start = [(le, 0) for le, _ in final]
    rows = _buckets([(0, start), (300, final)])
    base = T0.replace(tzinfo=dt.timezone.utc).timestamp()
    got = M.latency_p95(_samples(spark, rows), grid=(base, base + 300, 15.0)).collect()
    at_end = [r.value for r in got if r.t == T0 + dt.timedelta(seconds=300)]
    if expected is None:
        assert at_end == [None]
    else:
        assert at_end == [pytest.approx(expected)]


def test_lag_colours_and_alerts(spark):
    values = [-1, 4, 5, 9, 10, 3]
    rows = [("indexer_lag_blocks", "indexer", "i1", None, T0 + dt.timedelta(seconds=15 * i), float(v))
            for i, v in enumerate(values)]
    rows.append(("indexer_lag_blocks", "indexer", "i1", None, T0 + dt.timedelta(seconds=200), float("nan")))
    df = _samples(spark, rows + rows[:2])
    status = [r.status for r in M.lag_status(df).orderBy("ts").collect()]
    assert status == ["green", "green", "yellow", "yellow", "red", "green"]
    alerts = [(r.status, r.prev_status) for r in M.lag_alerts(df).orderBy("ts").collect()]
    assert alerts == [("green", None), ("yellow", "green"), ("red", "yellow"), ("green", "red")]


def test_scrape_gaps_and_resets(spark):
    rows = _counter([(0, 5), (15, 7), (75, 1), (90, 3)])
    df = _samples(spark, rows)
    gaps = M.scrape_gaps(df).collect()
    assert [(r.gap_start, r.gap_end, r.missed) for r in gaps] == [
        (T0 + dt.timedelta(seconds=15), T0 + dt.timedelta(seconds=75), 3)]
    resets = M.counter_resets(df).first()
    assert (resets.samples, resets.resets) == (4, 1)


def test_range_report_and_resume(spark):
    from chainlens.plans import ingest as I

    empty_logs = spark.createDataFrame([], schemas.LOGS)
    empty_p = spark.createDataFrame([], schemas.PURCHASES)
    report = I.range_report(spark, empty_logs, empty_p, 0, 250, 101).orderBy("from_block").collect()
    assert [(r.from_block, r.to_block, r.lag_after) for r in report] == [(0, 100, 150), (101, 201, 49), (202, 250, 0)]
    raw = spark.createDataFrame([], schemas.RAW_LOGS)
    assert I.resume_block(raw).first().next_block == 0
    only_zero = spark.createDataFrame([(1, 0, "t", 0, "a", [], "", None, None)], schemas.RAW_LOGS)
    assert I.resume_block(only_zero).first().next_block == 0
