"""Dashboard queries over scraped metric samples.

A series is (metric, job, instance, le). NaN values are staleness markers and
count as absent. Rates follow the extrapolated, reset-aware counter rate used
by the dashboard. They come from the first and last sample of each window and from
running sums of the increases, within stretches of a day, so the work grows neither
with the window's length nor with one series' history in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.constants import (
    BLOCKS_COUNTER,
    CHAIN_HEAD_GAUGE,
    CURRENT_BLOCK_GAUGE,
    EVENTS_COUNTER,
    FETCH_HISTOGRAM,
    LAG_GAUGE,
    LAG_RED,
    LAG_YELLOW,
    SCRAPE_SECONDS,
    WRITE_HISTOGRAM,
)
from chainlens.functions.columns import epoch_seconds, minute_ntz, seconds_between, to_ntz
from chainlens.operators.sequence import day_bucket, with_previous

SERIES = ["metric", "job", "instance", "le"]
COUNTER_SUFFIXES = ("_total", "_bucket", "_count", "_sum")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per series and ts; repeated rows are identical copies."""
    return samples.dropDuplicates([*SERIES, "ts"])


def present(samples: DataFrame) -> DataFrame:
    """Samples that carry a value (NaN staleness markers removed)."""
    return samples.where(~F.isnan("value"))


def default_grid(samples: DataFrame, step: float = SCRAPE_SECONDS) -> tuple[float, float, float]:
    """Grid over the samples' span: whole minutes from the first to past the last sample.

    Returns (start, end, step) in Unix seconds; one tiny aggregate is collected.
    """
    row = samples.agg(F.min(epoch_seconds("ts")).alias("lo"), F.max(epoch_seconds("ts")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0.0, -1.0, float(step)
    return math.floor(row["lo"] / 60.0) * 60.0, math.ceil(row["hi"] / 60.0) * 60.0, float(step)


def _grid_points(first: Column, last: Column, grid: tuple[float, float, float]) -> Column:
    """Grid indices from first to last, as far as the grid goes."""
    start, end, step = grid
    first = F.greatest(first, F.lit(0)).cast("bigint")
    last = F.least(last, F.lit(math.floor((end - start) / step))).cast("bigint")
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def extrapolated_rate(
    series: DataFrame,
    keys: list[str],
    window_s: float,
    grid: tuple[float, float, float],
) -> DataFrame:
    """Per-second counter rate over [t - window, t] at each grid time t.

    ``series`` holds present samples with ``keys``, ``ts`` and ``value``. Needs at
    least two samples per window. Counter resets add the value before the drop;
    the result is extrapolated towards the window edges (by at most half the
    mean sample gap, and never below zero for the start) as the dashboard does.
    Returns ``keys``, ``t`` (timestamp_ntz) and ``rate``.
    """
    start, _, step = grid
    # Samples are dealt out by stretches of time, those near a stretch's end to the next one too.
    stretch = max(86_400.0, window_s)
    x = F.col("x")
    near = lambda at: F.floor(at / stretch).cast("bigint")
    s = series.select(*keys, epoch_seconds("ts").alias("x"), "value")
    s = s.withColumn("stretch", F.explode(F.array_distinct(F.array(near(x), near(x + window_s)))))
    ordered = Window.partitionBy(*keys, "stretch").orderBy("x")
    before = F.lag("value").over(ordered)
    s = s.withColumns({
        "place": F.row_number().over(ordered),
        "prev_x": F.lag("x").over(ordered),
        "next_x": F.lead("x").over(ordered),
        "rise": F.when(F.col("value") < before, F.col("value")).otherwise(F.coalesce(F.col("value") - before, F.lit(0.0))),
    }).withColumn("risen", F.sum("rise").over(ordered))
    # A sample is the last in the windows that end before the next one, and the first in those that
    # begin after the previous one: at most two rows for each grid time, however long the window.
    index = lambda at: (at - start) / step
    opens, closes = F.col("stretch") * stretch, (F.col("stretch") + 1) * stretch
    from_here = F.ceil(index(F.greatest(x, opens)))
    to_edge = F.least(F.floor(index(x + window_s)), F.ceil(index(closes)) - 1)
    as_last = _grid_points(from_here, F.least(to_edge, F.coalesce(F.ceil(index(F.col("next_x"))) - 1, to_edge)), grid)
    as_first = _grid_points(F.greatest(from_here, F.coalesce(F.floor(index(F.col("prev_x") + window_s)) + 1, from_here)), to_edge, grid)
    sample = F.struct("x", "value", "place", "risen")
    role = lambda points, is_last: F.transform(points, lambda k: F.struct(k.alias("k"), F.lit(is_last).alias("is_last")))
    roles = s.select(*keys, "stretch", sample.alias("sample"), F.explode(F.concat(role(as_last, True), role(as_first, False))).alias("role"))
    ends = roles.groupBy(*keys, "stretch", F.col("role.k").alias("k")).agg(
        F.max(F.when(~F.col("role.is_last"), F.col("sample"))).alias("first"), F.max(F.when(F.col("role.is_last"), F.col("sample"))).alias("last")
    )
    agg = ends.select(
        *keys,
        (F.lit(start) + F.col("k") * F.lit(step)).alias("t"),
        (F.col("last.place") - F.col("first.place") + 1).alias("n"),
        F.col("first.x").alias("first_x"),
        F.col("last.x").alias("last_x"),
        F.col("first.value").alias("first_v"),
        (F.col("last.risen") - F.col("first.risen")).alias("delta"),
    )
    span = F.col("last_x") - F.col("first_x")
    gap = F.try_divide(span, F.col("n") - 1)
    head0 = F.col("first_x") - (F.col("t") - F.lit(window_s))
    tail0 = F.col("t") - F.col("last_x")
    head1 = F.when(
        (F.col("delta") > 0) & (F.col("first_v") >= 0),
        F.least(head0, F.try_divide(span * F.col("first_v"), F.col("delta"))),
    ).otherwise(head0)
    head = F.when(head1 >= F.lit(1.1) * gap, gap / 2).otherwise(head1)
    tail = F.when(tail0 >= F.lit(1.1) * gap, gap / 2).otherwise(tail0)
    rate = F.try_divide(F.col("delta") * (span + head + tail), span * F.lit(window_s))
    return (
        agg.where((F.col("n") >= 2) & (F.col("last_x") > F.col("first_x")))
        .select(*keys, to_ntz(F.col("t")).alias("t"), rate.alias("rate"))
    )


def events_per_minute(samples: DataFrame, grid: tuple[float, float, float] | None = None) -> DataFrame:
    """Events indexed per minute per instance: one-minute counter rate times 60."""
    df = distinct_samples(samples)
    grid = grid or default_grid(df)
    series = present(df).where((F.col("metric") == EVENTS_COUNTER) & (F.col("job") == "indexer"))
    rates = extrapolated_rate(series, ["instance"], 60.0, grid)
    return rates.select("instance", "t", (F.col("rate") * 60.0).alias("value"))


def latency_p95(
    samples: DataFrame, q: float = 0.95, window_s: float = 300.0, grid: tuple[float, float, float] | None = None
) -> DataFrame:
    """Quantile of fetch and write durations interpolated from bucket rates.

    Per (instance, histogram, t) the buckets are ordered by bound in a window
    of at most one row per bucket bound.
    """
    df = distinct_samples(samples)
    grid = grid or default_grid(df)
    names = {f"{FETCH_HISTOGRAM}_bucket": FETCH_HISTOGRAM, f"{WRITE_HISTOGRAM}_bucket": WRITE_HISTOGRAM}
    buckets = present(df).where(F.col("metric").isin(list(names)) & F.col("le").isNotNull())
    hist = F.when(F.col("metric") == F.lit(f"{FETCH_HISTOGRAM}_bucket"), F.lit(FETCH_HISTOGRAM)).otherwise(
        F.lit(WRITE_HISTOGRAM)
    )
    rates = extrapolated_rate(buckets.withColumn("histogram", hist), ["instance", "histogram", "le"], window_s, grid)
    group = ["instance", "histogram", "t"]
    w_all = Window.partitionBy(*group)
    w_ord = Window.partitionBy(*group).orderBy("le")
    inf = F.lit(float("inf"))
    ranked = rates.select(
        *group,
        "le",
        "rate",
        F.max(F.when(F.col("le") == inf, F.col("rate"))).over(w_all).alias("total"),
        F.max(F.when(F.col("le") < inf, F.col("le"))).over(w_all).alias("max_finite"),
        F.coalesce(F.lag("le").over(w_ord), F.lit(0.0)).alias("prev_le"),
        F.coalesce(F.lag("rate").over(w_ord), F.lit(0.0)).alias("prev_rate"),
    )
    rank = F.lit(q) * F.col("total")
    interpolated = F.col("prev_le") + F.try_divide(
        (F.col("le") - F.col("prev_le")) * (rank - F.col("prev_rate")), F.col("rate") - F.col("prev_rate")
    )
    value = F.when(F.col("le") == inf, F.col("max_finite")).otherwise(interpolated)
    candidates = ranked.where(F.col("total").isNotNull()).withColumn(
        "cand", F.when((F.col("rate") >= rank) & (F.col("total") > 0), F.struct("le", value.alias("v")))
    )
    agg = candidates.groupBy(*group).agg(F.min("cand").alias("c"), F.max("total").alias("total"))
    return agg.select(
        *group, F.when(F.col("total") > 0, F.col("c.v")).cast("double").alias("value")
    )


def latest_panel_values(samples: DataFrame, as_of=None, span_seconds: float = 900.0) -> DataFrame:
    """Latest present value of the four stat-panel metrics per instance in the time range.

    The range ends at ``as_of``, by default the time of the latest such value of any instance.
    """
    df = present(distinct_samples(samples)).where(
        F.col("metric").isin(CHAIN_HEAD_GAUGE, LAG_GAUGE, EVENTS_COUNTER, BLOCKS_COUNTER)
    )
    if as_of is None:
        as_of_col = df.agg(F.max("ts")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
    lower = as_of_col - F.make_dt_interval(secs=F.lit(span_seconds))
    in_range = df.where((F.col("ts") >= lower) & (F.col("ts") <= as_of_col))
    return in_range.groupBy("instance", "metric").agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    )


def lag_colour(value: Column) -> Column:
    return (
        F.when(value >= LAG_RED, F.lit("red"))
        .when(value >= LAG_YELLOW, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def lag_status(samples: DataFrame) -> DataFrame:
    """Colour of every present lag sample: green below 5, yellow from 5, red from 10."""
    df = present(distinct_samples(samples)).where(F.col("metric") == LAG_GAUGE)
    return df.select("instance", "ts", "value", lag_colour(F.col("value")).alias("status"))


def lag_alerts(samples: DataFrame) -> DataFrame:
    """Lag samples whose colour differs from the instance's previous sample."""
    coloured = lag_status(samples)
    paired = with_previous(coloured, ["instance"], ["ts"], day_bucket("ts"), ["status"])
    return paired.where(
        F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status"))
    ).select("instance", "ts", "value", "status", "prev_status")


def service_levels(samples: DataFrame, longest_s: float = 300.0) -> DataFrame:
    """Seconds that each instance was green, yellow, red or silent on each UTC day, from its first to its last lag sample.

    A sample's colour holds until the instance's next sample, but at most ``longest_s``. All other time
    is silent, also what follows a NaN marker. Time is counted in whole microseconds.
    """
    day_us = 86_400_000_000
    us = F.unix_micros(F.col("ts").cast("timestamp"))
    lag = samples.where((F.col("metric") == LAG_GAUGE) & F.col("ts").isNotNull()).groupBy("instance", us.alias("us")).agg(
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("value")
    )
    day = lambda at: F.floor(at / F.lit(day_us)).cast("bigint")
    back = lag.withColumn("back", -F.col("us"))
    paired = with_previous(back, ["instance"], ["back"], -day(F.col("us")), ["us"], prefix="next_")
    until = F.least(F.coalesce("next_us", "us"), F.col("us") + int(longest_s * 1_000_000))
    spells = paired.where(F.col("value").isNotNull()).select(
        "instance", lag_colour(F.col("value")).alias("colour"), "us", until.alias("until"), F.explode(F.sequence(day(F.col("us")), day(until))).alias("day")
    )
    opens, closes = F.col("day") * day_us, (F.col("day") + 1) * day_us
    inside = F.least("until", closes) - F.greatest("us", opens)
    colours = ("green", "yellow", "red")
    coloured = spells.groupBy("instance", "day").agg(*[F.sum(F.when(F.col("colour") == name, inside)).alias(name) for name in colours])

    spans = lag.groupBy("instance").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    days = spans.withColumn("day", F.explode(F.sequence(day(F.col("first")), day(F.col("last")))))
    days = days.withColumn("span", F.least("last", closes) - F.greatest("first", opens))
    days = days.join(coloured, ["instance", "day"], "left").fillna(0, colours)
    seconds = lambda amount, name: (amount / F.lit(1_000_000.0)).alias(f"{name}_seconds")
    return days.select(
        "instance",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
        *[seconds(F.col(name), name) for name in colours],
        seconds(F.col("span") - F.col("green") - F.col("yellow") - F.col("red"), "silent"),
    )


def block_progress(
    samples: DataFrame, grid: tuple[float, float, float] | None = None, lookback_s: float = 300.0
) -> DataFrame:
    """Chain head and indexer position per instance on one grid (latest sample within 5 min).

    A sample is the latest for grid times in [ts, next sample) and within the
    lookback, so each sample expands to at most lookback/step grid points.
    """
    df = distinct_samples(samples)
    grid = grid or default_grid(df)
    start, _, step = grid
    s = df.where(F.col("metric").isin(CHAIN_HEAD_GAUGE, CURRENT_BLOCK_GAUGE)).select(
        *SERIES, "ts", "value"
    ).withColumn("x", epoch_seconds("ts"))
    with_next = with_previous(
        s.withColumn("neg_x", -F.col("x")), SERIES, ["neg_x"], -day_bucket("ts"), ["x"], prefix="next_"
    )
    # The sample is the latest for grid times t in [x, until).
    until = F.least(F.coalesce(F.col("next_x"), F.col("x") + lookback_s), F.col("x") + lookback_s)
    k_lo = F.greatest(F.ceil((F.col("x") - F.lit(start)) / F.lit(step)), F.lit(0))
    k_hi = F.least(
        F.ceil((until - F.lit(start)) / F.lit(step)) - 1,
        F.lit(math.floor((grid[1] - start) / step)),
    )
    expanded = with_next.select(
        "instance",
        "metric",
        F.when(F.isnan("value"), F.lit(None)).otherwise(F.col("value")).alias("v"),
        F.explode(
            F.when(k_lo <= k_hi, F.sequence(k_lo.cast("bigint"), k_hi.cast("bigint"))).otherwise(
                F.array().cast("array<bigint>")
            )
        ).alias("k"),
    )
    agg = expanded.groupBy("instance", "k").agg(
        F.max(F.when(F.col("metric") == CHAIN_HEAD_GAUGE, F.col("v"))).alias("chain_head"),
        F.max(F.when(F.col("metric") == CURRENT_BLOCK_GAUGE, F.col("v"))).alias("current_block"),
    )
    return agg.where(F.col("chain_head").isNotNull() | F.col("current_block").isNotNull()).select(
        "instance",
        to_ntz(F.lit(start) + F.col("k") * F.lit(step)).alias("t"),
        "chain_head",
        "current_block",
    )


def scrape_gaps(samples: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Consecutive samples of a series (NaN markers included) more than ``max_gap_s`` apart."""
    df = distinct_samples(samples).select(*SERIES, "ts")
    paired = with_previous(df, SERIES, ["ts"], day_bucket("ts"), ["ts"])
    seconds = seconds_between("ts", "prev_ts")
    return paired.where(F.col("prev_ts").isNotNull() & (seconds > max_gap_s)).select(
        *SERIES,
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (F.round(seconds / SCRAPE_SECONDS) - 1).cast("bigint").alias("missed"),
    )


def counter_resets(samples: DataFrame) -> DataFrame:
    """Resets (drops between consecutive present samples) of every counter series."""
    suffix = F.lit(False)
    for s in COUNTER_SUFFIXES:
        suffix = suffix | F.col("metric").endswith(s)
    df = present(distinct_samples(samples)).where(suffix).select(*SERIES, "ts", "value")
    paired = with_previous(df, SERIES, ["ts"], day_bucket("ts"), ["value"])
    return paired.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("value") < F.col("prev_value"), 1)).alias("resets"),
    )


def samples_rollup_1m(samples: DataFrame) -> DataFrame:
    """One row per series and minute: count, min, max and last present value."""
    df = present(distinct_samples(samples))
    return df.groupBy(*SERIES, minute_ntz("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", "ts").alias("last_value"),
    )


def histogram_bucket_violations(samples: DataFrame) -> DataFrame:
    """Scrapes where a cumulative bucket count is below that of a smaller bound.

    Buckets of one scrape are collapsed per bound, then compared in a window
    over that scrape's bounds only.
    """
    df = present(distinct_samples(samples)).where(F.col("metric").endswith("_bucket"))
    group = ["metric", "instance", "ts"]
    per_le = df.groupBy(*group, "le").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    w = Window.partitionBy(*group).orderBy(F.col("le").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = per_le.withColumn("prev_hi", F.max("hi").over(w))
    return flagged.groupBy(*group).agg(
        F.sum("n").alias("buckets"),
        F.max((F.col("lo") < F.col("prev_hi")).cast("int")).alias("bad"),
    ).where(F.col("bad") == 1).select(*group, F.col("buckets").cast("bigint"))


# The same results stated in SQL (DuckDB dialect) over the raw ``samples`` table, used by the tests.
# NaN markers are matched by their text form: DuckDB's isnan() misses some NaN bit patterns.
_PRESENT_SAMPLES_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM samples WHERE lower(CAST(value AS VARCHAR)) NOT LIKE '%nan')\n"
)

LAG_STATUS_SQL = _PRESENT_SAMPLES_SQL + """
SELECT instance, ts, value,
       CASE WHEN value >= 10 THEN 'red' WHEN value >= 5 THEN 'yellow' ELSE 'green' END AS status
FROM s WHERE metric = 'indexer_lag_blocks'
"""

SAMPLES_ROLLUP_1M_SQL = _PRESENT_SAMPLES_SQL + """
SELECT metric, job, instance, le, date_trunc('minute', ts) AS minute, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, arg_max(value, ts) AS last_value
FROM s GROUP BY 1, 2, 3, 4, 5
"""

COUNTER_RESETS_SQL = _PRESENT_SAMPLES_SQL + """
, c AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, le ORDER BY ts) AS prev
  FROM s WHERE metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\'
            OR metric LIKE '%\\_count' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\')
SELECT metric, job, instance, le, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS resets
FROM c GROUP BY 1, 2, 3, 4
"""
