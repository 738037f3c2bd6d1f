"""Ordered computations (running sums, carried values, previous rows, dense ids).

A plain window over a whole ordered key (the chain, an indexer instance, a
metric series) puts that key into a single task, however large. These helpers
split the order into buckets (block ranges, days): the window runs per
(key, bucket) and a small table of per-bucket totals supplies the prefix
carried in from earlier buckets. The bucket table has one row per non-empty
(key, bucket); the planner broadcasts it where it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _join_bucket_table(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Keys may be null (a gauge has no bucket bound), and nulls must meet too.
    on = [*keys, _B]
    renamed = table.withColumnsRenamed({name: f"_on_{name}" for name in on})
    same = [F.col(name).eqNullSafe(F.col(f"_on_{name}")) for name in on]
    return df.join(renamed, on=same, how="left").drop(*[f"_on_{name}" for name in on])


def numbered(df: DataFrame, order: Sequence, start: int = 0, out: str = "id") -> DataFrame:
    """Number rows start+1, start+2, ... densely in ``order``, evaluating ``df`` once.

    The rows are dealt to tasks by ranges of the order, however unevenly its values are spread, and
    stored sorted in the checkpoint folder. A row's number is its place in its part plus the sizes of
    the parts before. Rows that tie in ``order`` are numbered in any order, the same one at every use.
    """
    by = _cols(order)
    stored = df.repartitionByRange(*by).sortWithinPartitions(*by).checkpoint()
    # The upper bits of this id are the part, the lower 33 the place in it.
    placed = stored.withColumn("_place", F.monotonically_increasing_id()).withColumn(_B, F.shiftright("_place", 33))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(_B).agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select(_B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    number = F.col("_off") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + (start + 1)
    # One row for each part of the stored table.
    return placed.join(F.broadcast(parts), _B).withColumn(out, number.cast("bigint")).drop(_B, "_place", "_off")


def number_new(df: DataFrame, order: Sequence, bucket: Column, tasks: int, start: int = 0, out: str = "id") -> DataFrame:
    """Give the rows whose ``out`` is null the numbers start+1, start+2, ... in ``order``.

    ``bucket`` must not fall as the order goes on, and the rows of one bucket must fit a task. The rows
    come back dealt to ``tasks`` tasks by ranges of buckets, so they can be written in order without another shuffle.
    """
    new = F.col(out).isNull()
    rows = df.withColumn(_B, bucket)
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.where(new).groupBy(_B).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(_B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    so_far = Window.partitionBy(_B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.repartitionByRange(tasks, _B).withColumn("_place", F.count_if(new).over(so_far))
    # One row for each bucket.
    placed = placed.join(F.broadcast(offsets), _B, "left")
    return placed.withColumn(out, F.coalesce(out, F.col("_off") + F.col("_place") + start)).drop(_B, "_place", "_off")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add running sums (up to and including each row) per ``keys`` in ``order``."""
    b = df.withColumn(_B, bucket)
    for name, value in sums.items():
        b = b.withColumn(f"_v_{name}", value)
    w = (
        Window.partitionBy(*keys, _B)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w))
    totals = local.groupBy(*keys, _B).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _B, *[F.sum(f"_t_{name}").over(wb).alias(f"_o_{name}") for name in sums]
    )
    res = _join_bucket_table(local, offsets, keys)
    for name in sums:
        local_sum = F.col(f"_l_{name}")
        res = res.withColumn(
            name, F.coalesce(F.col(f"_o_{name}") + local_sum, local_sum)
        )
    drop = [_B] + [f"_{p}_{n}" for n in sums for p in ("v", "l", "o")]
    return res.drop(*drop)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    bucket: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add, for each row, the latest non-null value of each expression at or before it."""
    b = df.withColumn(_B, bucket)
    for name, value in values.items():
        b = b.withColumn(f"_v_{name}", value)
    order_cols = _cols(order)
    w = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b
    for name in values:
        local = local.withColumn(f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(w))
    order_struct = F.struct(*order_cols)
    lasts = local.groupBy(*keys, _B).agg(
        *[
            F.max_by(
                F.col(f"_v_{name}"), F.when(F.col(f"_v_{name}").isNotNull(), order_struct)
            ).alias(f"_t_{name}")
            for name in values
        ]
    )
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(
        *keys,
        _B,
        *[F.last(f"_t_{name}", ignorenulls=True).over(wb).alias(f"_o_{name}") for name in values],
    )
    res = _join_bucket_table(local, carried, keys)
    for name in values:
        res = res.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_o_{name}")))
    drop = [_B] + [f"_{p}_{n}" for n in values for p in ("v", "l", "o")]
    return res.drop(*drop)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``cols`` (by ``order``, within ``keys``) as ``prefix + col``.

    The first row of each key gets nulls.
    """
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    local = b.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    lasts = local.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(_B)
    carried = lasts.select(*keys, _B, F.lag("_last").over(wb).alias("_prev_last"))
    res = _join_bucket_table(local, carried, keys)
    for c in cols:
        res = res.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")),
        )
    return res.drop(_B, "_rn", "_prev_last", *[f"_lag_{c}" for c in cols])


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column | None = None,
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows per ``group`` by ``order`` (a total order), ranked 1..k.

    With ``salt``, candidates are first cut to ``k`` per (group, salt bucket), so a
    group with very many rows is ranked in parallel before the final cut.
    """
    cand = df
    if salt is not None:
        cand = cand.withColumn("_salt", F.pmod(F.hash(salt), F.lit(salt_buckets)))
        ws = Window.partitionBy(*group, "_salt").orderBy(*order)
        cand = cand.withColumn("_r", F.row_number().over(ws)).where(F.col("_r") <= k)
        cand = cand.drop("_salt", "_r")
    w = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def day_bucket(ts) -> Column:
    """Days since the epoch of a timestamp_ntz, a bucket for time-ordered windows."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(86_400_000_000)).cast("bigint")


def block_bucket(block, width: int) -> Column:
    c = F.col(block) if isinstance(block, str) else block
    return F.floor(c / F.lit(width)).cast("bigint")
