"""Approximate aggregates for very large histories (bounded memory per group)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_buyers(purchases: DataFrame, size_bits: int = 14) -> DataFrame:
    """Estimate of distinct buyers per UTC day from sketches of 2**size_bits registers (standard error 0.8 %).

    A sketch keeps its first buyers one by one, so quiet days are counted exactly.
    """
    return purchases.groupBy(F.to_date("event_timestamp").alias("sale_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("buyer_address"), F.lit(size_bits))).cast("bigint").alias("approx_buyers")
    ).orderBy("sale_date")


def approx_spend_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the amount paid, per product id.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges partial
    sketches across tasks; rank error is at most n / accuracy.
    """
    agg = purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("price_wei").cast("double"), [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("product_id", "n", F.col("q")[0].alias("p50_wei"), F.col("q")[1].alias("p95_wei")).orderBy(
        "product_id"
    )


def heavy_hitter_buyers(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Buyers with at least ``min_share`` of all purchase rows, with their share.

    Counts per buyer are exact (a partial aggregate per task absorbs even the
    hottest buyer); the total is a scalar subquery over the same counts.
    """
    per_buyer = purchases.groupBy(F.lower("buyer_address").alias("_b")).agg(
        F.count(F.lit(1)).alias("n"), F.first("buyer_address").alias("buyer_address")
    )
    total = per_buyer.agg(F.sum("n")).scalar()
    share = (F.col("n") / total).cast("double")
    return per_buyer.where(share >= F.lit(min_share)).select("buyer_address", share.alias("share")).orderBy(
        F.desc("share"), "buyer_address"
    )
