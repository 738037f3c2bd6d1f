"""Sales reports from sums that were taken before, for example of each stored part of the purchases.

A part's sums can be added to those of other parts, and replaced when the part changes, so the
reports stay current without reading purchases again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.functions.columns import hour_ntz, wei_to_eth
from chainlens.schemas import SALES_SUMS, WEI

KINDS = {"hour": "hour", "product_id": "product", "buyer_address": "buyer"}


def sum_sales(purchases: DataFrame, part: Column) -> DataFrame:
    """The sums of each part by hour, by product and by buyer, in one pass over the purchases."""
    rows = purchases.select(part.alias("part"), hour_ntz("event_timestamp").alias("hour"), "product_id", "buyer_address", "quantity", "price_wei", "event_timestamp")
    sums = rows.groupingSets([["part", key] for key in KINDS], "part", *KINDS).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").cast("bigint").alias("items"),
        F.sum("price_wei").cast(WEI).alias("wei"),
        F.min("event_timestamp").alias("first_purchase"),
        F.max("event_timestamp").alias("last_purchase"),
    )
    # In a grouping id, the bits of the keys that a row is not grouped by are set.
    kind = F.when(F.col("_set") == 0b011, "hour").when(F.col("_set") == 0b101, "product").otherwise("buyer")
    return sums.withColumns({"kind": kind, "stored_in": F.col("part")}).select("part", *SALES_SUMS.fieldNames())


def _added(sums: DataFrame, kind: str, key: Column) -> DataFrame:
    return sums.where(F.col("kind") == kind).groupBy(key).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("items").alias("items"),
        F.sum("wei").cast(WEI).alias("wei"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


def daily_sales(sums: DataFrame) -> DataFrame:
    """As ``sales.daily_sales``."""
    days = _added(sums, "hour", F.to_date("hour").alias("sale_date"))
    return days.select(
        "sale_date",
        F.col("purchases").alias("total_transactions"),
        F.col("items").alias("total_items_sold"),
        F.col("wei").alias("total_revenue_wei"),
        wei_to_eth("wei").alias("total_revenue_eth"),
    ).orderBy(F.desc("sale_date"))


def hourly_activity(sums: DataFrame) -> DataFrame:
    """As ``sales.hourly_activity``."""
    hours = _added(sums, "hour", F.col("hour"))
    return hours.select(
        "hour", F.col("purchases").alias("transactions"), F.col("items").alias("items_sold"), wei_to_eth("wei").alias("revenue_eth")
    ).orderBy(F.desc("hour"))


def product_performance(sums: DataFrame, products: DataFrame) -> DataFrame:
    """As ``sales.product_performance``."""
    sold = _added(sums, "product", F.col("product_id")).join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
    return sold.select(
        "product_id",
        "product_name",
        F.col("purchases").alias("purchase_count"),
        F.col("items").alias("total_quantity"),
        F.col("wei").alias("total_revenue_wei"),
        wei_to_eth("wei").alias("total_revenue_eth"),
        (F.col("items") / F.col("purchases")).cast("double").alias("avg_quantity_per_purchase"),
    ).orderBy(F.desc("total_revenue_wei"), "product_id")


def buyer_activity(sums: DataFrame) -> DataFrame:
    """As ``sales.buyer_activity``."""
    buyers = _added(sums, "buyer", F.col("buyer_address"))
    return buyers.select(
        "buyer_address",
        F.col("purchases").alias("purchase_count"),
        F.col("items").alias("total_items"),
        F.col("wei").alias("total_spent_wei"),
        wei_to_eth("wei").alias("total_spent_eth"),
        "first_purchase",
        "last_purchase",
    ).orderBy(F.desc("total_spent_wei"), "buyer_address")


def parts_with_latest(sums: DataFrame, products: DataFrame, count: int) -> list[int]:
    """The parts that can hold the latest ``count`` purchases of catalog products, late ones included.

    Going through the parts from the newest purchase back, enough of them hold ``count``. The oldest
    purchase in these is a bound: parts whose newest one is older cannot matter.
    """
    sold = sums.where(F.col("kind") == "product").join(products.select("product_id"), "product_id", "left_semi")
    # One row for each part.
    parts = sold.groupBy("stored_in").agg(F.sum("purchases").alias("held"), F.min("first_purchase").alias("oldest"), F.max("last_purchase").alias("newest"))
    before = W.orderBy(F.desc("newest"), "stored_in").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    bound = F.min(F.when(F.col("before") < count, F.col("oldest"))).over(W.partitionBy(F.lit(0)))
    return [row.stored_in for row in parts.withColumn("bound", bound).where("newest >= bound").select("stored_in").collect()]
