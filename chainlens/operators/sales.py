"""Sales reports over the purchases table.

Amounts are gross: ``price_wei`` is what the buyer sent, refunds included. Sums
stay in decimal(38,0) and ether is derived exactly after summing. Each report
is one aggregation (partial per task, then one shuffle on the group key); hot
keys such as one very active buyer are absorbed by the map-side partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import hour_ntz, wei_to_eth
from chainlens.operators.sequence import top_k
from chainlens.schemas import WEI


def _count() -> F.Column:
    return F.count(F.lit(1))


def _sum_wei(c: str) -> F.Column:
    return F.sum(F.col(c)).cast(WEI)


def with_catalog(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join with the catalog on product_id; unknown ids drop out.

    The catalog is a dimension of a few rows; the planner broadcasts it from its
    file size (and adaptive execution re-checks the size at runtime).
    """
    return purchases.join(products, "product_id", "inner")


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Per UTC day: transactions, items, gross revenue in wei and ether; newest first."""
    agg = purchases.groupBy(F.to_date("event_timestamp").alias("sale_date")).agg(
        _count().alias("total_transactions"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        _sum_wei("price_wei").alias("total_revenue_wei"),
    )
    return agg.withColumn("total_revenue_eth", wei_to_eth("total_revenue_wei")).orderBy(
        F.desc("sale_date")
    )


def product_performance(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: count, quantity, gross revenue, average quantity."""
    per_product = purchases.groupBy("product_id").agg(
        _count().alias("purchase_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _sum_wei("price_wei").alias("total_revenue_wei"),
    )
    joined = per_product.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
    return joined.select(
        "product_id",
        "product_name",
        "purchase_count",
        "total_quantity",
        "total_revenue_wei",
        wei_to_eth("total_revenue_wei").alias("total_revenue_eth"),
        (F.col("total_quantity") / F.col("purchase_count")).cast("double").alias("avg_quantity_per_purchase"),
    ).orderBy(F.desc("total_revenue_wei"), "product_id")


def buyer_totals(purchases: DataFrame) -> DataFrame:
    """Per buyer: count, items, gross spend, first and last purchase (unordered)."""
    agg = purchases.groupBy("buyer_address").agg(
        _count().alias("purchase_count"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        _sum_wei("price_wei").alias("total_spent_wei"),
        F.min("event_timestamp").alias("first_purchase"),
        F.max("event_timestamp").alias("last_purchase"),
    )
    return agg.select(
        "buyer_address",
        "purchase_count",
        "total_items",
        "total_spent_wei",
        wei_to_eth("total_spent_wei").alias("total_spent_eth"),
        "first_purchase",
        "last_purchase",
    )


def buyer_activity(purchases: DataFrame) -> DataFrame:
    """Per buyer totals, highest spend first."""
    return by_spend(buyer_totals(purchases))


def by_spend(totals: DataFrame) -> DataFrame:
    return totals.orderBy(F.desc("total_spent_wei"), "buyer_address")


def hourly_activity(purchases: DataFrame) -> DataFrame:
    """Per clock hour (UTC): transactions, items and gross ether; newest first."""
    agg = purchases.groupBy(hour_ntz("event_timestamp").alias("hour")).agg(
        _count().alias("transactions"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
        _sum_wei("price_wei").alias("_wei"),
    )
    return agg.select("hour", "transactions", "items_sold", wei_to_eth("_wei").alias("revenue_eth")).orderBy(
        F.desc("hour")
    )


def revenue_by_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Count and gross ether per exact product name; ids sharing a name merge."""
    per_product = purchases.groupBy("product_id").agg(
        _count().alias("_n"), _sum_wei("price_wei").alias("_wei")
    )
    joined = per_product.join(products.select("product_id", "name"), "product_id")
    agg = joined.groupBy("name").agg(
        F.sum("_n").cast("bigint").alias("purchases"), _sum_wei("_wei").alias("_wei")
    )
    return agg.select("name", "purchases", wei_to_eth("_wei").alias("total_eth")).orderBy(
        F.desc("total_eth"), "name"
    )


def recent_purchases(purchases: DataFrame, products: DataFrame, limit_count: int | None = 10) -> DataFrame:
    """Latest purchases with product names, newest first, ties by larger id.

    The catalog join comes first, so unknown products never fill a slot. The
    sort plus limit plans as a per-task top-k followed by one small merge.
    """
    if limit_count is not None and limit_count < 0:
        raise ValueError("limit_count must not be negative")
    joined = with_catalog(purchases, products).select(
        F.col("id").alias("purchase_id"),
        F.col("buyer_address").alias("buyer"),
        F.col("name").alias("product"),
        F.col("quantity").alias("qty"),
        wei_to_eth("price_wei").alias("price_eth"),
        F.col("event_timestamp").alias("purchase_time"),
    )
    ordered = joined.orderBy(F.desc("purchase_time"), F.desc("purchase_id"))
    return ordered if limit_count is None else ordered.limit(limit_count)


def purchases_per_hour(purchases: DataFrame, limit: int = 24) -> DataFrame:
    """Purchase counts of the latest ``limit`` hours that had purchases, newest first."""
    agg = purchases.groupBy(hour_ntz("event_timestamp").alias("hour")).agg(_count().alias("tx_count"))
    return agg.orderBy(F.desc("hour")).limit(limit)


def top_buyers_per_day(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest-spending buyers of each UTC day, ties by address.

    Spend is summed per (day, buyer) first; the ranking is then cut per
    (day, address hash bucket) before the final per-day cut, so a day with very
    many buyers is ranked in parallel.
    """
    per_buyer = purchases.groupBy(
        F.to_date("event_timestamp").alias("sale_date"), "buyer_address"
    ).agg(_sum_wei("price_wei").alias("spent_wei"), _count().alias("purchases"))
    ranked = top_k(
        per_buyer,
        ["sale_date"],
        [F.desc("spent_wei"), F.asc("buyer_address")],
        k,
        salt=F.col("buyer_address"),
    )
    return ranked.select(
        "sale_date", F.col("rank").cast("int").alias("rank"), "buyer_address", "spent_wei", "purchases"
    ).orderBy("sale_date", "rank")


def daily_active_buyers(purchases: DataFrame) -> DataFrame:
    """Exact distinct buyers and first-time buyers per UTC day."""
    day_buyer = purchases.select(
        F.to_date("event_timestamp").alias("sale_date"), F.lower("buyer_address").alias("buyer")
    ).distinct()
    active = day_buyer.groupBy("sale_date").agg(_count().alias("active_buyers"))
    first_day = day_buyer.groupBy("buyer").agg(F.min("sale_date").alias("sale_date"))
    new = first_day.groupBy("sale_date").agg(_count().alias("new_buyers"))
    return (
        active.join(new, "sale_date", "left")
        .select("sale_date", "active_buyers", F.coalesce("new_buyers", F.lit(0)).cast("bigint").alias("new_buyers"))
        .orderBy("sale_date")
    )


def buyer_cohorts(purchases: DataFrame) -> DataFrame:
    """Weekly retention: buyers by week of first purchase, active in each later week.

    Purchases are reduced to distinct (buyer, week) pairs before the join, so a
    hot buyer contributes one row per week.
    """
    buyer_week = purchases.select(
        F.lower("buyer_address").alias("buyer"),
        F.date_trunc("week", "event_timestamp").cast("date").alias("active_week"),
    ).distinct()
    cohort = buyer_week.groupBy("buyer").agg(F.min("active_week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(_count().alias("cohort_size"))
    active = buyer_week.join(cohort, "buyer").groupBy("cohort_week", "active_week").agg(
        _count().alias("buyers")
    )
    return (
        active.join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "active_week",
            (F.datediff("active_week", "cohort_week") / 7).cast("int").alias("week_offset"),
            "buyers",
            "cohort_size",
        )
        .orderBy("cohort_week", "active_week")
    )


def busiest_blocks(purchases: DataFrame, headers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with the most purchases (ties by smaller block), with header time.

    Only the ``k`` winners are joined to the headers.
    """
    per_block = purchases.groupBy("block_number").agg(
        _count().alias("purchases"), _sum_wei("price_wei").alias("revenue_wei")
    )
    top = per_block.orderBy(F.desc("purchases"), "block_number").limit(k)
    joined = top.join(headers, "block_number", "left")
    from chainlens.functions.columns import from_epoch

    return joined.select(
        "block_number", "purchases", "revenue_wei", from_epoch("block_time_s").alias("block_time")
    ).orderBy(F.desc("purchases"), "block_number")


def product_hour_mix(purchases: DataFrame) -> DataFrame:
    """Share of each product's purchases falling in each UTC hour of day."""
    per_hour = purchases.groupBy("product_id", F.hour("event_timestamp").alias("hour_of_day")).agg(
        _count().alias("purchases")
    )
    # At most 24 rows per product reach this window.
    total = F.sum("purchases").over(Window.partitionBy("product_id"))
    return per_hour.select(
        "product_id",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "purchases",
        (F.col("purchases") / total).cast("double").alias("share"),
    ).orderBy("product_id", "hour_of_day")


def overpaid_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases of catalog products 1..5 that paid more than price x quantity."""
    catalog = products.where(F.col("product_id").between(1, 5)).select("product_id", "base_price_wei")
    joined = purchases.join(catalog, "product_id")
    expected = F.try_multiply(F.col("base_price_wei"), F.col("quantity").cast(WEI)).cast(WEI)
    return joined.where(F.col("price_wei") > expected).select(
        "transaction_hash",
        "log_index",
        "buyer_address",
        "product_id",
        "price_wei",
        (F.col("price_wei") - expected).cast(WEI).alias("excess_wei"),
    )


# What the reports return, as SQL over the decoded purchases; amounts of ether are stated in wei.

DAILY_SALES_SQL = """
SELECT event_timestamp::DATE, count(*), sum(quantity), sum(price_wei), sum(price_wei) FROM purchases GROUP BY 1
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, any_value(name), count(*), sum(quantity), sum(price_wei), sum(price_wei), sum(quantity) / count(*)
FROM purchases JOIN products USING (product_id) GROUP BY product_id
"""

BUYER_ACTIVITY_SQL = """
SELECT buyer_address, count(*), sum(quantity), sum(price_wei), sum(price_wei), min(event_timestamp), max(event_timestamp)
FROM purchases GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', event_timestamp), count(*), sum(quantity), sum(price_wei) FROM purchases GROUP BY 1
"""

REVENUE_BY_PRODUCT_SQL = """
SELECT name, count(*), sum(price_wei) FROM purchases JOIN products USING (product_id) GROUP BY name
"""

RECENT_PURCHASES_SQL = """
SELECT id, buyer_address, name, quantity, price_wei, event_timestamp FROM purchases JOIN products USING (product_id)
ORDER BY event_timestamp DESC, id DESC LIMIT 10
"""

PURCHASES_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) FROM purchases GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""

TOP_BUYERS_PER_DAY_SQL = """
SELECT day, row_number() OVER (PARTITION BY day ORDER BY spent DESC, buyer_address) AS place, buyer_address, spent, n
FROM (SELECT event_timestamp::DATE AS day, buyer_address, sum(price_wei) AS spent, count(*) AS n FROM purchases GROUP BY 1, 2)
QUALIFY place <= 3
"""

DAILY_ACTIVE_BUYERS_SQL = """
SELECT day, count(*), count(*) FILTER (day = first_day)
FROM (SELECT DISTINCT event_timestamp::DATE AS day, buyer_address, min(event_timestamp::DATE) OVER (PARTITION BY buyer_address) AS first_day FROM purchases)
GROUP BY day
"""

BUYER_COHORTS_SQL = """
WITH weeks AS (
  SELECT DISTINCT buyer_address, date_trunc('week', event_timestamp)::DATE AS week,
         min(date_trunc('week', event_timestamp)::DATE) OVER (PARTITION BY buyer_address) AS cohort
  FROM purchases)
SELECT cohort, week, (week - cohort) // 7, count(*), (SELECT count(DISTINCT buyer_address) FROM weeks AS w WHERE w.cohort = weeks.cohort)
FROM weeks GROUP BY cohort, week
"""

BUSIEST_BLOCKS_SQL = """
SELECT block_number, count(*) AS n, sum(price_wei),
       (SELECT make_timestamp(any_value("timestamp") * 1000000) FROM blocks WHERE blocks.block_number = purchases.block_number)
FROM purchases GROUP BY block_number ORDER BY n DESC, block_number LIMIT 10
"""

PRODUCT_HOUR_MIX_SQL = """
SELECT product_id, hour(event_timestamp), count(*), count(*) / sum(count(*)) OVER (PARTITION BY product_id) FROM purchases GROUP BY 1, 2
"""

OVERPAID_PURCHASES_SQL = """
SELECT transaction_hash, log_index, buyer_address, product_id, price_wei, price_wei - base_price_wei * quantity::HUGEINT
FROM purchases JOIN products USING (product_id) WHERE product_id BETWEEN 1 AND 5 AND price_wei > base_price_wei * quantity::HUGEINT
"""
