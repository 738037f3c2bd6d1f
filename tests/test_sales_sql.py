"""Each sales report against an independent SQL statement over the decoded purchases."""

import datetime as dt
from decimal import Decimal, localcontext

import duckdb
import pytest

from chainlens import reports
from chainlens.operators import sales

CASES = {
    "daily_sales": sales.DAILY_SALES_SQL,
    "product_performance": sales.PRODUCT_PERFORMANCE_SQL,
    "buyer_activity": sales.BUYER_ACTIVITY_SQL,
    "hourly_activity": sales.HOURLY_ACTIVITY_SQL,
    "revenue_by_product": sales.REVENUE_BY_PRODUCT_SQL,
    "recent_purchases": sales.RECENT_PURCHASES_SQL,
    "purchases_per_hour": sales.PURCHASES_PER_HOUR_SQL,
    "top_buyers_per_day": sales.TOP_BUYERS_PER_DAY_SQL,
    "daily_active_buyers": sales.DAILY_ACTIVE_BUYERS_SQL,
    "buyer_cohorts": sales.BUYER_COHORTS_SQL,
    "busiest_blocks": sales.BUSIEST_BLOCKS_SQL,
    "product_hour_mix": sales.PRODUCT_HOUR_MIX_SQL,
    "overpaid_purchases": sales.OVERPAID_PURCHASES_SQL,
}


@pytest.fixture(scope="module")
def database(spark, data_root):
    folder = f"{data_root}/odd"
    purchases = reports.decode_purchases(spark, folder).toArrow()
    con = duckdb.connect()
    con.register("purchases", purchases)
    for table in ("products", "blocks"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _plain(value, ether=False):
    if isinstance(value, Decimal):
        with localcontext(prec=60):
            return int(value.scaleb(18 if ether else 0))
    if isinstance(value, float):
        return round(value, 9)
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


@pytest.mark.parametrize("name", CASES)
def test_sales_report_matches_sql(spark, data_root, database, name):
    report = getattr(reports, name)(spark, f"{data_root}/odd")
    got = [tuple(_plain(value, column.endswith("eth")) for column, value in zip(report.columns, row)) for row in report.collect()]
    want = [tuple(map(_plain, row)) for row in database.execute(CASES[name]).fetchall()]
    assert got
    assert sorted(got, key=repr) == sorted(want, key=repr)
