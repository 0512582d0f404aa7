"""Profiles of the event union against SQL, and month-wise rollup refreshes."""

import uuid

import pytest
from pyspark.sql import functions as F

from storepulse.operators import lifecycle as L
from storepulse.operators import messages as M
from storepulse.operators import reports as R
from storepulse.plans.rollups import refresh_rollup
from storepulse.queries import lifecycle_sql
from storepulse.sources.tables import StoreTables, read_parquet_table
from tests.oracle import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("profile", ["subtotal", "basic"])
def test_union_profiles_match_sql(spark, sf001, profile):
    got = spark_rows(L.event_log_union(StoreTables(spark, sf001), lifecycle_sql.TENANT, profile))
    sql = getattr(lifecycle_sql, f"EVENT_LOG_UNION_{profile.upper()}_SQL")
    want = duck_rows(duck(sf001), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("kind", ["orders", "products", "subscriptions"])
def test_rollup_refresh_equals_full_recomputation(spark, sf001, kind):
    parsed = M.parse_messages(read_parquet_table(spark, sf001, "shop_messages"))
    rows, compute = {
        "orders": (M.flatten_orders(parsed), R.order_daily_stats),
        "products": (M.flatten_products(parsed), R.product_daily_stats),
        "subscriptions": (M.flatten_subscriptions(parsed), R.subscription_daily_stats),
    }[kind]
    cut = F.col("published_at") < F.lit("2025-06-01").cast("timestamp")
    db = f"roll_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    table = f"{db}.daily"
    refresh_rollup(spark, table, rows.where(cut), compute)
    # later messages arrive, some about old dates (late updates)
    refreshed = refresh_rollup(spark, table, rows, compute, new_rows=rows.where(~cut))
    full = compute(rows)
    assert spark_rows(refreshed.select(*full.columns)) == spark_rows(full)


def test_refresh_from_a_stored_table_reads_only_the_touched_months(spark, scratch):
    name = f"months_{uuid.uuid4().hex[:6]}"
    rows = spark.sql("""SELECT 's' AS shop_id, make_timestamp(2025, m, 5, 0, 0, 0) AS created_at, CAST(m AS DECIMAL(18,2)) AS total_price,
                        CAST(0 AS DECIMAL(18,2)) AS total_discounts, 1 AS item_count, 202500 + m AS month FROM VALUES (1), (2), (3) AS t(m)""")
    rows.write.partitionBy("month").parquet(f"{scratch}/{name}")
    stored, plans = spark.read.parquet(f"{scratch}/{name}"), []

    def compute(source):
        plans.append(source._jdf.queryExecution().executedPlan().toString())
        return R.order_daily_stats(source)

    got = refresh_rollup(spark, name, stored, compute, new_rows=stored.where("month = 202502"))
    assert [r["total_revenue"] for r in got.collect()] == [2]
    assert "PartitionFilters: [(month" in plans[0] or "PartitionFilters: [isnotnull(month" in plans[0]
