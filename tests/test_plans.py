"""Physical plans: filters reach the scans, columns are pruned, no Python UDF
and no Cartesian product appear in the hot paths."""

from storepulse.operators import lifecycle as L
from storepulse.operators import messages as M
from storepulse.operators import reports as R
from storepulse.sources.tables import StoreTables, read_parquet_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_every_branch_scan(spark, sf001):
    t = StoreTables(spark, sf001)
    df = L.event_log_period(L.event_log_union(t, "t", "net"), "2025-09-01", "2025-10-01")
    plan = _plan(df)
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at") >= 2
    assert "GreaterThanOrEqual(updated_at" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    t = StoreTables(spark, sf001)
    plan = _plan(L.customer_created_events(t, "t"))
    assert "ReadSchema: struct<id:string,created_at:timestamp>" in plan
    orders = M.flatten_orders(M.parse_messages(read_parquet_table(spark, sf001, "shop_messages")))
    plan = _plan(R.top_shops(orders, "2025-12-31"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(payload)]" in plan


def test_order_events_do_not_multiply_rows_before_the_final_join(spark, sf001):
    t = StoreTables(spark, sf001)
    plan = _plan(L.order_created_events(t, "t"))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_reports_on_stored_entity_tables_prune_months(spark, sf001, scratch):
    import uuid

    from pyspark.sql import functions as F

    orders = M.flatten_orders(M.parse_messages(read_parquet_table(spark, sf001, "shop_messages")))
    path = f"{scratch}/orders-{uuid.uuid4().hex[:6]}"
    (orders.withColumn("month", F.date_format("created_at", "yyyyMM").cast("int"))
     .write.partitionBy("month").parquet(path))
    stored = spark.read.parquet(path)
    df = R.revenue_by_shop(stored, "2025-12-31", 30)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, R.revenue_by_shop(orders, "2025-12-31", 30).collect()))


def test_reports_shuffle_only_the_columns_they_use(spark, sf001):
    from storepulse.queries.messages import top_shops

    plan = top_shops(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    distinct = [line for line in plan.splitlines() if "Aggregate" in line and "payload_digest" in line]
    assert distinct and all("total_price" in line and "email" not in line and "order_number" not in line for line in distinct)


def test_deduplication_of_events_carries_each_column_once(spark, sf001):
    spark.conf.set("spark.sql.debug.maxToStringFields", "500")
    try:
        plan = L.event_log_dedupe(L.customer_created_events(StoreTables(spark, sf001), "t"))._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    (aggregate,) = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregate.count("_k_plan_id,") == 1 and "_row" not in aggregate
