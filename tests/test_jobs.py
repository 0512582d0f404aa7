"""Laws of the writing jobs: reruns, adjacent periods, incremental loads,
retention, replication cursors and load counts."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from storepulse.operators import lifecycle as L
from storepulse.plans import event_log as J
from storepulse.plans import replication as P
from storepulse.sources.tables import StoreTables


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def _ids(df):
    return sorted(r["event_id"] for r in df.select("event_id").collect())


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def store(spark, sf001):
    return StoreTables(spark, sf001)


def test_backfill_rerun_writes_nothing_and_periods_add_up(spark, store):
    db = _db(spark)
    first = J.backfill_event_log(store, "t", f"{db}.log", "2025-09-01", "2025-09-16", "net", f"{db}.rej")
    second = J.backfill_event_log(store, "t", f"{db}.log", "2025-09-16", "2025-10-01", "net", f"{db}.rej")
    again = J.backfill_event_log(store, "t", f"{db}.log", "2025-09-01", "2025-10-01", "net", f"{db}.rej")
    assert again.written.count() == 0 and again.counts["written"] == 0
    one = J.backfill_event_log(store, "t", f"{_db(spark)}.log", "2025-09-01", "2025-10-01", "net")
    assert _ids(first.written.unionByName(second.written)) == _ids(one.written)
    assert _rows(spark.table(f"{db}.log")) == _rows(one.written.select(*spark.table(f"{db}.log").columns))


def test_load_counts_add_up(spark, store):
    res = J.backfill_event_log(store, "t", f"{_db(spark)}.log", "2025-09-01", "2025-10-01", "net")
    c = res.counts
    assert c["derived"] == c["duplicates"] + c["rejected"] + c["written"]
    period = L.event_log_period(L.event_log_union(store, "t", "net"), "2025-09-01", "2025-10-01")
    assert c["derived"] == period.count()
    assert c["written"] == res.written.count()


def test_log_is_partitioned_sorted_and_pruned(spark, store):
    db = _db(spark)
    J.backfill_event_log(store, "t", f"{db}.log", None, None, "net")
    plan = spark.table(f"{db}.log").where("tenant_id = 't' AND event_month = 202509")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan


def _until(store: StoreTables, spark, cutoff) -> StoreTables:
    """The tables as they stood at ``cutoff``, rows arriving by their own time."""
    t = store
    c = F.lit(cutoff).cast("timestamp")
    frames = {
        "shop_orders": t.orders.where(F.col("created_at") < c),
        "shop_customers": t.customers.where(F.col("created_at") < c),
        "subscriptions": t.subscriptions.where(F.col("created_at") < c),
        "subscription_transitions": t.transitions.where(F.col("created_at") < c),
        "dunning_counters": t.counters.where(F.col("updated_at") < c),
        "line_items": t.line_items.where(F.col("updated_at") < c),
        "shipments": t.shipments, "subscription_orders": t.links, "billing_policies": t.policies,
        "selling_plans": t.plans, "subscription_lines": t.subscription_lines.where(F.col("created_at") < c),
    }
    return StoreTables(spark, None, frames)


@pytest.mark.parametrize("profile", ["subtotal", "net"])
def test_sync_runs_equal_one_backfill(spark, store, profile):
    db = _db(spark)
    log = f"{db}.log"
    for cutoff in ["2025-03-01", "2025-07-01", "2025-09-15"]:
        J.sync_event_log(_until(store, spark, cutoff), "t", log, profile)
    J.sync_event_log(store, "t", log, profile)
    assert J.sync_event_log(store, "t", log, profile).written.count() == 0
    full = J.backfill_event_log(store, "t", f"{_db(spark)}.log", None, None, profile)
    got, want = _ids(spark.table(log)), _ids(full.written)
    if profile == "net":
        # Customer events derive from current state: a customer whose last
        # subscription was cancelled before a cutoff, and who later subscribes
        # again, keeps the earlier event. Compare the other branches exactly.
        keep = ~F.col("event_type").isin("customer_cancelled", "customer_paused")
        got = _ids(spark.table(log).where(keep))
        want = _ids(full.written.where(keep))
    assert got == want


def test_order_sync_equals_order_backfill(spark, store):
    db = _db(spark)
    for cutoff in ["2025-05-01", "2025-10-01"]:
        J.order_events_sync(_until(store, spark, cutoff), "t", f"{db}.log")
    J.order_events_sync(store, "t", f"{db}.log")
    full = J.order_events_backfill(store, "t", f"{_db(spark)}.log")
    assert _ids(spark.table(f"{db}.log")) == _ids(full.written)


def test_retention_keeps_recent_rows_and_is_idempotent(spark, store):
    db = _db(spark)
    J.backfill_event_log(store, "t", f"{db}.log", None, None, "net")
    before = spark.table(f"{db}.log").select("event_id", "event_time").collect()
    as_of = dt.datetime(2025, 12, 31)
    kept = J.apply_retention(spark, f"{db}.log", as_of, 365)
    want = sorted(r["event_id"] for r in before if r["event_time"] > as_of - dt.timedelta(days=365))
    assert _ids(kept) == want
    assert _ids(J.apply_retention(spark, f"{db}.log", as_of, 365)) == want


def test_user_copy_rerun_adds_nothing(spark, sf001):
    from storepulse.queries.common import users

    db = _db(spark)
    u = users(spark, sf001)
    first = P.copy_users_dedup(u, f"{db}.users")
    assert first.count() == u.select("id").distinct().count()
    assert P.copy_users_dedup(u, f"{db}.users").count() == 0
    assert spark.table(f"{db}.users").count() == first.count()


def test_keyset_copy_moves_cursor_after_writes_and_not_on_empty_runs(spark, sf001):
    from storepulse.queries.common import users

    db = _db(spark)
    u = users(spark, sf001)
    copied = P.copy_users_by_cursor(u, f"{db}.users", f"{db}.cur")
    ids = sorted(r["id"] for r in u.select("id").distinct().collect())
    assert copied == len(ids)
    assert sorted(r["id"] for r in spark.table(f"{db}.users").collect()) == ids
    assert P.read_cursor(spark, f"{db}.cur", "users_keyset_copy") == ids[-1]
    assert P.copy_users_by_cursor(u, f"{db}.users", f"{db}.cur") == 0
    assert P.read_cursor(spark, f"{db}.cur", "users_keyset_copy") == ids[-1]


def test_keyset_publish_delivers_every_row_to_every_target(spark, sf001, scratch):
    from storepulse.queries.common import users

    db = _db(spark)
    u = users(spark, sf001)
    base = f"{scratch}/publish-{uuid.uuid4().hex[:6]}"
    targets = {"a": f"{base}/a", "b": f"{base}/b"}
    P.publish_users_by_cursor(u, targets, f"{db}.cur")
    for path in targets.values():
        got = P.read_published_users(spark, path)
        assert got.count() == u.count()
        assert sorted(r[0] for r in got.select("user_id").collect()) == sorted(r[0] for r in u.select("id").collect())


def test_publishing_nothing_returns_no_rows(spark, sf001):
    from storepulse.queries.users import users_keyset_publish

    assert users_keyset_publish(spark, sf001, cursor=2**40).count() == 0


def test_redelivering_published_users_keeps_one_copy(spark, sf001, scratch):
    from storepulse.queries.common import users

    db = _db(spark)
    u = users(spark, sf001)
    base = f"{scratch}/republish-{uuid.uuid4().hex[:6]}"
    targets = {"a": f"{base}/a"}
    P.publish_users_by_cursor(u, targets, f"{db}.cur")
    P.republish_users(u, targets, 0, P.read_cursor(spark, f"{db}.cur", "users_keyset_publish"))
    assert P.read_published_users(spark, targets["a"]).count() == u.count()


def test_reading_a_period_prunes_partitions(spark, store):
    db = _db(spark)
    J.backfill_event_log(store, "t", f"{db}.log", None, None, "net")
    df = J.read_log_period(spark, f"{db}.log", "t", "2025-09-01", "2025-10-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan and "tenant_id" in plan
    full = spark.table(f"{db}.log").where("event_time >= '2025-09-01' AND event_time < '2025-10-01'")
    assert _ids(df) == _ids(full)
