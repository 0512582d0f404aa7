"""Lifecycle event queries over a folder of operational tables.

Defaults: tenant ``tenant-a``; profile ``net`` unless stated; the period is
September 2025 (start inclusive, end exclusive).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import lifecycle as L
from storepulse.operators import relational as R
from storepulse.operators.paging import event_timeline as _timeline
from storepulse.operators.paging import high_water_marks as _marks
from storepulse.operators.paging import offset_page
from storepulse.plans import event_log as J
from storepulse.plans.audit import audit_references
from storepulse.plans.replication import load_query
from storepulse.queries import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, DEFAULT_TENANT
from storepulse.queries.common import store
from storepulse.session import run_database
from storepulse.sources.schemas import LOG_COLUMNS


def order_created_events(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    return L.order_created_events(store(spark, data_dir), tenant)


def order_created_subtotal_events(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                                  profile: str = "subtotal") -> DataFrame:
    return L.order_created_subtotal_events(store(spark, data_dir), tenant, profile)


def sub_created_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.sub_created_events(store(spark, data_dir), tenant)


def sub_paused_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.sub_paused_events(store(spark, data_dir), tenant)


def sub_cancelled_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.sub_cancelled_events(store(spark, data_dir), tenant)


def sub_resumed_reactivated_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.sub_resumed_reactivated_events(store(spark, data_dir), tenant)


def dunning_entered_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.dunning_entered_events(store(spark, data_dir), tenant)


def dunning_exited_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.dunning_exited_events(store(spark, data_dir), tenant)


def dunning_recovered_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.dunning_recovered_events(store(spark, data_dir), tenant)


def addon_line_item_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.addon_line_item_events(store(spark, data_dir), tenant)


def addon_subscription_line_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.addon_subscription_line_events(store(spark, data_dir), tenant)


def customer_created_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.customer_created_events(store(spark, data_dir), tenant)


def customer_cancelled_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.customer_cancelled_events(store(spark, data_dir), tenant)


def customer_paused_events(spark, data_dir, tenant=DEFAULT_TENANT):
    return L.customer_paused_events(store(spark, data_dir), tenant)


def event_log_union(spark, data_dir, tenant=DEFAULT_TENANT, profile="net"):
    return L.event_log_union(store(spark, data_dir), tenant, profile)


def conform_events(spark, data_dir, tenant=DEFAULT_TENANT, profile="net"):
    return L.conform_events(L.event_log_union(store(spark, data_dir), tenant, profile))


def event_log_period(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START,
                     end=DEFAULT_END):
    return L.event_log_period(L.event_log_union(store(spark, data_dir), tenant, profile), start, end)


def event_log_dedupe(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START,
                     end=DEFAULT_END):
    return L.event_log_dedupe(event_log_period(spark, data_dir, tenant, profile, start, end))


def _fresh_log(spark: SparkSession, label: str) -> tuple[str, str]:
    db = run_database(spark, label)
    return f"{db}.event_log", f"{db}.rejected_events"


def backfill(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START,
             end=DEFAULT_END) -> J.LoadResult:
    """Runs one backfill into a new log and returns its result."""
    log, rejected = _fresh_log(spark, "backfill")
    return J.backfill_event_log(store(spark, data_dir), tenant, log, start, end, profile, rejected)


def event_log_backfill(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START,
                       end=DEFAULT_END):
    return backfill(spark, data_dir, tenant, profile, start, end).written


def load_counts(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START, end=DEFAULT_END):
    c = backfill(spark, data_dir, tenant, profile, start, end).counts
    return spark.createDataFrame([(c["derived"], c["duplicates"], c["rejected"], c["written"])],
                                 "derived bigint, duplicates bigint, rejected bigint, written bigint")


def order_events_backfill(spark, data_dir, tenant=DEFAULT_TENANT, start=DEFAULT_START, end=DEFAULT_END):
    log, rejected = _fresh_log(spark, "order_backfill")
    return J.order_events_backfill(store(spark, data_dir), tenant, log, start, end, rejected).written


def event_log_sync(spark, data_dir, tenant=DEFAULT_TENANT, profile="subtotal", lookback_days: float = 1):
    """One incremental run into a new log (so it loads every branch from the start)."""
    log, rejected = _fresh_log(spark, "sync")
    return J.sync_event_log(store(spark, data_dir), tenant, log, profile, dt.timedelta(days=lookback_days),
                            rejected).written


def order_events_sync(spark, data_dir, tenant=DEFAULT_TENANT, lookback_days: float = 1):
    log, rejected = _fresh_log(spark, "order_sync")
    return J.order_events_sync(store(spark, data_dir), tenant, log, dt.timedelta(days=lookback_days),
                               rejected).written


def event_log_retention(spark, data_dir, tenant=DEFAULT_TENANT, profile="net",
                        as_of=DEFAULT_AS_OF + " 00:00:00", days: int = 365):
    """Backfills all time into a new log, then applies retention at ``as_of``."""
    log, rejected = _fresh_log(spark, "retention")
    J.backfill_event_log(store(spark, data_dir), tenant, log, None, None, profile, rejected)
    return J.apply_retention(spark, log, as_of, days).select(*LOG_COLUMNS)


def event_log_by_period(spark, data_dir, tenant=DEFAULT_TENANT, start=DEFAULT_START, end=DEFAULT_END):
    """One tenant's rows of a period, read from a stored log of two tenants' events of all time.

    Only the tenant's months that the period touches are read.
    """
    log, rejected = _fresh_log(spark, "period")
    for stored in (DEFAULT_TENANT, "tenant-b"):
        J.backfill_event_log(store(spark, data_dir), stored, log, rejected_table=rejected)
    return J.read_log_period(spark, log, tenant, start, end)


def event_timeline(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START, end=DEFAULT_END):
    return _timeline(event_log_backfill(spark, data_dir, tenant, profile, start, end))


def event_log_page(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START,
                   end=DEFAULT_END, page: int = 0, size: int = 2500):
    return offset_page(event_timeline(spark, data_dir, tenant, profile, start, end), page, size)


def high_water_marks(spark, data_dir, tenant=DEFAULT_TENANT, profile="net", start=DEFAULT_START, end=DEFAULT_END):
    return _marks(event_log_backfill(spark, data_dir, tenant, profile, start, end))


# ------------------------------------------------------------ relational building blocks

def eligible_orders(spark, data_dir, excluded=("cancelled",)):
    return R.eligible_orders(store(spark, data_dir).orders, excluded)


def one_off_lines(spark, data_dir, strict_deleted: bool = False):
    return R.one_off_lines(store(spark, data_dir).line_items, strict_deleted)


def addon_totals(spark, data_dir):
    return R.addon_totals(store(spark, data_dir).line_items)


def customers_all_in_state(spark, data_dir, state="cancelled", time_col="cancellation_date"):
    return R.customers_all_in_state(store(spark, data_dir).subscriptions, state, time_col)


def latest_subscription_per_customer(spark, data_dir, state="cancelled", time_col="cancellation_date"):
    return R.latest_subscription_per_customer(store(spark, data_dir).subscriptions, state, time_col)


def customer_subscriptions(spark, data_dir, customer_id: str | None = None):
    """One customer's subscriptions; by default the customer with the most subscriptions."""
    t = store(spark, data_dir)
    if customer_id is None:
        row = (t.subscriptions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
               .orderBy(F.col("count").desc(), "customer_id").limit(1).collect())
        customer_id = row[0]["customer_id"] if row else ""
    return R.customer_subscriptions(t.customers, t.subscriptions, customer_id)


def subscription_states(spark, data_dir):
    return R.subscription_states(store(spark, data_dir).subscriptions)


def subscription_context(spark, data_dir):
    t = store(spark, data_dir)
    return R.subscription_context_report(t.subscriptions, t.orders, t.policies, t.plans)


def previous_transition(spark, data_dir, step: int = 10):
    return R.previous_transition(store(spark, data_dir).transitions, step).drop("previous_created_at")


# ------------------------------------------------------------ loads by query, data quality

def query_load(spark, data_dir, reason="Didn't like the taste", start="2025-07-01", end="2026-01-01"):
    """Appends the subscriptions cancelled for one reason in a period to a table, and returns the table."""
    target = f"{run_database(spark, 'query_load')}.cancelled"
    spark.sql(f"CREATE TABLE {target} (cancellation_date timestamp, customer_id string, id bigint, note string) USING parquet")
    load_query(store(spark, data_dir), """
        SELECT * FROM subscriptions WHERE cancellation_reason = :reason
        AND cancellation_date >= CAST(:start AS TIMESTAMP) AND cancellation_date < CAST(:end AS TIMESTAMP)""",
               {"reason": reason, "start": start, "end": end}, target, ["id", "customer_id", "cancellation_date"])
    return spark.table(target)


def source_reference_audit(spark, data_dir):
    """Missing and dangling references of the operational tables; rows with a dangling one go to quarantine."""
    return audit_references(store(spark, data_dir), f"{run_database(spark, 'audit')}.dangling_rows")
