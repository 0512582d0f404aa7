"""Loading the lifecycle event log: backfill and incremental sync.

A load derives events, deduplicates them by id, validates them, and stages
the result (with a flag for ids already stored) as Parquet in the shared
folder. Staging cuts the lineage: the rows returned and counted are exactly
the rows written, even though the log changes underneath. Valid new rows are
appended to the log; rejected rows go to the quarantine table, each id once.

Every id is written at most once: the log is anti-joined on ``event_id``,
reading only the tenant's partitions of the months being loaded (an id fixes
its time, so it always lands in the same month).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import lifecycle as L
from storepulse.sources.schemas import LOG_COLUMNS
from storepulse.sources.sinks import (
    LOG_PARTITIONS, append_event_log, append_sorted, create_event_log, create_rejected_log, replace_log_months, stage,
)
from storepulse.sources.tables import StoreTables


@dataclass
class LoadResult:
    """What one load moved: the rows written, the rejected rows and counts."""

    written: DataFrame
    rejected: DataFrame
    counts: dict = field(default_factory=dict)


def _as_ts(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _month_of(ts: dt.datetime) -> int:
    return ts.year * 100 + ts.month


def load_events(spark: SparkSession, events: DataFrame, tenant: str, log_table: str,
          rejected_table: str | None, label: str) -> LoadResult:
    create_event_log(spark, log_table)
    obs = Observation(f"{label}_derived_{uuid.uuid4().hex[:8]}")
    derived = events.observe(obs, F.count(F.lit(1)).alias("derived"))
    conformed = stage(L.conform_events(L.event_log_dedupe(derived)), f"{label}-derived")
    valid = F.col("rejected_reason").isNull()
    months = [r[0] for r in conformed.where(valid).select("event_month").distinct().collect()]
    # An id fixes its time and so its month: other partitions of the log can't hold it.
    stored = (spark.table(log_table).where((F.col("tenant_id") == tenant) & F.col("event_month").isin(months))
              .select("event_id", F.lit(True).alias("_stored")))
    staged = stage(conformed.join(stored, "event_id", "left").withColumn("is_new", F.col("_stored").isNull()), label)
    written = staged.where(valid & F.col("is_new")).select(*LOG_COLUMNS)
    rejected = staged.where(~valid).select(*LOG_COLUMNS, "rejected_reason")
    c = staged.agg(F.count(F.lit(1)).alias("kept"),
                   F.count(F.when(~valid, 1)).alias("rejected"),
                   F.count(F.when(valid & F.col("is_new"), 1)).alias("written")).first()
    if c["written"]:
        append_event_log(written, log_table)
    if rejected_table:
        create_rejected_log(spark, rejected_table)
        if c["rejected"]:
            known = spark.table(rejected_table).where(F.col("tenant_id") == tenant).select("event_id")
            append_sorted(rejected.join(known, "event_id", "left_anti"), rejected_table,
                          ["tenant_id", "event_id"], ["tenant_id", "event_id"])
    derived_n = obs.get.get("derived", 0)
    counts = {"derived": derived_n, "duplicates": derived_n - c["kept"], "rejected": c["rejected"],
              "written": c["written"], "already_stored": c["kept"] - c["rejected"] - c["written"]}
    return LoadResult(written=written, rejected=rejected, counts=counts)


def backfill_event_log(t: StoreTables, tenant: str, log_table: str, start=None, end=None,
                       profile: str = "net", rejected_table: str | None = None,
                       events: DataFrame | None = None) -> LoadResult:
    """Loads one tenant's events of ``[start, end)`` (all time when both are None).

    A rerun writes nothing new, and adjacent periods together equal one long
    one. ``events`` replaces the derived union (e.g. one branch only).
    """
    spark = t.spark
    start, end = _as_ts(start), _as_ts(end)
    ev = events if events is not None else L.event_log_union(t, tenant, profile)
    if start is not None or end is not None:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("event_time") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("event_time") < F.lit(end))
        ev = ev.where(cond & F.col("event_time").isNotNull())
    return load_events(spark, ev, tenant, log_table, rejected_table, "backfill")


def order_events_backfill(t: StoreTables, tenant: str, log_table: str, start=None, end=None,
                          rejected_table: str | None = None) -> LoadResult:
    """Loads only ``order_created`` events in the basic form."""
    ev = L.order_created_subtotal_events(t, tenant, "basic")
    return backfill_event_log(t, tenant, log_table, start, end, "basic", rejected_table, events=ev)


def stored_marks(spark: SparkSession, log_table: str, tenant: str) -> dict[str, dt.datetime]:
    """Latest stored event time per branch for one tenant (at most one row per branch)."""
    from storepulse.operators.paging import high_water_marks

    create_event_log(spark, log_table)
    rows = high_water_marks(spark.table(log_table).where(F.col("tenant_id") == tenant)).collect()
    return {r["branch"]: r["event_time"] for r in rows if r["event_time"] is not None}


def _since(marks: dict, branch: str, lookback: dt.timedelta):
    mark = marks.get(branch)
    return None if mark is None else mark - lookback


def _time_filter(col, since):
    return F.lit(True) if since is None else (col >= F.lit(since))


def sync_event_log(t: StoreTables, tenant: str, log_table: str, profile: str = "subtotal",
                   lookback: dt.timedelta = dt.timedelta(days=1),
                   rejected_table: str | None = None) -> LoadResult:
    """One incremental run: per branch, events at or after its stored mark
    less ``lookback`` whose ids are not stored yet.

    Without a mark a branch loads everything. Marks are read from the log
    itself, so a run that stops before writing simply repeats; ids already
    stored are skipped, so nothing is written twice. Dunning-entered rows are
    found by their counter's update time, as they are dated when the counter
    opened but appear only when it closes.
    """
    spark = t.spark
    marks = stored_marks(spark, log_table, tenant)
    since = {b: _since(marks, b, lookback) for b in
             ["order_created", "addon", "customer_created", "customer_cancelled", "customer_paused",
              "sub_created", "sub_paused", "sub_cancelled", "resumed_reactivated",
              "dunning_entered", "dunning_exited", "dunning_recovered"]}
    hap = L.subscription_happenings(t, dunning_entered_by_update=True)
    branch_of_h = F.when(F.col("h_type").isin("sub_resumed", "sub_reactivated"),
                         F.lit("resumed_reactivated")).otherwise(F.col("h_type"))
    cond = None
    for b in ["sub_created", "sub_paused", "sub_cancelled", "resumed_reactivated",
              "dunning_entered", "dunning_exited", "dunning_recovered"]:
        c = (branch_of_h == b) & _time_filter(F.col("h_found_at"), since[b])
        cond = c if cond is None else cond | c
    hap = hap.where(cond)
    parts = [L.subscription_events(t, tenant, profile, happenings=hap)]
    if profile == "net":
        parts += [
            L.order_created_events(t, tenant).where(_time_filter(F.col("event_time"), since["order_created"])),
            L.addon_line_item_events(t, tenant).where(_time_filter(F.col("event_time"), since["addon"])),
            L.customer_created_events(t, tenant).where(_time_filter(F.col("event_time"), since["customer_created"])),
            L.customer_cancelled_events(t, tenant).where(_time_filter(F.col("event_time"), since["customer_cancelled"])),
            L.customer_paused_events(t, tenant).where(_time_filter(F.col("event_time"), since["customer_paused"])),
        ]
    else:
        parts.append(L.order_created_subtotal_events(t, tenant, profile)
                     .where(_time_filter(F.col("event_time"), since["order_created"])))
        if profile == "subtotal":
            parts.append(L.addon_subscription_line_events(t, tenant).where(_time_filter(F.col("event_time"), since["addon"])))
    ev = reduce(DataFrame.unionByName, parts)
    return load_events(spark, ev, tenant, log_table, rejected_table, "sync")


def order_events_sync(t: StoreTables, tenant: str, log_table: str,
                      lookback: dt.timedelta = dt.timedelta(days=1),
                      rejected_table: str | None = None) -> LoadResult:
    """Incremental load of basic ``order_created`` events newer than the log's
    latest stored order event (add-ons excluded) less ``lookback``."""
    spark = t.spark
    since = _since(stored_marks(spark, log_table, tenant), "order_created", lookback)
    ev = L.order_created_subtotal_events(t, tenant, "basic").where(_time_filter(F.col("event_time"), since))
    return load_events(spark, ev, tenant, log_table, rejected_table, "order_sync")


def apply_retention(spark: SparkSession, log_table: str, as_of, days: int = 365) -> DataFrame:
    """Removes log rows with ``event_time + days <= as_of``.

    Months wholly before the cutoff go as partitions; only the cutoff's own
    month is written again. All change at once, so a stop leaves the log as it
    was or as it should be. Running it again with the same clock changes nothing.
    """
    cutoff = _as_ts(as_of) - dt.timedelta(days=days)
    log = spark.table(log_table).where(F.col("event_month") <= _month_of(cutoff))
    expired = F.col("event_time") <= F.lit(cutoff)
    touched = [tuple(r) for r in log.where(expired).select(*LOG_PARTITIONS).distinct().collect()]
    if touched:
        # Only the cutoff's own month can have rows to keep.
        kept = log.where((F.col("event_month") == _month_of(cutoff)) & ~expired & F.col("tenant_id").isin([tenant for tenant, month in touched if month == _month_of(cutoff)]))
        replace_log_months(stage(kept, "retention"), log_table, touched)
    return spark.table(log_table)


def realign_event_log(t: StoreTables, tenant: str, log_table: str, profile: str = "net") -> DataFrame:
    """Makes one tenant's stored log equal to what its source tables yield now.

    Returns each event that differs: ``change`` is ``added``, ``removed`` or
    ``changed``, with the event's type, time and customer after the change (for
    removed events, before it). Old and new rows are compared by a hash of all
    columns. Only months with a difference are written, and all are replaced
    at once, so a stop leaves the old or the new log, whole. Other tenants'
    rows stay where they are.
    """
    spark = t.spark
    create_event_log(spark, log_table)
    new = stage(L.valid_log_rows(L.conform_events(L.event_log_dedupe(L.event_log_union(t, tenant, profile)))), "realign")

    def narrow(rows: DataFrame, prefix: str) -> DataFrame:
        others = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in LOG_COLUMNS if c != "event_id"]
        about = {"event_month": F.col("event_month"), "event_type": F.col("event_type"), "event_time": F.col("event_time"),
                 "customer_id": F.col("customer_id"), "digest": F.struct(F.xxhash64(*others), F.xxhash64(F.lit(1), *others))}
        return rows.select("event_id", F.struct(*[c.alias(name) for name, c in about.items()]).alias(prefix))

    both = narrow(spark.table(log_table).where(F.col("tenant_id") == tenant), "old").join(narrow(new, "new"), "event_id", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.digest") != F.col("new.digest"), "changed"))
    changes = stage(both.withColumn("change", change).where("change is not null")
                    .select("event_id", "change", F.coalesce("new", "old").alias("event")), "realign-changes")
    months = [r[0] for r in changes.select("event.event_month").distinct().collect()]
    if months:
        replace_log_months(new.where(F.col("event_month").isin(months)), log_table, [(tenant, month) for month in months])
    return changes.select("event_id", "change", "event.event_type", "event.event_time", "event.customer_id")


def read_event_log(spark: SparkSession, log_table: str) -> DataFrame:
    """The stored log in its published column order."""
    return spark.table(log_table).select(*LOG_COLUMNS)


def read_log_period(spark: SparkSession, log_table: str, tenant: str | None, start, end) -> DataFrame:
    """Stored log rows of ``[start, end)``, optionally of one tenant.

    Besides the time filter, predicates on the partition columns (tenant and
    the months the period spans) let Spark skip every other partition.
    """
    start, end = _as_ts(start), _as_ts(end)
    last = end - dt.timedelta(microseconds=1)
    df = spark.table(log_table)
    if tenant is not None:
        df = df.where(F.col("tenant_id") == tenant)
    df = df.where((F.col("event_month") >= _month_of(start)) & (F.col("event_month") <= _month_of(last)))
    return df.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))).select(*LOG_COLUMNS)
