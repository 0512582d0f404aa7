"""Incremental loads that follow new source rows to every event they yield.

A late row may complete an event of long ago: an order that arrives after its
subscription, a counter that closes, a line that was entered with an old date.
Times stored in the log can't find such events. Here a ledger holds a
fingerprint of every source row that earlier loads have seen. Rows without one
are new or changed; they name the orders, subscriptions and customers whose
events may have changed, and only these are derived again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import lifecycle as L
from storepulse.plans.event_log import LoadResult, load_events
from storepulse.sources.sinks import stage
from storepulse.sources.tables import StoreTables

#: For each source table, the columns that name an order, a subscription and a customer whose events a row may change.
#: Shipments, billing policies and plans change no event's id, and stored events are never written again.
NAMED = {
    "shop_orders": ("id", None, None), "subscription_orders": ("order_id", None, None), "subscriptions": (None, "id", "customer_id"),
    "subscription_transitions": (None, "subscription_id", None), "dunning_counters": (None, "subscription_id", None),
    "subscription_lines": (None, "subscription_id", None), "line_items": ("order_id", None, None), "shop_customers": (None, None, "id"),
}
TABLES = {"subtotal": [n for n in NAMED if n not in ("line_items", "shop_customers")],
          "basic": [n for n in NAMED if n not in ("line_items", "shop_customers", "subscription_lines")],
          "net": [n for n in NAMED if n != "subscription_lines"]}
LEDGER = "first_key long, second_key long, tenant_id string, profile string, table_name string"


def new_source_rows(t: StoreTables, tenant: str, ledger: str, profile: str) -> DataFrame:
    """What each row that isn't in the ledger names, with its fingerprint of 128 bits."""
    def named(name: str) -> DataFrame:
        rows = t.table(name)
        # Nulls leave a hash as it is, so each column also says whether it is null.
        whole = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
        ids = [(F.col(c) if c else F.lit(None)).cast(kind).alias(alias)
               for c, kind, alias in zip(NAMED[name], ("long", "long", "string"), ("order_id", "subscription_id", "customer_id"), strict=True)]
        return rows.select(F.lit(name).alias("table_name"), F.xxhash64(*whole).alias("first_key"), F.xxhash64(F.lit(1), *whole).alias("second_key"), *ids)

    known = t.spark.table(ledger).where((F.col("tenant_id") == tenant) & (F.col("profile") == profile))
    return reduce(DataFrame.union, map(named, TABLES[profile])).join(known, ["table_name", "first_key", "second_key"], "left_anti")


def changed_events(t: StoreTables, tenant: str, profile: str, new: DataFrame) -> DataFrame:
    """The events of every order, subscription and customer that new rows name, however old the events are."""
    def ids(rows: DataFrame, column: str | Column) -> DataFrame:
        return rows.select(F.col(column).alias("named") if isinstance(column, str) else column.alias("named"))

    def only(name: str, column: str, named: DataFrame) -> DataFrame:
        return t.table(name).join(named, F.col(column) == F.col("named"), "left_semi")

    # Many rows name the same id: each is kept once, so that the joins hold no repeats.
    subscriptions = ids(new.where("table_name = 'subscriptions'"), "subscription_id").distinct()
    orders = ids(new, "order_id").union(ids(only("subscription_orders", "subscription_id", subscriptions), "order_id")).distinct()
    placed = ids(new.where("table_name = 'shop_orders'"), "order_id").distinct()
    subscribed = ids(new, "subscription_id").union(ids(only("subscriptions", "origin_order_id", placed), "id")).distinct()

    def with_only(**frames: DataFrame) -> StoreTables:
        return StoreTables(t.spark, t.base, {**t.frames, **frames})

    of_orders = with_only(shop_orders=only("shop_orders", "id", orders))
    # Transitions, counters and lines yield events only with their subscription, so it alone is looked up among the ids.
    of_subscriptions = with_only(subscriptions=only("subscriptions", "id", subscribed))
    parts = [L.subscription_events(of_subscriptions, tenant, profile, happenings=L.subscription_happenings(t))]
    if profile != "net":
        parts.append(L.order_created_subtotal_events(of_orders, tenant, profile))
        if profile == "subtotal":
            parts.append(L.addon_subscription_line_events(of_subscriptions, tenant))
        return reduce(DataFrame.union, parts)
    customers = ids(new, "customer_id").distinct()
    of_customers = with_only(shop_customers=only("shop_customers", "id", customers), subscriptions=only("subscriptions", "customer_id", customers))
    return reduce(DataFrame.union, [
        *parts, L.order_created_events(of_orders, tenant),
        L.addon_line_item_events(with_only(line_items=only("line_items", "order_id", orders)), tenant),
        L.customer_created_events(of_customers, tenant), L.customer_cancelled_events(of_customers, tenant), L.customer_paused_events(of_customers, tenant)])


def load_new_rows(t: StoreTables, tenant: str, log_table: str, profile: str = "subtotal", rejected_table: str | None = None,
                  ledger: str | None = None) -> LoadResult:
    """Appends every event that the source tables yield and the log doesn't hold, however old its time.

    The ledger (by default the log's name and ``_sources``) is written last: a
    load that stops before finds the same rows again, and ids that are stored
    already aren't written twice. A run without new source rows reads only the
    tables' fingerprints and returns no rows.
    """
    spark: SparkSession = t.spark
    ledger = ledger or f"{log_table}_sources"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} ({LEDGER}) USING parquet PARTITIONED BY (tenant_id, profile, table_name)")
    new = stage(new_source_rows(t, tenant, ledger, profile), "new-source-rows")
    result = load_events(spark, changed_events(t, tenant, profile, new), tenant, log_table, rejected_table, "arrivals")
    (new.select("first_key", "second_key", F.lit(tenant).alias("tenant_id"), F.lit(profile).alias("profile"), "table_name").distinct()
     .write.insertInto(ledger))
    return result
