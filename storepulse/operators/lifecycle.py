"""Lifecycle events derived from the store's operational tables.

Every branch returns rows of the event log (``EVENT_COLUMNS``). Three
profiles exist:

* ``net`` (default): order events priced net of tax, shipping and one-off
  lines; subscription events net of tax and delivery; add-ons from order
  lines; customer events.
* ``subtotal``: the earlier order form (one row per link, subtotal price),
  subscription events priced at the origin order's subtotal, and add-ons from
  subscription lines.
* ``basic``: as ``subtotal`` with a fixed 30-day interval, no plan and no add-ons.

The seven subscription and dunning branches are first reduced to narrow
"happenings" (subscription id, time, type), unioned, and joined to the
subscription context once, instead of repeating that join per branch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from storepulse.functions.dates import event_month
from storepulse.functions.ids import event_id
from storepulse.functions.lifecycle import revenue_type
from storepulse.functions.money import cents
from storepulse.operators.relational import (
    addon_totals, best_policy_per_subscription, eligible_orders, one_off_lines,
    policies_with_plans, previous_transition, subscription_context,
)
from storepulse.sources.schemas import EVENT_COLUMNS, EVENT_FIELDS, LOG_COLUMNS
from storepulse.sources.tables import StoreTables

PROFILES = ("net", "subtotal", "basic")

# The fifteen event types the log accepts.
EVENT_TYPES = (
    "order_created", "sub_created", "sub_cancelled", "sub_paused", "sub_resumed",
    "dunning_entered", "dunning_recovered", "sub_reactivated", "paused_exited",
    "dunning_exited", "sub_addition", "sub_removal", "customer_created",
    "customer_cancelled", "customer_paused",
)
STATUSES = ("active", "paused", "dunning", "cancelled")
REVENUE_TYPES = ("first", "recurring", "addon", "onetime")

FAILED_BILLING_COUNTER = "FailedBillingCounter"
# Reason recorded when a subscription is cancelled after too many failed billings.
DUNNING_EXIT_REASON = "Failed due to exceeding maximum allowed failed billings."
DEFAULT_CANCEL_REASON = "Other"
MAX_INTERVAL_DAYS = 65535

_TYPES = dict(EVENT_FIELDS)


def _lit(value, dtype) -> Column:
    return F.lit(value).cast(dtype)


def to_event_row(df: DataFrame, **cols: Column) -> DataFrame:
    """Selects the event columns in table order with their declared types."""
    missing = [c for c in EVENT_COLUMNS if c not in cols]
    if missing:
        raise ValueError(f"event columns not given: {missing}")
    return df.select(*[cols[c].cast(_TYPES[c]).alias(c) for c in EVENT_COLUMNS])


def _policies(t: StoreTables) -> DataFrame:
    return t.memo("policies_with_plans", lambda: policies_with_plans(t.policies, t.plans))


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


# --------------------------------------------------------------------------- orders

def order_created_events(t: StoreTables, tenant: str) -> DataFrame:
    """One ``order_created`` event per order whose state is present and not cancelled.

    Price is total less tax less the smallest shipment total, less the
    one-off line total when the order is tagged recurring. Among several
    links, shipments and policies the smallest subscription id, shipment
    total, interval and plan name win, NULLs last. Each side is reduced to
    one row per key before the joins, so no join multiplies rows.
    """
    orders = eligible_orders(t.orders, ["cancelled"]).alias("o")
    ship = (t.shipments.where(F.col("order_id").isNotNull())
            .groupBy(F.col("order_id").alias("ship_order_id"))
            .agg(F.min("total").alias("ship_total")))
    links = (t.links.where(F.col("order_id").isNotNull() & F.col("subscription_id").isNotNull())
             .groupBy(F.col("order_id").alias("link_order_id"))
             .agg(F.min("subscription_id").alias("link_subscription_id")))
    subs = t.subscriptions.select(F.col("id").alias("s_id"))
    best = best_policy_per_subscription(t.policies, t.plans)
    link_ctx = (links.join(subs, F.col("link_subscription_id") == F.col("s_id"), "left")
                .join(best, F.col("s_id") == F.col("policy_subscription_id"), "left"))
    addon = (addon_totals(t.line_items).where(F.col("order_id").isNotNull())
             .select(F.col("order_id").alias("addon_order_id"), F.col("total").alias("addon_total")))
    j = (orders.join(ship, F.col("o.id") == F.col("ship_order_id"), "left")
         .join(link_ctx, F.col("o.id") == F.col("link_order_id"), "left")
         .join(addon, F.col("o.id") == F.col("addon_order_id"), "left"))
    rtype = revenue_type(F.col("o.tags"), F.col("link_subscription_id"))
    j = j.withColumn("_rtype", rtype)
    addon_part = F.when(F.col("_rtype") == "recurring", F.coalesce(F.col("addon_total"), F.lit(0))).otherwise(F.lit(0))
    net = (F.col("o.total_price") - F.col("o.total_tax") - F.coalesce(F.col("ship_total"), F.lit(0))
           - addon_part)
    return to_event_row(
        j,
        tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col("o.created_at"), F.lit("order_created"),
                          F.col("_rtype"), F.col("s_id"), F.col("o.id")),
        event_time=F.col("o.created_at"), event_type=F.lit("order_created"),
        status_after=F.lit("active"), subscription_id=F.col("link_subscription_id"),
        customer_id=F.col("o.customer_id"), revenue_type=F.col("_rtype"),
        price_cents=cents(net), shipping_cents=cents(F.col("ship_total")),
        tax_cents=cents(F.col("o.total_tax")),
        interval_days=F.when(F.col("policy_subscription_id").isNull(), F.lit(30)).otherwise(F.col("interval_days")),
        plan_id=F.col("plan_name"), region=_lit(None, StringType()),
        channel=F.col("o.source"), currency=F.col("o.currency"),
        cancellation_reason=_lit(None, StringType()), pause_reason=_lit(None, StringType()))


def order_created_subtotal_events(t: StoreTables, tenant: str, profile: str = "subtotal") -> DataFrame:
    """The earlier ``order_created`` form: one row per order and link.

    Orders that are cancelled, refunded or without state are dropped. Price is
    the subtotal, shipping the linked subscription's delivery price. With
    ``subtotal`` every policy of the subscription adds a row; with ``basic``
    the interval is 30 for a linked order and 0 otherwise, with no plan.
    The link side is joined first so that unlinked orders never meet a NULL
    join key.
    """
    if profile not in ("subtotal", "basic"):
        raise ValueError("profile must be 'subtotal' or 'basic'")
    orders = eligible_orders(t.orders, ["cancelled", "refunded"]).alias("o")
    subs = t.subscriptions.select(F.col("id").alias("s_id"), F.col("delivery_price_amount").alias("s_delivery"))
    links = t.links.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("link_order_id"), F.col("subscription_id").alias("link_subscription_id"))
    link_side = links.join(subs, F.col("link_subscription_id") == F.col("s_id"), "left")
    if profile == "subtotal":
        pp = _policies(t)
        link_side = link_side.join(pp, F.col("s_id") == F.col("policy_subscription_id"), "left")
        interval = F.col("interval_days")
        plan = F.col("plan_name")
    else:
        interval = F.when(F.col("link_subscription_id").isNotNull(), F.lit(30)).otherwise(F.lit(0))
        plan = _lit(None, StringType())
    j = orders.join(link_side, F.col("o.id") == F.col("link_order_id"), "left")
    j = j.withColumn("_rtype", revenue_type(F.col("o.tags"), F.col("link_subscription_id")))
    if profile == "subtotal":
        interval = F.when(F.col("policy_subscription_id").isNull(), F.lit(30)).otherwise(F.col("interval_days"))
    return to_event_row(
        j,
        tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col("o.created_at"), F.lit("order_created"),
                          F.col("_rtype"), F.col("s_id"), F.col("o.id")),
        event_time=F.col("o.created_at"), event_type=F.lit("order_created"),
        status_after=F.lit("active"), subscription_id=F.col("link_subscription_id"),
        customer_id=F.col("o.customer_id"), revenue_type=F.col("_rtype"),
        price_cents=cents(F.col("o.subtotal_price")), shipping_cents=cents(F.col("s_delivery")),
        tax_cents=cents(F.col("o.total_tax")), interval_days=interval, plan_id=plan,
        region=_lit(None, StringType()), channel=F.col("o.source"), currency=F.col("o.currency"),
        cancellation_reason=_lit(None, StringType()), pause_reason=_lit(None, StringType()))


def addon_line_item_events(t: StoreTables, tenant: str) -> DataFrame:
    """One add-on ``order_created`` event per one-off order line.

    The order's state is not checked. Lines of one order with the same
    ``updated_at`` share an event id (the id has no line part).
    """
    lines = one_off_lines(t.line_items).alias("li")
    orders = t.orders.select(F.col("id").alias("o_id"), F.col("customer_id").alias("o_customer_id"),
                             F.col("source").alias("o_source"), F.col("currency").alias("o_currency"))
    subs = t.subscriptions.select(F.col("id").alias("s_id"))
    pp = _policies(t)
    link_side = (t.links.where(F.col("order_id").isNotNull())
                 .select(F.col("order_id").alias("link_order_id"),
                         F.col("subscription_id").alias("link_subscription_id"))
                 .join(subs, F.col("link_subscription_id") == F.col("s_id"), "left")
                 .join(pp, F.col("s_id") == F.col("policy_subscription_id"), "left"))
    j = (lines.join(orders, F.col("li.order_id") == F.col("o_id"), "left")
         .join(link_side, (F.col("li.order_id") == F.col("link_order_id")) & F.col("o_id").isNotNull(), "left"))
    interval = F.when(F.col("policy_subscription_id").isNull(), F.lit(30)).otherwise(F.col("interval_days"))
    return to_event_row(
        j,
        tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col("li.updated_at"), F.lit("order_created"),
                          F.lit("addon"), F.col("s_id"), F.col("li.order_id")),
        event_time=F.col("li.updated_at"), event_type=F.lit("order_created"),
        status_after=F.lit("active"), subscription_id=F.col("link_subscription_id"),
        customer_id=F.col("o_customer_id"), revenue_type=F.lit("addon"),
        price_cents=cents(F.col("li.total")), shipping_cents=_lit(0, LongType()),
        tax_cents=_lit(0, LongType()), interval_days=interval, plan_id=F.col("plan_name"),
        region=_lit(None, StringType()), channel=F.col("o_source"), currency=F.col("o_currency"),
        cancellation_reason=_lit(None, StringType()), pause_reason=_lit(None, StringType()))


def addon_subscription_line_events(t: StoreTables, tenant: str) -> DataFrame:
    """One add-on event per undeleted one-off subscription line (subtotal profile).

    Priced at the line price, at the line's creation time, with the
    subscription's customer, channel and currency and each policy's interval.
    """
    sl = t.subscription_lines.where(F.col("deleted_at").isNull() & (F.col("one_off") == F.lit(True))).alias("sl")
    subs = t.subscriptions.select(F.col("id").alias("s_id"), F.col("customer_id").alias("s_customer_id"),
                                  F.col("source").alias("s_source"),
                                  F.col("currency_code").alias("s_currency"))
    pp = _policies(t)
    j = (sl.join(subs, F.col("sl.subscription_id") == F.col("s_id"), "inner")
         .join(pp, F.col("s_id") == F.col("policy_subscription_id"), "left"))
    interval = F.when(F.col("policy_subscription_id").isNull(), F.lit(30)).otherwise(F.col("interval_days"))
    return to_event_row(
        j,
        tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col("sl.created_at"), F.lit("order_created"),
                          F.lit("addon"), F.col("s_id")),
        event_time=F.col("sl.created_at"), event_type=F.lit("order_created"),
        status_after=F.lit("active"), subscription_id=F.col("s_id"),
        customer_id=F.col("s_customer_id"), revenue_type=F.lit("addon"),
        price_cents=cents(F.col("sl.price")), shipping_cents=_lit(0, LongType()),
        tax_cents=_lit(0, LongType()), interval_days=interval, plan_id=F.col("plan_name"),
        region=_lit(None, StringType()), channel=F.col("s_source"), currency=F.col("s_currency"),
        cancellation_reason=_lit(None, StringType()), pause_reason=_lit(None, StringType()))


# --------------------------------------------------------------------- subscriptions

SUBSCRIPTION_BRANCHES = ("sub_created", "sub_paused", "sub_cancelled", "sub_resumed_reactivated",
                         "dunning_entered", "dunning_exited", "dunning_recovered")


def _happening(df: DataFrame, sub_col: str, time_col: str, event_type: Column | str,
               status: str, reason_default: str | None, from_order: bool) -> DataFrame:
    et = F.lit(event_type) if isinstance(event_type, str) else event_type
    return df.select(
        F.col(sub_col).alias("h_subscription_id"), F.col(time_col).cast(TimestampType()).alias("h_time"),
        et.alias("h_type"), F.lit(status).alias("h_status"),
        _lit(reason_default, StringType()).alias("h_reason_default"),
        F.lit(from_order).alias("h_from_order"))


def subscription_happenings(t: StoreTables, branches=SUBSCRIPTION_BRANCHES,
                            dunning_entered_by_update: bool = False) -> DataFrame:
    """Narrow rows (subscription, time, type, status) of the subscription and dunning branches.

    ``h_found_at`` is when a row became derivable. With
    ``dunning_entered_by_update`` (incremental loads) it is the counter's
    ``updated_at`` for entered rows, and the later of the two transitions'
    times for resumed and reactivated rows; otherwise it is the event time.
    """
    parts = []
    subs, tr, dc = t.subscriptions, t.transitions, t.counters
    if "sub_created" in branches:
        parts.append(_happening(subs, "id", "created_at", "sub_created", "active", None, False)
                     .withColumn("h_found_at", F.col("h_time")))
    if "sub_paused" in branches:
        parts.append(_happening(tr.where(F.col("to_state").isin("paused", "skipped")),
                                "subscription_id", "created_at", "sub_paused", "paused", None, False)
                     .withColumn("h_found_at", F.col("h_time")))
    if "sub_cancelled" in branches:
        parts.append(_happening(tr.where(F.col("to_state").isin("cancelled", "failed")),
                                "subscription_id", "created_at", "sub_cancelled", "cancelled",
                                DEFAULT_CANCEL_REASON, False)
                     .withColumn("h_found_at", F.col("h_time")))
    if "sub_resumed_reactivated" in branches:
        pairs = previous_transition(tr.where(F.col("to_state").isin("active", "paused", "cancelled")))
        pairs = pairs.where((F.col("to_state") == "active") & (F.col("sort_key") != 10)
                            & F.col("previous_state").isin("paused", "cancelled"))
        et = F.when(F.col("previous_state") == "paused", F.lit("sub_resumed")).otherwise(F.lit("sub_reactivated"))
        found = (F.greatest(F.col("created_at"), F.col("previous_created_at")) if dunning_entered_by_update
                 else F.col("created_at"))
        parts.append(pairs.select(
            F.col("subscription_id").alias("h_subscription_id"), F.col("created_at").alias("h_time"),
            et.alias("h_type"), F.lit("active").alias("h_status"),
            _lit(None, StringType()).alias("h_reason_default"), F.lit(False).alias("h_from_order"),
            found.cast(TimestampType()).alias("h_found_at")))
    closed = dc.where((F.col("type") == FAILED_BILLING_COUNTER) & (F.col("state") == "closed"))
    if "dunning_entered" in branches:
        found = F.coalesce("updated_at", "created_at") if dunning_entered_by_update else F.col("created_at")
        parts.append(closed.select(
            F.col("subscription_id").alias("h_subscription_id"), F.col("created_at").alias("h_time"),
            F.lit("dunning_entered").alias("h_type"), F.lit("dunning").alias("h_status"),
            _lit(None, StringType()).alias("h_reason_default"), F.lit(True).alias("h_from_order"),
            found.cast(TimestampType()).alias("h_found_at")))
    if "dunning_exited" in branches:
        parts.append(_happening(closed.where(F.col("failed_cycles") == F.col("max_failed_cycles")),
                                "subscription_id", "updated_at", "dunning_exited", "cancelled",
                                DUNNING_EXIT_REASON, True)
                     .withColumn("h_found_at", F.col("h_time")))
    if "dunning_recovered" in branches:
        parts.append(_happening(closed.where(F.col("failed_cycles") < F.col("max_failed_cycles")),
                                "subscription_id", "updated_at", "dunning_recovered", "active", None, True)
                     .withColumn("h_found_at", F.col("h_time")))
    return reduce(DataFrame.unionByName, parts)


def subscription_events(t: StoreTables, tenant: str, profile: str = "net",
                        branches=SUBSCRIPTION_BRANCHES, happenings: DataFrame | None = None) -> DataFrame:
    """Subscription and dunning events: happenings joined once to the context.

    Several policies of a subscription give several rows (``net`` and
    ``subtotal``); ``basic`` ignores policies.
    """
    _check_profile(profile)
    h = happenings if happenings is not None else subscription_happenings(t, branches)
    with_policies = profile != "basic"
    ctx = subscription_context(t.subscriptions, t.orders,
                               t.policies if with_policies else None, t.plans if with_policies else None)
    j = h.join(ctx, F.col("h_subscription_id") == F.col("s_id"), "inner")
    rtype = revenue_type(F.col("o_tags"))
    if profile == "net":
        price = cents(F.col("o_total_price") - F.col("o_total_tax")
                      - F.coalesce(F.col("s_delivery_price_amount"), F.lit(0)))
    else:
        price = cents(F.col("o_subtotal_price"))
    if with_policies:
        interval = F.when(F.col("policy_id").isNull(), F.lit(30)).otherwise(F.col("interval_days"))
        plan = F.col("plan_name")
    else:
        interval, plan = F.lit(30), _lit(None, StringType())
    j = j.withColumn("_rtype", rtype)
    reason = F.when(F.col("h_reason_default").isNotNull(),
                    F.coalesce(F.col("s_cancellation_reason"), F.col("h_reason_default")))
    return to_event_row(
        j,
        tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col("h_time"), F.col("h_type"), F.col("_rtype"),
                          F.col("s_id"), F.col("o_id")),
        event_time=F.col("h_time"), event_type=F.col("h_type"), status_after=F.col("h_status"),
        subscription_id=F.col("s_id"), customer_id=F.col("s_customer_id"),
        revenue_type=F.col("_rtype"), price_cents=price,
        shipping_cents=cents(F.col("s_delivery_price_amount")), tax_cents=cents(F.col("o_total_tax")),
        interval_days=interval, plan_id=plan, region=_lit(None, StringType()),
        channel=F.when(F.col("h_from_order"), F.col("o_source")).otherwise(F.col("s_source")),
        currency=F.when(F.col("h_from_order"), F.col("o_currency")).otherwise(F.col("s_currency_code")),
        cancellation_reason=reason, pause_reason=_lit(None, StringType()))


def sub_created_events(t, tenant, profile="net"):
    """``sub_created`` at the subscription's creation, for valid origin orders."""
    return subscription_events(t, tenant, profile, ["sub_created"])


def sub_paused_events(t, tenant, profile="net"):
    """``sub_paused`` for each transition to paused or skipped."""
    return subscription_events(t, tenant, profile, ["sub_paused"])


def sub_cancelled_events(t, tenant, profile="net"):
    """``sub_cancelled`` for each transition to cancelled or failed; reason or 'Other'."""
    return subscription_events(t, tenant, profile, ["sub_cancelled"])


def sub_resumed_reactivated_events(t, tenant, profile="net"):
    """Returns to active: resumed after paused, reactivated after cancelled (exactly 10 keys earlier)."""
    return subscription_events(t, tenant, profile, ["sub_resumed_reactivated"])


def dunning_entered_events(t, tenant, profile="net"):
    """``dunning_entered`` per closed failed-billing counter, dated when it opened."""
    return subscription_events(t, tenant, profile, ["dunning_entered"])


def dunning_exited_events(t, tenant, profile="net"):
    """``dunning_exited`` cancellation per closed counter that reached its maximum."""
    return subscription_events(t, tenant, profile, ["dunning_exited"])


def dunning_recovered_events(t, tenant, profile="net"):
    """``dunning_recovered`` per closed counter that stayed below its maximum."""
    return subscription_events(t, tenant, profile, ["dunning_recovered"])


# ------------------------------------------------------------------------ customers

def _customer_event(df: DataFrame, tenant: str, etype: str, status: str, rtype: str,
                    time_col: str, sub_col: Column, reason: Column) -> DataFrame:
    zero = _lit(0, LongType())
    null = _lit(None, StringType())
    return to_event_row(
        df, tenant_id=F.lit(tenant),
        event_id=event_id(F.lit(tenant), F.col(time_col), F.lit(etype), F.col("c_id")),
        event_time=F.col(time_col), event_type=F.lit(etype), status_after=F.lit(status),
        subscription_id=sub_col, customer_id=F.col("c_id"), revenue_type=F.lit(rtype),
        price_cents=zero, shipping_cents=zero, tax_cents=zero, interval_days=_lit(0, IntegerType()),
        plan_id=null, region=null, channel=null, currency=null, cancellation_reason=reason,
        pause_reason=null)


def customer_created_events(t: StoreTables, tenant: str) -> DataFrame:
    """One ``customer_created`` event per customer row, at signup."""
    c = t.customers.select(F.col("id").alias("c_id"), "created_at")
    return _customer_event(c, tenant, "customer_created", "active", "first", "created_at",
                           _lit(None, StringType()), _lit(None, StringType()))


def _customers_whose_subscriptions_all(t: StoreTables, state: str, time_col: str) -> DataFrame:
    """Customers whose non-NULL subscription states are all ``state``, with the
    latest subscription in that state (latest time, then highest id).

    A single aggregate per customer decides both, combined map-side.
    """
    in_state = F.col("state") == state
    latest = F.max(F.when(in_state & F.col(time_col).isNotNull(),
                          F.struct(F.col(time_col).alias("at"), F.col("id"), F.col("cancellation_reason"))))
    agg = (t.subscriptions.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.bool_and(in_state).alias("all_in"), F.count("state").alias("n"), latest.alias("l")))
    agg = agg.where(F.col("all_in") & (F.col("n") > 0) & F.col("l").isNotNull())
    known = t.customers.select(F.col("id").alias("c_id"))
    return agg.join(known, F.col("customer_id") == F.col("c_id"), "inner").select(
        "c_id", F.col("l.at").alias("last_at"), F.col("l.id").alias("sub_id"),
        F.col("l.cancellation_reason").alias("reason"))


def customer_cancelled_events(t: StoreTables, tenant: str) -> DataFrame:
    """``customer_cancelled`` for customers all of whose subscriptions are cancelled."""
    df = _customers_whose_subscriptions_all(t, "cancelled", "cancellation_date")
    return _customer_event(df, tenant, "customer_cancelled", "cancelled", "recurring", "last_at",
                           F.col("sub_id"), F.col("reason"))


def customer_paused_events(t: StoreTables, tenant: str) -> DataFrame:
    """``customer_paused`` for customers all of whose subscriptions are paused."""
    df = _customers_whose_subscriptions_all(t, "paused", "paused_at")
    return _customer_event(df, tenant, "customer_paused", "paused", "recurring", "last_at",
                           F.col("sub_id"), _lit(None, StringType()))


# ------------------------------------------------------------------------ the union

def branch_frames(t: StoreTables, tenant: str, profile: str = "net") -> dict[str, DataFrame]:
    """The branches of one profile, by name."""
    _check_profile(profile)
    if profile == "net":
        return {
            "order_created": order_created_events(t, tenant),
            "subscription": subscription_events(t, tenant, "net"),
            "addon": addon_line_item_events(t, tenant),
            "customer_created": customer_created_events(t, tenant),
            "customer_cancelled": customer_cancelled_events(t, tenant),
            "customer_paused": customer_paused_events(t, tenant),
        }
    frames = {
        "order_created": order_created_subtotal_events(t, tenant, profile),
        "subscription": subscription_events(t, tenant, profile),
    }
    if profile == "subtotal":
        frames["addon"] = addon_subscription_line_events(t, tenant)
    return frames


def event_log_union(t: StoreTables, tenant: str, profile: str = "net") -> DataFrame:
    """All derived events of a profile, concatenated with duplicates kept.

    Every branch selects the event columns in the same order and types, so
    the union is positional.
    """
    return reduce(DataFrame.union, branch_frames(t, tenant, profile).values())


def event_log_period(events: DataFrame, start, end) -> DataFrame:
    """Events with ``start <= event_time < end``; NULL times drop.

    The filter is pushed through the union and joins into each branch's scan.
    """
    return events.where((F.col("event_time") >= F.lit(start).cast(TimestampType()))
                        & (F.col("event_time") < F.lit(end).cast(TimestampType())))


def event_log_dedupe(events: DataFrame) -> DataFrame:
    """One row per event id: the highest price, then the smallest other columns.

    NULLs sort last throughout. The choice is a ``min`` over a sort struct, a
    partial aggregate, so repeated ids are combined before the shuffle. The
    chosen row is read back from the struct, which holds each column once.
    """
    keys = [F.col("price_cents").isNull().alias("_k_price_null"),
            (-F.col("price_cents")).alias("_k_price")]
    for c in EVENT_COLUMNS:
        if c in ("event_id", "price_cents"):
            continue
        keys += [F.col(c).isNull().alias(f"_k_{c}_null"), F.col(c).alias(f"_k_{c}")]
    chosen = (events.where(F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.min(F.struct(*keys)).alias("_m")))
    found = {c: F.col(f"_m._k_{c}") for c in EVENT_COLUMNS if c not in ("event_id", "price_cents")}
    found |= {"event_id": F.col("event_id"), "price_cents": -F.col("_m._k_price")}
    return chosen.select(*[found[c].alias(c) for c in EVENT_COLUMNS])


def _rejection(c: dict[str, Column]) -> Column:
    checks = [
        (c["tenant_id"].isNull(), "missing tenant_id"),
        (c["event_id"].isNull(), "missing event_id"),
        (c["event_time"].isNull(), "missing event_time"),
        (c["event_type"].isNull(), "missing event_type"),
        (~c["event_type"].isin(*EVENT_TYPES), "unknown event_type"),
        (c["price_cents"] < 0, "negative price_cents"),
        (c["shipping_cents"] < 0, "negative shipping_cents"),
        (c["tax_cents"] < 0, "negative tax_cents"),
        ((c["interval_days"] < 0) | (c["interval_days"] > MAX_INTERVAL_DAYS), "interval_days out of range"),
        (c["status_after"].isNotNull() & ~c["status_after"].isin(*STATUSES), "unknown status_after"),
        (c["revenue_type"].isNotNull() & ~c["revenue_type"].isin(*REVENUE_TYPES), "unknown revenue_type"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def conform_events(events: DataFrame) -> DataFrame:
    """Validates event rows against the log's types and domains.

    Adds ``rejected_reason`` (the first failing check, NULL when valid) and
    ``event_month``. Valid rows get the log's defaults and whole-second times;
    rejected rows keep their derived values.
    """
    cols = {c: F.col(c) for c in EVENT_COLUMNS}
    df = events.withColumn("rejected_reason", _rejection(cols))
    ok = F.col("rejected_reason").isNull()
    out = {}
    for name in EVENT_COLUMNS:
        col = F.col(name)
        if name == "event_time":
            val = F.date_trunc("second", col)
        elif name == "status_after":
            val = F.coalesce(col, F.lit("active"))
        elif name == "revenue_type":
            val = F.coalesce(col, F.lit("recurring"))
        elif name in ("price_cents", "shipping_cents", "tax_cents"):
            val = F.coalesce(col, _lit(0, LongType()))
        elif name == "interval_days":
            val = F.coalesce(col, _lit(30, IntegerType()))
        elif name in ("tenant_id", "event_id", "event_type"):
            val = col
        else:
            val = F.coalesce(col, F.lit(""))
        out[name] = F.when(ok, val).otherwise(col).cast(_TYPES[name]).alias(name)
    month = F.when(ok, event_month(F.col("event_time"))).alias("event_month")
    return df.select(*[out[c] for c in EVENT_COLUMNS], month, "rejected_reason")


def valid_log_rows(conformed: DataFrame) -> DataFrame:
    """The accepted rows of ``conform_events`` in log column order."""
    return conformed.where(F.col("rejected_reason").isNull()).select(*LOG_COLUMNS)


def branch_of(event_type: Column, rtype: Column) -> Column:
    """The incremental-load branch of an event row."""
    return (F.when(rtype == "addon", F.lit("addon"))
            .when(event_type.isin("sub_resumed", "sub_reactivated"), F.lit("resumed_reactivated"))
            .otherwise(event_type))
