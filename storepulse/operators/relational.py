"""Relational building blocks over the operational tables.

Each function takes and returns DataFrames. Where a later step keeps one row
per key, the choice is made with an aggregate (partially combined before the
shuffle) rather than by multiplying rows in a join and filtering afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.lifecycle import interval_days

# The two spellings of the one-off marker in line properties ("=>" pairs).
ONE_OFF_NAME_FIRST = '{"name"=>"one_off", "value"=>"true"}'
ONE_OFF_VALUE_FIRST = '{"value"=>"true", "name"=>"one_off"}'

# Origin orders in these states do not back subscription events.
INVALID_ORIGIN_STATES = ("cancelled", "refunded")


def eligible_orders(orders: DataFrame, excluded: Iterable[str] = ("cancelled",)) -> DataFrame:
    """Orders with a state that is present and not one of ``excluded`` (exact match)."""
    excluded = list(excluded)
    cond = F.col("state").isNotNull()
    if excluded:
        cond = cond & ~F.col("state").isin(excluded)
    return orders.where(cond)


def one_off_condition(properties: Column, deleted_at: Column, strict_deleted: bool = False) -> Column:
    """Whether a line's properties mark it one-off.

    The value-first spelling counts even on a deleted line unless
    ``strict_deleted``; the name-first spelling needs an undeleted line.
    Matching is literal.
    """
    name_first = properties.contains(ONE_OFF_NAME_FIRST)
    value_first = properties.contains(ONE_OFF_VALUE_FIRST)
    if strict_deleted:
        return (name_first | value_first) & deleted_at.isNull()
    return value_first | (name_first & deleted_at.isNull())


def one_off_lines(line_items: DataFrame, strict_deleted: bool = False) -> DataFrame:
    """Order lines marked as one-off purchases, columns unchanged."""
    cond = one_off_condition(F.col("properties"), F.col("deleted_at"), strict_deleted)
    return line_items.where(F.coalesce(cond, F.lit(False)))


def addon_totals(line_items: DataFrame, strict_deleted: bool = False) -> DataFrame:
    """Sum of one-off line totals per order id, orders without a row included."""
    return (one_off_lines(line_items, strict_deleted)
            .groupBy("order_id").agg(F.sum("total").alias("total")))


def policies_with_plans(policies: DataFrame, plans: DataFrame) -> DataFrame:
    """Each billing policy with its interval in days and its plan's name.

    Plans join by id; Spark broadcasts them only when their measured size is
    below the broadcast threshold.
    """
    p = policies.alias("bp")
    sp = plans.select(F.col("id").alias("plan_ref"), F.col("name").alias("plan_name"))
    return (p.join(sp, F.col("bp.selling_plan_id") == F.col("plan_ref"), "left")
            .select(F.col("bp.subscription_id").alias("policy_subscription_id"),
                    F.col("bp.id").alias("policy_id"),
                    interval_days(F.col("bp.interval"), F.col("bp.frequency")).alias("interval_days"),
                    F.col("plan_name")))


def best_policy_per_subscription(policies: DataFrame, plans: DataFrame) -> DataFrame:
    """One policy per subscription: smallest interval, then plan name, NULLs last."""
    pp = policies_with_plans(policies, plans).where(F.col("policy_subscription_id").isNotNull())
    best = F.min(F.struct(F.col("interval_days").isNull().alias("k1"), F.col("interval_days"),
                          F.col("plan_name").isNull().alias("k2"), F.col("plan_name")))
    return (pp.groupBy("policy_subscription_id").agg(best.alias("b"))
            .select("policy_subscription_id", F.col("b.interval_days").alias("interval_days"),
                    F.col("b.plan_name").alias("plan_name")))


def valid_origin_orders(orders: DataFrame) -> DataFrame:
    """Orders that can originate subscription events."""
    return eligible_orders(orders, INVALID_ORIGIN_STATES)


def subscription_context(subscriptions: DataFrame, orders: DataFrame, policies: DataFrame | None,
                         plans: DataFrame | None) -> DataFrame:
    """Subscriptions with their valid origin order and, if given, every policy.

    Output columns are prefixed: ``s_*`` from the subscription, ``o_*`` from
    the origin order, plus ``policy_id``, ``interval_days`` and ``plan_name``
    when policies are given (one row per policy, or one with NULLs).
    """
    s = subscriptions.select(*[F.col(c).alias(f"s_{c}") for c in subscriptions.columns])
    o = valid_origin_orders(orders).select(*[F.col(c).alias(f"o_{c}") for c in orders.columns])
    ctx = s.join(o, F.col("s_origin_order_id") == F.col("o_id"), "inner")
    if policies is not None:
        pp = policies_with_plans(policies, plans)
        ctx = (ctx.join(pp, F.col("s_id") == F.col("policy_subscription_id"), "left")
               .drop("policy_subscription_id"))
    return ctx


def subscription_context_report(subscriptions: DataFrame, orders: DataFrame, policies: DataFrame,
                                plans: DataFrame) -> DataFrame:
    """The subscription context in its published shape."""
    ctx = subscription_context(subscriptions, orders, policies, plans)
    return ctx.select(
        F.col("s_id").alias("subscription_id"), F.col("s_customer_id").alias("customer_id"),
        F.col("s_origin_order_id").alias("origin_order_id"),
        F.col("o_total_price").alias("order_total_price"),
        F.col("o_total_tax").alias("order_total_tax"), F.col("o_tags").alias("order_tags"),
        "policy_id",
        F.when(F.col("policy_id").isNull(), F.lit(30)).otherwise(F.col("interval_days")).alias("interval_days"),
        "plan_name")


def previous_transition(transitions: DataFrame, step: int = 10) -> DataFrame:
    """Pairs each transition with the one of its subscription ``step`` keys earlier.

    An equi-join on (subscription, key - step), so gaps are never bridged and
    repeated keys pair every match.
    """
    a = transitions.alias("a")
    b = transitions.alias("b")
    cond = ((F.col("a.subscription_id") == F.col("b.subscription_id"))
            & (F.col("b.sort_key") == F.col("a.sort_key") - F.lit(step)))
    return a.join(b, cond, "inner").select(
        F.col("a.subscription_id").alias("subscription_id"), F.col("a.id").alias("transition_id"),
        F.col("a.sort_key").alias("sort_key"), F.col("a.to_state").alias("to_state"),
        F.col("b.id").alias("previous_transition_id"), F.col("b.to_state").alias("previous_state"),
        F.col("a.created_at").alias("created_at"), F.col("b.created_at").alias("previous_created_at"))


def customers_all_in_state(subscriptions: DataFrame, state: str = "cancelled",
                           time_col: str = "cancellation_date") -> DataFrame:
    """Customers whose non-NULL subscription states all equal ``state``.

    ``last_at`` is the latest non-NULL ``time_col`` among them. One partial
    aggregate per customer, so a customer with very many subscriptions is
    combined map-side before the shuffle.
    """
    in_state = F.col("state") == state
    agg = (subscriptions.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.bool_and(in_state).alias("all_in_state"),
                F.count("state").alias("n_states"),
                F.max(F.when(in_state, F.col(time_col))).alias("last_at")))
    return agg.where(F.col("all_in_state") & (F.col("n_states") > 0)).select("customer_id", "last_at")


def latest_subscription_per_customer(subscriptions: DataFrame, state: str = "cancelled",
                                     time_col: str = "cancellation_date") -> DataFrame:
    """Per customer, the subscription in ``state`` with the latest time, highest id on ties."""
    latest = F.max(F.struct(F.col(time_col).alias("event_at"), F.col("id"),
                            F.col("cancellation_reason")))
    return (subscriptions
            .where((F.col("state") == state) & F.col(time_col).isNotNull()
                   & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(latest.alias("l"))
            .select("customer_id", F.col("l.id").alias("subscription_id"),
                    F.col("l.event_at").alias("event_at"),
                    F.col("l.cancellation_reason").alias("cancellation_reason")))


def customer_subscriptions(customers: DataFrame, subscriptions: DataFrame, customer_id: str) -> DataFrame:
    """One customer's subscriptions with state and key dates, if the customer exists."""
    known = customers.where(F.col("id") == customer_id).select(F.col("id").alias("known_id"))
    return (subscriptions.where(F.col("customer_id") == customer_id)
            .join(known, F.col("customer_id") == F.col("known_id"), "left_semi")
            .select("customer_id", F.col("id").alias("subscription_id"), "cancellation_date",
                    "created_at", "state"))


def subscription_states(subscriptions: DataFrame) -> DataFrame:
    """The distinct subscription states, NULL included."""
    return subscriptions.select("state").distinct()


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keeps the first row per key in ``order`` (``DISTINCT ON``).

    Planned as a window with a group limit, so rows beyond the first are
    discarded before the sort completes.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
