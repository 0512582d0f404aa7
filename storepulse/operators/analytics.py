"""Forecasts, anomaly flags and customer segments.

All three start from per-shop (or per-customer) aggregates, so the windows
that follow run over one short series per shop rather than over raw rows.
Order revenue counts each order once, at its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def daily_series(current_orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Revenue and order count per shop and UTC day, with empty days filled with 0.

    Each shop's days run from its first order to ``as_of`` (default: the last
    day on which any shop has an order), so a shop that stops selling shows it.
    """
    daily = (current_orders.where(F.col("created_at").isNotNull() & F.col("shop_id").isNotNull())
             .groupBy("shop_id", F.to_date("created_at").alias("date"))
             .agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast(DoubleType()).alias("revenue"),
                  F.count(F.lit(1)).alias("orders")))
    if as_of is None:
        as_of = daily.agg(F.max("date")).first()[0]
    daily = daily.where(F.col("date") <= F.lit(as_of).cast("date"))
    span = daily.groupBy("shop_id").agg(F.min("date").alias("d0")).withColumn("d1", F.lit(as_of).cast("date"))
    calendar = span.select("shop_id", F.explode(F.sequence("d0", "d1")).alias("date"))
    return (calendar.join(daily, ["shop_id", "date"], "left")
            .select("shop_id", "date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def revenue_forecast(series: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast of each shop's daily revenue for the next ``horizon_days``.

    Seasonal-naive with trend: the mean revenue of the same weekday over the
    last ``history_weeks`` weeks, scaled by the ratio of the last four weeks'
    mean to the four before (bounded to 0.5–2). ``lower`` and ``upper`` give
    the weekday mean plus or minus two standard deviations, floored at 0.
    """
    last = series.groupBy("shop_id").agg(F.max("date").alias("last_date"))
    hist = (series.join(last, "shop_id")
            .where(F.col("date") > F.date_sub("last_date", history_weeks * 7))
            .withColumn("dow", F.dayofweek("date")))
    by_dow = hist.groupBy("shop_id", "dow").agg(F.avg("revenue").alias("dow_mean"),
                                                F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("dow_sd"))
    recent = F.col("date") > F.date_sub("last_date", 28)
    prior = (F.col("date") > F.date_sub("last_date", 56)) & ~recent
    trend = (hist.groupBy("shop_id").agg(F.avg(F.when(recent, F.col("revenue"))).alias("m1"),
                                         F.avg(F.when(prior, F.col("revenue"))).alias("m0"))
             .select("shop_id", F.least(F.greatest(F.coalesce(F.try_divide("m1", "m0"), F.lit(1.0)), F.lit(0.5)),
                                        F.lit(2.0)).alias("trend")))
    future = last.select("shop_id", F.explode(F.sequence(F.date_add("last_date", 1),
                                                        F.date_add("last_date", horizon_days))).alias("date"))
    out = (future.withColumn("dow", F.dayofweek("date")).join(by_dow, ["shop_id", "dow"], "left")
           .join(trend, "shop_id", "left"))
    mean = F.coalesce(F.col("dow_mean"), F.lit(0.0))
    f = mean * F.coalesce(F.col("trend"), F.lit(1.0))
    return out.select("shop_id", "date", F.round(f, 2).alias("forecast_revenue"),
                      F.round(F.greatest(f - 2 * F.col("dow_sd"), F.lit(0.0)), 2).alias("lower"),
                      F.round(f + 2 * F.coalesce(F.col("dow_sd"), F.lit(0.0)), 2).alias("upper"))


def sales_anomalies(series: DataFrame, window_days: int = 28, threshold: float = 3.0,
                    min_history: int = 14) -> DataFrame:
    """Days whose revenue or order count lies more than ``threshold`` standard
    deviations from the shop's trailing ``window_days`` (the day itself excluded).

    One row per shop and day with enough history, with z-scores and a flag.
    After a history without any variation every other value is unusual; its
    z-score is then infinite. ``kind`` follows the measure that is further out.
    """
    w = Window.partitionBy("shop_id").orderBy("date").rowsBetween(-window_days, -1)
    df = series.select(
        "shop_id", "date", "revenue", "orders",
        F.avg("revenue").over(w).alias("rev_mean"), F.stddev_samp("revenue").over(w).alias("rev_sd"),
        F.avg("orders").over(w).alias("ord_mean"), F.stddev_samp("orders").over(w).alias("ord_sd"),
        F.count("revenue").over(w).alias("n_hist"))
    def z_score(value: str, mean: str, sd: str) -> Column:
        off = F.col(value) - F.col(mean)
        return F.when(F.col(sd) > 0, off / F.col(sd)).when(off != 0, F.signum(off) * F.lit(float("inf"))).otherwise(F.lit(0.0))

    z_rev, z_ord = z_score("revenue", "rev_mean", "rev_sd"), z_score("orders", "ord_mean", "ord_sd")
    df = df.where(F.col("n_hist") >= min_history).select(
        "shop_id", "date", F.round("revenue", 2).alias("revenue"), "orders",
        F.round(z_rev, 3).alias("revenue_z"), F.round(z_ord, 3).alias("orders_z"))
    further = F.when(F.abs("revenue_z") >= F.abs("orders_z"), F.col("revenue_z")).otherwise(F.col("orders_z"))
    flag = F.abs(further) > threshold
    kind = (F.when(flag & (further > 0), F.lit("spike"))
            .when(flag, F.lit("drop")))
    return df.withColumn("is_anomaly", flag).withColumn("kind", kind)


SEGMENT_RULES = (
    "active_subscriber: has an active subscription",
    "paused_subscriber: no active, at least one paused subscription",
    "churned_subscriber: had subscriptions, none active or paused",
    "repeat_buyer: no subscription, two or more paid orders",
    "one_time_buyer: no subscription, one paid order",
    "prospect: neither orders nor subscriptions",
)


def customer_lifetime_value(log: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Each customer's revenue before ``as_of``, by currency and revenue type.

    Only ``order_created`` events count, as other events repeat an order's
    price. Currencies that differ in case are one; amounts in different
    currencies are never added. An order's price can include one-off lines that
    are also logged as add-ons, so the types must not be summed either.
    """
    orders = log.where((F.col("event_type") == "order_created") & (F.col("event_time") < F.lit(as_of).cast("timestamp"))
                       & (F.col("customer_id") != ""))
    return (orders.groupBy("customer_id", F.upper("currency").alias("currency"), "revenue_type")
            .agg(F.sum("price_cents").alias("revenue_cents"), F.count("*").alias("event_count"),
                 F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")))


def customer_segments(customers: DataFrame, orders: DataFrame, subscriptions: DataFrame,
                      as_of: str = "2025-12-31") -> DataFrame:
    """One row per customer with purchase and subscription measures and a segment.

    Orders count when their state is present and not cancelled or refunded.
    ``recency_days`` is days from the last such order to ``as_of``. Both
    sides are aggregated per customer (map-side first, so a very large
    customer is combined before the shuffle) and then joined one-to-one.
    """
    o = (orders.where(F.col("state").isNotNull() & ~F.col("state").isin("cancelled", "refunded")
                      & F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("total_spent"),
              F.max("created_at").alias("last_order_at")))
    s = (subscriptions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("subscriptions"),
              F.count(F.when(F.col("state") == "active", 1)).alias("active_subscriptions"),
              F.count(F.when(F.col("state") == "paused", 1)).alias("paused_subscriptions")))
    c = customers.select(F.col("id").alias("customer_id"), F.col("created_at").alias("signed_up_at"))
    df = (c.join(o, "customer_id", "left").join(s, "customer_id", "left")
          .fillna(0, ["order_count", "subscriptions", "active_subscriptions", "paused_subscriptions"]))
    seg = (F.when(F.col("active_subscriptions") > 0, F.lit("active_subscriber"))
           .when(F.col("paused_subscriptions") > 0, F.lit("paused_subscriber"))
           .when(F.col("subscriptions") > 0, F.lit("churned_subscriber"))
           .when(F.col("order_count") >= 2, F.lit("repeat_buyer"))
           .when(F.col("order_count") == 1, F.lit("one_time_buyer"))
           .otherwise(F.lit("prospect")))
    recency = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_order_at"))
    return df.select("customer_id", "signed_up_at", "order_count",
                     F.coalesce("total_spent", F.lit(0).cast("decimal(28,2)")).alias("total_spent"),
                     "last_order_at", recency.alias("recency_days"), "subscriptions",
                     "active_subscriptions", "paused_subscriptions", seg.alias("segment"))


def recurring_revenue_movements(log: DataFrame) -> DataFrame:
    """Monthly bridge of recurring revenue: opening, new, returned, lost and closing cents.

    A subscription is worth its price for thirty days while it is active or in
    dunning, else nothing. Only months in which it has events give a row for a
    subscription, with its change since the last one; the balances are running
    sums of the months' changes. Months without events are there, too.
    """
    live = F.col("status_after").isin("active", "dunning") & (F.col("interval_days") != 0)
    # Whole cents, rounded half up.
    value = F.when(live, F.expr("(price_cents * 60 + interval_days) div (2 * interval_days)")).otherwise(0)
    month = F.trunc("event_time", "month")
    closing = (log.where(F.col("event_type").startswith("sub_") | F.col("event_type").startswith("dunning_"))
               .groupBy("subscription_id", month.alias("month"))
               .agg(F.max(F.struct("event_time", "event_id", value.alias("value")))["value"].alias("value")))
    before = F.lag("value").over(Window.partitionBy("subscription_id").orderBy("month"))
    change = F.col("value") - F.coalesce("before", F.lit(0))
    zero = F.lit(0).cast("long")
    moved = (closing.withColumn("before", before).groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("before").isNull(), change)), zero).alias("new_cents"),
        F.coalesce(F.sum(F.when(F.col("before").isNotNull() & (change > 0), change)), zero).alias("returned_cents"),
        F.coalesce(F.sum(F.when(F.col("before").isNotNull() & (change < 0), -change)), zero).alias("lost_cents")))
    # From here on there is one row for each month.
    months = moved.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    moved = months.join(moved, "month", "left").fillna(0)
    closed = F.sum(F.col("new_cents") + F.col("returned_cents") - F.col("lost_cents")).over(Window.orderBy("month"))
    return moved.withColumn("closing_cents", closed).select(
        "month", (F.col("closing_cents") - F.col("new_cents") - F.col("returned_cents") + F.col("lost_cents")).alias("opening_cents"),
        "new_cents", "returned_cents", "lost_cents", "closing_cents")


def customer_cohort_retention(log: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month.

    Add-ons and guests don't count. Every customer is reduced to the set of
    months with an order in one aggregate, however many orders there are.
    """
    orders = log.where((F.col("event_type") == "order_created") & (F.col("revenue_type") != "addon") & (F.col("customer_id") != ""))
    active = orders.groupBy("customer_id").agg(F.collect_set(F.trunc("event_time", "month")).alias("months"))
    counts = (active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers")))
    # From here on there is one row for each cohort and month.
    last = counts.agg(F.max("month").alias("last"))
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    every = sizes.crossJoin(last).select("cohort_month", "cohort_size", F.posexplode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_offset", "month"))
    return every.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month_offset", "cohort_size", F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def failed_billing_recovery(log: DataFrame) -> DataFrame:
    """Per month and currency: failed billings that were recovered, lost or are open, their revenue and time to recovery.

    A failed billing ends with its subscription's next recovery or exit; at the
    same time an exit counts. Several may share an end.
    """
    outcome = F.when(F.col("event_type").isin("dunning_exited", "dunning_recovered"), F.struct("event_time", "event_type"))
    later = Window.partitionBy("subscription_id").orderBy(F.unix_micros("event_time")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    cases = (log.where(F.col("event_type").startswith("dunning_")).withColumn("end", F.min(outcome).over(later))
             .where("event_type = 'dunning_entered'"))
    recovered, lost = (F.coalesce(F.col("end.event_type") == name, F.lit(False)) for name in ("dunning_recovered", "dunning_exited"))
    days = (F.unix_micros("end.event_time") - F.unix_micros("event_time")) / F.lit(86_400_000_000)
    return cases.groupBy(F.trunc("event_time", "month").alias("month"), F.upper("currency").alias("currency")).agg(
        F.count("*").alias("case_count"), F.count_if(recovered).alias("recovered_count"), F.count_if(lost).alias("lost_count"),
        F.count_if(F.col("end").isNull()).alias("unresolved_count"),
        F.sum(F.when(recovered, F.col("price_cents")).otherwise(0)).alias("recovered_cents"),
        F.sum(F.when(lost, F.col("price_cents")).otherwise(0)).alias("lost_cents"), F.avg(F.when(recovered, days)).alias("recovery_days"))


def churn_risk(log: DataFrame, as_of: str = "2025-10-01", days: int = 60, past_periods: int = 6, prior_rows: int = 20) -> DataFrame:
    """How likely each live subscription is to be cancelled within ``days`` of ``as_of``.

    Learned from the log itself: subscriptions are looked at as they stood
    ``days``, twice ``days`` and so on before ``as_of``, when it is known which
    were cancelled in the ``days`` that followed. The risk is the share of those
    in the same state with a latest event about as old. Shares of few
    subscriptions are drawn towards the share of all with an event of that age,
    and these towards the share of all, by the weight of ``prior_rows``
    subscriptions. Events from ``as_of`` on are never read.
    """
    at = F.lit(as_of).cast("timestamp")
    cuts = F.array(*[at - F.expr(f"INTERVAL {n * days} DAYS") for n in range(past_periods + 1)])
    known = log.where((F.col("event_type").startswith("sub_") | F.col("event_type").startswith("dunning_")) & (F.col("event_time") < at))
    newest_first = Window.partitionBy("subscription_id").orderBy(F.desc("event_time"), F.desc("event_id"))
    cancelled_at = F.when(F.col("status_after") == "cancelled", F.col("event_time"))
    spans = known.select("subscription_id", "customer_id", "status_after", "event_time", F.lag("event_time").over(newest_first).alias("until"),
                         F.min(cancelled_at).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("cancelled_at"))
    # Each event stands for its subscription at the cuts after it, up to the next event.
    stood = F.filter(cuts, lambda cut: (cut > F.col("event_time")) & (F.col("until").isNull() | (cut <= F.col("until"))))
    live = spans.where("status_after != 'cancelled'").withColumn("cut", F.explode(stood))
    age = F.floor(F.log2(1 + (F.unix_seconds("cut") - F.unix_seconds("event_time")) / 86400)).alias("age")
    lost = F.coalesce(F.col("cancelled_at") < F.col("cut") + F.expr(f"INTERVAL {days} DAYS"), F.lit(False))
    live = live.select("subscription_id", "customer_id", "status_after", "cut", age, F.when(F.col("cut") < at, lost.cast("int")).alias("lost"))

    # One row for each state and power of two of days.
    shares = live.groupBy("status_after", "age").agg(F.count("lost").alias("n"), F.coalesce(F.sum("lost"), F.lit(0)).alias("k"))
    everything, same_age = Window.partitionBy(), Window.partitionBy("age")
    share = (F.sum("k").over(everything) + 1) / (F.sum("n").over(everything) + 2)
    share = (F.sum("k").over(same_age) + prior_rows * share) / (F.sum("n").over(same_age) + prior_rows)
    shares = shares.select("status_after", "age", ((F.col("k") + prior_rows * share) / (F.col("n") + prior_rows)).alias("risk"))
    return (live.where(F.col("cut") == at).join(F.broadcast(shares), ["status_after", "age"])
            .select("subscription_id", "customer_id", "status_after", "risk"))
