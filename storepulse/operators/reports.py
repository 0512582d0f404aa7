"""Revenue, catalogue and subscription reports over the flattened entity rows.

Created and updated versions of an entity both count, as the entity tables
keep every version; callers who want current state apply ``current_*`` first.
"Recent" means ``date >= as_of - days`` with no upper bound. All sums of money
stay decimal; means are returned as doubles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from storepulse.functions.dates import week_start_sunday


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def order_days(orders: DataFrame) -> DataFrame:
    """Order rows with ``date``, the UTC date of ``created_at``; NULL dates drop."""
    return orders.where(F.col("created_at").isNotNull()).withColumn("date", F.to_date("created_at"))


def _month_floor(df: DataFrame, first_day: Column) -> DataFrame:
    """On stored entity tables (partitioned by ``month`` of ``created_at``), also
    filter the partition column so that older months are never listed or read."""
    if "month" in df.columns:
        return df.where(F.col("month") >= F.date_format(first_day, "yyyyMM").cast("int"))
    return df


def _recent(df: DataFrame, as_of, days: int) -> DataFrame:
    since = F.date_sub(_date(as_of), days)
    return _month_floor(df, since).where(F.col("date") >= since)


def _revenue(col: str = "total_price") -> Column:
    return F.sum(col).cast(DecimalType(28, 2))


def _mean(col: str) -> Column:
    """Mean as a double; averaging decimals would round the mean to six places."""
    return F.avg(F.col(col).cast(DoubleType()))


def daily_revenue(orders: DataFrame, shop: str, n: int = 30) -> DataFrame:
    """One shop's revenue per day, for its ``n`` most recent days with orders."""
    days = (order_days(orders).where(F.col("shop_id") == shop).groupBy("date")
            .agg(_revenue().alias("daily_revenue")))
    return days.orderBy(F.col("date").desc()).limit(n)


def revenue_by_shop(orders: DataFrame, as_of="2025-12-31", days: int = 30) -> DataFrame:
    """Recent daily revenue per shop."""
    return (_recent(order_days(orders), as_of, days).groupBy("shop_id", "date")
            .agg(_revenue().alias("daily_revenue")))


def revenue_trend(orders: DataFrame, shop: str, as_of="2025-12-31", days: int = 30) -> DataFrame:
    """One shop's recent daily revenue, oldest first; days without orders are absent."""
    return (_recent(order_days(orders).where(F.col("shop_id") == shop), as_of, days)
            .groupBy("date").agg(_revenue().alias("daily_revenue")))


def top_shops(orders: DataFrame, as_of="2025-12-31", days: int = 30) -> DataFrame:
    """All shops by recent revenue, with order count and mean order value."""
    return (_recent(order_days(orders), as_of, days).groupBy("shop_id")
            .agg(_revenue().alias("total_revenue"), F.count("*").alias("order_count"),
                 _mean("total_price").alias("avg_order_value")))


def monthly_growth(orders: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Revenue change in percent from the previous calendar month to as_of's month.

    One pass: both months are summed with conditional aggregates, and only
    shops with orders in both months are kept. A zero or NULL previous
    revenue gives a NULL percentage.
    """
    this_month = F.trunc(_date(as_of), "month")
    prev_month = F.add_months(this_month, -1)
    month = F.trunc(F.col("date"), "month")
    df = (_month_floor(order_days(orders), prev_month)
          .where((F.col("date") >= prev_month) & (F.col("date") < F.add_months(this_month, 1))))
    agg = df.groupBy("shop_id").agg(
        F.sum(F.when(month == this_month, F.col("total_price"))).cast(DecimalType(28, 2)).alias("current_revenue"),
        F.sum(F.when(month == prev_month, F.col("total_price"))).cast(DecimalType(28, 2)).alias("previous_revenue"),
        F.count(F.when(month == this_month, 1)).alias("_n_cur"),
        F.count(F.when(month == prev_month, 1)).alias("_n_prev"))
    growth = F.try_divide((F.col("current_revenue") - F.col("previous_revenue")).cast(DoubleType()),
                          F.col("previous_revenue").cast(DoubleType())) * F.lit(100.0)
    growth = F.when(F.col("previous_revenue") == 0, F.lit(None).cast(DoubleType())).otherwise(growth)
    return (agg.where((F.col("_n_cur") > 0) & (F.col("_n_prev") > 0))
            .select("shop_id", "current_revenue", "previous_revenue", growth.alias("growth_percentage")))


def bi_export(orders: DataFrame, as_of="2025-12-31", days: int = 90) -> DataFrame:
    """Recent daily order facts per shop."""
    return order_daily_facts(_recent(order_days(orders), as_of, days))


def order_daily_facts(dated_orders: DataFrame) -> DataFrame:
    """Order count, revenue, mean value, discounts and lines sold per shop and date."""
    return dated_orders.groupBy("shop_id", "date").agg(
        F.count("*").alias("order_count"), _revenue().alias("total_revenue"),
        _mean("total_price").alias("avg_order_value"),
        _revenue("total_discounts").alias("total_discounts"),
        F.sum("item_count").cast("long").alias("items_sold"))


def product_popularity(products: DataFrame, shop: str) -> DataFrame:
    """One shop's product rows and distinct products per type."""
    return (products.where(F.col("shop_id") == shop).groupBy("product_type")
            .agg(F.count("*").alias("product_count"),
                 F.count_distinct("product_id").alias("unique_products")))


def product_counts(products: DataFrame) -> DataFrame:
    """Product rows per shop and type."""
    return products.groupBy("shop_id", "product_type").agg(F.count("*").alias("product_count"))


def category_performance(products: DataFrame) -> DataFrame:
    """Per product type across shops: rows, distinct shops and mean price bounds."""
    return products.groupBy("product_type").agg(
        F.count("*").alias("total_products"), F.count_distinct("shop_id").alias("shop_count"),
        _mean("min_price").alias("avg_min_price"), _mean("max_price").alias("avg_max_price"))


def _recurring(price: str = "price", qty: str = "quantity") -> Column:
    return F.sum(F.col(price) * F.col(qty)).cast(DecimalType(38, 2))


def subscription_status(subscriptions: DataFrame, shop: str) -> DataFrame:
    """One shop's subscription count and price-times-quantity revenue per status."""
    return (subscriptions.where(F.col("shop_id") == shop).groupBy("status")
            .agg(F.count("*").alias("subscription_count"), _recurring().alias("recurring_revenue")))


def subscription_metrics(subscriptions: DataFrame) -> DataFrame:
    """Subscription count and price-times-quantity revenue per shop and status."""
    return (subscriptions.groupBy("shop_id", "status")
            .agg(F.count("*").alias("subscription_count"), _recurring().alias("recurring_revenue")))


def weekly_subscriptions(subscriptions: DataFrame, shop: str) -> DataFrame:
    """One shop's ``subscription_created`` messages per week starting on Sunday."""
    df = subscriptions.where((F.col("shop_id") == shop) & (F.col("type") == "subscription_created")
                             & F.col("created_at").isNotNull())
    return (df.groupBy(week_start_sunday(F.to_date("created_at")).alias("week"))
            .agg(F.count("*").alias("new_subscriptions")))


def latest_rows(df: DataFrame, shop: str, id_col: str, columns: list[str], n: int = 10) -> DataFrame:
    """One shop's ``n`` most recently updated rows (a top-k, planned as
    ``TakeOrderedAndProject``: each task keeps only its own best ``n``)."""
    return (df.where(F.col("shop_id") == shop)
            .orderBy(F.col("updated_at").desc_nulls_last(), F.col(id_col).asc_nulls_last(),
                     F.col("published_at").asc_nulls_last())
            .limit(n).select(*columns))


def approx_product_popularity(products: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per shop and type: exact rows and approximate distinct products.

    A mergeable HLL sketch per group; it counts exactly while a group is
    small and stays within about 2% relative error (lg_k = 12) beyond.
    """
    return products.groupBy("shop_id", "product_type").agg(
        F.count("*").alias("product_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("approx_unique_products"))


def approx_distinct_customers(orders: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per shop and month: exact order rows and approximate distinct customers."""
    df = order_days(orders).withColumn("month", F.trunc("date", "month"))
    return df.groupBy("shop_id", "month").agg(
        F.count("*").alias("order_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0)).cast("long")
        .alias("approx_customers"))


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per shop.

    ``percentile_approx`` keeps a bounded summary per shop, so rank error is at
    most 1/accuracy of the shop's order count.
    """
    q = F.percentile_approx("total_price", [0.25, 0.5, 0.75, 0.95], accuracy)
    df = orders.where(F.col("total_price").isNotNull()).groupBy("shop_id").agg(
        F.count("*").alias("order_count"), q.alias("q"))
    return df.select("shop_id", "order_count",
                     *[F.col("q")[i].cast(DecimalType(18, 2)).alias(name)
                       for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def product_daily_stats(products: DataFrame) -> DataFrame:
    """Daily product rollup per shop: rows and mean price bounds."""
    df = products.where(F.col("created_at").isNotNull()).withColumn("date", F.to_date("created_at"))
    return df.groupBy("shop_id", "date").agg(
        F.count("*").alias("product_count"), _mean("min_price").alias("avg_min_price"),
        _mean("max_price").alias("avg_max_price"))


def order_daily_stats(orders: DataFrame) -> DataFrame:
    """Daily order rollup per shop over all dates, with the BI export's measures."""
    return order_daily_facts(order_days(orders))


def subscription_daily_stats(subscriptions: DataFrame) -> DataFrame:
    """Daily subscription rollup per shop: rows, new subscriptions, recurring revenue."""
    df = subscriptions.where(F.col("created_at").isNotNull()).withColumn("date", F.to_date("created_at"))
    return df.groupBy("shop_id", "date").agg(
        F.count("*").alias("subscription_count"),
        F.count(F.when(F.col("type") == "subscription_created", 1)).alias("new_subscriptions"),
        _recurring().alias("recurring_revenue"))


def busiest_shop(df: DataFrame) -> str | None:
    """The shop with the most rows (smallest id on ties): a default report subject.

    Only one aggregated row reaches the driver.
    """
    row = (df.where(F.col("shop_id").isNotNull()).groupBy("shop_id").count()
           .orderBy(F.col("count").desc(), F.col("shop_id")).limit(1).collect())
    return row[0]["shop_id"] if row else None


def shop_dashboard(orders: DataFrame, products: DataFrame, subscriptions: DataFrame, as_of, days: int) -> DataFrame:
    """Key figures per shop, from the current state of its orders, products and subscriptions.

    Every entity gives one row with its share of each figure, so that one
    aggregate combines all three before the shuffle.
    """
    first_day = F.date_sub(F.lit(as_of).cast("date"), days)
    recent = F.to_date("created_at") >= first_day
    active = F.col("status") == "active"
    shares = {"recent_orders": "bigint", "recent_revenue": "decimal(18,2)", "active_subscriptions": "bigint",
              "recurring_revenue": "decimal(28,2)", "active_products": "bigint"}

    def of(rows: DataFrame, **figures: F.Column) -> DataFrame:
        return rows.where(F.col("shop_id").isNotNull()).select(
            "shop_id", *[F.coalesce(figures.get(c, F.lit(None)).cast(kind), F.lit(0).cast(kind)).alias(c) for c, kind in shares.items()])

    rows = (of(orders, recent_orders=F.when(recent, 1), recent_revenue=F.when(recent, F.col("total_price")))
            .union(of(subscriptions, active_subscriptions=F.when(active, 1), recurring_revenue=F.when(active, F.col("price") * F.col("quantity"))))
            .union(of(products, active_products=F.when(active, 1))))
    totals = {"recent_revenue": "decimal(28,2)", "recurring_revenue": "decimal(38,2)"}
    return rows.groupBy("shop_id").agg(*[F.sum(c).cast(totals.get(c, "bigint")).alias(c) for c in shares])


def product_sales(order_lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per shop, month, product and currency.

    Every line of an order counts, also a repeated one; an order counts once
    for each of its products. Unreadable quantities and amounts add nothing.
    """
    lines = (order_lines.where(F.col("created_at").isNotNull())
             .select("shop_id", F.trunc("created_at", "month").alias("month"), "currency", "order_id", F.explode("lines").alias("line")))
    return (lines.groupBy("shop_id", "month", F.col("line.product_id").alias("product_id"), "currency")
            .agg(F.count_distinct("order_id").alias("order_count"), F.coalesce(F.sum("line.quantity"), F.lit(0)).alias("units_sold"),
                 F.coalesce(F.sum("line.total"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


#: Days and months in each billing interval.
BILLING_STEPS = {"day": (1, 0), "week": (7, 0), "month": (0, 1), "year": (0, 12)}


def upcoming_billings(subscriptions: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Payments that each shop can expect on each of the ``days`` days from ``as_of`` on.

    ``subscriptions`` holds each one's latest version. An active subscription is
    billed at its next billing date and then at every interval, counted from
    that date: the 31st becomes the last day of a shorter month, but stays the
    31st in longer ones. Without a known interval only the first date counts.
    """
    start = F.to_date(F.lit(as_of))
    last = F.date_add(start, days - 1)
    step_days, step_months = (F.coalesce(*[F.when(F.col("interval") == name, F.lit(step[i]).cast("long") * F.col("interval_count"))
                                           for name, step in BILLING_STEPS.items()]) for i in (0, 1))
    first = F.to_date("next_billing_date").alias("first")
    active = (subscriptions.where((F.col("status") == "active") & F.col("next_billing_date").isNotNull())
              .select("shop_id", "currency", "price", "quantity", first, step_days.alias("step_days"), step_months.alias("step_months")))
    monthly = F.col("step_months") > 0
    step = F.when(monthly, F.col("step_months")).when(F.col("step_days") > 0, F.col("step_days"))

    def steps_to(day):
        months = (F.year(day) - F.year("first")) * 12 + F.month(day) - F.month("first")
        return F.when(monthly, months).otherwise(F.date_diff(day, F.col("first"))) / step

    # The numbers of the billings that can lie in the period.
    low = F.coalesce(F.greatest(F.ceil(steps_to(start)), F.lit(0)), F.lit(0))
    high = F.coalesce(F.floor(steps_to(last)), F.lit(0))
    billed = active.select("*", step.alias("step"), F.explode(F.when(low <= high, F.sequence(low, high))).alias("n"))
    gone = F.coalesce(F.col("n") * F.col("step"), F.lit(0)).cast("int")
    date = F.when(monthly, F.add_months("first", gone)).otherwise(F.date_add("first", gone))
    return (billed.withColumn("date", date).where(F.col("date").between(start, last)).groupBy("shop_id", "date", "currency")
            .agg(F.count("*").alias("billing_count"), F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(38,2)").alias("amount")))
