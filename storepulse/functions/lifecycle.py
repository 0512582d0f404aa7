"""Business rules of the lifecycle events, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order tags that mark subscription orders.
RECURRING_TAG = "Subscription Recurring Order"
FIRST_TAG = "Subscription First Order"

# Days per billing unit; units are matched case-sensitively.
DAYS_PER_UNIT = {"DAY": 1, "WEEK": 7, "MONTH": 30, "YEAR": 365}
DEFAULT_INTERVAL_DAYS = 30


def revenue_type(tags: Column, linked_subscription: Column | None = None) -> Column:
    """``recurring`` or ``first`` from the order tags.

    With ``linked_subscription`` given, an untagged order without a linked
    subscription is ``onetime``; an untagged linked order stays NULL.
    """
    expr = (F.when(F.array_contains(tags, RECURRING_TAG), F.lit("recurring"))
            .when(F.array_contains(tags, FIRST_TAG), F.lit("first")))
    if linked_subscription is not None:
        expr = expr.when(linked_subscription.isNull(), F.lit("onetime"))
    return expr


def interval_days(unit: Column, frequency: Column) -> Column:
    """Billing interval in days: frequency times the unit's days, else 30.

    A known unit with a NULL frequency gives NULL; an unknown or missing unit
    gives 30.
    """
    expr = None
    for name, days in DAYS_PER_UNIT.items():
        value = (frequency * F.lit(days)).cast("int")
        expr = F.when(unit == name, value) if expr is None else expr.when(unit == name, value)
    return expr.otherwise(F.lit(DEFAULT_INTERVAL_DAYS))
