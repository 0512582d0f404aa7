"""Date and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text without a zone read as UTC; unreadable text gives NULL."""
    return text.try_cast(TimestampType())


def event_month(ts: Column) -> Column:
    """The month of a timestamp as ``year * 100 + month``."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(day), "month")
