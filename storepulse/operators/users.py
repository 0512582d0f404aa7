"""User-table shaping for the replication jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_users(users: DataFrame) -> DataFrame:
    """Keeps id, name and email and adds ``event_id``, the id as decimal text."""
    return users.select("id", "name", "email", F.col("id").cast("string").alias("event_id"))


def reshape_users(users: DataFrame, fetched_at: Column | None = None) -> DataFrame:
    """``user_id``, upper-case ``full_name``, nested ``contact.email`` and ``fetched_at``.

    Upper-casing is full Unicode ('ß' becomes 'SS'); a NULL name or email
    becomes ''. ``fetched_at`` defaults to the query's start time, the same
    for every row.
    """
    return users.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.upper(F.col("name")), F.lit("")).alias("full_name"),
        F.struct(F.coalesce(F.col("email"), F.lit("")).alias("email")).alias("contact"),
        (fetched_at if fetched_at is not None else F.current_timestamp()).alias("fetched_at"))


def users_json(users: DataFrame, subscribers: Iterable[str] = ("queue_a",)) -> DataFrame:
    """One JSON text per user row and subscriber, NULL fields written as null.

    Keys are id, name, email, event_id in that order.
    """
    subs = F.array(*[F.lit(s) for s in subscribers])
    body = F.to_json(F.struct("id", "name", "email", F.col("id").cast("string").alias("event_id")),
                     {"ignoreNullFields": "false"})
    return users.select(F.explode(subs).alias("subscriber"), "id", body.alias("json"))


def dedupe_users(users: DataFrame) -> DataFrame:
    """One row per non-NULL id: the smallest (name, email) pair, NULLs last.

    A partial aggregate, so an id repeated many times combines map-side.
    """
    pick = F.min(F.struct(F.col("name").isNull().alias("k1"), F.col("name"),
                          F.col("email").isNull().alias("k2"), F.col("email")))
    return (users.where(F.col("id").isNotNull()).groupBy("id").agg(pick.alias("p"))
            .select("id", F.col("p.name").alias("name"), F.col("p.email").alias("email")))
