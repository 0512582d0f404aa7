"""Copying the user table: once with deduplication, or by an id cursor.

The cursor is stored in a small append-only catalog table (one row per
advance); the current cursor is the largest stored value for the job. It is
stored only after the rows have been written, and never when there are none, so
a stop between the two steps repeats rows instead of losing them, and the
target's anti-join makes the repeat harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.users import dedupe_users, normalize_users, reshape_users, users_json
from storepulse.session import ensure_checkpoint_dir
from storepulse.sources.sinks import publish_json, write_table
from storepulse.sources.tables import StoreTables

USER_COPY_COLUMNS = ["id", "name", "email", "event_id"]


def create_user_copy(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, name STRING, email STRING, event_id STRING) "
              f"USING parquet")
    return table


def create_cursor_table(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (job STRING, cursor BIGINT, stored_at TIMESTAMP) USING parquet")
    return table


def read_cursor(spark: SparkSession, table: str, job: str, default: int = 0) -> int:
    create_cursor_table(spark, table)
    row = spark.table(table).where(F.col("job") == job).agg(F.max("cursor").alias("c")).first()
    return default if row is None or row["c"] is None else int(row["c"])


def store_cursor(spark: SparkSession, table: str, job: str, cursor: int) -> None:
    (spark.createDataFrame([(job, int(cursor))], "job string, cursor bigint")
     .withColumn("stored_at", F.current_timestamp()).write.insertInto(table))


def copy_users_dedup(users: DataFrame, target: str) -> DataFrame:
    """Copies one row per user id not yet in ``target``; returns the rows added.

    The new rows are staged first, so the returned rows are exactly the ones
    appended.
    """
    spark = users.sparkSession
    create_user_copy(spark, target)
    existing = spark.table(target).select(F.col("id").alias("_have"))
    new = (normalize_users(dedupe_users(users))
           .join(existing, F.col("id") == F.col("_have"), "left_anti"))
    ensure_checkpoint_dir(spark)
    staged = new.checkpoint(eager=True)
    staged.select(*USER_COPY_COLUMNS).write.insertInto(target)
    return staged


def copy_users_by_cursor(users: DataFrame, target: str, cursor_table: str, job: str = "users_keyset_copy",
                         start: int = 0) -> int:
    """Copies the users above the stored cursor in one pass; returns how many ids were above it.

    Rows are deduplicated by id; ids already in the target are skipped. The
    cursor moves to the largest id read, after the write.
    """
    spark = users.sparkSession
    create_user_copy(spark, target)
    new, bound = _above_cursor(users, read_cursor(spark, cursor_table, job, start))
    if bound is None:
        return 0
    rows = dedupe_users(new)
    existing = spark.table(target).select(F.col("id").alias("_have"))
    missing = normalize_users(rows).join(existing, F.col("id") == F.col("_have"), "left_anti")
    missing.select(*USER_COPY_COLUMNS).write.insertInto(target)
    store_cursor(spark, cursor_table, job, bound)
    return rows.count()


def publish_users_by_cursor(users: DataFrame, targets: dict[str, str], cursor_table: str,
                            job: str = "users_keyset_publish", start: int = 0) -> int:
    """Publishes reshaped user rows above the cursor as JSON to every target, in one pass.

    Returns the number of rows. The cursor is stored after every target has
    received them; a run that stops before sends the same batch again, which
    replaces the first delivery.
    """
    spark = users.sparkSession
    cursor = read_cursor(spark, cursor_table, job, start)
    new, bound = _above_cursor(users, cursor)
    if bound is None:
        return 0
    publish_json(_json_bodies(new), targets, batch=f"after-{cursor}")
    store_cursor(spark, cursor_table, job, bound)
    return new.count()


def _above_cursor(users: DataFrame, cursor: int) -> tuple[DataFrame, int | None]:
    """The rows above the cursor, read once and kept for the run, and their largest id."""
    ensure_checkpoint_dir(users.sparkSession)
    new = users.where(F.col("id") > cursor).checkpoint(eager=True)
    return new, new.agg(F.max("id")).first()[0]


def _json_bodies(users: DataFrame) -> DataFrame:
    body = reshape_users(users).select(F.to_json(F.struct("user_id", "full_name", "contact", "fetched_at")).alias("json"))
    return body.checkpoint(eager=True)  # every target gets the same fetch time


PUBLISHED_USER_SCHEMA = "user_id bigint, full_name string, contact struct<email:string>, fetched_at timestamp"


def read_published_users(spark: SparkSession, path: str) -> DataFrame:
    """Reads one subscriber's delivered JSON back into rows."""
    return (spark.read.text(path)
            .select(F.from_json("value", PUBLISHED_USER_SCHEMA).alias("u")).select("u.*"))


def republish_users(users: DataFrame, targets: dict[str, str], after: int, up_to: int) -> None:
    """Sends the rows with ids above ``after``, up to ``up_to``, again, replacing the delivery
    that began there (for a subscriber that lost it)."""
    rows = users.where((F.col("id") > after) & (F.col("id") <= up_to))
    publish_json(_json_bodies(rows), targets, batch=f"after-{after}")


__all__ = ["copy_users_dedup", "copy_users_by_cursor", "publish_users_by_cursor", "users_json",
           "read_published_users"]


def load_query(t: StoreTables, sql: str, args: dict, target: str, columns: list[str]) -> None:
    """Appends chosen columns of a parameterised query's result to an existing table.

    Columns go by name; those of the target that aren't listed stay null. A
    placeholder without a value, or a column that the result or the target
    lacks, raises an error before anything is written.
    """
    write_table(t.query(sql, args), columns, target)
