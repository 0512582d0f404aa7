"""Replication queries over the user table.

Copies and publications write into a new database (and new subscriber folders)
in the shared folder and return what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import users as U
from storepulse.operators.paging import keyset_page as _keyset_page
from storepulse.plans import replication as P
from storepulse.queries.common import users
from storepulse.session import run_database, run_dir


def keyset_page(spark: SparkSession, data_dir: str, after: int = 0, size: int = 25) -> DataFrame:
    return _keyset_page(users(spark, data_dir), "id", after, size)


def normalize_users(spark, data_dir):
    return U.normalize_users(users(spark, data_dir))


def reshape_users(spark, data_dir):
    return U.reshape_users(users(spark, data_dir))


def publish_users_json(spark, data_dir, subscribers=("queue_a",)):
    return U.users_json(users(spark, data_dir), subscribers)


def users_copy_dedup(spark, data_dir):
    db = run_database(spark, "users_copy")
    P.copy_users_dedup(users(spark, data_dir), f"{db}.users")
    return spark.table(f"{db}.users")


def users_keyset_copy(spark, data_dir, cursor: int = 0):
    db = run_database(spark, "users_keyset")
    P.copy_users_by_cursor(users(spark, data_dir), f"{db}.users", f"{db}.cursors", start=cursor)
    return spark.table(f"{db}.users")


def users_keyset_publish(spark, data_dir, cursor: int = 0, subscribers=("queue_a",)):
    base = run_dir(spark, "users_publish")
    targets = {s: f"{base}/{s}" for s in subscribers}
    db = run_database(spark, "users_publish")
    if not P.publish_users_by_cursor(users(spark, data_dir), targets, f"{db}.cursors", start=cursor):
        return spark.createDataFrame([], P.PUBLISHED_USER_SCHEMA)
    return P.read_published_users(spark, targets[subscribers[0]])
