"""Shared loading helpers for the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.messages import parse_messages
from storepulse.session import prepare
from storepulse.sources.tables import StoreTables, read_parquet_table


def store(spark: SparkSession, data_dir: str) -> StoreTables:
    prepare(spark)
    return StoreTables(spark, data_dir)


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_parquet_table(spark, data_dir, "shop_messages")


def parsed_messages(spark: SparkSession, data_dir: str, schema=None) -> DataFrame:
    """Parsed messages; ``schema`` narrows the payload fields read."""
    raw = raw_messages(spark, data_dir)
    return parse_messages(raw) if schema is None else parse_messages(raw, schema)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_parquet_table(spark, data_dir, "user_accounts")


def busiest_message_shop(parsed: DataFrame) -> str | None:
    """The shop with the most parsed messages (smallest id on ties)."""
    from pyspark.sql import functions as F

    from storepulse.operators.reports import busiest_shop

    return busiest_shop(parsed.where(F.col("parse_ok")).select(F.col("msg.shop_id").alias("shop_id")))


def busiest_shop_of(spark: SparkSession, data_dir: str) -> str | None:
    from storepulse.sources.schemas import ENVELOPE_PAYLOAD

    return busiest_message_shop(parsed_messages(spark, data_dir, ENVELOPE_PAYLOAD))
