"""Stream sources and idempotent micro-batch writers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.schemas import OPERATIONAL_SCHEMAS
from storepulse.sources.sinks import overwrite_partitions, stage
from storepulse.sources.versions import create_versioned_table

MESSAGE_KEY = ["routing_key", "published_at", "payload_digest"]


def binding_regex(binding: str) -> str:
    """A topic binding as a regular expression over ``"." + routing_key``.

    Keys are words separated by dots; ``*`` stands for exactly one word and
    ``#`` for zero or more words, as in topic exchanges.
    """
    tokens = {"*": r"\.[^.]+", "#": r"(?:\.[^.]+)*"}
    return "^" + "".join(tokens.get(w, r"\." + re.escape(w)) for w in binding.split(".")) + "$"


def with_binding(messages: DataFrame, binding: str = "#") -> DataFrame:
    """Keeps the messages whose routing key matches a topic binding."""
    if binding == "#":
        return messages
    return messages.where(F.concat(F.lit("."), F.col("routing_key")).rlike(binding_regex(binding)))


def message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, binding: str = "#") -> DataFrame:
    """Messages landing as Parquet files in ``folder``, as a stream.

    ``file_glob`` restricts which files of the folder are read; ``binding``
    which routing keys are taken (``#``: all).
    """
    reader = spark.readStream.schema(OPERATIONAL_SCHEMAS["shop_messages"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_binding(reader.parquet(folder), binding)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, binding: str = "#",
                         options: dict | None = None) -> DataFrame:
    """Messages from a Kafka topic as a stream, in the landing table's shape.

    The record key is the routing key, the value the JSON payload and the
    record timestamp the publish time. Needs the Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    messages = raw.select(F.col("key").cast("string").alias("routing_key"),
                          F.col("value").cast("string").alias("payload"),
                          F.col("timestamp").alias("published_at"))
    return with_binding(messages, binding)


def drop_redeliveries(parsed: DataFrame, ttl: str = "1 day") -> DataFrame:
    """Drops repeats of a message that arrive within ``ttl`` of its first copy.

    The watermark is on the time of arrival, which never goes back: a message
    published long before others is still new when it arrives and is kept.
    The state holds only keys (the payload enters as its digest).
    """
    arrived = parsed.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", ttl)
    return arrived.dropDuplicatesWithinWatermark(MESSAGE_KEY).drop("_arrived")


def ensure_table(df: DataFrame, table: str, partition_cols: list[str]) -> None:
    """Creates a versioned Parquet table with ``df``'s schema if absent (DDL only, no job)."""
    fields = [f for f in df.schema.fields if f.name not in partition_cols] + [df.schema[c] for c in partition_cols]
    create_versioned_table(df.sparkSession, table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), partition_cols)


def upsert_by_key(batch: DataFrame, table: str, keys: list[str], partition_col: str) -> None:
    """Replaces stored rows whose key appears in ``batch`` with the batch's rows.

    Only the partitions the batch touches are read and rewritten. ``batch``
    must hold at most one row per key and carry ``partition_col``, a function
    of the key.
    """
    spark = batch.sparkSession
    ensure_table(batch, table, [partition_col])
    batch = stage(batch, "upsert-batch")
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not parts:
        return
    stored = spark.table(table).where(F.col(partition_col).isin(parts))
    kept = stored.join(batch.select(*keys), [stored[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
    merged = stage(kept.unionByName(batch.select(*stored.columns)), "upsert-merged")
    overwrite_partitions(merged, table)
    spark.catalog.refreshTable(table)


def run_available(stream_writer, checkpoint: str):
    """Starts a writer with an ``availableNow`` trigger and waits until it has read everything."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
