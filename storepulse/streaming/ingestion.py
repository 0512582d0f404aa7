"""Continuous ingestion: parse, flatten, route and store each message once.

Each micro-batch is parsed with the declared payload schema, redeliveries are
dropped with watermark-bounded state, and every route's rows are written to
its table under partitions (month, stream_id, batch_id). A replayed batch
overwrites its own partitions, so a restart after a failure neither loses nor
repeats rows. A stream with a new checkpoint counts its batches from 0 again:
its id keeps them apart, and messages that an earlier stream has stored are
left out.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.messages import DEFAULT_ROUTES, UNROUTED, Route, parse_messages, route_messages, with_digest
from storepulse.sources.sinks import overwrite_partitions, stage
from storepulse.sources.versions import replace_partitions
from storepulse.streaming.common import drop_redeliveries, ensure_table, message_stream, run_available

ENTITY_PARTITIONS = ["month", "stream_id", "batch_id"]
#: About how many messages one task writes: fewer make many small files, more make long tasks.
MESSAGES_PER_TASK = 50_000


def _without_stored(rows: DataFrame, table: str, time_column: str, stream_id: str, repeated: bool) -> DataFrame:
    """The rows whose message no other stream has stored; reads only the rows' months of the table.

    A ``repeated`` batch may lie in a merged partition of its own stream, too.
    """
    elsewhere = F.col("stream_id") != stream_id
    others = rows.sparkSession.table(table).where(elsewhere | (F.col("batch_id") < 0) if repeated else elsewhere)
    if others.isEmpty():
        return rows
    months = [r[0] for r in rows.select("month").distinct().collect()]
    keys = ["routing_key", time_column, "payload_digest"]
    known = others.where(F.coalesce("month", F.lit(0)).isin([m or 0 for m in months])).select(*[F.col(k).alias(f"_{k}") for k in keys])
    return rows.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")


def _month_col(df: DataFrame, name: str) -> DataFrame:
    if name == UNROUTED:
        src = F.col("event_timestamp")
    else:
        src = F.coalesce(F.col("created_at"), F.col("published_at"))
    return df.withColumn("month", F.date_format(src, "yyyyMM").cast("int"))


def write_routed_batch(parsed: DataFrame, batch_id: int, database: str, routes=DEFAULT_ROUTES,
                       dedupe: bool = True, stream_id: str = "batch", repeated: bool = True) -> dict:
    """Writes one batch of parsed messages to the route tables; returns row counts.

    ``dedupe=False`` when the batch is already free of redeliveries. Writing a
    batch of the same stream and number again replaces it, or adds nothing if
    its rows have been merged with others since; ``repeated=False`` when it
    can't have been written before.
    """
    spark = parsed.sparkSession
    parsed = parsed.persist()
    counts = {}
    try:
        messages = parsed.count()
        if not messages:
            return {name: 0 for name in [r.name for r in routes] + [UNROUTED]}
        tables = route_messages(parsed, routes, keep_keys=True, dedupe=dedupe)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

        def write(name: str, rows: DataFrame) -> tuple[str, int]:
            out = (_month_col(rows, name).withColumn("ingested_at", F.current_timestamp())
                   .withColumn("stream_id", F.lit(stream_id)).withColumn("batch_id", F.lit(batch_id).cast("long")))
            table = f"{database}.{name}"
            ensure_table(out, table, ENTITY_PARTITIONS)
            new = _without_stored(out, table, "event_timestamp" if name == UNROUTED else "published_at", stream_id, repeated)
            # The rows kept are written before the table's partitions are replaced, as they were found by reading it.
            out = new if new is out else stage(new, f"ingest-{name}")
            # A batch may touch many months: each task writes few of them, and a large month is written by several tasks.
            out = out.repartitionByRange(1 + messages // MESSAGES_PER_TASK, "month", "payload_digest")
            obs = Observation(f"{name}_{batch_id}_{uuid.uuid4().hex[:8]}")
            overwrite_partitions(out.observe(obs, F.count(F.lit(1)).alias("rows")), table)
            return name, obs.get.get("rows", 0)

        # The route tables are independent: their jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            counts = dict(pool.map(lambda item: write(*item), tables.items()))
    finally:
        parsed.unpersist()
    return counts


def ingest_messages(spark: SparkSession, folder: str, database: str, checkpoint: str,
                    file_glob: str | None = None, ttl: str = "1 day", routes=DEFAULT_ROUTES,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    processing_time: str = "30 seconds"):
    """Starts the ingestion stream; with ``available_now`` waits until the folder is drained.

    Returns the streaming query. Row counts per destination of each batch are
    attached to the query's progress through the batch writer's log.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stream = message_stream(spark, folder, file_glob, max_files_per_trigger)
    # Redeliveries are dropped on (routing key, publish time, payload digest)
    # before parsing, so the JSON is parsed after the dedupe's shuffle, spread
    # over all of its partitions, and only once per distinct message.
    parsed = parse_messages(drop_redeliveries(with_digest(stream), ttl))
    batch_counts: list[dict] = []

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Spark names the stream by an id that its checkpoint keeps.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Only the first batch after a start can be a repeated one.
        counts = write_routed_batch(df, batch_id, database, routes, dedupe=False, stream_id=stream_id, repeated=not batch_counts)
        batch_counts.append({"batch_id": batch_id, **counts})

    writer = parsed.writeStream.foreachBatch(on_batch)
    if available_now:
        q = run_available(writer, checkpoint)
    else:
        q = writer.option("checkpointLocation", checkpoint).trigger(processingTime=processing_time).start()
    q.batch_counts = batch_counts
    return q


def replay_unrouted(spark: SparkSession, database: str, route: Route) -> DataFrame:
    """Moves the stored messages that a new route takes from the catch-all to the route's table.

    Returns that table. The messages are written first, without those that it
    already holds, and then the catch-all's partitions without them replace the
    old ones, all at once. A run after a stop so finishes the move and neither
    loses nor repeats a message; with nothing left to move nothing changes.
    """
    stored = spark.table(f"{database}.{UNROUTED}")
    taken = F.coalesce(F.col("event_type").isin(*route.types), F.lit(False))
    moved = stage(stored.where(taken), "replay-moved")
    messages = moved.select("routing_key", F.col("event_data").alias("payload"), F.col("event_timestamp").alias("published_at"), "payload_digest")
    write_routed_batch(parse_messages(messages), 0, database, (route,), dedupe=False, stream_id=f"replay-{uuid.uuid4().hex}")
    partitions = moved.select(*ENTITY_PARTITIONS).distinct()
    touched = [r.asDict() for r in partitions.collect()]
    if touched:
        same = [stored[c].eqNullSafe(partitions[c]) for c in ENTITY_PARTITIONS]
        replace_partitions(stage(stored.where(~taken).join(partitions, same, "left_semi"), "replay-left"), f"{database}.{UNROUTED}", touched)
    return spark.table(f"{database}.{route.name}")


def ingested_destinations(spark: SparkSession, database: str) -> DataFrame:
    """One row per stored message: destination, shop, type, entity id, publish time."""
    parts = []
    for name, id_col in (("products", "product_id"), ("orders", "order_id"),
                         ("subscriptions", "subscription_id")):
        t = f"{database}.{name}"
        if spark.catalog.tableExists(t):
            parts.append(spark.table(t).select(F.lit(name).alias("destination"), "shop_id",
                                               F.col("type").alias("event_type"),
                                               F.col(id_col).alias("entity_id"), "published_at"))
    t = f"{database}.{UNROUTED}"
    if spark.catalog.tableExists(t):
        parts.append(spark.table(t).select(F.lit(UNROUTED).alias("destination"), "shop_id", "event_type",
                                           "entity_id", F.col("event_timestamp").alias("published_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingested_keys(spark: SparkSession, database: str) -> DataFrame:
    """Message keys of every stored row across the four tables."""
    parts = []
    for name in ("products", "orders", "subscriptions"):
        t = f"{database}.{name}"
        if spark.catalog.tableExists(t):
            parts.append(spark.table(t).select("routing_key", "published_at", "payload_digest"))
    t = f"{database}.{UNROUTED}"
    if spark.catalog.tableExists(t):
        parts.append(spark.table(t).select("routing_key", F.col("event_timestamp").alias("published_at"),
                                           "payload_digest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
