"""Stateful streaming jobs: redelivery filter, shop revenue, message rates,
and current-state tables maintained by merging each new version."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storepulse.operators.messages import (
    CURRENT_ORDER_COLUMNS, CURRENT_PRODUCT_COLUMNS, CURRENT_SUBSCRIPTION_COLUMNS, destination,
    entity_rows, flatten_orders, latest_version, parse_messages, with_digest,
)
from storepulse.sources.sinks import overwrite_partitions, stage
from storepulse.streaming.common import (
    drop_redeliveries, ensure_table, message_stream, run_available, upsert_by_key,
)


KEPT_MESSAGES = "routing_key string, payload string, published_at timestamp, payload_digest string, month date, stream_id string, batch_id long"


def dedupe_message_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                          file_glob: str | None = None, ttl: str = "300 seconds") -> None:
    """Writes the stream without redeliveries to Parquet at ``output``.

    A repeat of a routing key and payload published within ``ttl`` of a kept
    one is dropped; messages without a publishing time are repeats of one
    another. Messages may arrive in any order, and none is dropped for being
    late: what was kept is read from the output itself, from the months around
    the batch's times only. A batch that is written again replaces itself, so
    restarts neither lose nor repeat a message.
    """
    spark.createDataFrame([], KEPT_MESSAGES).write.mode("ignore").parquet(output)
    span = F.expr(f"INTERVAL {ttl}")
    key = ["routing_key", "payload_digest"]

    def free(times: Column, at: Column) -> Column:
        return ~F.exists(times, lambda t: t.eqNullSafe(at) | t.between(at - span, at + span))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = stage(with_digest(batch).distinct(), "dedupe-batch")
        times = rows.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("published_at"))).alias("new"))
        # The months that lie within the span of a message; those without a time have no month.
        first, last = (F.trunc(at, "month") for at in (F.col("published_at") - span, F.col("published_at") + span))
        near = [r[0] for r in rows.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).distinct().collect()]
        stored = (spark.read.schema(KEPT_MESSAGES).parquet(output)
                  .where((F.col("month").isin(near) | F.col("month").isNull()) & ((F.col("stream_id") != stream_id) | (F.col("batch_id") != batch_id)))
                  .groupBy(*key).agg(F.collect_list(F.struct("published_at")).alias("old")))
        known = F.transform(F.coalesce("old", F.array().cast("array<struct<published_at: timestamp>>")), lambda x: x["published_at"])
        kept = F.aggregate("new", F.struct(known.alias("all"), F.array().cast("array<timestamp>").alias("new")), lambda seen, x: F.when(
            free(seen["all"], x["published_at"]),
            F.struct(F.array_append(seen["all"], x["published_at"]).alias("all"), F.array_append(seen["new"], x["published_at"]).alias("new"))).otherwise(seen))
        first = (times.join(stored, [times[k].eqNullSafe(stored[k]) for k in key], "left")
                 .select(*[times[k].alias(f"k_{k}") for k in key], F.explode(kept["new"]).alias("k_published_at")))
        new = rows.join(first, [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in [*key, "published_at"]], "left_semi")
        (new.withColumn("month", F.trunc("published_at", "month")).withColumn("stream_id", F.lit(stream_id)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "stream_id", "batch_id").parquet(output))

    run_available(message_stream(spark, folder, file_glob).writeStream.foreachBatch(on_batch), checkpoint)


def shop_revenue_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        file_glob: str | None = None, ttl: str = "1 day") -> None:
    """Maintains order count and revenue per shop and UTC day of ``created_at``.

    The running totals live in the aggregation state (no watermark on the
    grouping, so late orders still update their old day); each micro-batch's
    changed rows replace the stored ones.
    """
    parsed = drop_redeliveries(parse_messages(message_stream(spark, folder, file_glob)), ttl)
    orders = flatten_orders(parsed, keep_keys=True, dedupe=False)
    agg = (orders.where(F.col("created_at").isNotNull())
           .groupBy("shop_id", F.to_date("created_at").alias("date"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("total_price").cast(DecimalType(28, 2)).alias("total_revenue")))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("month", F.date_format("date", "yyyyMM").cast("int"))
        upsert_by_key(rows, table, ["shop_id", "date"], "month")

    run_available(agg.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)


def message_rate_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        file_glob: str | None = None, ttl: str = "1 day") -> None:
    """Maintains distinct messages per publishing hour, shop and destination."""
    parsed = drop_redeliveries(parse_messages(message_stream(spark, folder, file_glob)), ttl)
    agg = (parsed.groupBy(F.date_trunc("hour", "published_at").alias("hour"),
                          F.col("msg.shop_id").alias("shop_id"),
                          destination(F.col("msg.type")).alias("destination"))
           .agg(F.count(F.lit(1)).alias("message_count")))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("day", F.to_date("hour"))
        upsert_by_key(rows, table, ["hour", "shop_id", "destination"], "day")

    run_available(agg.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)


ORDER_STATE = CURRENT_ORDER_COLUMNS + ["type", "published_at"]
PRODUCT_STATE = CURRENT_PRODUCT_COLUMNS + ["type", "published_at"]
SUBSCRIPTION_STATE = CURRENT_SUBSCRIPTION_COLUMNS + ["type", "published_at"]


def merge_latest(batch: DataFrame, table: str, id_col: str, columns: list[str], buckets: int = 64) -> None:
    """Merges new versions into a current-state table.

    The table is partitioned by a hash bucket of (shop, id). Only buckets the
    batch touches are read, combined with the new versions, reduced to the
    latest version per key and overwritten. Earlier or repeated versions
    change nothing, so replays and any arrival order give the same table.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("shop_id", id_col), F.lit(buckets)).cast("int")
    latest = latest_version(batch.select(*columns), id_col, columns).withColumn("bucket", bucket)
    ensure_table(latest, table, ["bucket"])
    latest = stage(latest, "merge-batch")
    touched = [r[0] for r in latest.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = spark.table(table).where(F.col("bucket").isin(touched))
    combined = stored.unionByName(latest.select(*stored.columns))
    merged = latest_version(combined.drop("bucket"), id_col, columns).withColumn("bucket", bucket)
    overwrite_partitions(stage(merged, "merge-merged"), table)
    spark.catalog.refreshTable(table)


def entity_state_stream(spark: SparkSession, folder: str, database: str, checkpoint: str,
                        file_glob: str | None = None, buckets: int = 64) -> None:
    """Keeps current orders, products and subscriptions up to date from the stream."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    parsed = parse_messages(message_stream(spark, folder, file_glob))
    # Only the columns that the three tables store, not the messages.
    rows = entity_rows(parsed, {"orders": ORDER_STATE, "products": PRODUCT_STATE, "subscriptions": SUBSCRIPTION_STATE})

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Each merge reads its own entity's columns of the stored batch, in tasks of bounded size however large the parts are in which the messages came.
        df = stage(df, "state-batch")
        if df.isEmpty():
            return
        merges = [(df.where(F.col(name).isNotNull()).select(f"{name}.*"), f"{database}.current_{name}", id_col, columns)
                  for name, id_col, columns in (("orders", "order_id", ORDER_STATE), ("products", "product_id", PRODUCT_STATE),
                                                ("subscriptions", "subscription_id", SUBSCRIPTION_STATE))]
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # The three tables are independent: their merges run side by side.
        with ThreadPoolExecutor(max_workers=len(merges)) as pool:
            list(pool.map(lambda m: merge_latest(*m, buckets), merges))

    run_available(rows.writeStream.foreachBatch(on_batch), checkpoint)
