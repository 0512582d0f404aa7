"""Merging the small files that continuous ingestion leaves in its tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.messages import DEFAULT_ROUTES, UNROUTED
from storepulse.sources.versions import current_table, replace_partitions
from storepulse.streaming.ingestion import ENTITY_PARTITIONS

#: The stream that merged rows of several streams belong to.
SEVERAL_STREAMS = "merged"


def _files(spark: SparkSession, table: str) -> DataFrame:
    """The table's data files with their partition, size and number of rows, without reading a column."""
    rows = spark.table(current_table(spark, table)).select(*ENTITY_PARTITIONS, "_metadata.file_path", "_metadata.file_size")
    return rows.groupBy(*ENTITY_PARTITIONS, "file_path", "file_size").agg(F.count("*").alias("row_count"))


def compact_table(spark: SparkSession, table: str, min_size: int) -> None:
    """Leaves each month of an ingested table at most one file smaller than ``min_size`` bytes.

    Only the partitions with small files are written again, and only in months
    with two or more such files. A merged partition has a batch number below 0,
    by which ingestion knows it when a stop makes it repeat a batch. All months
    change at once, and the old files stay for those who still read them.
    Nothing may be written to the table meanwhile.
    """
    while True:
        small = F.col("file_size") < min_size
        parts = (_files(spark, table).groupBy(*ENTITY_PARTITIONS)
                 .agg(F.sum("file_size").alias("size"), F.count_if(small).alias("small_files")))
        lowest = min(parts.agg(F.min("batch_id")).first()[0] or 0, 0)
        parts = parts.where("small_files > 0")
        months = (parts.groupBy(F.col("month").alias("in_month"))
                  .agg(F.sum("small_files").alias("n"), F.sum("size").alias("total"), F.min("stream_id").alias("first"), F.max("stream_id").alias("last"))
                  .where("n > 1")
                  # Files of twice the size leave room for better compression.
                  .select("in_month", F.greatest(F.lit(1), F.floor(F.col("total") / (2 * min_size))).alias("files"),
                          F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(SEVERAL_STREAMS).alias("into")))
        chosen = (parts.join(months, F.col("month").eqNullSafe(F.col("in_month")))
                  .select(*[F.col(c).alias(f"old_{c}") for c in ENTITY_PARTITIONS], "files", "into").collect())
        if not chosen:
            return
        # The catalog names every partition that is replaced, so their list fits on the driver.
        replaced = spark.createDataFrame(chosen, "old_month int, old_stream_id string, old_batch_id long, files long, into string")
        stored = spark.table(current_table(spark, table))
        content = [c for c in stored.columns if c not in ENTITY_PARTITIONS]
        rows = (stored.join(replaced, F.col("month").eqNullSafe(F.col("old_month")) & (F.col("stream_id") == F.col("old_stream_id")) & (F.col("batch_id") == F.col("old_batch_id")))
                .repartition("month", F.pmod(F.xxhash64(*content), "files"))
                .withColumns({"stream_id": F.col("into"), "batch_id": F.lit(lowest - 1).cast("long")}))
        replace_partitions(rows, table, [{c: r[f"old_{c}"] for c in ENTITY_PARTITIONS} for r in chosen])


def compact_ingested_tables(spark: SparkSession, database: str, min_size: int = 64 << 20, routes=DEFAULT_ROUTES) -> DataFrame:
    """Compacts all tables of an ingestion; returns each one's number of rows and of files."""
    def compact(name: str) -> DataFrame:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            compact_table(spark, table, min_size)
            found = _files(spark, table).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), F.count("*").alias("file_count"))
        else:
            found = spark.range(1).select(F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("file_count"))
        return found.select(F.lit(name).alias("table_name"), "row_count", "file_count")

    names = [route.name for route in routes] + [UNROUTED]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return reduce(DataFrame.union, pool.map(compact, names))
