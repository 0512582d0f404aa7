"""Writers: the partitioned event log, rollup tables, entity tables, JSON delivery.

Tables live in the Spark catalog. Partitions of the event log and of stored
reports are replaced by a new version of the table, those of ingested tables
with ``INSERT OVERWRITE``; the library itself never deletes files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, StringType

from storepulse.session import run_dir
from storepulse.sources.schemas import EVENT_FIELDS
from storepulse.sources.versions import create_versioned_table, current_table, replace_partitions

# Sort order inside the log's files: rows of one tenant and time range sit
# together, so Parquet statistics skip most row groups for time-bounded reads.
LOG_PARTITIONS = ["tenant_id", "event_month"]
LOG_RANGES = ["tenant_id", "event_month", "event_time", "event_id"]
LOG_SORT = ["tenant_id", "event_month", "event_time", "event_type", "subscription_id", "event_id"]


def stage(df: DataFrame, label: str) -> DataFrame:
    """Writes rows to a new folder under the shared folder and reads them back.

    The write runs the plan once; the result no longer depends on its inputs
    (lineage is cut), so later steps and retries read exactly these rows.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ddl(fields) -> str:
    return ", ".join(f"`{name}` {dtype.simpleString()}" for name, dtype in fields)


def create_event_log(spark: SparkSession, table: str) -> str:
    """Creates the event log if absent: Parquet, partitioned by tenant and month."""
    fields = list(EVENT_FIELDS) + [("event_month", IntegerType())]
    create_versioned_table(spark, table, _ddl(fields), LOG_PARTITIONS)
    return table


def create_rejected_log(spark: SparkSession, table: str) -> str:
    """Creates the quarantine table for rejected event rows, partitioned by tenant."""
    fields = list(EVENT_FIELDS) + [("event_month", IntegerType()), ("rejected_reason", StringType())]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(fields)}) USING parquet PARTITIONED BY (tenant_id)")
    return table


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append_sorted(df: DataFrame, table: str, sort_cols: list[str], range_cols: list[str],
                  num_partitions: int | None = None) -> None:
    """Appends rows to a partitioned table, range-partitioned and sorted.

    Range partitioning on (partition columns, time, id) splits one hot
    tenant-month over many tasks and files instead of one, even when many
    rows share a timestamp.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = table_columns(spark, table)
    (df.repartitionByRange(n, *range_cols).sortWithinPartitions(*sort_cols)
     .select(*cols).write.insertInto(current_table(spark, table)))


def append_event_log(df: DataFrame, table: str, num_partitions: int | None = None) -> None:
    """Appends conformed rows to the event log in its sort order."""
    append_sorted(df, table, LOG_SORT, LOG_RANGES, num_partitions)


def replace_log_months(df: DataFrame, table: str, replaced: Iterable[tuple[str, int]]) -> None:
    """Makes the given tenants' months of the event log hold exactly ``df``, all at once."""
    rows = df.repartitionByRange(*LOG_RANGES).sortWithinPartitions(*LOG_SORT)
    replace_partitions(rows, table, [dict(zip(LOG_PARTITIONS, spec, strict=True)) for spec in replaced])


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replaces exactly the partitions present in ``df`` (dynamic overwrite)."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) != "dynamic":
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*table_columns(spark, table)).write.insertInto(current_table(spark, table), overwrite=True)


def write_table(df: DataFrame, columns: list[str], target: str, mode: str = "append",
                jdbc_url: str | None = None, batch_size: int = 30000, properties: dict | None = None) -> None:
    """Writes chosen columns to a catalog table, or over JDBC in batches.

    Rows are appended by name: the columns' order doesn't matter, and columns
    of the target that aren't listed stay null. A column that the rows or the
    target lack is an error, raised before anything is written.
    """
    if missing := [c for c in columns if c not in df.columns]:
        raise ValueError(f"the rows have no columns {missing}")
    out = df.select(*columns)
    if jdbc_url:
        writer = (out.write.format("jdbc").option("url", jdbc_url).option("dbtable", target)
                  .option("batchsize", str(batch_size)).mode(mode))
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
    elif mode == "append":
        schema = df.sparkSession.table(target).schema
        if missing := [c for c in columns if c not in schema.names]:
            raise ValueError(f"{target} has no columns {missing}")
        out.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.insertInto(target)
    else:
        out.write.mode(mode).saveAsTable(target)


def publish_json(df: DataFrame, targets: dict[str, str], json_col: str = "json", batch: str | None = None) -> None:
    """Delivers each row's JSON text to every subscriber's folder.

    With ``batch`` given, the rows land in the partition ``batch=<batch>`` of
    each folder and replace it, so delivering the same batch again after a
    failure leaves one copy. Give a persisted or staged DataFrame so the
    source is read once.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for _, path in targets.items():
        out = df.select(F.col(json_col).alias("value"))
        if batch is None:
            out.write.mode("append").text(path)
        else:
            out.withColumn("batch", F.lit(str(batch))).write.partitionBy("batch").mode("overwrite").text(path)
