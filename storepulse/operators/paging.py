"""Ordering, numbering and paging of large results, and load marks.

Positions over a whole table are computed without a single-partition window:
rows are range-partitioned and sorted, each partition's size is counted (one
small row per partition reaches the driver), and a row's position is its
partition's offset plus its index within the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.lifecycle import branch_of


def with_position(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                  name: str = "position") -> DataFrame:
    """Adds a 1-based position in ``order`` (which must be a total order).

    The sorted rows are staged in the shared folder together with their
    partition id and index, in one pass, so both later steps see the same
    assignment.
    """
    from storepulse.sources.sinks import stage

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = stage(ordered, "positions")
    counts = {r["_pid"]: r["count"] for r in ordered.groupBy("_pid").count().collect()}
    pids = sorted(counts)
    offsets = dict(zip(pids, [0] + list(accumulate(counts[p] for p in pids))[:-1]))
    mapping = F.create_map(*[x for p in pids for x in (F.lit(p), F.lit(offsets[p]))]) if pids else None
    if mapping is None:
        return ordered.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    local = F.col("_mid") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    pos = (mapping[F.col("_pid")] + local + F.lit(1)).cast("long")
    return ordered.withColumn(name, pos).drop("_pid", "_mid")


def newest_first(df: DataFrame) -> list[Column]:
    """The log's browsing order: newest first, event id ascending on ties."""
    return [F.col("event_time").desc_nulls_last(), F.col("event_id").asc_nulls_last()]


def event_timeline(log_rows: DataFrame) -> DataFrame:
    """Every log row with its position in newest-first order."""
    return with_position(log_rows, newest_first(log_rows))


def offset_page(positioned: DataFrame, page: int = 0, size: int = 2500, name: str = "position") -> DataFrame:
    """One numbered page (0-based) of positioned rows; empty past the end.

    Positions are unique, so consecutive pages never repeat or skip a row.
    """
    lo = page * size + 1
    hi = (page + 1) * size
    return positioned.where((F.col(name) >= lo) & (F.col(name) <= hi))


def _smallest_distinct_per_partition(key: str, size: int):
    import numpy as np

    def run(batches):
        best = None
        for b in batches:
            vals = b[key].dropna().to_numpy()
            best = np.unique(vals if best is None else np.concatenate([best, vals]))[:size]
        if best is not None and len(best):
            import pandas as pd

            yield pd.DataFrame({key: best})

    return run


def page_keys(df: DataFrame, key: str = "id", after=0, size: int = 25) -> list:
    """The ``size`` smallest distinct keys above ``after``.

    Each partition first keeps only its own ``size`` smallest distinct keys
    (the global ones are among them), so at most ``size`` keys per partition
    are shuffled, whatever the table's size; the filter reaches the scan.
    Only the final ``size`` keys reach the driver.
    """
    keys = df.where(F.col(key) > F.lit(after)).select(key)
    local = keys.mapInPandas(_smallest_distinct_per_partition(key, size), keys.schema)
    rows = local.distinct().orderBy(key).limit(size).collect()
    return [r[0] for r in rows]


def keyset_page(df: DataFrame, key: str = "id", after=0, size: int = 25) -> DataFrame:
    """Rows whose key is among the ``size`` smallest distinct keys above ``after``.

    Pages end between keys, so one key never spans two pages. ``next_after``
    is the largest key returned; the key list is pushed into the scan.
    """
    keys = page_keys(df, key, after, size)
    dtype = df.schema[key].dataType
    if not keys:
        return df.where(F.lit(False)).withColumn("next_after", F.lit(None).cast(dtype))
    return df.where(F.col(key).isin(keys)).withColumn("next_after", F.lit(max(keys)).cast(dtype))


def high_water_marks(log_rows: DataFrame) -> DataFrame:
    """Latest stored event time per tenant and load branch."""
    return (log_rows.groupBy("tenant_id", branch_of(F.col("event_type"), F.col("revenue_type")).alias("branch"))
            .agg(F.max("event_time").alias("event_time")))
