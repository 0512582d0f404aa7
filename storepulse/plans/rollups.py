"""Stored daily rollups, refreshed by month.

New input names the months it touches (a late message updates an old date);
only those months are recomputed from the entity rows and replaced, all at once.
The stored table therefore always equals a full recomputation, and a stop leaves
it as it was or as it should be.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from storepulse.operators.reports import shop_dashboard
from storepulse.sources.sinks import stage
from storepulse.sources.versions import create_versioned_table, replace_partitions, replace_table


def _month(col) -> F.Column:
    return F.date_format(F.col(col), "yyyyMM").cast("int")


def touched_months(new_rows: DataFrame, time_col: str = "created_at") -> list[int]:
    """Distinct months of the new rows (one small row per month reaches the driver)."""
    rows = new_rows.where(F.col(time_col).isNotNull()).select(_month(time_col).alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows)


def refresh_rollup(spark: SparkSession, table: str, rows: DataFrame,
                   compute: Callable[[DataFrame], DataFrame], new_rows: DataFrame | None = None,
                   time_col: str = "created_at") -> DataFrame:
    """Recomputes the months touched by ``new_rows`` (all months when None).

    ``rows`` holds every entity row; ``compute`` turns rows into the rollup
    with a ``date`` column. The table is partitioned by ``month``.
    """
    src = rows
    if new_rows is not None:
        months = touched_months(new_rows, time_col)
        if not months:
            return spark.table(table) if spark.catalog.tableExists(table) else compute(rows.limit(0))
        src = rows.where(_month(time_col).isin(months))
        if "month" in rows.columns and time_col == "created_at":
            # Stored entity tables are partitioned by this month: others aren't read.
            src = src.where(F.col("month").isin(months))
    out = compute(src).withColumn("month", F.date_format(F.col("date").cast(DateType()), "yyyyMM").cast("int"))
    out = stage(out, "rollup")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    create_versioned_table(spark, table, columns, ["month"])
    replaced = {r["month"] for r in out.select("month").distinct().collect()}
    if new_rows is None:
        replaced |= {r["month"] for r in spark.table(table).select("month").distinct().collect()}
    replace_partitions(out, table, [{"month": month} for month in replaced])
    return spark.table(table).drop("month")


def refresh_shop_dashboard(spark: SparkSession, database: str, table: str, as_of, days: int = 30) -> DataFrame:
    """Replaces the stored dashboard as a whole, from the current-state tables in ``database``."""
    current = [spark.table(f"{database}.current_{name}") for name in ("orders", "products", "subscriptions")]
    replace_table(shop_dashboard(*current, as_of, days), table)
    return spark.table(table)
