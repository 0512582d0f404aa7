"""Missing and dangling references between the operational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.sinks import stage
from storepulse.sources.tables import StoreTables
from storepulse.sources.versions import replace_table

#: By table: its columns that refer to another table's id.
REFERENCES = {
    "shipments": {"order_id": "shop_orders"}, "line_items": {"order_id": "shop_orders"},
    "subscription_orders": {"order_id": "shop_orders", "subscription_id": "subscriptions"},
    "subscriptions": {"origin_order_id": "shop_orders", "customer_id": "shop_customers"},
    "billing_policies": {"subscription_id": "subscriptions", "selling_plan_id": "selling_plans"},
    "subscription_transitions": {"subscription_id": "subscriptions"}, "dunning_counters": {"subscription_id": "subscriptions"},
    "subscription_lines": {"subscription_id": "subscriptions"}, "shop_orders": {"customer_id": "shop_customers"},
}


def audit_references(t: StoreTables, quarantine: str) -> DataFrame:
    """How many rows each reference has, and how many are null or name no row.

    All references are checked in one join against the ids of all tables. Rows
    that share a value are counted before it, so a value that very many rows
    name takes one row there. Every row with a dangling reference goes to the
    table ``quarantine``, as JSON with the reference's name; each audit replaces
    that table as a whole.
    """
    def counted(table: str, column: str, target: str) -> DataFrame:
        return (t.table(table).groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("n"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target"), "value", "n"))

    listed = [(table, column, target) for table, columns in REFERENCES.items() for column, target in columns.items()]
    values = reduce(DataFrame.union, [counted(*reference) for reference in listed])
    targets = sorted({target for _, _, target in listed})
    ids = reduce(DataFrame.union, [t.table(name).select(F.lit(name).alias("target"), F.col("id").cast("string").alias("value")) for name in targets])
    found = values.join(ids.distinct().withColumn("found", F.lit(True)), ["target", "value"], "left")
    wrong = stage(found.groupBy("table_name", "column_name", F.when(F.col("found").isNull(), F.col("value")).alias("value"),
                                (F.col("value").isNotNull() & F.col("found").isNull()).alias("dangling"), F.col("value").isNull().alias("missing"))
                  .agg(F.sum("n").alias("n")), "references")

    def dangling_rows(table: str, column: str) -> DataFrame:
        # Dangling values are few as a rule: Spark then sends them to the table's scan instead of moving the table.
        own = wrong.where(F.col("dangling") & (F.col("table_name") == table) & (F.col("column_name") == column)).select(F.col("value").alias("dangling"))
        rows = t.table(table)
        return (rows.join(own, F.col(column).cast("string") == F.col("dangling"), "left_semi")
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.to_json(F.struct(*rows.columns)).alias("row")))

    replace_table(reduce(DataFrame.union, [dangling_rows(table, column) for table, column, _ in listed]), quarantine)
    all_references = t.spark.createDataFrame([(table, column) for table, column, _ in listed], "table_name string, column_name string")

    def total(condition: F.Column | None = None) -> F.Column:
        n = F.col("n") if condition is None else F.when(condition, F.col("n"))
        return F.coalesce(F.sum(n), F.lit(0).cast("long"))

    return all_references.join(wrong, ["table_name", "column_name"], "left").groupBy("table_name", "column_name").agg(
        total().alias("row_count"), total(F.col("missing")).alias("missing_count"), total(F.col("dangling")).alias("dangling_count"))
