"""Reading the store's operational tables with declared schemas.

Tables come from Parquet folders or files (``read_parquet_table``) or from a
relational database over JDBC (``read_jdbc_table``), partitioned on a numeric
key so that one scan is spread over many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.schemas import OPERATIONAL_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table stored as ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(OPERATIONAL_SCHEMAS[name]).parquet(table_path(base, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Scan a database table in parallel ranges of a numeric key.

    Filters and column selections applied to the result are pushed into the
    generated SQL, so only the needed rows and columns cross the network.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def store_from_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
                    table_names: dict[str, str] | None = None) -> "StoreTables":
    """Operational tables read from a relational database.

    ``partitioning`` maps a table to (column, lower, upper, partitions) for a
    parallel range scan; ``table_names`` maps our names to the database's.
    Only the declared columns are selected, so filters and projections of
    later steps reach the generated SQL.
    """
    frames = {}
    for name, schema in OPERATIONAL_SCHEMAS.items():
        if name in ("shop_messages", "user_accounts"):
            continue
        part = (partitioning or {}).get(name)
        kwargs = {}
        if part:
            kwargs = dict(partition_column=part[0], lower_bound=part[1], upper_bound=part[2],
                          num_partitions=part[3])
        df = read_jdbc_table(spark, url, (table_names or {}).get(name, name), properties=properties, **kwargs)
        frames[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return StoreTables(spark, None, frames)


@dataclass
class StoreTables:
    """Lazily loaded operational tables of one store.

    Either give a folder of Parquet tables or pass DataFrames directly (for
    JDBC sources or tests) through ``frames``.
    """

    spark: SparkSession
    base: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    derived: dict[str, DataFrame] = field(default_factory=dict)

    def memo(self, name: str, build) -> DataFrame:
        """A DataFrame derived from these tables, built once and reused."""
        if name not in self.derived:
            self.derived[name] = build()
        return self.derived[name]

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.base is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_parquet_table(self.spark, self.base, name)
        return self.frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @property
    def line_items(self) -> DataFrame:
        return self.table("line_items")

    @property
    def links(self) -> DataFrame:
        return self.table("subscription_orders")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def policies(self) -> DataFrame:
        return self.table("billing_policies")

    @property
    def plans(self) -> DataFrame:
        return self.table("selling_plans")

    @property
    def transitions(self) -> DataFrame:
        return self.table("subscription_transitions")

    @property
    def counters(self) -> DataFrame:
        return self.table("dunning_counters")

    @property
    def subscription_lines(self) -> DataFrame:
        return self.table("subscription_lines")

    def query(self, sql: str, args: dict | None = None) -> DataFrame:
        """The result of a query over these tables, which it finds as temporary views by their names.

        Values for its named placeholders (``:name``) are bound as data, never
        as part of the query. A placeholder without a value is an error.
        """
        for name in OPERATIONAL_SCHEMAS:
            if re.search(rf"\b{name}\b", sql):
                self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(sql, args=args or {})
