"""Tables whose partitions are replaced all at once.

A versioned table is a view with the table's name over the table that holds
the current version. A change writes only the partitions that it replaces, to a
new table; all others join that table by their location, without a copy. Then
the view is switched. A stop before the switch leaves the old version, a stop
after it the new one, and both are whole. Earlier versions stay in the catalog,
as later ones share their files.

Appended rows go to the current version. A partition that two versions share
shows them in both.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CURRENT = "storepulse.current"
#: How the catalog names the partition of null values.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def create_versioned_table(spark: SparkSession, name: str, columns: str, partitioned_by: Iterable[str]) -> None:
    """Creates the table, empty, unless there is one of this name."""
    if not spark.catalog.tableExists(name):
        first = _new_name(name)
        spark.sql(f"CREATE TABLE {first} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitioned_by)})")
        _switch(spark, name, first)


def current_table(spark: SparkSession, name: str) -> str:
    """The table that holds the current version, to append to; a plain table is its own."""
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == CURRENT), name)


def replace_partitions(rows: DataFrame, name: str, replaced: Iterable[dict]) -> None:
    """Makes the partitions ``replaced`` hold exactly ``rows``; those without rows are gone.

    Partitions are given by the values of all their columns. ``rows`` must lie
    in these partitions. They may be read from the current version, whose files stay.
    """
    spark = rows.sparkSession
    old, new = current_table(spark, name), _new_name(name)
    spark.sql(f"CREATE TABLE {new} LIKE {old} USING parquet")
    rows.select(*spark.table(new).columns).write.insertInto(new)
    gone = {tuple(sorted((k, NO_VALUE if v is None else str(v)) for k, v in spec.items())) for spec in replaced}
    shared = []
    for row in spark.sql(f"SHOW PARTITIONS {old}").collect():
        spec = {k: unquote(v) for k, v in (part.split("=", 1) for part in row[0].split("/"))}
        if tuple(sorted(spec.items())) not in gone:
            partition = "PARTITION (" + ", ".join(f"{k} = {'NULL' if v == NO_VALUE else sql_text(v)}" for k, v in spec.items()) + ")"
            # The partition's own location comes before that of the table.
            about = spark.sql(f"DESCRIBE EXTENDED {old} {partition}").collect()
            location = next(r["data_type"] for r in about if r["col_name"] == "Location")
            shared.append(f"{partition} LOCATION {sql_text(location)}")
    if shared:
        spark.sql(f"ALTER TABLE {new} ADD {' '.join(shared)}")
    _switch(spark, name, new)


def replace_table(rows: DataFrame, name: str) -> None:
    """Makes the table hold exactly ``rows``, and creates it if it is absent."""
    new = _new_name(name)
    rows.write.format("parquet").saveAsTable(new)
    _switch(rows.sparkSession, name, new)


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _new_name(name: str) -> str:
    return f"{name}_v{uuid.uuid4().hex[:12]}"


def _switch(spark: SparkSession, name: str, table: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{CURRENT}' = '{table}') AS SELECT * FROM {table}")
