"""Small hand-built operational tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storepulse.sources.schemas import OPERATIONAL_SCHEMAS
from storepulse.sources.tables import StoreTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def tables(spark, **rows) -> StoreTables:
    """A StoreTables whose tables hold the given rows (dicts); others are empty."""
    frames = {}
    for name, schema in OPERATIONAL_SCHEMAS.items():
        data = rows.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        frames[name] = spark.createDataFrame(tuples, schema)
    return StoreTables(spark, None, frames)


NAME_FIRST = '[{"name"=>"one_off", "value"=>"true"}]'
VALUE_FIRST = '[{"value"=>"true", "name"=>"one_off"}]'
