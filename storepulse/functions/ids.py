"""Deterministic event identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "::"


def event_id(*parts: Column) -> Column:
    """Lower-case MD5 hex of the non-NULL parts joined by ``::``.

    Timestamps are hashed as their text in the session time zone (UTC),
    with trailing zeros of the fraction dropped.
    """
    return F.md5(F.concat_ws(ID_SEPARATOR, *[p.cast("string") for p in parts]))
