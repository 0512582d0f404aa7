"""Delivery checks: did every message land in exactly one table?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["routing_key", "published_at", "payload_digest"]


def reconcile(expected_keys: DataFrame, received_keys: DataFrame) -> DataFrame:
    """One row: expected, received, missing, extra, ok.

    Both sides are key columns (routing key, publish time, payload digest);
    ``expected_keys`` is distinct. Counts come from one aggregate over a
    full outer join on the key, so nothing is collected but the counts.
    """
    exp = expected_keys.select(*KEY).withColumn("_e", F.lit(1))
    rec = received_keys.select(*KEY).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_r"))
    cond = [exp[k].eqNullSafe(rec[k]) for k in KEY]
    j = exp.join(rec, cond, "full_outer")
    agg = j.agg(F.sum(F.coalesce(F.col("_e"), F.lit(0))).alias("expected"),
                F.sum(F.coalesce(F.col("_r"), F.lit(0))).alias("received"),
                F.sum(F.when(F.col("_e").isNotNull() & F.col("_r").isNull(), 1).otherwise(0)).alias("missing"))
    agg = agg.select(F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                     F.coalesce("received", F.lit(0)).cast("long").alias("received"),
                     F.coalesce("missing", F.lit(0)).cast("long").alias("missing"))
    extra = (F.col("received") - (F.col("expected") - F.col("missing"))).alias("extra")
    return agg.select("expected", "received", "missing", extra).withColumn(
        "ok", (F.col("missing") == 0) & (F.col("extra") == 0))
