"""Per-shop views over the entity tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHOP_ID = re.compile(r"^[A-Za-z0-9_]+$")


def create_tenant_views(spark: SparkSession, shop_id: str, products: DataFrame, orders: DataFrame,
                        subscriptions: DataFrame) -> DataFrame:
    """Registers ``shop_{id}_products``, ``_orders`` and ``_subscriptions``.

    The id must be letters, digits and underscores; otherwise nothing is
    created. Returns one row per view with its row count, all counted in one
    job.
    """
    if not isinstance(shop_id, str) or not _SHOP_ID.match(shop_id):
        raise ValueError(f"invalid shop id: {shop_id!r}")
    frames = {"products": products, "orders": orders, "subscriptions": subscriptions}
    counts = None
    for kind, df in frames.items():
        name = f"shop_{shop_id}_{kind}"
        view = df.where(F.col("shop_id") == shop_id)
        view.createOrReplaceTempView(name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
