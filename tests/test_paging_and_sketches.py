"""Positions and pages against brute force; sketch accuracy against exact counts."""

import random

from pyspark.sql import functions as F

from storepulse.operators import messages as M
from storepulse.operators import reports as R
from storepulse.operators.paging import keyset_page, offset_page, with_position
from storepulse.sources.tables import read_parquet_table


def test_positions_match_a_brute_force_sort(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"id{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "t int, id string")
    pos = with_position(df, [F.col("t").desc(), F.col("id")], num_partitions=5)
    got = sorted((r["position"], r["t"], r["id"]) for r in pos.collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(g[1], g[2]) for g in got] == want
    assert [g[0] for g in got] == list(range(1, 701))


def test_consecutive_pages_neither_repeat_nor_skip(spark):
    df = spark.createDataFrame([(i % 7, f"e{i}") for i in range(103)], "t int, event_id string")
    pos = with_position(df, [F.col("t").desc(), F.col("event_id")], num_partitions=3)
    seen = []
    for page in range(6):
        seen += [r["event_id"] for r in offset_page(pos, page, 20).collect()]
    assert sorted(seen) == sorted(f"e{i}" for i in range(103))
    assert offset_page(pos, 9, 20).count() == 0


def test_keyset_pages_keep_ids_whole(spark):
    rows = [(i // 3, f"n{i}") for i in range(30)] + [(4, "again")]
    df = spark.createDataFrame(rows, "id long, name string")
    page = keyset_page(df, "id", 2, 2).collect()
    assert sorted({r["id"] for r in page}) == [3, 4]
    assert len(page) == 7 and {r["next_after"] for r in page} == {4}
    assert keyset_page(df, "id", 100, 2).count() == 0


def test_approximate_distinct_products_within_bounds(spark, sf001):
    products = M.flatten_products(M.parse_messages(read_parquet_table(spark, sf001, "shop_messages")))
    approx = R.approx_product_popularity(products)
    exact = products.groupBy("shop_id", "product_type").agg(F.count_distinct("product_id").alias("exact"))
    j = approx.join(exact, [approx.shop_id.eqNullSafe(exact.shop_id),
                            approx.product_type.eqNullSafe(exact.product_type)]).collect()
    assert j
    for r in j:
        if r["exact"] < 100:
            assert r["approx_unique_products"] == r["exact"]
        else:
            assert abs(r["approx_unique_products"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_rank_within_one_percent(spark, sf001):
    orders = M.flatten_orders(M.parse_messages(read_parquet_table(spark, sf001, "shop_messages")))
    q = {r["shop_id"]: r for r in R.order_value_quantiles(orders).collect()}
    values = {}
    for r in orders.where("total_price IS NOT NULL").select("shop_id", "total_price").collect():
        values.setdefault(r["shop_id"], []).append(r["total_price"])
    for shop, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[shop]["order_count"] == n
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            target = max(1, int(-(-p * n // 1)))
            lo, hi = vals.index(q[shop][col]) + 1, n - vals[::-1].index(q[shop][col])
            assert lo - max(1, 0.01 * n) - 1 <= target <= hi + max(1, 0.01 * n) + 1


def test_page_keys_match_brute_force_over_many_partitions(spark):
    from storepulse.operators.paging import page_keys

    rng = random.Random(3)
    ids = [rng.randint(0, 300) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(11)
    distinct = sorted({i for i in ids if i is not None})
    for after, size in [(0, 25), (150, 7), (299, 25), (400, 3)]:
        want = [i for i in distinct if i > after][:size]
        assert page_keys(df, "id", after, size) == want
