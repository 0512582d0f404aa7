"""Hand-computed cases for message parsing, flattening, routing and reports."""

import datetime as dt
import json

from pyspark.sql import functions as F

from storepulse.operators import messages as M
from storepulse.operators import reports as R
from tests.builders import ts


def _msgs(spark, payloads):
    rows = [(f"shop_1.{i}", p, ts(f"2025-09-0{1 + i % 9} 00:00:00")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "routing_key string, payload string, published_at timestamp")


def _order(i, total, created="2025-09-05T10:00:00", typ="order_created", shop="shop_1"):
    return json.dumps({"type": typ, "id": f"o{i}", "shop_id": shop, "created_at": created, "updated_at": created,
                       "total_price": {"amount": total, "currency": "USD"}, "line_items": [{"id": "l"}]})


def test_products_without_variants_and_float_noise(spark):
    p = [json.dumps({"type": "product_created", "id": "p1", "shop_id": "s", "variants": []}),
         json.dumps({"type": "product_created", "id": "p2", "shop_id": "s", "tags": ["a", "b"],
                     "variants": [{"price": {"amount": "59.970000000000006", "currency": "EUR"}},
                                  {"price": {"amount": "10.005", "currency": "USD"}}]})]
    rows = {r["product_id"]: r for r in M.flatten_products(M.parse_messages(_msgs(spark, p))).collect()}
    assert rows["p1"]["variants_count"] == 0 and rows["p1"]["min_price"] is None and rows["p1"]["currency"] is None
    assert str(rows["p2"]["max_price"]) == "59.97" and str(rows["p2"]["min_price"]) == "10.01"
    assert rows["p2"]["currency"] == "EUR" and rows["p2"]["tags"] == "a,b"


def test_unknown_type_and_broken_json_go_to_catch_all(spark):
    p = [json.dumps({"type": "refund_created", "id": "r", "shop_id": "s"}), '{"type": "order_created", "id": "x',
         json.dumps({"id": "n", "shop_id": "s"}), _order(1, "10.00")]
    routed = M.route_messages(M.parse_messages(_msgs(spark, p)))
    assert routed["orders"].count() == 1
    un = routed[M.UNROUTED].collect()
    assert len(un) == 3 and sorted(str(r["shop_id"]) for r in un) == ["None", "s", "s"]


def test_redelivered_message_counts_once(spark):
    df = _msgs(spark, [_order(1, "10.00")])
    twice = df.unionByName(df)
    assert M.flatten_orders(M.parse_messages(twice)).count() == 1


def test_created_and_updated_versions_both_count(spark):
    p = [_order(1, "10.00"), _order(1, "10.00", typ="order_updated")]
    orders = M.flatten_orders(M.parse_messages(_msgs(spark, p)))
    row = R.top_shops(orders, "2025-09-30").first()
    assert str(row["total_revenue"]) == "20.00" and row["order_count"] == 2


def test_recent_window_and_growth(spark):
    p = [_order(1, "5.00", created="2025-08-31T12:00:00"), _order(2, "7.00", created="2025-08-30T12:00:00"),
         _order(3, "0.00", created="2025-08-15T00:00:00"), _order(4, "3.00", created="2025-09-10T00:00:00")]
    orders = M.flatten_orders(M.parse_messages(_msgs(spark, p)))
    dates = sorted(str(r["date"]) for r in R.revenue_by_shop(orders, "2025-09-30", 30).collect())
    assert dates == ["2025-08-31", "2025-09-10"]
    g = R.monthly_growth(orders, "2025-09-30").first()
    assert abs(g["growth_percentage"] - (3 - 12) / 12 * 100) < 1e-9
    zero = M.flatten_orders(M.parse_messages(_msgs(spark, [_order(3, "0.00", created="2025-08-15T00:00:00"),
                                                            _order(4, "3.00", created="2025-09-10T00:00:00")])))
    assert R.monthly_growth(zero, "2025-09-30").first()["growth_percentage"] is None
    only_now = M.flatten_orders(M.parse_messages(_msgs(spark, [_order(4, "3.00", created="2025-09-10T00:00:00")])))
    assert R.monthly_growth(only_now, "2025-09-30").count() == 0


def test_weeks_start_on_sunday(spark):
    subs = [json.dumps({"type": "subscription_created", "id": f"s{i}", "shop_id": "x", "created_at": d})
            for i, d in enumerate(["2025-09-06T10:00:00", "2025-09-07T10:00:00"])]
    s = M.flatten_subscriptions(M.parse_messages(_msgs(spark, subs)))
    got = sorted(str(r["week"]) for r in R.weekly_subscriptions(s, "x").collect())
    assert got == ["2025-08-31", "2025-09-07"]


def test_current_version_prefers_later_update_then_updated_type(spark):
    same = "2025-09-05T10:00:00"
    p = [_order(1, "10.00", created=same), _order(1, "11.00", created=same, typ="order_updated")]
    df = _msgs(spark, p).withColumn("published_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(
        dt.datetime(2025, 9, 5, tzinfo=dt.timezone.utc)))
    cur = M.current_orders(M.flatten_orders(M.parse_messages(df))).collect()
    assert len(cur) == 1 and str(cur[0]["total_price"]) == "11.00"


def test_explode_batches_flattens_one_level_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, [[{"a": 1}, None], None, [{"a": 2}]])], "k int, b array<array<struct<a:int>>>")
    got = sorted(r["record"]["a"] for r in M.explode_batches(df, "b").collect())
    assert got == [1, 2]


def test_a_new_route_takes_its_types_out_of_the_catch_all(spark):
    from pyspark.sql import functions as F

    def flatten_refunds(parsed, keep_keys=False, dedupe=True):
        df = parsed.where(F.col("parse_ok") & (F.col("msg.type") == "refund_created")).select(
            F.col("msg.shop_id").alias("shop_id"), F.col("msg.id").alias("refund_id"), "published_at",
            "routing_key", "payload_digest")
        df = df.dropDuplicates(["routing_key", "published_at", "payload_digest"]) if dedupe else df
        return df if keep_keys else df.drop("routing_key", "payload_digest")

    routes = M.DEFAULT_ROUTES + (M.Route("refunds", ("refund_created",), flatten_refunds),)
    p = [json.dumps({"type": "refund_created", "id": "r1", "shop_id": "s"}), _order(1, "1.00")]
    out = M.route_messages(M.parse_messages(_msgs(spark, p)), routes)
    assert out["refunds"].count() == 1 and out[M.UNROUTED].count() == 0 and out["orders"].count() == 1


def test_first_per_key_keeps_the_first_row_in_order(spark):
    from pyspark.sql import functions as F

    from storepulse.operators.relational import first_per_key

    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, 9, "d")], "k int, v int, s string")
    got = {r["k"]: r["s"] for r in first_per_key(df, ["k"], [F.col("v").asc_nulls_last()]).collect()}
    assert got == {1: "c", 2: "d"}


def test_explode_batches_reads_json_pages(spark):
    from pyspark.sql.types import IntegerType, StructField, StructType

    rec = StructType([StructField("a", IntegerType())])
    df = spark.createDataFrame([('[[{"a": 1}, null], null, [{"a": 2}]]',), ('[]',)], "b string")
    got = sorted(r["record"]["a"] for r in M.explode_batches(df, "b", rec).collect())
    assert got == [1, 2]
    flat = spark.createDataFrame([('[{"a": 3}, null]',)], "b string")
    assert [r["record"]["a"] for r in M.explode_batches(flat, "b", rec, nested=False).collect()] == [3]


def test_parse_ok_means_json_object_and_odd_fields_are_null(spark):
    # Deliberately malformed payloads, made up for the test.
    order = '{"type":"order_created","id":"o1","shop_id":"s1","order_number":"5","total_price":%s,"tags":%s}'
    good = {order % ('{"amount":"10.00","number":10.0}', '["a"]'), order % ('"10.00"', '["a"]'), order % ('{"amount":"10.00"}', '"text"'), " {} ", '{"type":5}'}
    bad = {"", "  ", "[1]", '"text"', "5", "null", '{"type":"order_created"} trailing', '{"type":"order_cr'}
    rows = [("s1.order_created", p) for p in good | bad]
    raw = spark.createDataFrame(rows, "routing_key string, payload string").withColumn("published_at", F.lit("2025-01-01").cast("timestamp"))
    parsed = M.parse_messages(raw)
    assert {r.payload for r in parsed.where("parse_ok").collect()} == good
    orders = M.flatten_orders(parsed).collect()
    assert len(orders) == 3 and {r.order_id for r in orders} == {"o1"} and sum(r.total_price is None for r in orders) == 1
