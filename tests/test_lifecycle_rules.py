"""Hand-computed cases for the lifecycle event rules."""

import datetime as dt

from pyspark.sql import functions as F

from storepulse.functions.ids import event_id
from storepulse.operators import lifecycle as L
from storepulse.operators.relational import addon_totals, one_off_lines
from tests.builders import NAME_FIRST, VALUE_FIRST, money, tables, ts

T = "t1"
RECURRING = ["Subscription Recurring Order"]
FIRST = ["Subscription First Order"]


def _order(id_, tags=None, total=100, tax=8, state="paid", created="2025-09-10 10:00:00", **kw):
    row = dict(id=id_, customer_id="c1", created_at=ts(created), state=state, tags=tags,
               total_price=money(total), subtotal_price=money(total), total_tax=money(tax),
               source="web", currency="USD")
    row.update(kw)
    return row


def _rows(df, key="event_id"):
    return [r.asDict() for r in df.collect()]


def test_event_id_matches_known_digest(spark):
    df = spark.createDataFrame([(ts("2025-09-01 10:00:00.120"),)], "t timestamp")
    got = df.select(event_id(F.lit("t1"), F.col("t"), F.lit("order_created"), F.lit("onetime"),
                             F.lit(None).cast("string"), F.lit("o1")).alias("id")).first()["id"]
    assert got == "bab0fdf50e1b1eac505385f1cdfcc967"


def test_recurring_order_nets_tax_shipping_and_one_off_lines(spark):
    t = tables(spark,
               shop_orders=[_order(1, RECURRING)],
               shipments=[dict(id=10, order_id=1, total=money(5))],
               subscription_orders=[dict(order_id=1, subscription_id=7)],
               subscriptions=[dict(id=7, customer_id="c1", origin_order_id=1)],
               line_items=[dict(id=100, order_id=1, total=money(12), properties=NAME_FIRST,
                                updated_at=ts("2025-09-10 11:00:00"))])
    (row,) = _rows(L.order_created_events(t, T))
    assert (row["price_cents"], row["tax_cents"], row["shipping_cents"]) == (7500, 800, 500)
    assert row["revenue_type"] == "recurring" and row["subscription_id"] == "7"
    (addon,) = _rows(L.addon_line_item_events(t, T))
    assert addon["price_cents"] == 1200 and addon["revenue_type"] == "addon"


def test_first_order_keeps_one_off_lines_in_price(spark):
    t = tables(spark, shop_orders=[_order(1, FIRST)], shipments=[dict(id=10, order_id=1, total=money(5))],
               line_items=[dict(id=100, order_id=1, total=money(12), properties=NAME_FIRST,
                                updated_at=ts("2025-09-10 11:00:00"))])
    (row,) = _rows(L.order_created_events(t, T))
    assert row["price_cents"] == 8700


def test_addon_lines_at_same_instant_share_an_id_and_highest_price_survives(spark):
    same = ts("2025-09-10 11:00:00")
    t = tables(spark, shop_orders=[_order(1, RECURRING)],
               line_items=[dict(id=100, order_id=1, total=money(12), properties=NAME_FIRST, updated_at=same),
                           dict(id=101, order_id=1, total=money(7), properties=VALUE_FIRST, updated_at=same)])
    rows = _rows(L.addon_line_item_events(t, T))
    assert len({r["event_id"] for r in rows}) == 1 and len(rows) == 2
    (kept,) = _rows(L.event_log_dedupe(L.addon_line_item_events(t, T)))
    assert kept["price_cents"] == 1200


def test_order_states(spark):
    t = tables(spark, shop_orders=[_order(1, state="refunded"), _order(2, state="cancelled"),
                                   _order(3, state=None)])
    assert [r["event_id"] is not None for r in _rows(L.order_created_events(t, T))] == [True]
    assert _rows(L.order_created_events(t, T))[0]["price_cents"] == 9200
    assert _rows(L.order_created_subtotal_events(t, T)) == []


def test_revenue_type_rules_and_conform_default(spark):
    t = tables(spark,
               shop_orders=[_order(1, RECURRING + FIRST), _order(2, None), _order(3, [])],
               subscription_orders=[dict(order_id=3, subscription_id=9)])
    rows = _rows(L.order_created_events(t, T))
    assert sorted(r["revenue_type"] or "NULL" for r in rows) == ["NULL", "onetime", "recurring"]
    by_sub = {r["subscription_id"]: r["revenue_type"] for r in rows}
    assert by_sub["9"] is None
    conformed = _rows(L.conform_events(L.order_created_events(t, T)).where("subscription_id = '9'"))
    assert conformed[0]["revenue_type"] == "recurring" and conformed[0]["rejected_reason"] is None


def test_cents_round_half_away_and_null_tax_zeroes_price(spark):
    t = tables(spark, shop_orders=[_order(1, tax=1.005), _order(2, tax=None)])
    rows = sorted(_rows(L.order_created_events(t, T)), key=lambda r: r["tax_cents"])
    assert [r["tax_cents"] for r in rows] == [0, 101]
    assert rows[0]["price_cents"] == 0


def test_interval_days(spark):
    subs = [dict(id=i, customer_id="c", origin_order_id=i) for i in range(1, 5)]
    pol = [dict(id=1, subscription_id=1, interval="WEEK", frequency=2),
           dict(id=2, subscription_id=2, interval="week", frequency=2),
           dict(id=3, subscription_id=4, interval="DAY", frequency=None)]
    t = tables(spark, shop_orders=[_order(i, created=f"2025-09-1{i} 10:00:00") for i in range(1, 5)],
               subscription_orders=[dict(order_id=i, subscription_id=i) for i in range(1, 5)],
               subscriptions=subs, billing_policies=pol)
    got = {r["subscription_id"]: r["interval_days"] for r in _rows(L.order_created_events(t, T))}
    assert got == {"1": 14, "2": 30, "3": 30, "4": None}


def test_one_off_spellings_and_deleted_lines(spark):
    deleted = ts("2025-09-01 00:00:00")
    li = [dict(id=1, order_id=1, total=money(1), properties=NAME_FIRST, deleted_at=deleted),
          dict(id=2, order_id=1, total=money(1), properties=VALUE_FIRST, deleted_at=deleted),
          dict(id=3, order_id=1, total=money(1), properties='[{"name"=>"oneXoff", "value"=>"true"}]'),
          dict(id=4, order_id=1, total=money(1), properties=None)]
    t = tables(spark, line_items=li)
    assert [r["id"] for r in one_off_lines(t.line_items).collect()] == [2]
    assert one_off_lines(t.line_items, strict_deleted=True).count() == 0
    assert addon_totals(t.line_items).first()["total"] == money(1)


def test_several_shipments_keep_smallest(spark):
    t = tables(spark, shop_orders=[_order(1)], shipments=[dict(id=1, order_id=1, total=money(5)),
                                                          dict(id=2, order_id=1, total=money(20))])
    (row,) = _rows(L.order_created_events(t, T))
    assert row["shipping_cents"] == 500


def test_negative_price_is_rejected(spark):
    t = tables(spark, shop_orders=[_order(1, total=3, tax=1)], shipments=[dict(id=1, order_id=1, total=money(5))])
    (row,) = _rows(L.conform_events(L.order_created_events(t, T)))
    assert row["price_cents"] == -300 and row["rejected_reason"] == "negative price_cents"


def _sub_world(spark, transitions=(), counters=()):
    return tables(spark, shop_orders=[_order(1)],
                  subscriptions=[dict(id=7, customer_id="c1", origin_order_id=1, created_at=ts("2025-09-01 00:00:00"),
                                      cancellation_reason=None, source="app", currency_code="CAD")],
                  subscription_transitions=list(transitions), dunning_counters=list(counters))


def test_resume_and_reactivate_need_the_transition_exactly_ten_keys_earlier(spark):
    def tr(i, sub, key, state):
        return dict(id=i, subscription_id=sub, to_state=state, sort_key=key,
                    created_at=ts(f"2025-09-0{key // 10} 00:00:00"))
    rows = [tr(1, 7, 20, "paused"), tr(2, 7, 30, "active")]
    got = [r["event_type"] for r in _rows(L.sub_resumed_reactivated_events(_sub_world(spark, rows), T))]
    assert got == ["sub_resumed"]
    got = [r["event_type"] for r in _rows(L.sub_resumed_reactivated_events(
        _sub_world(spark, [tr(1, 7, 20, "cancelled"), tr(2, 7, 30, "active")]), T))]
    assert got == ["sub_reactivated"]
    assert _rows(L.sub_resumed_reactivated_events(_sub_world(spark, [tr(1, 7, 20, "skipped"), tr(2, 7, 30, "active")]), T)) == []
    assert _rows(L.sub_resumed_reactivated_events(_sub_world(spark, [tr(1, 7, 20, "paused"), tr(2, 7, 40, "active")]), T)) == []


def test_dunning_outcomes(spark):
    def c(i, failed, state="closed"):
        return dict(id=i, subscription_id=7, type="FailedBillingCounter", state=state, failed_cycles=failed,
                    max_failed_cycles=3, created_at=ts(f"2025-09-0{i} 00:00:00"),
                    updated_at=ts(f"2025-09-0{i + 3} 00:00:00"))
    t = _sub_world(spark, counters=[c(1, 2), c(2, 3), c(3, 4), c(4, 1, "open")])
    types = sorted(r["event_type"] for r in _rows(L.subscription_events(t, T, "net",
                                                   ["dunning_entered", "dunning_exited", "dunning_recovered"])))
    assert types == ["dunning_entered"] * 3 + ["dunning_exited", "dunning_recovered"]
    (exit_row,) = _rows(L.dunning_exited_events(t, T))
    assert exit_row["cancellation_reason"] == L.DUNNING_EXIT_REASON
    assert exit_row["channel"] == "web" and exit_row["currency"] == "USD"


def test_customer_cancelled_rules(spark):
    d1 = ts("2025-09-01 00:00:00")
    subs = [dict(id=1, customer_id="a", state="cancelled", cancellation_date=d1, cancellation_reason="r1"),
            dict(id=2, customer_id="a", state="cancelled", cancellation_date=d1, cancellation_reason="r2"),
            dict(id=3, customer_id="b", state="cancelled", cancellation_date=d1),
            dict(id=4, customer_id="b", state="active"),
            dict(id=5, customer_id="c", state="cancelled", cancellation_date=d1),
            dict(id=6, customer_id="c", state=None),
            dict(id=7, customer_id="d", state="cancelled", cancellation_date=None)]
    t = tables(spark, subscriptions=subs,
               shop_customers=[dict(id=x, created_at=d1) for x in "abcd"])
    got = {r["customer_id"]: (r["subscription_id"], r["cancellation_reason"])
           for r in _rows(L.customer_cancelled_events(t, T))}
    assert got == {"a": ("2", "r2"), "c": ("5", None)}


def test_period_bounds(spark):
    t = tables(spark, shop_customers=[dict(id="a", created_at=ts("2025-09-01 00:00:00")),
                                      dict(id="b", created_at=ts("2025-10-01 00:00:00"))])
    got = [r["customer_id"] for r in _rows(L.event_log_period(L.customer_created_events(t, T),
                                                               dt.datetime(2025, 9, 1), dt.datetime(2025, 10, 1)))]
    assert got == ["a"]


def test_conform_truncates_seconds_and_sets_month(spark):
    t = tables(spark, shop_customers=[dict(id="a", created_at=ts("2025-09-30 23:59:59.900"))])
    (row,) = _rows(L.conform_events(L.customer_created_events(t, T)))
    assert row["event_time"].second == 59 and row["event_time"].microsecond == 0
    assert row["event_month"] == 202509 and row["plan_id"] == ""


def test_link_to_missing_subscription_sets_the_column_but_not_the_hash(spark):
    t = tables(spark, shop_orders=[_order(1, RECURRING)], subscription_orders=[dict(order_id=1, subscription_id=99)])
    (row,) = _rows(L.order_created_events(t, T))
    assert row["subscription_id"] == "99"
    want = spark.createDataFrame([(row["event_time"],)], "t timestamp").select(
        event_id(F.lit(T), F.col("t"), F.lit("order_created"), F.lit("recurring"), F.lit(None).cast("string"),
                 F.lit(1)).alias("id")).first()["id"]
    assert row["event_id"] == want


def test_subscription_lines_add_to_the_subtotal_profile_only(spark):
    t = tables(spark, subscriptions=[dict(id=1, customer_id="c", source="web", currency_code="USD")],
               subscription_lines=[dict(id=1, subscription_id=1, price=money("2.505"), one_off=True, created_at=ts("2025-01-02 03:04:05")),
                                   dict(id=2, subscription_id=1, price=money(1), one_off=False, created_at=ts("2025-01-02 03:04:05")),
                                   dict(id=3, subscription_id=1, price=money(1), one_off=True, created_at=ts("2025-01-03 00:00:00"), deleted_at=ts("2025-01-04 00:00:00")),
                                   dict(id=4, subscription_id=9, price=money(1), one_off=True, created_at=ts("2025-01-03 00:00:00"))])
    (addon,) = _rows(L.event_log_union(t, T, "subtotal"))
    assert (addon["revenue_type"], addon["price_cents"], addon["interval_days"], addon["channel"]) == ("addon", 251, 30, "web")
    assert _rows(L.event_log_union(t, T, "basic")) == _rows(L.event_log_union(t, T, "net")) == []
