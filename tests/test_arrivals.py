"""Loads driven by new source rows, and logs that follow changed sources."""

import re
import uuid

import pytest

from storepulse.plans import arrivals as A
from storepulse.plans import event_log as J
from storepulse.sources.sinks import stage
from tests.builders import money, tables, ts

ORDER = dict(id=1, customer_id="c", created_at=ts("2025-01-01 00:00:00"), state="paid", tags=[], total_price=money(10), subtotal_price=money(9), total_tax=money(1))
SUBSCRIPTION = dict(id=5, customer_id="c", origin_order_id=1, state="active", created_at=ts("2025-01-02 00:00:00"))
STEPS = [dict(id=1, subscription_id=5, to_state="paused", sort_key=10, created_at=ts("2025-03-01 00:00:00")),
         dict(id=2, subscription_id=5, to_state="active", sort_key=20, created_at=ts("2025-02-01 00:00:00"))]
LINE = dict(id=7, subscription_id=5, price=money(3), one_off=True, created_at=ts("2024-12-01 00:00:00"))


@pytest.fixture
def log(spark):
    name = f"a_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return f"{name}.log"


def _types(result):
    return sorted(r["event_type"] + ("+" if r["revenue_type"] == "addon" else "") for r in result.written.collect())


def test_late_rows_complete_events_of_long_ago(spark, log):
    source = dict(subscriptions=[SUBSCRIPTION], subscription_transitions=STEPS[1:])
    assert _types(A.load_new_rows(tables(spark, **source), "t", log)) == []
    # The origin order arrives last, and with it every event of its subscription.
    source["shop_orders"] = [ORDER]
    assert _types(A.load_new_rows(tables(spark, **source), "t", log)) == ["order_created", "sub_created"]
    source["subscription_transitions"] = STEPS
    assert _types(A.load_new_rows(tables(spark, **source), "t", log)) == ["sub_paused", "sub_resumed"]
    source["subscription_lines"] = [LINE]
    assert _types(A.load_new_rows(tables(spark, **source), "t", log)) == ["order_created+"]
    assert _types(A.load_new_rows(tables(spark, **source), "t", log)) == []
    full = J.backfill_event_log(tables(spark, **source), "t", log + "2", profile="subtotal")
    assert sorted(map(tuple, spark.table(log).collect())) == sorted(map(tuple, spark.table(log + "2").collect())) and full.written.count() == 5


def test_ids_that_many_new_rows_name_are_joined_once(spark, log):
    t = tables(spark, shop_orders=[ORDER], subscriptions=[SUBSCRIPTION], subscription_transitions=STEPS, subscription_lines=[LINE])
    spark.sql(f"CREATE TABLE {log}_sources ({A.LEDGER}) USING parquet")
    new = stage(A.new_source_rows(t, "t", f"{log}_sources", "subtotal"), "named-ids")
    plan = A.changed_events(t, "t", "subtotal", new)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == len(re.findall(r"Aggregate \[named#", plan)) > 0


def test_a_load_that_stops_before_its_ledger_is_written_finds_the_rows_again(spark, log, monkeypatch):
    t = tables(spark, shop_orders=[ORDER])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(J, "append_event_log", stop)
        A.load_new_rows(t, "t", log)
    assert _types(A.load_new_rows(t, "t", log)) == ["order_created"]


def test_realignment_changes_only_what_differs(spark, log, monkeypatch):
    first = tables(spark, shop_orders=[ORDER, ORDER | dict(id=2), ORDER | dict(id=3, created_at=ts("2025-05-05 00:00:00"))])
    for tenant in "tu":
        J.backfill_event_log(first, tenant, log)
    before = {tuple(r) for r in spark.table(log).collect()}
    now = tables(spark, shop_orders=[ORDER | dict(total_price=money(20)), ORDER | dict(id=3, created_at=ts("2025-05-05 00:00:00")), ORDER | dict(id=4)])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr("storepulse.sources.versions._switch", stop)
        J.realign_event_log(now, "t", log)
    assert {tuple(r) for r in spark.table(log).collect()} == before
    assert sorted(r["change"] for r in J.realign_event_log(now, "t", log).collect()) == ["added", "changed", "removed"]
    J.backfill_event_log(now, "t", log + "2")
    after = {tuple(r) for r in spark.table(log).collect()}
    assert after == {tuple(r) for r in spark.table(log + "2").collect()} | {r for r in before if "u" in r}
    assert J.realign_event_log(now, "t", log).count() == 0
