"""Incremental-load and redelivery edge cases on hand-built rows."""

import datetime as dt
import os
import shutil
import uuid

from storepulse.plans import event_log as J
from storepulse.streaming.jobs import dedupe_message_stream
from tests.builders import money, tables, ts


def _orders(*created):
    return [dict(id=i + 1, customer_id="c", created_at=ts(c), state="paid", tags=[], total_price=money(10),
                 subtotal_price=money(9), total_tax=money(1), source="web", currency="USD")
            for i, c in enumerate(created)]


def _db(spark):
    name = f"e_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return f"{name}.log"


def test_empty_log_loads_everything_and_a_rerun_adds_nothing(spark):
    log = _db(spark)
    t = tables(spark, shop_orders=_orders("2025-01-01 00:00:00", "2025-02-01 00:00:00"))
    assert J.order_events_sync(t, "t", log).written.count() == 2
    assert J.order_events_sync(t, "t", log).written.count() == 0


def test_a_row_tied_with_the_mark_arriving_later_is_loaded_once(spark):
    log = _db(spark)
    first = tables(spark, shop_orders=_orders("2025-03-01 10:00:00"))
    J.order_events_sync(first, "t", log)
    # a second order with exactly the stored mark's time, plus one a bit older
    later = tables(spark, shop_orders=_orders("2025-03-01 10:00:00", "2025-03-01 10:00:00", "2025-03-01 02:00:00"))
    added = J.order_events_sync(later, "t", log).written.collect()
    assert len(added) == 2
    assert spark.table(log).count() == 3
    assert J.order_events_sync(later, "t", log).written.count() == 0


def test_fractional_seconds_do_not_cause_reloads(spark):
    log = _db(spark)
    t = tables(spark, shop_orders=_orders("2025-03-01 10:00:00.750"))
    assert J.order_events_sync(t, "t", log).written.count() == 1
    assert J.order_events_sync(t, "t", log).written.count() == 0


def test_redelivery_within_ttl_is_dropped_and_after_it_kept(spark, scratch):
    folder = f"{scratch}/ttl-{uuid.uuid4().hex[:6]}"
    os.makedirs(folder)
    schema = "routing_key string, payload string, published_at timestamp"
    base = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    batches = [
        [("s.order_created", '{"id":"1"}', base), ("s.order_created", '{"id":"1"}', base)],
        [("s.order_created", '{"id":"1"}', base + dt.timedelta(seconds=100)),
         ("s.order_created", '{"id":"2"}', base + dt.timedelta(seconds=200))],
        [("s.order_created", '{"id":"9"}', base + dt.timedelta(hours=2))],
        [("s.order_created", '{"id":"1"}', base + dt.timedelta(hours=3))],
    ]
    out = f"{scratch}/ttl-out-{uuid.uuid4().hex[:6]}"
    ck = f"{scratch}/ttl-ck-{uuid.uuid4().hex[:6]}"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i}")
    # one stream over a landing folder that receives one file per run
    landing = f"{scratch}/ttl-landing-{uuid.uuid4().hex[:6]}"
    os.makedirs(landing)
    for i in range(len(batches)):
        part = [f for f in os.listdir(f"{folder}/b{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/b{i}/{part}", f"{landing}/{i:02d}.parquet")
        dedupe_message_stream(spark, landing, out, ck, ttl="300 seconds")
    got = sorted((r["payload"], r["published_at"]) for r in spark.read.parquet(out).collect())
    ones = [p for p in got if p[0] == '{"id":"1"}']
    # the copy 100 s later is inside the TTL and dropped; the one 3 h later is kept
    assert len(ones) == 2 and len([p for p in got if p[0] == '{"id":"2"}']) == 1


def test_a_rejected_event_is_quarantined_once(spark):
    log = _db(spark)
    bad = _orders("2025-03-01 10:00:00", "2025-03-02 10:00:00")
    bad[0]["total_price"] = money(-5)
    t = tables(spark, shop_orders=bad)
    for loaded in (1, 0, 0):
        run = J.backfill_event_log(t, "t", log, rejected_table=log + "_rejected")
        assert run.counts["written"] == loaded and run.counts["rejected"] == 1
    assert spark.table(log + "_rejected").count() == 1
    assert spark.table(log).count() == 1
