"""Streams equal their batch counterparts, including across a stop and restart."""

import os
import re
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from storepulse.operators import messages as M
from storepulse.operators import reports as R
from storepulse.sources.tables import read_parquet_table
from storepulse.streaming import ingestion as I
from storepulse.streaming import jobs as S
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def landing(spark, sf001, scratch):
    """The message table cut into six files in publishing order (two landing folders:
    the first three files, and all six)."""
    base = f"{scratch}/landing-{uuid.uuid4().hex[:6]}"
    msgs = read_parquet_table(spark, sf001, "shop_messages")
    msgs.repartitionByRange(6, "published_at").sortWithinPartitions("published_at").write.parquet(f"{base}/all")
    files = sorted(f for f in os.listdir(f"{base}/all") if f.endswith(".parquet"))
    os.makedirs(f"{base}/stream")
    return base, files, msgs


def _deliver(base, files, upto):
    for f in files[:upto]:
        dst = f"{base}/stream/{f}"
        if not os.path.exists(dst):
            shutil.copy(f"{base}/all/{f}", dst)


def _ckpt(scratch, label):
    return f"{scratch}/{label}-{uuid.uuid4().hex[:6]}"


def test_ingestion_equals_batch_across_restart(spark, landing, scratch):
    base, files, msgs = landing
    db = f"ing_{uuid.uuid4().hex[:6]}"
    ck = _ckpt(scratch, "ingest")
    _deliver(base, files, 3)
    I.ingest_messages(spark, f"{base}/stream", db, ck, max_files_per_trigger=1)
    _deliver(base, files, 6)
    I.ingest_messages(spark, f"{base}/stream", db, ck, max_files_per_trigger=2)
    parsed = M.parse_messages(msgs)
    assert spark_rows(spark.table(f"{db}.orders").select(*M.flatten_orders(parsed).columns)) == \
        spark_rows(M.flatten_orders(parsed))
    assert spark_rows(spark.table(f"{db}.products").select(*M.flatten_products(parsed).columns)) == \
        spark_rows(M.flatten_products(parsed))
    assert spark_rows(spark.table(f"{db}.unrouted_events").select("shop_id", "event_data", "event_type",
                                                                  "event_timestamp")) == \
        spark_rows(M.route_messages(parsed)[M.UNROUTED])
    from storepulse.plans.reconcile import reconcile

    expected = parsed.select("routing_key", "published_at", "payload_digest").distinct()
    r = reconcile(expected, I.ingested_keys(spark, db)).first()
    assert r["ok"] and r["missing"] == 0 and r["extra"] == 0 and r["expected"] == r["received"]


def test_replayed_batch_is_not_written_twice(spark, sf0001):
    msgs = read_parquet_table(spark, sf0001, "shop_messages")
    parsed = M.parse_messages(msgs)
    db = f"rep_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    first = I.write_routed_batch(parsed, 7, db)
    again = I.write_routed_batch(parsed, 7, db)
    assert first == again
    assert spark.table(f"{db}.orders").count() == first["orders"]


def test_reconcile_reports_missing_and_extra_rows(spark, sf0001):
    parsed = M.parse_messages(read_parquet_table(spark, sf0001, "shop_messages"))
    keys = parsed.select("routing_key", "published_at", "payload_digest").distinct()
    some = keys.limit(5)
    received = keys.exceptAll(some).unionByName(keys.limit(1))
    r = __import__("storepulse.plans.reconcile", fromlist=["reconcile"]).reconcile(keys, received).first()
    assert r["missing"] >= 1 and not r["ok"]


def test_current_state_merge_is_independent_of_arrival_order(spark, landing, scratch, sf001):
    base, files, msgs = landing
    folder = f"{scratch}/reverse-{uuid.uuid4().hex[:6]}"
    os.makedirs(folder)
    db = f"cur_{uuid.uuid4().hex[:6]}"
    ck = _ckpt(scratch, "merge")
    for i, f in enumerate(reversed(files)):
        shutil.copy(f"{base}/all/{f}", f"{folder}/{i:02d}-{f}")
        if i in (1, 3, 5):
            S.entity_state_stream(spark, folder, db, ck, buckets=8)
    want = M.current_orders(M.flatten_orders(M.parse_messages(msgs)))
    got = spark.table(f"{db}.current_orders").select(*want.columns)
    assert spark_rows(got) == spark_rows(want)


def test_a_state_merge_holds_the_stored_columns_but_no_messages(spark, sf0001, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(S, "merge_latest", lambda batch, *args: held.append(batch._jdf.queryExecution().optimizedPlan().toString()))
    S.entity_state_stream(spark, sf0001, f"held_{uuid.uuid4().hex[:6]}", _ckpt(scratch, "held"), "shop_messages.parquet")
    columns = [re.search(r"Relation \[([^\]]*)\] parquet", plan)[1] for plan in held]
    assert len(columns) == 3 and not any("payload" in c or "msg" in c for c in columns)


def test_each_state_merge_reads_only_its_own_rows_columns(spark, sf0001, scratch, monkeypatch):
    read = {}
    monkeypatch.setattr(S, "merge_latest", lambda batch, table, *args: read.update({table.split(".current_")[1]: batch._jdf.queryExecution().executedPlan().toString()}))
    S.entity_state_stream(spark, sf0001, f"own_{uuid.uuid4().hex[:6]}", _ckpt(scratch, "own"), "shop_messages.parquet")
    # The scan takes the stored batch in splits; a batch held in memory would be read in the parts in which its messages came.
    assert {name: re.findall(r"ReadSchema: struct<(\w+):", plan) for name, plan in read.items()} == {n: [n] for n in ("orders", "products", "subscriptions")}


def test_revenue_and_dedupe_streams_equal_batch(spark, landing, scratch):
    base, files, msgs = landing
    folder = f"{scratch}/rev-{uuid.uuid4().hex[:6]}"
    os.makedirs(folder)
    db = f"rev_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    ck, ck2 = _ckpt(scratch, "rev"), _ckpt(scratch, "dd")
    out = f"{scratch}/dd-out-{uuid.uuid4().hex[:6]}"
    for i, f in enumerate(files):
        shutil.copy(f"{base}/all/{f}", f"{folder}/{f}")
        if i in (2, 5):
            S.shop_revenue_stream(spark, folder, f"{db}.rev", ck)
            S.dedupe_message_stream(spark, folder, out, ck2)
    orders = M.flatten_orders(M.parse_messages(msgs))
    want = R.order_daily_stats(orders).select("shop_id", "date", "order_count", "total_revenue")
    assert spark_rows(spark.table(f"{db}.rev").select(*want.columns)) == spark_rows(want)
    deduped = spark.read.parquet(out).select(*msgs.columns)
    assert deduped.count() == msgs.distinct().count()
    assert spark_rows(deduped) == spark_rows(msgs.distinct())


def test_ingestion_of_odd_rows_equals_batch(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    db = f"odd_{uuid.uuid4().hex[:6]}"
    I.ingest_messages(spark, odd, db, _ckpt(scratch, "odd"), file_glob="shop_messages.parquet")
    parsed = M.parse_messages(read_parquet_table(spark, odd, "shop_messages"))
    for name, flat in (("orders", M.flatten_orders), ("products", M.flatten_products),
                       ("subscriptions", M.flatten_subscriptions)):
        want = flat(parsed)
        assert spark_rows(spark.table(f"{db}.{name}").select(*want.columns)) == spark_rows(want)
    want = M.route_messages(parsed)[M.UNROUTED]
    assert spark_rows(spark.table(f"{db}.unrouted_events").select(*want.columns)) == spark_rows(want)


def test_messages_published_earlier_but_arriving_later_are_kept(spark, scratch):
    payload = '{"type":"order_created","id":"%d","shop_id":"s1","created_at":"2025-01-0%d 10:00:00"}'
    folder, db = f"{scratch}/late-{uuid.uuid4().hex[:6]}", f"late_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    checkpoints, out = [_ckpt(scratch, f"late{i}") for i in range(4)], f"{scratch}/late-out-{uuid.uuid4().hex[:6]}"
    # The fourth repeats the first within the time to live, the fifth long after it.
    for i, at in [(1, "12:00:00"), (2, "14:00:00"), (3, "11:00:00"), (1, "12:03:00"), (1, "15:00:00")]:
        rows = spark.createDataFrame([("s1.order_created", payload % (i, i), f"2025-01-05 {at}")], "routing_key string, payload string, t string")
        rows.select("routing_key", "payload", F.col("t").cast("timestamp").alias("published_at")).coalesce(1).write.mode("append").parquet(folder)
        S.dedupe_message_stream(spark, folder, out, checkpoints[0])
        if at < "12:01:00" or i == 2:
            I.ingest_messages(spark, folder, db, checkpoints[1])
            S.shop_revenue_stream(spark, folder, f"{db}.revenue", checkpoints[2])
            S.message_rate_stream(spark, folder, f"{db}.rates", checkpoints[3])
    assert sorted(str(r[0])[11:] for r in spark.read.parquet(out).select("published_at").collect()) == ["11:00:00", "12:00:00", "14:00:00", "15:00:00"]
    assert spark.table(f"{db}.orders").count() == 3
    assert spark.table(f"{db}.revenue").count() == 3
    assert spark.table(f"{db}.rates").count() == 3


def test_a_new_checkpoint_on_stored_tables_neither_loses_nor_repeats_messages(spark, scratch):
    payload = '{"type":"%s","id":"%d","shop_id":"s1","created_at":"2025-01-05 10:00:00"}'
    folder, db = f"{scratch}/again-{uuid.uuid4().hex[:6]}", f"again_{uuid.uuid4().hex[:6]}"
    checkpoints = [_ckpt(scratch, f"again{i}") for i in range(2)]
    for run, checkpoint in enumerate([checkpoints[0], checkpoints[1], checkpoints[0]]):
        rows = [(f"s1.{kind}", payload % (kind, run), "2025-01-05 12:00:00") for kind in ("order_created", "refund_created")]
        messages = spark.createDataFrame(rows, "routing_key string, payload string, t string")
        messages.select("routing_key", "payload", F.col("t").cast("timestamp").alias("published_at")).coalesce(1).write.mode("append").parquet(folder)
        I.ingest_messages(spark, folder, db, checkpoint)
        assert sorted(r[0] for r in spark.table(f"{db}.orders").select("order_id").collect()) == [str(i) for i in range(run + 1)]
        assert spark.table(f"{db}.unrouted_events").count() == run + 1
    assert spark.table(f"{db}.orders").select("stream_id").distinct().count() == 2


def test_messages_without_a_time_are_kept_once_across_restarts(spark, scratch):
    folder, out, checkpoint = f"{scratch}/timeless-{uuid.uuid4().hex[:6]}", f"{scratch}/timeless-out-{uuid.uuid4().hex[:6]}", _ckpt(scratch, "timeless")
    for rows in ([("s1.a", "{}", None), ("s1.a", "{}", None)], [("s1.a", "{}", None), ("s1.b", "{}", None)], [(None, None, None), (None, None, None)]):
        spark.createDataFrame(rows, "routing_key string, payload string, published_at timestamp").coalesce(1).write.mode("append").parquet(folder)
        S.dedupe_message_stream(spark, folder, out, checkpoint)
    assert sorted(str(r["routing_key"]) for r in spark.read.parquet(out).collect()) == ["None", "s1.a", "s1.b"]
