"""Forecasts and anomaly flags against brute-force pandas versions."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from storepulse.operators import analytics as A
from storepulse.queries.lifecycle import backfill


def _series(spark, days=90, shops=("a", "b"), seed=5):
    rng = random.Random(seed)
    start = dt.date(2025, 1, 1)
    rows = []
    for s in shops:
        for i in range(days):
            rev = 100 + 20 * (i % 7) + rng.random() * 10
            if s == "a" and i == 60:
                rev = 5000  # a spike
            rows.append((s, start + dt.timedelta(days=i), float(rev), 10 + i % 3))
    return spark.createDataFrame(rows, "shop_id string, date date, revenue double, orders long"), rows


def test_daily_series_fills_empty_days(spark):
    orders = spark.createDataFrame(
        [("s", "o1", 10.0, dt.datetime(2025, 1, 1, 5)), ("s", "o2", 5.0, dt.datetime(2025, 1, 4, 5))],
        "shop_id string, order_id string, total_price double, created_at timestamp")
    got = [(str(r["date"]), r["revenue"], r["orders"]) for r in A.daily_series(orders).orderBy("date").collect()]
    assert got == [("2025-01-01", 10.0, 1), ("2025-01-02", 0.0, 0), ("2025-01-03", 0.0, 0), ("2025-01-04", 5.0, 1)]


def test_anomalies_match_brute_force(spark):
    df, rows = _series(spark)
    got = {(r["shop_id"], r["date"]): r for r in A.sales_anomalies(df).collect()}
    pdf = pd.DataFrame(rows, columns=["shop_id", "date", "revenue", "orders"]).sort_values(["shop_id", "date"])
    for shop, g in pdf.groupby("shop_id"):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            hist = g.iloc[max(0, i - 28):i]
            if len(hist) < 14:
                assert (shop, g.date[i]) not in got
                continue
            sd = hist.revenue.std(ddof=1)
            z = (g.revenue[i] - hist.revenue.mean()) / sd if sd > 0 else None
            r = got[(shop, g.date[i])]
            if z is None:
                assert r["revenue_z"] is None
            else:
                assert math.isclose(r["revenue_z"], round(z, 3), abs_tol=2e-3)
    assert got[("a", dt.date(2025, 3, 2))]["is_anomaly"] and got[("a", dt.date(2025, 3, 2))]["kind"] == "spike"


def test_forecast_matches_brute_force(spark):
    df, rows = _series(spark, shops=("a",))
    got = {r["date"]: r for r in A.revenue_forecast(df, horizon_days=14).collect()}
    pdf = pd.DataFrame(rows, columns=["shop_id", "date", "revenue", "orders"])
    last = pdf.date.max()
    hist = pdf[pdf.date > last - dt.timedelta(days=56)].copy()
    hist["dow"] = [d.isoweekday() % 7 for d in hist.date]
    recent = hist[hist.date > last - dt.timedelta(days=28)].revenue.mean()
    prior = hist[(hist.date > last - dt.timedelta(days=56)) & (hist.date <= last - dt.timedelta(days=28))].revenue.mean()
    trend = min(max(recent / prior, 0.5), 2.0)
    assert len(got) == 14 and min(got) == last + dt.timedelta(days=1)
    for day, r in got.items():
        mean = hist[hist.dow == day.isoweekday() % 7].revenue.mean()
        assert math.isclose(r["forecast_revenue"], round(mean * trend, 2), abs_tol=0.011)
        assert r["lower"] <= r["forecast_revenue"] <= r["upper"]


def test_segments_cover_every_customer_once(spark, sf001):
    from storepulse.sources.tables import StoreTables

    t = StoreTables(spark, sf001)
    seg = A.customer_segments(t.customers, t.orders, t.subscriptions)
    assert seg.count() == t.customers.count() == seg.select("customer_id").distinct().count()
    assert seg.where(F.col("segment").isNull()).count() == 0


def _ranked_right(rows, lost):
    """The share of pairs of a lost and a kept subscription in which the lost one has the higher risk."""
    pairs = [(a["risk"] > b["risk"]) + (a["risk"] == b["risk"]) / 2 for a in rows if a["subscription_id"] in lost for b in rows if b["subscription_id"] not in lost]
    return sum(pairs) / len(pairs)


def test_churn_risk_ranks_what_it_has_not_seen(spark, data_root):
    log = backfill(spark, f"{data_root}/sf0.1", start=None, end=None).written.cache()
    for as_of, until in (("2025-10-01", "2025-11-30"), ("2025-07-01", "2025-08-30")):
        rows = A.churn_risk(log, as_of).collect()
        lost = {r[0] for r in log.where(f"event_type not like 'customer%' and status_after = 'cancelled' and event_time >= '{as_of}' and event_time < '{until}'").select("subscription_id").collect()}
        assert len({r["subscription_id"] for r in rows}) == len(rows)
        assert all(0 < r["risk"] < 1 for r in rows) and _ranked_right(rows, lost) > 0.75
        known = {tuple(r) for r in A.churn_risk(log.where(f"event_time < '{as_of}'"), as_of).collect()}
        assert known == {tuple(r) for r in rows}


def test_churn_risk_of_a_short_log(spark):
    # Made-up events: one subscription lives, one is cancelled, one starts only at as_of.
    log = spark.createDataFrame([("e1", "s1", "c", "sub_created", "active", "2025-09-01"), ("e2", "s2", "c", "sub_created", "active", "2025-09-01"),
                                 ("e3", "s2", "c", "sub_cancelled", "cancelled", "2025-09-02"), ("e4", "s3", "c", "sub_created", "active", "2025-10-01")],
                                "event_id string, subscription_id string, customer_id string, event_type string, status_after string, event_time string")
    rows = A.churn_risk(log.withColumn("event_time", F.col("event_time").cast("timestamp"))).collect()
    assert [tuple(r) for r in rows] == [("s1", "c", "active", 0.5)]
    assert A.churn_risk(log.withColumn("event_time", F.col("event_time").cast("timestamp")), "2025-01-01").collect() == []
