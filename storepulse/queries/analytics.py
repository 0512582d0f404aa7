"""Forecast, anomaly and segmentation queries."""

from __future__ import annotations

from storepulse.operators import analytics as A
from storepulse.operators.messages import current_orders, flatten_orders
from storepulse.queries import DEFAULT_AS_OF
from storepulse.queries.common import parsed_messages, store
from storepulse.queries.lifecycle import backfill
from storepulse.sources.schemas import ORDER_PAYLOAD


def _series(spark, data_dir):
    return A.daily_series(current_orders(flatten_orders(parsed_messages(spark, data_dir, ORDER_PAYLOAD))))


def revenue_forecast(spark, data_dir, horizon_days: int = 28):
    return A.revenue_forecast(_series(spark, data_dir), horizon_days)


def sales_anomalies(spark, data_dir, threshold: float = 3.0):
    return A.sales_anomalies(_series(spark, data_dir), threshold=threshold)


def customer_segments(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = store(spark, data_dir)
    return A.customer_segments(t.customers, t.orders, t.subscriptions, as_of)


def customer_lifetime_value(spark, data_dir, as_of="2026-01-01"):
    """Revenue to date of each customer of the default tenant, from its event log of all time."""
    return A.customer_lifetime_value(backfill(spark, data_dir, start=None, end=None).written, as_of)


def recurring_revenue_movements(spark, data_dir):
    """Monthly bridge of the default tenant's recurring subscription revenue, from its event log of all time."""
    return A.recurring_revenue_movements(backfill(spark, data_dir, start=None, end=None).written)


def customer_cohort_retention(spark, data_dir):
    """How many of the default tenant's customers order again, by the month of their first order."""
    return A.customer_cohort_retention(backfill(spark, data_dir, start=None, end=None).written)


def failed_billing_recovery(spark, data_dir):
    """How the default tenant's failed subscription billings end, by month and currency."""
    return A.failed_billing_recovery(backfill(spark, data_dir, start=None, end=None).written)


def churn_risk(spark, data_dir, as_of="2025-10-01", days: int = 60):
    """The default tenant's live subscriptions with their risk of being cancelled soon, learned from its event log."""
    return A.churn_risk(backfill(spark, data_dir, start=None, end=None).written, as_of, days)
