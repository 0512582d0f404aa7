"""Independent SQL statements (DuckDB dialect) of the customer queries."""

from storepulse.queries.lifecycle_sql import EVENT_LOG_ALL_TIME_SQL

CUSTOMER_SEGMENTS_SQL = """
WITH o AS (
  SELECT customer_id, COUNT(*) AS order_count, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(28,2)) AS total_spent,
         MAX(created_at) AS last_order_at
  FROM shop_orders WHERE state IS NOT NULL AND state NOT IN ('cancelled', 'refunded') AND customer_id IS NOT NULL
  GROUP BY 1),
s AS (
  SELECT customer_id, COUNT(*) AS subscriptions, COUNT(*) FILTER (WHERE state = 'active') AS active_subscriptions,
         COUNT(*) FILTER (WHERE state = 'paused') AS paused_subscriptions
  FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT c.id AS customer_id, c.created_at AS signed_up_at, COALESCE(o.order_count, 0) AS order_count,
         COALESCE(o.total_spent, CAST(0 AS DECIMAL(28,2))) AS total_spent, o.last_order_at,
         COALESCE(s.subscriptions, 0) AS subscriptions, COALESCE(s.active_subscriptions, 0) AS active_subscriptions,
         COALESCE(s.paused_subscriptions, 0) AS paused_subscriptions
  FROM shop_customers c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN s ON s.customer_id = c.id)
SELECT customer_id, signed_up_at, order_count, total_spent, last_order_at,
  date_diff('day', CAST(timezone('UTC', last_order_at) AS DATE), DATE '2025-12-31') AS recency_days,
  subscriptions, active_subscriptions, paused_subscriptions,
  CASE WHEN active_subscriptions > 0 THEN 'active_subscriber' WHEN paused_subscriptions > 0 THEN 'paused_subscriber'
       WHEN subscriptions > 0 THEN 'churned_subscriber' WHEN order_count >= 2 THEN 'repeat_buyer'
       WHEN order_count = 1 THEN 'one_time_buyer' ELSE 'prospect' END AS segment
FROM j
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, upper(currency) AS currency, revenue_type, CAST(SUM(price_cents) AS BIGINT) AS revenue_cents,
  COUNT(*) AS event_count, MIN(event_time) AS first_at, MAX(event_time) AS last_at
FROM ({EVENT_LOG_ALL_TIME_SQL}) AS log
WHERE event_type = 'order_created' AND customer_id <> '' AND event_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1, 2, 3
"""

RECURRING_REVENUE_MOVEMENTS_SQL = f"""
WITH e AS (
  SELECT subscription_id, event_time, event_id, CASE WHEN status_after IN ('active', 'dunning') AND interval_days <> 0
    THEN CAST(floor(CAST(price_cents AS DOUBLE) * 30 / interval_days + 0.5) AS BIGINT) ELSE 0 END AS worth
  FROM ({EVENT_LOG_ALL_TIME_SQL}) AS log WHERE event_type LIKE 'sub\\_%' ESCAPE '\\' OR event_type LIKE 'dunning\\_%' ESCAPE '\\'),
u AS (SELECT *, timezone('UTC', event_time) AS happened FROM e),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(happened)), date_trunc('month', MAX(happened)), INTERVAL 1 MONTH)) AS DATE) AS month FROM u),
s AS (
  SELECT m.month, u.subscription_id, date_trunc('month', MIN(happened)) = m.month AS is_new,
    COALESCE(arg_max(worth, (happened, event_id)) FILTER (WHERE happened < m.month), 0) AS opening, arg_max(worth, (happened, event_id)) AS closing
  FROM m JOIN u ON happened < m.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT month, CAST(SUM(opening) AS BIGINT) AS opening_cents, CAST(SUM(CASE WHEN is_new THEN closing - opening ELSE 0 END) AS BIGINT) AS new_cents,
  CAST(SUM(CASE WHEN NOT is_new THEN greatest(closing - opening, 0) ELSE 0 END) AS BIGINT) AS returned_cents,
  CAST(SUM(CASE WHEN NOT is_new THEN greatest(opening - closing, 0) ELSE 0 END) AS BIGINT) AS lost_cents, CAST(SUM(closing) AS BIGINT) AS closing_cents
FROM s GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month FROM ({EVENT_LOG_ALL_TIME_SQL}) AS log
  WHERE event_type = 'order_created' AND revenue_type <> 'addon' AND customer_id <> ''),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT MAX(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM n)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS month_offset, cohort_size,
  COUNT(o.customer_id) AS active_customers, COUNT(o.customer_id) / cohort_size AS retention
FROM g LEFT JOIN c ON c.cohort_month = g.cohort_month LEFT JOIN o ON o.customer_id = c.customer_id AND o.month = g.month GROUP BY 1, 2, 3
"""

FAILED_BILLING_RECOVERY_SQL = f"""
WITH e AS (SELECT * FROM ({EVENT_LOG_ALL_TIME_SQL}) AS log WHERE event_type LIKE 'dunning%'),
c AS (
  SELECT a.*, (SELECT (b.event_time, b.event_type) FROM e b WHERE b.subscription_id = a.subscription_id AND b.event_type <> 'dunning_entered'
               AND b.event_time >= a.event_time ORDER BY b.event_time, b.event_type LIMIT 1) AS ending
  FROM e a WHERE event_type = 'dunning_entered'),
d AS (SELECT *, ending[1] AS ended, ending[2] AS outcome FROM c)
SELECT CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month, upper(currency) AS currency, COUNT(*) AS case_count,
  COUNT(*) FILTER (WHERE outcome = 'dunning_recovered') AS recovered_count, COUNT(*) FILTER (WHERE outcome = 'dunning_exited') AS lost_count,
  COUNT(*) FILTER (WHERE outcome IS NULL) AS unresolved_count,
  CAST(COALESCE(SUM(price_cents) FILTER (WHERE outcome = 'dunning_recovered'), 0) AS BIGINT) AS recovered_cents,
  CAST(COALESCE(SUM(price_cents) FILTER (WHERE outcome = 'dunning_exited'), 0) AS BIGINT) AS lost_cents,
  AVG((epoch_us(ended) - epoch_us(event_time)) / 86400000000.0) FILTER (WHERE outcome = 'dunning_recovered') AS recovery_days
FROM d GROUP BY 1, 2
"""
