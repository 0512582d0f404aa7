"""Independent SQL statements (DuckDB dialect) of the lifecycle events.

They restate, in plain SQL over the operational tables, what the Spark
branches compute; the tests compare both. Written with ``DISTINCT ON`` and
row-multiplying joins, the way the rules read, not the way the Spark plans
are shaped.
"""

from storepulse.queries import DEFAULT_TENANT

TENANT = DEFAULT_TENANT


def _ts_text(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS VARCHAR)"


def _cents(expr: str) -> str:
    return f"COALESCE(CAST(ROUND(({expr}) * 100) AS BIGINT), 0)"


_POLICIES = """pol AS (
  SELECT bp.subscription_id AS pol_sub, sp.name AS plan_name,
    CASE WHEN bp.interval = 'DAY' THEN bp.frequency * 1 WHEN bp.interval = 'WEEK' THEN bp.frequency * 7
         WHEN bp.interval = 'MONTH' THEN bp.frequency * 30 WHEN bp.interval = 'YEAR' THEN bp.frequency * 365
         ELSE 30 END AS pol_interval
  FROM billing_policies bp LEFT JOIN selling_plans sp ON sp.id = bp.selling_plan_id)"""

_ONE_OFF = """(contains(properties, '{"value"=>"true", "name"=>"one_off"}')
     OR (contains(properties, '{"name"=>"one_off", "value"=>"true"}') AND deleted_at IS NULL))"""

_RTYPE_TAGS = """CASE WHEN list_contains(tags, 'Subscription Recurring Order') THEN 'recurring'
       WHEN list_contains(tags, 'Subscription First Order') THEN 'first' END"""

ORDER_CREATED_EVENTS_SQL = f"""
WITH addon AS (
  SELECT order_id, SUM(total) AS total FROM line_items WHERE {_ONE_OFF} GROUP BY order_id),
{_POLICIES},
j AS (
  SELECT o.id AS o_id, o.created_at, o.customer_id, o.tags, o.total_price, o.total_tax, o.source, o.currency,
         sh.total AS ship_total, so.subscription_id AS link_sub, s.id AS s_id,
         CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END AS interval_days, pol.plan_name,
         li.total AS addon_total
  FROM shop_orders o
  LEFT JOIN shipments sh ON sh.order_id = o.id
  LEFT JOIN subscription_orders so ON so.order_id = o.id
  LEFT JOIN subscriptions s ON s.id = so.subscription_id
  LEFT JOIN pol ON pol.pol_sub = s.id
  LEFT JOIN addon li ON li.order_id = o.id
  WHERE o.state IS NOT NULL AND o.state <> 'cancelled'),
one AS (
  SELECT DISTINCT ON (o_id) * FROM j
  ORDER BY o_id, link_sub NULLS LAST, ship_total NULLS LAST, interval_days NULLS LAST, plan_name NULLS LAST),
typed AS (
  SELECT *, CASE WHEN list_contains(tags, 'Subscription Recurring Order') THEN 'recurring'
                 WHEN list_contains(tags, 'Subscription First Order') THEN 'first'
                 WHEN link_sub IS NULL THEN 'onetime' END AS rtype FROM one)
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('created_at')}, 'order_created', rtype,
      CAST(s_id AS VARCHAR), CAST(o_id AS VARCHAR))) AS event_id,
  created_at AS event_time, 'order_created' AS event_type, 'active' AS status_after,
  CAST(link_sub AS VARCHAR) AS subscription_id, customer_id, rtype AS revenue_type,
  {_cents("total_price - total_tax - COALESCE(ship_total, 0) - CASE WHEN rtype = 'recurring' THEN COALESCE(addon_total, 0) ELSE 0 END")} AS price_cents,
  {_cents('ship_total')} AS shipping_cents, {_cents('total_tax')} AS tax_cents,
  CAST(interval_days AS INTEGER) AS interval_days, plan_name AS plan_id, NULL::VARCHAR AS region,
  source AS channel, currency, NULL::VARCHAR AS cancellation_reason, NULL::VARCHAR AS pause_reason
FROM typed
"""


def _order_subtotal_sql(profile: str) -> str:
    if profile == "subtotal":
        pol_join = "LEFT JOIN pol ON pol.pol_sub = s.id"
        interval = "CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END"
        plan = "pol.plan_name"
    else:
        pol_join = ""
        interval = "CASE WHEN so.subscription_id IS NULL THEN 0 ELSE 30 END"
        plan = "NULL::VARCHAR"
    return f"""
WITH {_POLICIES},
j AS (
  SELECT o.*, so.subscription_id AS link_sub, s.id AS s_id, s.delivery_price_amount AS delivery,
         {interval} AS interval_days, {plan} AS plan_name,
         CASE WHEN list_contains(o.tags, 'Subscription Recurring Order') THEN 'recurring'
              WHEN list_contains(o.tags, 'Subscription First Order') THEN 'first'
              WHEN so.subscription_id IS NULL THEN 'onetime' END AS rtype
  FROM shop_orders o
  LEFT JOIN subscription_orders so ON so.order_id = o.id
  LEFT JOIN subscriptions s ON s.id = so.subscription_id
  {pol_join}
  WHERE o.state IS NOT NULL AND o.state NOT IN ('cancelled', 'refunded'))
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('created_at')}, 'order_created', rtype,
      CAST(s_id AS VARCHAR), CAST(id AS VARCHAR))) AS event_id,
  created_at AS event_time, 'order_created' AS event_type, 'active' AS status_after,
  CAST(link_sub AS VARCHAR) AS subscription_id, customer_id, rtype AS revenue_type,
  {_cents('subtotal_price')} AS price_cents, {_cents('delivery')} AS shipping_cents,
  {_cents('total_tax')} AS tax_cents, CAST(interval_days AS INTEGER) AS interval_days, plan_name AS plan_id,
  NULL::VARCHAR AS region, source AS channel, currency, NULL::VARCHAR AS cancellation_reason,
  NULL::VARCHAR AS pause_reason
FROM j
"""


ORDER_CREATED_SUBTOTAL_EVENTS_SQL = _order_subtotal_sql("subtotal")

_HAPPENINGS = {
    "sub_created": """SELECT id AS sub_id, created_at AS t, 'sub_created' AS et, 'active' AS st,
        NULL AS reason_default, false AS from_order FROM subscriptions""",
    "sub_paused": """SELECT subscription_id, created_at, 'sub_paused', 'paused', NULL, false
        FROM subscription_transitions WHERE to_state IN ('paused', 'skipped')""",
    "sub_cancelled": """SELECT subscription_id, created_at, 'sub_cancelled', 'cancelled', 'Other', false
        FROM subscription_transitions WHERE to_state IN ('cancelled', 'failed')""",
    "sub_resumed_reactivated": """SELECT a.subscription_id, a.created_at,
        CASE WHEN b.to_state = 'paused' THEN 'sub_resumed' ELSE 'sub_reactivated' END, 'active', NULL, false
        FROM subscription_transitions a JOIN subscription_transitions b
          ON b.subscription_id = a.subscription_id AND b.sort_key = a.sort_key - 10
        WHERE a.to_state = 'active' AND a.sort_key <> 10 AND b.to_state IN ('paused', 'cancelled')""",
    "dunning_entered": """SELECT subscription_id, created_at, 'dunning_entered', 'dunning', NULL, true
        FROM dunning_counters WHERE type = 'FailedBillingCounter' AND state = 'closed'""",
    "dunning_exited": """SELECT subscription_id, updated_at, 'dunning_exited', 'cancelled',
        'Failed due to exceeding maximum allowed failed billings.', true
        FROM dunning_counters WHERE type = 'FailedBillingCounter' AND state = 'closed'
          AND failed_cycles = max_failed_cycles""",
    "dunning_recovered": """SELECT subscription_id, updated_at, 'dunning_recovered', 'active', NULL, true
        FROM dunning_counters WHERE type = 'FailedBillingCounter' AND state = 'closed'
          AND failed_cycles < max_failed_cycles""",
}


def _subscription_sql(branch: str, profile: str = "net") -> str:
    if profile == "basic":
        pol_join, interval, plan = "", "30", "NULL::VARCHAR"
    else:
        pol_join = "LEFT JOIN pol ON pol.pol_sub = s.id"
        interval = "CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END"
        plan = "pol.plan_name"
    price = ("o.total_price - o.total_tax - COALESCE(s.delivery_price_amount, 0)" if profile == "net"
             else "o.subtotal_price")
    return f"""
WITH {_POLICIES},
hap(sub_id, t, et, st, reason_default, from_order) AS ({_HAPPENINGS[branch]}),
j AS (
  SELECT hap.*, s.id AS s_id, s.customer_id, s.cancellation_reason, s.delivery_price_amount, s.source AS s_source,
         s.currency_code, o.id AS o_id, o.tags, o.source AS o_source, o.currency AS o_currency,
         {_cents(price)} AS price_cents, {_cents('o.total_tax')} AS tax_cents,
         {interval} AS interval_days, {plan} AS plan_name,
         {_RTYPE_TAGS.replace('tags', 'o.tags')} AS rtype
  FROM hap
  JOIN subscriptions s ON s.id = hap.sub_id
  JOIN shop_orders o ON o.id = s.origin_order_id
  {pol_join}
  WHERE o.state IS NOT NULL AND o.state NOT IN ('cancelled', 'refunded'))
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('t')}, et, rtype, CAST(s_id AS VARCHAR), CAST(o_id AS VARCHAR))) AS event_id,
  t AS event_time, et AS event_type, st AS status_after, CAST(s_id AS VARCHAR) AS subscription_id, customer_id,
  rtype AS revenue_type, price_cents, {_cents('delivery_price_amount')} AS shipping_cents, tax_cents,
  CAST(interval_days AS INTEGER) AS interval_days, plan_name AS plan_id, NULL::VARCHAR AS region,
  CASE WHEN from_order THEN o_source ELSE s_source END AS channel,
  CASE WHEN from_order THEN o_currency ELSE currency_code END AS currency,
  CASE WHEN reason_default IS NOT NULL THEN COALESCE(cancellation_reason, reason_default) END AS cancellation_reason,
  NULL::VARCHAR AS pause_reason
FROM j
"""


SUB_CREATED_EVENTS_SQL = _subscription_sql("sub_created")
SUB_PAUSED_EVENTS_SQL = _subscription_sql("sub_paused")
SUB_CANCELLED_EVENTS_SQL = _subscription_sql("sub_cancelled")
SUB_RESUMED_REACTIVATED_EVENTS_SQL = _subscription_sql("sub_resumed_reactivated")
DUNNING_ENTERED_EVENTS_SQL = _subscription_sql("dunning_entered")
DUNNING_EXITED_EVENTS_SQL = _subscription_sql("dunning_exited")
DUNNING_RECOVERED_EVENTS_SQL = _subscription_sql("dunning_recovered")

ADDON_LINE_ITEM_EVENTS_SQL = f"""
WITH {_POLICIES}
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('li.updated_at')}, 'order_created', 'addon',
      CAST(s.id AS VARCHAR), CAST(li.order_id AS VARCHAR))) AS event_id,
  li.updated_at AS event_time, 'order_created' AS event_type, 'active' AS status_after,
  CAST(so.subscription_id AS VARCHAR) AS subscription_id, o.customer_id, 'addon' AS revenue_type,
  {_cents('li.total')} AS price_cents, CAST(0 AS BIGINT) AS shipping_cents, CAST(0 AS BIGINT) AS tax_cents,
  CAST(CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END AS INTEGER) AS interval_days,
  pol.plan_name AS plan_id, NULL::VARCHAR AS region, o.source AS channel, o.currency AS currency,
  NULL::VARCHAR AS cancellation_reason, NULL::VARCHAR AS pause_reason
FROM line_items li
LEFT JOIN shop_orders o ON o.id = li.order_id
LEFT JOIN subscription_orders so ON so.order_id = o.id
LEFT JOIN subscriptions s ON s.id = so.subscription_id
LEFT JOIN pol ON pol.pol_sub = s.id
WHERE {_ONE_OFF.replace('properties', 'li.properties').replace('deleted_at', 'li.deleted_at')}
"""

ADDON_SUBSCRIPTION_LINE_EVENTS_SQL = f"""
WITH {_POLICIES}
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('sl.created_at')}, 'order_created', 'addon', CAST(s.id AS VARCHAR))) AS event_id,
  sl.created_at AS event_time, 'order_created' AS event_type, 'active' AS status_after,
  CAST(s.id AS VARCHAR) AS subscription_id, s.customer_id, 'addon' AS revenue_type,
  {_cents('sl.price')} AS price_cents, CAST(0 AS BIGINT) AS shipping_cents, CAST(0 AS BIGINT) AS tax_cents,
  CAST(CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END AS INTEGER) AS interval_days,
  pol.plan_name AS plan_id, NULL::VARCHAR AS region, s.source AS channel, s.currency_code AS currency,
  NULL::VARCHAR AS cancellation_reason, NULL::VARCHAR AS pause_reason
FROM subscription_lines sl
JOIN subscriptions s ON s.id = sl.subscription_id
LEFT JOIN pol ON pol.pol_sub = s.id
WHERE sl.deleted_at IS NULL AND sl.one_off
"""

_CUSTOMER_COLUMNS = """CAST(0 AS BIGINT) AS price_cents, CAST(0 AS BIGINT) AS shipping_cents,
  CAST(0 AS BIGINT) AS tax_cents, CAST(0 AS INTEGER) AS interval_days, NULL::VARCHAR AS plan_id,
  NULL::VARCHAR AS region, NULL::VARCHAR AS channel, NULL::VARCHAR AS currency"""

CUSTOMER_CREATED_EVENTS_SQL = f"""
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('created_at')}, 'customer_created', id)) AS event_id,
  created_at AS event_time, 'customer_created' AS event_type, 'active' AS status_after,
  NULL::VARCHAR AS subscription_id, id AS customer_id, 'first' AS revenue_type, {_CUSTOMER_COLUMNS},
  NULL::VARCHAR AS cancellation_reason, NULL::VARCHAR AS pause_reason
FROM shop_customers
"""


def _customer_all_sql(state: str, time_col: str, etype: str, status: str, with_reason: bool) -> str:
    reason = "l.cancellation_reason" if with_reason else "NULL::VARCHAR"
    return f"""
WITH agg AS (
  SELECT customer_id, MAX({time_col}) FILTER (WHERE state = '{state}') AS last_at
  FROM subscriptions WHERE customer_id IS NOT NULL
  GROUP BY customer_id
  HAVING BOOL_AND(state = '{state}') AND COUNT(state) > 0),
l AS (
  SELECT DISTINCT ON (customer_id) customer_id, id, {time_col} AS at, cancellation_reason
  FROM subscriptions WHERE state = '{state}' AND {time_col} IS NOT NULL AND customer_id IS NOT NULL
  ORDER BY customer_id, {time_col} DESC, id DESC)
SELECT '{TENANT}' AS tenant_id,
  md5(concat_ws('::', '{TENANT}', {_ts_text('l.at')}, '{etype}', c.id)) AS event_id,
  l.at AS event_time, '{etype}' AS event_type, '{status}' AS status_after,
  CAST(l.id AS VARCHAR) AS subscription_id, c.id AS customer_id, 'recurring' AS revenue_type, {_CUSTOMER_COLUMNS},
  {reason} AS cancellation_reason, NULL::VARCHAR AS pause_reason
FROM agg JOIN l ON l.customer_id = agg.customer_id JOIN shop_customers c ON c.id = agg.customer_id
"""


CUSTOMER_CANCELLED_EVENTS_SQL = _customer_all_sql("cancelled", "cancellation_date", "customer_cancelled",
                                                  "cancelled", True)
CUSTOMER_PAUSED_EVENTS_SQL = _customer_all_sql("paused", "paused_at", "customer_paused", "paused", False)

ELIGIBLE_ORDERS_SQL = "SELECT * FROM shop_orders WHERE state IS NOT NULL AND state <> 'cancelled'"

ONE_OFF_LINES_SQL = f"SELECT * FROM line_items WHERE {_ONE_OFF}"

ADDON_TOTALS_SQL = f"SELECT order_id, SUM(total) AS total FROM line_items WHERE {_ONE_OFF} GROUP BY order_id"

CUSTOMERS_ALL_IN_STATE_SQL = """
SELECT customer_id, MAX(cancellation_date) FILTER (WHERE state = 'cancelled') AS last_at
FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING BOOL_AND(state = 'cancelled') AND COUNT(state) > 0
"""

LATEST_SUBSCRIPTION_PER_CUSTOMER_SQL = """
SELECT DISTINCT ON (customer_id) customer_id, id AS subscription_id, cancellation_date AS event_at,
  cancellation_reason
FROM subscriptions WHERE state = 'cancelled' AND cancellation_date IS NOT NULL AND customer_id IS NOT NULL
ORDER BY customer_id, cancellation_date DESC, id DESC
"""

SUBSCRIPTION_STATES_SQL = "SELECT DISTINCT state FROM subscriptions"

SUBSCRIPTION_CONTEXT_SQL = f"""
WITH {_POLICIES.replace('SELECT bp.subscription_id AS pol_sub,', 'SELECT bp.subscription_id AS pol_sub, bp.id AS policy_id,')}
SELECT s.id AS subscription_id, s.customer_id, s.origin_order_id, o.total_price AS order_total_price,
  o.total_tax AS order_total_tax, o.tags AS order_tags, pol.policy_id,
  CAST(CASE WHEN pol.pol_sub IS NULL THEN 30 ELSE pol.pol_interval END AS INTEGER) AS interval_days,
  pol.plan_name
FROM subscriptions s JOIN shop_orders o ON o.id = s.origin_order_id
LEFT JOIN pol ON pol.pol_sub = s.id
WHERE o.state IS NOT NULL AND o.state NOT IN ('cancelled', 'refunded')
"""

PREVIOUS_TRANSITION_SQL = """
SELECT a.subscription_id, a.id AS transition_id, a.sort_key, a.to_state, b.id AS previous_transition_id,
  b.to_state AS previous_state, a.created_at
FROM subscription_transitions a JOIN subscription_transitions b
  ON b.subscription_id = a.subscription_id AND b.sort_key = a.sort_key - 10
"""


def _union_sql(branches: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({b}) AS branch_{i}" for i, b in enumerate(branches))


EVENT_LOG_UNION_SQL = _union_sql([
    ORDER_CREATED_EVENTS_SQL, SUB_CREATED_EVENTS_SQL, SUB_PAUSED_EVENTS_SQL, SUB_CANCELLED_EVENTS_SQL,
    SUB_RESUMED_REACTIVATED_EVENTS_SQL, DUNNING_ENTERED_EVENTS_SQL, DUNNING_EXITED_EVENTS_SQL,
    DUNNING_RECOVERED_EVENTS_SQL, ADDON_LINE_ITEM_EVENTS_SQL, CUSTOMER_CREATED_EVENTS_SQL,
    CUSTOMER_CANCELLED_EVENTS_SQL, CUSTOMER_PAUSED_EVENTS_SQL,
])

EVENT_LOG_PERIOD_SQL = f"""
SELECT * FROM ({EVENT_LOG_UNION_SQL}) AS u
WHERE event_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'
"""

_OTHER_COLUMNS = ["tenant_id", "event_time", "event_type", "status_after", "subscription_id", "customer_id",
                  "revenue_type", "shipping_cents", "tax_cents", "interval_days", "plan_id", "region", "channel",
                  "currency", "cancellation_reason", "pause_reason"]

EVENT_LOG_DEDUPE_SQL = f"""
SELECT DISTINCT ON (event_id) * FROM ({EVENT_LOG_PERIOD_SQL}) AS p
WHERE event_id IS NOT NULL
ORDER BY event_id, price_cents DESC NULLS LAST, {", ".join(c + " ASC NULLS LAST" for c in _OTHER_COLUMNS)}
"""

_EVENT_TYPES = ("'order_created', 'sub_created', 'sub_cancelled', 'sub_paused', 'sub_resumed', 'dunning_entered', "
                "'dunning_recovered', 'sub_reactivated', 'paused_exited', 'dunning_exited', 'sub_addition', "
                "'sub_removal', 'customer_created', 'customer_cancelled', 'customer_paused'")


def _conform_sql(source: str) -> str:
    return f"""
WITH r AS (
  SELECT *, CASE
    WHEN tenant_id IS NULL THEN 'missing tenant_id'
    WHEN event_id IS NULL THEN 'missing event_id'
    WHEN event_time IS NULL THEN 'missing event_time'
    WHEN event_type IS NULL THEN 'missing event_type'
    WHEN event_type NOT IN ({_EVENT_TYPES}) THEN 'unknown event_type'
    WHEN price_cents < 0 THEN 'negative price_cents'
    WHEN shipping_cents < 0 THEN 'negative shipping_cents'
    WHEN tax_cents < 0 THEN 'negative tax_cents'
    WHEN interval_days < 0 OR interval_days > 65535 THEN 'interval_days out of range'
    WHEN status_after IS NOT NULL AND status_after NOT IN ('active', 'paused', 'dunning', 'cancelled')
      THEN 'unknown status_after'
    WHEN revenue_type IS NOT NULL AND revenue_type NOT IN ('first', 'recurring', 'addon', 'onetime')
      THEN 'unknown revenue_type'
  END AS rejected_reason FROM ({source}) AS s)
SELECT tenant_id, event_id,
  CASE WHEN rejected_reason IS NULL THEN date_trunc('second', event_time) ELSE event_time END AS event_time,
  event_type,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(status_after, 'active') ELSE status_after END AS status_after,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(subscription_id, '') ELSE subscription_id END AS subscription_id,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(customer_id, '') ELSE customer_id END AS customer_id,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(revenue_type, 'recurring') ELSE revenue_type END AS revenue_type,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(price_cents, 0) ELSE price_cents END AS price_cents,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(shipping_cents, 0) ELSE shipping_cents END AS shipping_cents,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(tax_cents, 0) ELSE tax_cents END AS tax_cents,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(interval_days, 30) ELSE interval_days END AS interval_days,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(plan_id, '') ELSE plan_id END AS plan_id,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(region, '') ELSE region END AS region,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(channel, '') ELSE channel END AS channel,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(currency, '') ELSE currency END AS currency,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(cancellation_reason, '') ELSE cancellation_reason END
    AS cancellation_reason,
  CASE WHEN rejected_reason IS NULL THEN COALESCE(pause_reason, '') ELSE pause_reason END AS pause_reason,
  CASE WHEN rejected_reason IS NULL
    THEN CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) END
    AS event_month,
  rejected_reason
FROM r
"""


CONFORM_EVENTS_SQL = _conform_sql(EVENT_LOG_UNION_SQL)

EVENT_LOG_BACKFILL_SQL = f"""
SELECT * EXCLUDE (rejected_reason) FROM ({_conform_sql(EVENT_LOG_DEDUPE_SQL)}) AS c WHERE rejected_reason IS NULL
"""

#: Reading a period of the stored log gives what loading just that period gives.
EVENT_LOG_BY_PERIOD_SQL = EVENT_LOG_BACKFILL_SQL

HIGH_WATER_MARKS_SQL = f"""
SELECT tenant_id, CASE WHEN revenue_type = 'addon' THEN 'addon'
                       WHEN event_type IN ('sub_resumed', 'sub_reactivated') THEN 'resumed_reactivated'
                       ELSE event_type END AS branch,
  MAX(event_time) AS event_time
FROM ({EVENT_LOG_BACKFILL_SQL}) AS b GROUP BY 1, 2
"""

EVENT_TIMELINE_SQL = f"""
SELECT *, ROW_NUMBER() OVER (ORDER BY event_time DESC, event_id ASC) AS position
FROM ({EVENT_LOG_BACKFILL_SQL}) AS b
"""

EVENT_LOG_PAGE_SQL = f"SELECT * FROM ({EVENT_TIMELINE_SQL}) AS t WHERE position BETWEEN 1 AND 2500"

LOAD_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({EVENT_LOG_PERIOD_SQL}) AS a) AS derived,
  (SELECT COUNT(*) FROM ({EVENT_LOG_PERIOD_SQL}) AS a) - (SELECT COUNT(*) FROM ({EVENT_LOG_DEDUPE_SQL}) AS b)
    AS duplicates,
  (SELECT COUNT(*) FROM ({_conform_sql(EVENT_LOG_DEDUPE_SQL)}) AS c WHERE rejected_reason IS NOT NULL) AS rejected,
  (SELECT COUNT(*) FROM ({EVENT_LOG_BACKFILL_SQL}) AS d) AS written
"""

EVENT_LOG_UNION_SUBTOTAL_SQL = _union_sql(
    [_order_subtotal_sql("subtotal")] + [_subscription_sql(b, "subtotal") for b in _HAPPENINGS] + [ADDON_SUBSCRIPTION_LINE_EVENTS_SQL])
EVENT_LOG_UNION_BASIC_SQL = _union_sql(
    [_order_subtotal_sql("basic")] + [_subscription_sql(b, "basic") for b in _HAPPENINGS])


def _dedupe_sql(source: str) -> str:
    return f"""
SELECT DISTINCT ON (event_id) * FROM ({source}) AS p
WHERE event_id IS NOT NULL
ORDER BY event_id, price_cents DESC NULLS LAST, {", ".join(c + " ASC NULLS LAST" for c in _OTHER_COLUMNS)}
"""


def _accepted_sql(source: str) -> str:
    return f"SELECT * EXCLUDE (rejected_reason) FROM ({_conform_sql(_dedupe_sql(source))}) AS c " \
           f"WHERE rejected_reason IS NULL"


_SEPTEMBER = ("WHERE event_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00' "
              "AND event_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'")

ORDER_EVENTS_BACKFILL_SQL = _accepted_sql(f"SELECT * FROM ({_order_subtotal_sql('basic')}) AS b {_SEPTEMBER}")
ORDER_EVENTS_SYNC_SQL = _accepted_sql(_order_subtotal_sql("basic"))
EVENT_LOG_SYNC_SQL = _accepted_sql(EVENT_LOG_UNION_SUBTOTAL_SQL)
EVENT_LOG_ALL_TIME_SQL = _accepted_sql(EVENT_LOG_UNION_SQL)
EVENT_LOG_RETENTION_SQL = f"""
SELECT * FROM ({EVENT_LOG_ALL_TIME_SQL}) AS a
WHERE event_time + INTERVAL 365 DAY > TIMESTAMPTZ '2025-12-31 00:00:00+00'
"""

CUSTOMER_SUBSCRIPTIONS_SQL = """
WITH top AS (SELECT customer_id FROM subscriptions WHERE customer_id IS NOT NULL
             GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
SELECT s.customer_id, s.id AS subscription_id, s.cancellation_date, s.created_at, s.state
FROM subscriptions s JOIN top ON s.customer_id = top.customer_id
WHERE EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = s.customer_id)
"""

QUERY_LOAD_SQL = """
SELECT cancellation_date, customer_id, id, NULL::VARCHAR AS note FROM subscriptions
WHERE cancellation_reason = 'Didn''t like the taste'
AND cancellation_date >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND cancellation_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def _reference_sql(table: str, column: str, target: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({column}) AS missing_count,
  COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)) AS dangling_count FROM {table}
"""


SOURCE_REFERENCE_AUDIT_SQL = "UNION ALL".join(_reference_sql(*reference.split()) for reference in """
shipments order_id shop_orders
line_items order_id shop_orders
subscription_orders order_id shop_orders
subscriptions origin_order_id shop_orders
subscription_orders subscription_id subscriptions
billing_policies subscription_id subscriptions
subscription_transitions subscription_id subscriptions
dunning_counters subscription_id subscriptions
subscription_lines subscription_id subscriptions
billing_policies selling_plan_id selling_plans
shop_orders customer_id shop_customers
subscriptions customer_id shop_customers
""".strip().split("\n"))
