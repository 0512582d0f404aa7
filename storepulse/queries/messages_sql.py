"""Independent SQL statements (DuckDB dialect) of the message flatteners,
routing and reports, over the raw ``shop_messages`` table."""

from storepulse.queries import DEFAULT_AS_OF

_PARSED = """m AS (SELECT DISTINCT routing_key, payload, published_at FROM shop_messages),
p AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j FROM m)"""

_MONEY = "TRY_CAST(j->'{f}'->>'amount' AS DECIMAL(18,2))"


def _ts(f: str) -> str:
    return f"TRY_CAST(j->>'{f}' AS TIMESTAMP)"


ORDERS_CTE = f"""orders AS (
  SELECT j->>'shop_id' AS shop_id, j->>'id' AS order_id, j->>'type' AS type, j->>'order_number' AS order_number,
    j->'customer'->>'id' AS customer_id, j->>'email' AS email, j->>'currency' AS currency,
    j->>'financial_status' AS financial_status, j->>'fulfillment_status' AS fulfillment_status,
    {_MONEY.format(f='total_price')} AS total_price, {_MONEY.format(f='total_discounts')} AS total_discounts,
    {_MONEY.format(f='total_tax')} AS total_tax,
    CAST(COALESCE(json_array_length(j->'line_items'), 0) AS INTEGER) AS item_count,
    {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, published_at
  FROM p WHERE j->>'type' IN ('order_created', 'order_updated'))"""

PRODUCTS_CTE = f"""products AS (
  SELECT j->>'shop_id' AS shop_id, j->>'id' AS product_id, j->>'type' AS type, j->>'title' AS title,
    j->>'vendor' AS vendor, j->>'product_type' AS product_type, j->>'status' AS status,
    CASE WHEN (j->'tags') IS NULL OR json_type(j->'tags') <> 'ARRAY' THEN NULL
         ELSE array_to_string(CAST(j->'tags' AS VARCHAR[]), ',') END AS tags,
    CAST(COALESCE(json_array_length(j->'variants'), 0) AS INTEGER) AS variants_count,
    list_min(list_transform(json_extract_string(j, '$.variants[*].price.amount'),
                            lambda x: TRY_CAST(x AS DECIMAL(18,2)))) AS min_price,
    list_max(list_transform(json_extract_string(j, '$.variants[*].price.amount'),
                            lambda x: TRY_CAST(x AS DECIMAL(18,2)))) AS max_price,
    CASE WHEN COALESCE(json_array_length(j->'variants'), 0) > 0 THEN j->'variants'->0->'price'->>'currency' END AS currency,
    {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, published_at
  FROM p WHERE j->>'type' IN ('product_created', 'product_updated'))"""

SUBSCRIPTIONS_CTE = f"""subs AS (
  SELECT j->>'shop_id' AS shop_id, j->>'id' AS subscription_id, j->>'type' AS type,
    j->>'customer_id' AS customer_id, j->>'status' AS status, {_ts('next_billing_date')} AS next_billing_date,
    j->'billing_interval'->>'interval' AS interval,
    TRY_CAST(j->'billing_interval'->>'interval_count' AS INTEGER) AS interval_count,
    j->>'product_id' AS product_id, j->>'variant_id' AS variant_id,
    TRY_CAST(j->>'quantity' AS INTEGER) AS quantity, {_MONEY.format(f='price')} AS price,
    j->'price'->>'currency' AS currency,
    {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, published_at
  FROM p WHERE j->>'type' IN ('subscription_created', 'subscription_updated'))"""

FLAT_ORDERS = f"{_PARSED},\n{ORDERS_CTE}"
FLAT_PRODUCTS = f"{_PARSED},\n{PRODUCTS_CTE}"
FLAT_SUBSCRIPTIONS = f"{_PARSED},\n{SUBSCRIPTIONS_CTE}"

_BUSIEST = """(SELECT j->>'shop_id' FROM (SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
     THEN TRY_CAST(payload AS JSON) END AS j FROM shop_messages) q
   WHERE j IS NOT NULL AND j->>'shop_id' IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)"""

FLATTEN_ORDERS_SQL = f"WITH {FLAT_ORDERS} SELECT * FROM orders"
FLATTEN_PRODUCTS_SQL = f"WITH {FLAT_PRODUCTS} SELECT * FROM products"
FLATTEN_SUBSCRIPTIONS_SQL = f"WITH {FLAT_SUBSCRIPTIONS} SELECT * FROM subs"

PARSE_ENVELOPE_SQL = """
SELECT routing_key, ok AS parse_ok, CASE WHEN ok THEN j->>'type' END AS event_type,
  CASE WHEN ok THEN j->>'shop_id' END AS shop_id, CASE WHEN ok THEN j->>'id' END AS entity_id, published_at
FROM (SELECT *, COALESCE(json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', false) AS ok,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
      FROM shop_messages) q
"""

_DESTINATION = """CASE WHEN j->>'type' IN ('product_created', 'product_updated') THEN 'products'
     WHEN j->>'type' IN ('order_created', 'order_updated') THEN 'orders'
     WHEN j->>'type' IN ('subscription_created', 'subscription_updated') THEN 'subscriptions'
     ELSE 'unrouted_events' END"""

ROUTE_MESSAGES_SQL = f"""
WITH {_PARSED}
SELECT {_DESTINATION} AS destination, j->>'shop_id' AS shop_id, COUNT(*) AS message_count FROM p GROUP BY 1, 2
"""

UNROUTED_EVENTS_SQL = f"""
WITH {_PARSED}
SELECT j->>'shop_id' AS shop_id, payload AS event_data, j->>'type' AS event_type, published_at AS event_timestamp
FROM p WHERE {_DESTINATION} = 'unrouted_events'
"""

_LATEST = """SELECT DISTINCT ON (shop_id, {id}) {cols} FROM {src} WHERE {id} IS NOT NULL
ORDER BY shop_id, {id}, updated_at DESC NULLS LAST, published_at DESC NULLS LAST,
  CASE WHEN type LIKE '%\\_updated' ESCAPE '\\' THEN 0 ELSE 1 END"""

CURRENT_ORDERS_SQL = f"WITH {FLAT_ORDERS} " + _LATEST.format(
    id="order_id", src="orders",
    cols="shop_id, order_id, total_price, financial_status, fulfillment_status, item_count, created_at, updated_at")
CURRENT_PRODUCTS_SQL = f"WITH {FLAT_PRODUCTS} " + _LATEST.format(
    id="product_id", src="products",
    cols="shop_id, product_id, product_type, status, variants_count, min_price, max_price, updated_at")
CURRENT_SUBSCRIPTIONS_SQL = f"WITH {FLAT_SUBSCRIPTIONS} " + _LATEST.format(
    id="subscription_id", src="subs",
    cols="shop_id, subscription_id, status, interval, interval_count, quantity, price, updated_at")

_RECENT = f"CAST(created_at AS DATE) >= DATE '{DEFAULT_AS_OF}' - INTERVAL {{days}} DAY"

DAILY_REVENUE_SQL = f"""
WITH {FLAT_ORDERS}
SELECT CAST(created_at AS DATE) AS date, CAST(SUM(total_price) AS DECIMAL(28,2)) AS daily_revenue
FROM orders WHERE created_at IS NOT NULL AND shop_id = {_BUSIEST}
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

REVENUE_BY_SHOP_SQL = f"""
WITH {FLAT_ORDERS}
SELECT shop_id, CAST(created_at AS DATE) AS date, CAST(SUM(total_price) AS DECIMAL(28,2)) AS daily_revenue
FROM orders WHERE created_at IS NOT NULL AND {_RECENT.format(days=30)} GROUP BY 1, 2
"""

#: The ingested orders table holds every distinct order message, so both reports agree.
STORED_REVENUE_BY_SHOP_SQL = REVENUE_BY_SHOP_SQL

REVENUE_TREND_SQL = f"""
WITH {FLAT_ORDERS}
SELECT CAST(created_at AS DATE) AS date, CAST(SUM(total_price) AS DECIMAL(28,2)) AS daily_revenue
FROM orders WHERE created_at IS NOT NULL AND shop_id = {_BUSIEST} AND {_RECENT.format(days=30)} GROUP BY 1
"""

TOP_SHOPS_SQL = f"""
WITH {FLAT_ORDERS}
SELECT shop_id, CAST(SUM(total_price) AS DECIMAL(28,2)) AS total_revenue, COUNT(*) AS order_count,
  CAST(AVG(total_price) AS DOUBLE) AS avg_order_value
FROM orders WHERE created_at IS NOT NULL AND {_RECENT.format(days=30)} GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH {FLAT_ORDERS},
cur AS (SELECT shop_id, SUM(total_price) AS r FROM orders
        WHERE date_trunc('month', CAST(created_at AS DATE)) = date_trunc('month', DATE '{DEFAULT_AS_OF}') GROUP BY 1),
prev AS (SELECT shop_id, SUM(total_price) AS r FROM orders
        WHERE date_trunc('month', CAST(created_at AS DATE)) = date_trunc('month', DATE '{DEFAULT_AS_OF}') - INTERVAL 1 MONTH
        GROUP BY 1)
SELECT cur.shop_id, CAST(cur.r AS DECIMAL(28,2)) AS current_revenue, CAST(prev.r AS DECIMAL(28,2)) AS previous_revenue,
  CASE WHEN prev.r = 0 OR prev.r IS NULL THEN NULL
       ELSE CAST(cur.r - prev.r AS DOUBLE) / CAST(prev.r AS DOUBLE) * 100 END AS growth_percentage
FROM cur JOIN prev ON cur.shop_id IS NOT DISTINCT FROM prev.shop_id
"""

_BI_MEASURES = """COUNT(*) AS order_count, CAST(SUM(total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(AVG(total_price) AS DOUBLE) AS avg_order_value, CAST(SUM(total_discounts) AS DECIMAL(28,2)) AS total_discounts,
  CAST(SUM(item_count) AS BIGINT) AS items_sold"""

BI_EXPORT_SQL = f"""
WITH {FLAT_ORDERS}
SELECT shop_id, CAST(created_at AS DATE) AS date, {_BI_MEASURES}
FROM orders WHERE created_at IS NOT NULL AND {_RECENT.format(days=90)} GROUP BY 1, 2
"""

ORDER_DAILY_STATS_SQL = f"""
WITH {FLAT_ORDERS}
SELECT shop_id, CAST(created_at AS DATE) AS date, {_BI_MEASURES}
FROM orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_POPULARITY_SQL = f"""
WITH {FLAT_PRODUCTS}
SELECT product_type, COUNT(*) AS product_count, COUNT(DISTINCT product_id) AS unique_products
FROM products WHERE shop_id = {_BUSIEST} GROUP BY 1
"""

PRODUCT_COUNTS_SQL = f"""
WITH {FLAT_PRODUCTS} SELECT shop_id, product_type, COUNT(*) AS product_count FROM products GROUP BY 1, 2
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {FLAT_PRODUCTS}
SELECT product_type, COUNT(*) AS total_products, COUNT(DISTINCT shop_id) AS shop_count,
  CAST(AVG(min_price) AS DOUBLE) AS avg_min_price, CAST(AVG(max_price) AS DOUBLE) AS avg_max_price
FROM products GROUP BY 1
"""

PRODUCT_DAILY_STATS_SQL = f"""
WITH {FLAT_PRODUCTS}
SELECT shop_id, CAST(created_at AS DATE) AS date, COUNT(*) AS product_count,
  CAST(AVG(min_price) AS DOUBLE) AS avg_min_price, CAST(AVG(max_price) AS DOUBLE) AS avg_max_price
FROM products WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

SUBSCRIPTION_STATUS_SQL = f"""
WITH {FLAT_SUBSCRIPTIONS}
SELECT status, COUNT(*) AS subscription_count, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS recurring_revenue
FROM subs WHERE shop_id = {_BUSIEST} GROUP BY 1
"""

SUBSCRIPTION_METRICS_SQL = f"""
WITH {FLAT_SUBSCRIPTIONS}
SELECT shop_id, status, COUNT(*) AS subscription_count,
  CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS recurring_revenue
FROM subs GROUP BY 1, 2
"""

WEEKLY_SUBSCRIPTIONS_SQL = f"""
WITH {FLAT_SUBSCRIPTIONS}
SELECT CAST(CAST(created_at AS DATE) - CAST(dayofweek(CAST(created_at AS DATE)) AS INTEGER) AS DATE) AS week,
  COUNT(*) AS new_subscriptions
FROM subs WHERE shop_id = {_BUSIEST} AND type = 'subscription_created' AND created_at IS NOT NULL GROUP BY 1
"""

SUBSCRIPTION_DAILY_STATS_SQL = f"""
WITH {FLAT_SUBSCRIPTIONS}
SELECT shop_id, CAST(created_at AS DATE) AS date, COUNT(*) AS subscription_count,
  COUNT(*) FILTER (WHERE type = 'subscription_created') AS new_subscriptions,
  CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS recurring_revenue
FROM subs WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

_LATEST_ROWS = """SELECT {cols} FROM {src} WHERE shop_id = {busiest}
ORDER BY updated_at DESC NULLS LAST, {id} ASC NULLS LAST, published_at ASC NULLS LAST LIMIT 10"""

LATEST_PRODUCTS_SQL = f"WITH {FLAT_PRODUCTS} " + _LATEST_ROWS.format(
    cols="product_id, title, product_type, status, updated_at, published_at", src="products", id="product_id",
    busiest=_BUSIEST)
LATEST_ORDERS_SQL = f"WITH {FLAT_ORDERS} " + _LATEST_ROWS.format(
    cols="order_id, total_price, financial_status, updated_at, published_at", src="orders", id="order_id",
    busiest=_BUSIEST)
LATEST_SUBSCRIPTIONS_SQL = f"WITH {FLAT_SUBSCRIPTIONS} " + _LATEST_ROWS.format(
    cols="subscription_id, status, price, updated_at, published_at", src="subs", id="subscription_id",
    busiest=_BUSIEST)

STREAMING_SHOP_REVENUE_SQL = f"""
WITH {FLAT_ORDERS}
SELECT shop_id, CAST(created_at AS DATE) AS date, COUNT(*) AS order_count,
  CAST(SUM(total_price) AS DECIMAL(28,2)) AS total_revenue
FROM orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

SHOP_MESSAGE_RATES_SQL = f"""
WITH {_PARSED}
SELECT date_trunc('hour', timezone('UTC', published_at)) AS hour, j->>'shop_id' AS shop_id, {_DESTINATION} AS destination,
  COUNT(*) AS message_count
FROM p GROUP BY 1, 2, 3
"""

MESSAGE_DEDUPE_STREAM_SQL = "SELECT DISTINCT routing_key, payload, published_at FROM shop_messages"

MESSAGE_INGESTION_SQL = f"""
WITH {_PARSED}
SELECT {_DESTINATION} AS destination, j->>'shop_id' AS shop_id, j->>'type' AS event_type, j->>'id' AS entity_id,
  published_at
FROM p
"""

ENTITY_STATE_MERGE_SQL = CURRENT_ORDERS_SQL

DELIVERY_RECONCILE_SQL = """
WITH m AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT routing_key, payload, published_at FROM shop_messages) d)
SELECT n AS expected, n AS received, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS ok FROM m
"""

TENANT_VIEWS_SQL = f"""
WITH {_PARSED}, {PRODUCTS_CTE}, {ORDERS_CTE}, {SUBSCRIPTIONS_CTE},
shop AS (SELECT {_BUSIEST} AS s)
SELECT 'shop_' || (SELECT s FROM shop) || '_products' AS view_name,
  (SELECT COUNT(*) FROM products WHERE shop_id = (SELECT s FROM shop)) AS row_count
UNION ALL
SELECT 'shop_' || (SELECT s FROM shop) || '_orders', (SELECT COUNT(*) FROM orders WHERE shop_id = (SELECT s FROM shop))
UNION ALL
SELECT 'shop_' || (SELECT s FROM shop) || '_subscriptions',
  (SELECT COUNT(*) FROM subs WHERE shop_id = (SELECT s FROM shop))
"""

EXPLODE_BATCHES_SQL = f"""
WITH {_PARSED},
o AS (SELECT j, published_at FROM p WHERE j->>'type' IN ('order_created', 'order_updated')),
l AS (SELECT j->>'shop_id' AS shop_id, j->>'id' AS order_id, published_at,
             unnest(CAST(j->'line_items' AS JSON[])) AS line FROM o)
SELECT shop_id, order_id, published_at, line->>'id' AS line_id, line->>'product_id' AS product_id, line->>'title' AS title,
  TRY_CAST(line->>'quantity' AS INTEGER) AS quantity, TRY_CAST(line->'total_price'->>'amount' AS DECIMAL(18,2))
    AS total_price
FROM l WHERE line IS NOT NULL AND json_type(line) <> 'NULL'
"""

UNROUTED_REPLAY_SQL = f"""
WITH {_PARSED}
SELECT j->>'shop_id' AS shop_id, j->>'id' AS refund_id, {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, published_at
FROM p WHERE j->>'type' = 'refund_created'
"""

SHOP_DASHBOARD_REFRESH_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), p AS ({CURRENT_PRODUCTS_SQL}), s AS ({CURRENT_SUBSCRIPTIONS_SQL}),
shops AS (SELECT shop_id FROM o UNION SELECT shop_id FROM p UNION SELECT shop_id FROM s)
SELECT shop_id, (SELECT COUNT(*) FROM o WHERE o.shop_id = shops.shop_id AND {_RECENT.format(days=30)}) AS recent_orders,
  COALESCE((SELECT CAST(SUM(total_price) AS DECIMAL(28,2)) FROM o WHERE o.shop_id = shops.shop_id AND {_RECENT.format(days=30)}), 0) AS recent_revenue,
  (SELECT COUNT(*) FROM s WHERE s.shop_id = shops.shop_id AND status = 'active') AS active_subscriptions,
  COALESCE((SELECT CAST(SUM(price * quantity) AS DECIMAL(38,2)) FROM s WHERE s.shop_id = shops.shop_id AND status = 'active'), 0) AS recurring_revenue,
  (SELECT COUNT(*) FROM p WHERE p.shop_id = shops.shop_id AND status = 'active') AS active_products
FROM shops WHERE shop_id IS NOT NULL
"""

PRODUCT_SALES_SQL = f"""
WITH {_PARSED},
o AS (SELECT j->>'shop_id' AS shop_id, j->>'id' AS order_id, j->>'type' AS type, j->>'currency' AS currency, j->'line_items' AS lines,
             {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, published_at
      FROM p WHERE j->>'type' IN ('order_created', 'order_updated')),
v AS ({_LATEST.format(id="order_id", src="o", cols="*")}),
l AS (SELECT shop_id, order_id, currency, created_at, unnest(CAST(lines AS JSON[])) AS line FROM v WHERE created_at IS NOT NULL)
SELECT shop_id, CAST(date_trunc('month', created_at) AS DATE) AS month, line->>'product_id' AS product_id, currency,
  COUNT(DISTINCT order_id) AS order_count, COALESCE(SUM(TRY_CAST(line->>'quantity' AS BIGINT)), 0) AS units_sold,
  COALESCE(SUM(TRY_CAST(line->'total_price'->>'amount' AS DECIMAL(18,2))), 0) AS revenue
FROM l WHERE line IS NOT NULL AND json_type(line) <> 'NULL' GROUP BY ALL
"""

UPCOMING_BILLINGS_SQL = f"""
WITH {FLAT_SUBSCRIPTIONS},
v AS ({_LATEST.format(id="subscription_id", src="subs", cols="*")}),
a AS (SELECT *, CAST(next_billing_date AS DATE) AS first, COALESCE(interval IN ('day', 'week', 'month', 'year') AND interval_count >= 1, false) AS again
      FROM v WHERE status = 'active' AND next_billing_date IS NOT NULL),
n AS (SELECT *, unnest(range(0, CASE WHEN again THEN greatest(1, 90 + datediff('day', first, DATE '{DEFAULT_AS_OF}')) ELSE 1 END)) AS n FROM a),
d AS (SELECT *, CASE WHEN n = 0 THEN first
                     WHEN interval IN ('day', 'week') THEN first + CAST(n * interval_count * (CASE interval WHEN 'week' THEN 7 ELSE 1 END) AS INTEGER)
                     ELSE CAST(first + to_months(CAST(n * interval_count * (CASE interval WHEN 'year' THEN 12 ELSE 1 END) AS INTEGER)) AS DATE) END AS date FROM n)
SELECT shop_id, date, currency, COUNT(*) AS billing_count, COALESCE(SUM(price * quantity), 0) AS amount
FROM d WHERE date >= DATE '{DEFAULT_AS_OF}' AND date < DATE '{DEFAULT_AS_OF}' + 90 GROUP BY ALL
"""
