"""Queries over the shop message stream: flattening, routing, reports, streams.

Reports take a ``shop`` (default: the shop with the most messages) and an
``as_of`` date (default 2025-12-31) where they look at recent days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import messages as M
from storepulse.operators import reports as R
from storepulse.plans.reconcile import reconcile
from storepulse.plans.rollups import refresh_rollup, refresh_shop_dashboard
from storepulse.plans.views import create_tenant_views
from storepulse.queries import DEFAULT_AS_OF
from storepulse.queries.common import busiest_shop_of, parsed_messages, raw_messages
from storepulse.sources.schemas import ORDER_PAYLOAD, PRODUCT_PAYLOAD, SUBSCRIPTION_PAYLOAD, payload_subset
from storepulse.session import prepare, run_database, run_dir


#: What the revenue reports read of an order.
SALES = ["shop_id", "created_at", "total_price"]


def _orders(spark, data_dir, *columns):
    return M.flatten_orders(parsed_messages(spark, data_dir, ORDER_PAYLOAD), columns=columns)


def _products(spark, data_dir, *columns):
    return M.flatten_products(parsed_messages(spark, data_dir, PRODUCT_PAYLOAD), columns=columns)


def _subscriptions(spark, data_dir, *columns):
    return M.flatten_subscriptions(parsed_messages(spark, data_dir, SUBSCRIPTION_PAYLOAD), columns=columns)


def _shop(spark, data_dir, shop):
    return shop if shop is not None else busiest_shop_of(spark, data_dir)


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    from storepulse.sources.schemas import ENVELOPE_PAYLOAD

    return M.parse_envelope(raw_messages(spark, data_dir), ENVELOPE_PAYLOAD)


def flatten_products(spark, data_dir):
    return _products(spark, data_dir)


def flatten_orders(spark, data_dir):
    return _orders(spark, data_dir)


def flatten_subscriptions(spark, data_dir):
    return _subscriptions(spark, data_dir)


def route_messages(spark, data_dir):
    from storepulse.sources.schemas import ENVELOPE_PAYLOAD

    return M.route_counts(parsed_messages(spark, data_dir, ENVELOPE_PAYLOAD))


def unrouted_events(spark, data_dir):
    from storepulse.sources.schemas import ENVELOPE_PAYLOAD

    return M.unrouted_events(parsed_messages(spark, data_dir, ENVELOPE_PAYLOAD))


def explode_batches(spark, data_dir):
    """Order lines as rows: each distinct order message's line items, one row per line."""
    p = parsed_messages(spark, data_dir, payload_subset("type", "id", "shop_id", "line_items"))
    orders = (p.where(F.col("parse_ok") & F.col("msg.type").isin(*M.ORDER_TYPES))
              .dropDuplicates(["routing_key", "published_at", "payload_digest"])
              .select(F.col("msg.shop_id").alias("shop_id"), F.col("msg.id").alias("order_id"),
                      "published_at", F.array(F.col("msg.line_items")).alias("batches")))
    rows = M.explode_batches(orders, "batches")
    return rows.select("shop_id", "order_id", "published_at", F.col("record.id").alias("line_id"),
                       F.col("record.product_id").alias("product_id"), F.col("record.title").alias("title"),
                       F.col("record.quantity").try_cast("int").alias("quantity"),
                       M.money_amount(F.col("record.total_price.amount")).alias("total_price"))


def current_orders(spark, data_dir):
    return M.current_orders(_orders(spark, data_dir))


def current_products(spark, data_dir):
    return M.current_products(_products(spark, data_dir))


def current_subscriptions(spark, data_dir):
    return M.current_subscriptions(_subscriptions(spark, data_dir))


# ------------------------------------------------------------------------ reports

def daily_revenue(spark, data_dir, shop: str | None = None, n: int = 30):
    return R.daily_revenue(_orders(spark, data_dir, *SALES), _shop(spark, data_dir, shop), n)


def revenue_by_shop(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 30):
    return R.revenue_by_shop(_orders(spark, data_dir, *SALES), as_of, days)


def revenue_trend(spark, data_dir, shop: str | None = None, as_of=DEFAULT_AS_OF, days: int = 30):
    return R.revenue_trend(_orders(spark, data_dir, *SALES), _shop(spark, data_dir, shop), as_of, days)


def top_shops(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 30):
    return R.top_shops(_orders(spark, data_dir, *SALES), as_of, days)


def monthly_growth(spark, data_dir, as_of=DEFAULT_AS_OF):
    return R.monthly_growth(_orders(spark, data_dir, *SALES), as_of)


def bi_export(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 90):
    """Writes the export table into a new database and returns its rows."""
    rows = R.bi_export(_orders(spark, data_dir, *SALES, "total_discounts", "item_count"), as_of, days)
    db = run_database(spark, "bi_export")
    rows.write.format("parquet").saveAsTable(f"{db}.bi_export")
    return spark.table(f"{db}.bi_export").select("shop_id", "date", "order_count", "total_revenue",
                                                 "avg_order_value", "total_discounts", "items_sold")


def product_popularity(spark, data_dir, shop: str | None = None):
    return R.product_popularity(_products(spark, data_dir, "shop_id", "product_type", "product_id"), _shop(spark, data_dir, shop))


def product_counts(spark, data_dir):
    return R.product_counts(_products(spark, data_dir, "shop_id", "product_type"))


def category_performance(spark, data_dir):
    return R.category_performance(_products(spark, data_dir, "shop_id", "product_type", "min_price", "max_price"))


def subscription_status(spark, data_dir, shop: str | None = None):
    return R.subscription_status(_subscriptions(spark, data_dir, "shop_id", "status", "price", "quantity"), _shop(spark, data_dir, shop))


def subscription_metrics(spark, data_dir):
    return R.subscription_metrics(_subscriptions(spark, data_dir, "shop_id", "status", "price", "quantity"))


def weekly_subscriptions(spark, data_dir, shop: str | None = None):
    return R.weekly_subscriptions(_subscriptions(spark, data_dir, "shop_id", "type", "created_at"), _shop(spark, data_dir, shop))


def product_sales(spark, data_dir):
    """Units sold and revenue per product, month and shop, from the latest version of each order."""
    return R.product_sales(M.order_lines(parsed_messages(spark, data_dir, payload_subset("type", "id", "shop_id", "created_at", "updated_at", "currency", "line_items"))))


def upcoming_billings(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 90):
    """Calendar of the subscription payments that each shop can expect."""
    columns = ["status", "next_billing_date", "interval", "interval_count", "price", "quantity", "currency"]
    versions = _subscriptions(spark, data_dir, "shop_id", "subscription_id", "type", "updated_at", *columns)
    return R.upcoming_billings(M.latest_version(versions, "subscription_id", columns), as_of, days)


def latest_products(spark, data_dir, shop: str | None = None, n: int = 10):
    return R.latest_rows(_products(spark, data_dir), _shop(spark, data_dir, shop), "product_id",
                         ["product_id", "title", "product_type", "status", "updated_at", "published_at"], n)


def latest_orders(spark, data_dir, shop: str | None = None, n: int = 10):
    return R.latest_rows(_orders(spark, data_dir), _shop(spark, data_dir, shop), "order_id",
                         ["order_id", "total_price", "financial_status", "updated_at", "published_at"], n)


def latest_subscriptions(spark, data_dir, shop: str | None = None, n: int = 10):
    return R.latest_rows(_subscriptions(spark, data_dir), _shop(spark, data_dir, shop), "subscription_id",
                         ["subscription_id", "status", "price", "updated_at", "published_at"], n)


def approx_product_popularity(spark, data_dir):
    return R.approx_product_popularity(_products(spark, data_dir, "shop_id", "product_type", "product_id"))


def approx_distinct_customers(spark, data_dir):
    return R.approx_distinct_customers(_orders(spark, data_dir, "shop_id", "created_at", "customer_id"))


def order_value_quantiles(spark, data_dir):
    return R.order_value_quantiles(_orders(spark, data_dir, "shop_id", "total_price"))


def _rollup(spark, data_dir, label, rows, compute, columns):
    db = run_database(spark, label)
    return refresh_rollup(spark, f"{db}.{label}", rows, compute).select(*columns)


def product_daily_stats(spark, data_dir):
    return _rollup(spark, data_dir, "product_daily_stats", _products(spark, data_dir, "shop_id", "created_at", "min_price", "max_price"), R.product_daily_stats,
                   ["shop_id", "date", "product_count", "avg_min_price", "avg_max_price"])


def order_daily_stats(spark, data_dir):
    return _rollup(spark, data_dir, "order_daily_stats", _orders(spark, data_dir, *SALES, "total_discounts", "item_count"), R.order_daily_stats,
                   ["shop_id", "date", "order_count", "total_revenue", "avg_order_value", "total_discounts",
                    "items_sold"])


def subscription_daily_stats(spark, data_dir):
    return _rollup(spark, data_dir, "subscription_daily_stats", _subscriptions(spark, data_dir, "shop_id", "created_at", "type", "price", "quantity"),
                   R.subscription_daily_stats,
                   ["shop_id", "date", "subscription_count", "new_subscriptions", "recurring_revenue"])


def tenant_views(spark, data_dir, shop_id: str | None = None):
    shop = shop_id if shop_id is not None else busiest_shop_of(spark, data_dir)
    return create_tenant_views(spark, shop, _products(spark, data_dir), _orders(spark, data_dir),
                               _subscriptions(spark, data_dir))


# ------------------------------------------------------------------------ streams

def _messages_folder(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Where the message table's files land, as (folder, file filter).

    The table is either one Parquet file in ``data_dir`` (streamed from
    ``data_dir`` with a file filter) or a folder of files (streamed whole).
    """
    path = f"{data_dir.rstrip('/')}/shop_messages.parquet"
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isFile():
        return data_dir, "shop_messages.parquet"
    return path, None


def run_ingestion(spark, data_dir) -> str:
    """Ingests the whole message table as a stream into a new database; returns its name."""
    from storepulse.streaming.ingestion import ingest_messages

    prepare(spark)
    db = run_database(spark, "ingest")
    folder, glob = _messages_folder(spark, data_dir)
    ingest_messages(spark, folder, db, run_dir(spark, "ingest-checkpoint"), file_glob=glob)
    return db


def stored_revenue_by_shop(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 30):
    """Recent daily revenue per shop from the ingested orders table, reading only the months it needs."""
    db = run_ingestion(spark, data_dir)
    return R.revenue_by_shop(spark.table(f"{db}.orders"), as_of, days)


def message_ingestion(spark, data_dir):
    from storepulse.streaming.ingestion import ingested_destinations

    return ingested_destinations(spark, run_ingestion(spark, data_dir))


def delivery_reconcile(spark, data_dir):
    from storepulse.streaming.ingestion import ingested_keys

    db = run_ingestion(spark, data_dir)
    expected = (raw_messages(spark, data_dir).select("routing_key", "published_at",
                                                     F.sha2("payload", 256).alias("payload_digest")).distinct())
    return reconcile(expected, ingested_keys(spark, db))


def message_dedupe_stream(spark, data_dir, ttl: str = "300 seconds"):
    from storepulse.streaming.jobs import dedupe_message_stream

    prepare(spark)
    out = run_dir(spark, "dedupe-out")
    folder, glob = _messages_folder(spark, data_dir)
    dedupe_message_stream(spark, folder, out, run_dir(spark, "dedupe-checkpoint"), glob, ttl)
    return spark.read.parquet(out).select("routing_key", "payload", "published_at")


def streaming_shop_revenue(spark, data_dir):
    from storepulse.streaming.jobs import shop_revenue_stream

    prepare(spark)
    db = run_database(spark, "shop_revenue")
    folder, glob = _messages_folder(spark, data_dir)
    shop_revenue_stream(spark, folder, f"{db}.shop_revenue", run_dir(spark, "revenue-checkpoint"), glob)
    return spark.table(f"{db}.shop_revenue").select("shop_id", "date", "order_count", "total_revenue")


def shop_message_rates(spark, data_dir):
    from storepulse.streaming.jobs import message_rate_stream

    prepare(spark)
    db = run_database(spark, "rates")
    folder, glob = _messages_folder(spark, data_dir)
    message_rate_stream(spark, folder, f"{db}.message_rates", run_dir(spark, "rates-checkpoint"), glob)
    return spark.table(f"{db}.message_rates").select("hour", "shop_id", "destination", "message_count")


def run_state_merge(spark, data_dir) -> str:
    """Merges the whole message table into current-state tables of a new database; returns its name."""
    from storepulse.streaming.jobs import entity_state_stream

    prepare(spark)
    db = run_database(spark, "current")
    folder, glob = _messages_folder(spark, data_dir)
    entity_state_stream(spark, folder, db, run_dir(spark, "current-checkpoint"), glob)
    return db


def entity_state_merge(spark, data_dir):
    return spark.table(f"{run_state_merge(spark, data_dir)}.current_orders").select(*M.CURRENT_ORDER_COLUMNS)


def shop_dashboard_refresh(spark, data_dir, as_of=DEFAULT_AS_OF, days: int = 30):
    """Key figures of each shop, stored as a table that every refresh replaces as a whole."""
    db = run_state_merge(spark, data_dir)
    return refresh_shop_dashboard(spark, db, f"{db}.shop_dashboard", as_of, days)


def unrouted_replay(spark, data_dir):
    """Ingests all messages, then adds the route for refunds and moves those stored in the catch-all."""
    from storepulse.streaming.ingestion import replay_unrouted

    refunds = replay_unrouted(spark, run_ingestion(spark, data_dir), M.REFUNDS)
    return refunds.select("shop_id", "refund_id", "created_at", "updated_at", "published_at")
