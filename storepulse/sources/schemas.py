"""Declared schemas of every input and stored table.

Declaring them keeps reads independent of file inference, lets Spark prune
columns at the scan, and documents the data model in one place.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Operational tables of the subscription store, by table name.
OPERATIONAL_SCHEMAS: dict[str, StructType] = {
    "shop_customers": _struct(("id", StringType()), ("created_at", TimestampType())),
    "shop_orders": _struct(
        ("id", LongType()), ("customer_id", StringType()), ("created_at", TimestampType()),
        ("state", StringType()), ("tags", ArrayType(StringType())), ("total_price", MONEY),
        ("subtotal_price", MONEY), ("total_tax", MONEY), ("source", StringType()),
        ("currency", StringType())),
    "shipments": _struct(("id", LongType()), ("order_id", LongType()), ("total", MONEY)),
    "line_items": _struct(
        ("id", LongType()), ("order_id", LongType()), ("total", MONEY),
        ("properties", StringType()), ("updated_at", TimestampType()),
        ("deleted_at", TimestampType())),
    "subscription_orders": _struct(("order_id", LongType()), ("subscription_id", LongType())),
    "subscriptions": _struct(
        ("id", LongType()), ("customer_id", StringType()), ("origin_order_id", LongType()),
        ("state", StringType()), ("created_at", TimestampType()), ("paused_at", TimestampType()),
        ("cancellation_date", TimestampType()), ("cancellation_reason", StringType()),
        ("delivery_price_amount", MONEY), ("source", StringType()),
        ("currency_code", StringType())),
    "billing_policies": _struct(
        ("id", LongType()), ("subscription_id", LongType()), ("selling_plan_id", LongType()),
        ("interval", StringType()), ("frequency", IntegerType())),
    "selling_plans": _struct(("id", LongType()), ("name", StringType())),
    "subscription_transitions": _struct(
        ("id", LongType()), ("subscription_id", LongType()), ("to_state", StringType()),
        ("sort_key", IntegerType()), ("created_at", TimestampType())),
    "dunning_counters": _struct(
        ("id", LongType()), ("subscription_id", LongType()), ("type", StringType()),
        ("state", StringType()), ("failed_cycles", IntegerType()),
        ("max_failed_cycles", IntegerType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "subscription_lines": _struct(
        ("id", LongType()), ("subscription_id", LongType()), ("price", MONEY),
        ("one_off", BooleanType()), ("created_at", TimestampType()),
        ("deleted_at", TimestampType())),
    "shop_messages": _struct(
        ("routing_key", StringType()), ("payload", StringType()),
        ("published_at", TimestampType())),
    "user_accounts": _struct(("id", LongType()), ("name", StringType()), ("email", StringType())),
}

# Message payloads: every scalar leaf is read as text and typed later with
# try_cast, so one field of an unexpected JSON type never voids the message.
_T = StringType()
MONEY_JSON = _struct(("amount", _T), ("currency", _T), ("number", _T))
CUSTOMER_JSON = _struct(("id", _T), ("first_name", _T), ("last_name", _T), ("email", _T))

# One schema covering every message type; absent fields read as null.
PAYLOAD_SCHEMA = _struct(
    ("type", _T), ("id", _T), ("shop_id", _T), ("created_at", _T), ("updated_at", _T),
    # products
    ("title", _T), ("vendor", _T), ("product_type", _T), ("status", _T), ("tags", ArrayType(_T)),
    ("variants", ArrayType(_struct(
        ("id", _T), ("product_id", _T), ("title", _T), ("price", MONEY_JSON), ("sku", _T),
        ("inventory_quantity", _T), ("weight", _T), ("weight_unit", _T)))),
    ("options", ArrayType(_struct(("name", _T), ("values", ArrayType(_T))))),
    ("images", ArrayType(_struct(("id", _T), ("src", _T)))),
    # orders
    ("order_number", _T), ("customer", CUSTOMER_JSON), ("email", _T), ("currency", _T),
    ("financial_status", _T), ("fulfillment_status", _T), ("subtotal_price", MONEY_JSON),
    ("total_tax", MONEY_JSON), ("total_discounts", MONEY_JSON), ("total_price", MONEY_JSON),
    ("line_items", ArrayType(_struct(
        ("id", _T), ("product_id", _T), ("variant_id", _T), ("title", _T), ("quantity", _T),
        ("price", MONEY_JSON), ("total_price", MONEY_JSON)))),
    ("shipping_lines", ArrayType(_struct(("title", _T), ("price", MONEY_JSON)))),
    ("tax_lines", ArrayType(_struct(("title", _T), ("rate", _T), ("price", MONEY_JSON)))),
    ("discount_codes", ArrayType(_struct(("code", _T), ("amount", MONEY_JSON)))),
    # subscriptions
    ("customer_id", _T), ("next_billing_date", _T),
    ("billing_interval", _struct(("interval", _T), ("interval_count", _T))),
    ("product_id", _T), ("variant_id", _T), ("quantity", _T), ("price", MONEY_JSON),
)



def payload_subset(*names: str, overrides: dict | None = None) -> StructType:
    """The payload schema restricted to some top-level fields.

    Parsing only what a query reads lets the JSON parser skip the rest of
    each document; malformed documents are still detected.
    """
    by_name = {f.name: f for f in PAYLOAD_SCHEMA.fields}
    overrides = overrides or {}
    return StructType([StructField(n, overrides.get(n, by_name[n].dataType), True) for n in names])


_ENVELOPE = ("type", "id", "shop_id", "created_at", "updated_at")
ENVELOPE_PAYLOAD = payload_subset("type", "id", "shop_id")
ORDER_PAYLOAD = payload_subset(
    *_ENVELOPE, "order_number", "customer", "email", "currency", "financial_status", "fulfillment_status",
    "total_price", "total_discounts", "total_tax", "line_items",
    overrides={"customer": _struct(("id", _T)), "total_price": _struct(("amount", _T)),
               "total_discounts": _struct(("amount", _T)), "total_tax": _struct(("amount", _T)),
               "line_items": ArrayType(_struct(("id", _T)))})
PRODUCT_PAYLOAD = payload_subset(
    *_ENVELOPE, "title", "vendor", "product_type", "status", "tags", "variants",
    overrides={"variants": ArrayType(_struct(("price", _struct(("amount", _T), ("currency", _T)))))})
SUBSCRIPTION_PAYLOAD = payload_subset(
    *_ENVELOPE, "customer_id", "status", "next_billing_date", "billing_interval", "product_id", "variant_id",
    "quantity", "price", overrides={"price": _struct(("amount", _T), ("currency", _T))})


# The lifecycle event row, in table order.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("tenant_id", StringType()), ("event_id", StringType()), ("event_time", TimestampType()),
    ("event_type", StringType()), ("status_after", StringType()),
    ("subscription_id", StringType()), ("customer_id", StringType()),
    ("revenue_type", StringType()), ("price_cents", LongType()), ("shipping_cents", LongType()),
    ("tax_cents", LongType()), ("interval_days", IntegerType()), ("plan_id", StringType()),
    ("region", StringType()), ("channel", StringType()), ("currency", StringType()),
    ("cancellation_reason", StringType()), ("pause_reason", StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = _struct(*EVENT_FIELDS)
LOG_COLUMNS = EVENT_COLUMNS + ["event_month"]
LOG_SCHEMA = _struct(*EVENT_FIELDS, ("event_month", IntegerType()))
