"""Parsing, flattening and routing of the shop message stream.

Each delivered message is one JSON object with a ``type``; product, order and
subscription messages are flattened into rows of their entity table and
everything else goes to a catch-all table. The payload is parsed once with a
declared schema; routes are filters on the parsed type.

Duplicates: a redelivered message is an identical row. The flatteners drop
them after flattening, keyed on the routing key, publish time and a SHA-256
digest of the payload, so the shuffle carries narrow rows instead of
multi-kilobyte payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, StringType

from storepulse.functions.dates import parse_iso_utc
from storepulse.functions.money import money_amount
from storepulse.sources.schemas import PAYLOAD_SCHEMA

CORRUPT_FIELD = "_corrupt_payload"

PRODUCT_TYPES = ("product_created", "product_updated")
ORDER_TYPES = ("order_created", "order_updated")
SUBSCRIPTION_TYPES = ("subscription_created", "subscription_updated")
REFUND_TYPES = ("refund_created",)
UNROUTED = "unrouted_events"


def parse_messages(messages: DataFrame, schema: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Adds ``msg`` (the parsed payload), ``parse_ok`` and ``payload_digest``.

    ``parse_ok`` is true when the payload is a JSON object; otherwise every
    field of ``msg`` is NULL. ``schema`` may be a subset of the payload
    fields (see ``payload_subset``) when only some are needed.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT_FIELD, StringType(), True)])
    parsed = F.from_json(F.col("payload"), full, {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    # The parse sits in a one-element generator: filters on its fields then stay
    # above it instead of being pushed down with a second copy of the parse.
    df = with_digest(messages).select("*", F.explode(F.array(parsed)).alias("_parsed"))
    # A field of another shape than the schema's is NULL by itself; the message
    # still parses. Only such rows, and broken ones, are looked at again.
    fits = F.col(f"_parsed.{CORRUPT_FIELD}").isNull()
    # Expressions for white space around the braces run only where the first or last character isn't one.
    payload = F.col("payload")
    braces = ((payload.startswith("{") | payload.rlike(r"\A\s*\{")) & (payload.endswith("}") | payload.rlike(r"\}\s*\z")))
    ok = F.coalesce(braces & (fits | F.try_parse_json(payload).isNotNull()), F.lit(False))
    return (df.withColumn("parse_ok", ok)
            .withColumn("msg", F.when(ok, F.col("_parsed").dropFields(CORRUPT_FIELD)))
            .drop("_parsed"))


def with_digest(messages: DataFrame) -> DataFrame:
    """Adds ``payload_digest`` (SHA-256 of the payload) unless already present."""
    if "payload_digest" in messages.columns:
        return messages
    return messages.withColumn("payload_digest", F.sha2(F.col("payload"), 256))


def parse_envelope(messages: DataFrame, schema: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Each message's envelope: type, shop and entity id, and whether it parsed."""
    p = parse_messages(messages, schema)
    return p.select("routing_key", "parse_ok", F.col("msg.type").alias("event_type"),
                    F.col("msg.shop_id").alias("shop_id"), F.col("msg.id").alias("entity_id"),
                    "published_at")


def destination(msg_type: Column) -> Column:
    """The table a message type is routed to; unknown, missing or unparsed go to the catch-all."""
    return (F.when(msg_type.isin(*PRODUCT_TYPES), F.lit("products"))
            .when(msg_type.isin(*ORDER_TYPES), F.lit("orders"))
            .when(msg_type.isin(*SUBSCRIPTION_TYPES), F.lit("subscriptions"))
            .otherwise(F.lit(UNROUTED)))


_DEDUP_KEYS = ["routing_key", "published_at", "payload_digest"]


def _distinct(df: DataFrame, keep_keys: bool, dedupe: bool, columns: Sequence[str]) -> DataFrame:
    # Redeliveries are identical rows, so their flattened rows (which carry the
    # routing key, publish time and payload digest) are identical too: a plain
    # distinct removes them, as an aggregate on keys alone with no buffers. With
    # ``columns`` given, only those and the three keys of a message are shuffled.
    if columns:
        df = df.select(*dict.fromkeys([*columns, *_DEDUP_KEYS]))
    if dedupe:
        df = df.distinct()
    return df if keep_keys else df.drop("routing_key", "payload_digest")


def _is_of_type(types: Sequence[str]) -> Column:
    # The first condition says nothing new, but it reaches the scan.
    return F.col("payload").isNotNull() & F.col("parse_ok") & F.col("msg.type").isin(*types)


def _of_type(parsed: DataFrame, types: Sequence[str]) -> DataFrame:
    return parsed.where(_is_of_type(types))


def _product_columns() -> list[Column]:
    m = F.col("msg")
    variants = m["variants"]
    n = F.when(variants.isNull(), F.lit(0)).otherwise(F.size(variants))
    prices = F.transform(variants, lambda v: money_amount(v["price"]["amount"]))
    return [
        m["shop_id"].alias("shop_id"), m["id"].alias("product_id"), m["type"].alias("type"),
        m["title"].alias("title"), m["vendor"].alias("vendor"),
        m["product_type"].alias("product_type"), m["status"].alias("status"),
        F.array_join(m["tags"], ",").alias("tags"), n.cast("int").alias("variants_count"),
        F.array_min(prices).alias("min_price"), F.array_max(prices).alias("max_price"),
        F.when(n > 0, F.get(variants, 0)["price"]["currency"]).alias("currency"),
        parse_iso_utc(m["created_at"]).alias("created_at"),
        parse_iso_utc(m["updated_at"]).alias("updated_at"),
        *map(F.col, ("published_at", "routing_key", "payload_digest"))]


def flatten_products(parsed: DataFrame, keep_keys: bool = False, dedupe: bool = True,
                     columns: Sequence[str] = ()) -> DataFrame:
    """Product rows: variant count, price bounds, first variant's currency, joined tags."""
    df = _of_type(parsed, PRODUCT_TYPES).select(*_product_columns())
    return _distinct(df, keep_keys, dedupe, columns)


def _order_columns() -> list[Column]:
    m = F.col("msg")
    lines = m["line_items"]
    return [
        m["shop_id"].alias("shop_id"), m["id"].alias("order_id"), m["type"].alias("type"),
        m["order_number"].alias("order_number"), m["customer"]["id"].alias("customer_id"),
        m["email"].alias("email"), m["currency"].alias("currency"),
        m["financial_status"].alias("financial_status"),
        m["fulfillment_status"].alias("fulfillment_status"),
        money_amount(m["total_price"]["amount"]).alias("total_price"),
        money_amount(m["total_discounts"]["amount"]).alias("total_discounts"),
        money_amount(m["total_tax"]["amount"]).alias("total_tax"),
        F.when(lines.isNull(), F.lit(0)).otherwise(F.size(lines)).cast("int").alias("item_count"),
        parse_iso_utc(m["created_at"]).alias("created_at"),
        parse_iso_utc(m["updated_at"]).alias("updated_at"),
        *map(F.col, ("published_at", "routing_key", "payload_digest"))]


def flatten_orders(parsed: DataFrame, keep_keys: bool = False, dedupe: bool = True,
                   columns: Sequence[str] = ()) -> DataFrame:
    """Order rows: numeric totals, customer id and the number of lines."""
    df = _of_type(parsed, ORDER_TYPES).select(*_order_columns())
    return _distinct(df, keep_keys, dedupe, columns)


def order_lines(parsed: DataFrame) -> DataFrame:
    """The latest version of each order with its lines: product, quantity and amount of each."""
    m = F.col("msg")
    lines = F.transform(F.array_compact(m["line_items"]), lambda line: F.struct(
        line["product_id"].alias("product_id"), line["quantity"].try_cast("long").alias("quantity"), money_amount(line["total_price"]["amount"]).alias("total")))
    versions = _of_type(parsed, ORDER_TYPES).select(
        m["shop_id"].alias("shop_id"), m["id"].alias("order_id"), m["type"].alias("type"), m["currency"].alias("currency"), lines.alias("lines"),
        parse_iso_utc(m["created_at"]).alias("created_at"), parse_iso_utc(m["updated_at"]).alias("updated_at"), "published_at")
    return latest_version(versions, "order_id", ["created_at", "currency", "lines"])


def _subscription_columns() -> list[Column]:
    m = F.col("msg")
    return [
        m["shop_id"].alias("shop_id"), m["id"].alias("subscription_id"), m["type"].alias("type"),
        m["customer_id"].alias("customer_id"), m["status"].alias("status"),
        parse_iso_utc(m["next_billing_date"]).alias("next_billing_date"),
        m["billing_interval"]["interval"].alias("interval"),
        m["billing_interval"]["interval_count"].try_cast("int").alias("interval_count"),
        m["product_id"].alias("product_id"), m["variant_id"].alias("variant_id"),
        m["quantity"].try_cast("int").alias("quantity"), money_amount(m["price"]["amount"]).alias("price"),
        m["price"]["currency"].alias("currency"),
        parse_iso_utc(m["created_at"]).alias("created_at"),
        parse_iso_utc(m["updated_at"]).alias("updated_at"),
        *map(F.col, ("published_at", "routing_key", "payload_digest"))]


def flatten_subscriptions(parsed: DataFrame, keep_keys: bool = False, dedupe: bool = True,
                          columns: Sequence[str] = ()) -> DataFrame:
    """Subscription rows: interval, price and currency lifted from nested fields."""
    df = _of_type(parsed, SUBSCRIPTION_TYPES).select(*_subscription_columns())
    return _distinct(df, keep_keys, dedupe, columns)


def entity_rows(parsed: DataFrame, columns: dict[str, Sequence[str]]) -> DataFrame:
    """The chosen columns of every entity message: one row each, under the name of its entity's table.

    ``products``, ``orders`` and ``subscriptions`` hold what their flatteners
    give, redeliveries included; all but the message's own are null. So several
    tables can be kept from one parse without holding the payloads.
    """
    entities = {"products": (PRODUCT_TYPES, _product_columns()), "orders": (ORDER_TYPES, _order_columns()),
                "subscriptions": (SUBSCRIPTION_TYPES, _subscription_columns())}
    return parsed.select(*[
        F.when(_is_of_type(types), F.struct(*[F.struct(*whole)[c].alias(c) for c in columns[name]])).alias(name)
        for name, (types, whole) in entities.items()])


def flatten_refunds(parsed: DataFrame, keep_keys: bool = False, dedupe: bool = True,
                    columns: Sequence[str] = ()) -> DataFrame:
    """Refund rows: which refund of which shop, and when."""
    m = F.col("msg")
    df = _of_type(parsed, REFUND_TYPES).select(
        m["shop_id"].alias("shop_id"), m["id"].alias("refund_id"), parse_iso_utc(m["created_at"]).alias("created_at"),
        parse_iso_utc(m["updated_at"]).alias("updated_at"), "published_at", "routing_key", "payload_digest")
    return _distinct(df, keep_keys, dedupe, columns)


def unrouted_events(parsed: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Messages no route takes, kept whole as text."""
    t = F.col("msg.type")
    df = parsed.where(destination(t) == UNROUTED).select(
        F.col("msg.shop_id").alias("shop_id"), F.col("payload").alias("event_data"),
        t.alias("event_type"), F.col("published_at").alias("event_timestamp"),
        "routing_key", "payload_digest", F.col("published_at"))
    df = df.dropDuplicates(_DEDUP_KEYS).drop("published_at")
    return df if keep_keys else df.drop("routing_key", "payload_digest")


def routed(parsed: DataFrame) -> DataFrame:
    """Distinct messages with their destination, shop, type and entity id."""
    return (parsed.select("routing_key", "published_at", "payload_digest",
                          destination(F.col("msg.type")).alias("destination"),
                          F.col("msg.shop_id").alias("shop_id"), F.col("msg.type").alias("event_type"),
                          F.col("msg.id").alias("entity_id"))
            .dropDuplicates(_DEDUP_KEYS))


def route_counts(parsed: DataFrame) -> DataFrame:
    """Distinct messages per destination table and shop."""
    return routed(parsed).groupBy("destination", "shop_id").agg(F.count("*").alias("message_count"))


@dataclass(frozen=True)
class Route:
    """A message route: the types it takes, its flattener and its table.

    New message types are added by giving another ``Route`` to
    ``route_messages``; the flattener is a plain DataFrame function.
    """

    name: str
    types: tuple[str, ...]
    flatten: Callable[..., DataFrame]


DEFAULT_ROUTES = (
    Route("products", PRODUCT_TYPES, flatten_products),
    Route("orders", ORDER_TYPES, flatten_orders),
    Route("subscriptions", SUBSCRIPTION_TYPES, flatten_subscriptions),
)

#: A route that isn't among the default ones: refunds go to the catch-all until it is added.
REFUNDS = Route("refunds", REFUND_TYPES, flatten_refunds)


def route_messages(parsed: DataFrame, routes=DEFAULT_ROUTES, keep_keys: bool = False,
                   dedupe: bool = True) -> dict[str, DataFrame]:
    """Splits parsed messages into one flattened DataFrame per route plus the catch-all.

    The catch-all takes what no route takes, with a NULL-safe complement of
    the routes' types. ``dedupe=False`` skips duplicate removal for input
    that is already distinct (a deduplicated stream).
    """
    out = {r.name: r.flatten(parsed, keep_keys, dedupe) for r in routes}
    taken = [t for r in routes for t in r.types]
    t = F.col("msg.type")
    rest = parsed.where(~F.coalesce(F.col("parse_ok") & t.isin(*taken), F.lit(False)))
    rest_df = rest.select(
        F.col("msg.shop_id").alias("shop_id"), F.col("payload").alias("event_data"),
        t.alias("event_type"), F.col("published_at").alias("event_timestamp"),
        F.col("msg.id").alias("entity_id"),
        "routing_key", "payload_digest", "published_at")
    if dedupe:
        rest_df = rest_df.dropDuplicates(_DEDUP_KEYS)
    rest_df = rest_df.drop("published_at")
    out[UNROUTED] = rest_df if keep_keys else rest_df.drop("routing_key", "payload_digest", "entity_id")
    return out


def latest_version(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Current state per (shop_id, id): latest ``updated_at``, then ``published_at``,
    then an ``_updated`` version before a ``_created`` one; NULLs last.

    A ``max`` over an ordering struct: a partial aggregate, so many versions of
    one hot entity combine before the shuffle.
    """
    order = F.struct(
        F.col("updated_at").isNotNull().alias("k1"), F.col("updated_at").alias("k2"),
        F.col("published_at").isNotNull().alias("k3"), F.col("published_at").alias("k4"),
        F.coalesce(F.col("type").endswith("_updated"), F.lit(False)).alias("k5"),
        F.struct(*[F.col(c) for c in columns]).alias("row"))
    return (df.where(F.col(id_col).isNotNull()).groupBy("shop_id", id_col)
            .agg(F.max(order).alias("_v"))
            .select("shop_id", id_col, *[F.col(f"_v.row.{c}").alias(c) for c in columns
                                          if c not in ("shop_id", id_col)]))


CURRENT_ORDER_COLUMNS = ["shop_id", "order_id", "total_price", "financial_status",
                         "fulfillment_status", "item_count", "created_at", "updated_at"]
CURRENT_PRODUCT_COLUMNS = ["shop_id", "product_id", "product_type", "status", "variants_count",
                           "min_price", "max_price", "updated_at"]
CURRENT_SUBSCRIPTION_COLUMNS = ["shop_id", "subscription_id", "status", "interval",
                                "interval_count", "quantity", "price", "updated_at"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest version of each order."""
    return latest_version(orders, "order_id", CURRENT_ORDER_COLUMNS).select(*CURRENT_ORDER_COLUMNS)


def current_products(products: DataFrame) -> DataFrame:
    """Latest version of each product."""
    return latest_version(products, "product_id", CURRENT_PRODUCT_COLUMNS).select(*CURRENT_PRODUCT_COLUMNS)


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Latest version of each subscription."""
    return (latest_version(subscriptions, "subscription_id", CURRENT_SUBSCRIPTION_COLUMNS)
            .select(*CURRENT_SUBSCRIPTION_COLUMNS))


def explode_batches(df: DataFrame, column: str, element_schema: StructType | None = None,
                    nested: bool = True) -> DataFrame:
    """Turns arrays of records (or arrays of such arrays) into one row per record.

    One level of nesting is flattened and NULL records and NULL inner arrays
    are dropped. ``column`` is an array column, or JSON text parsed with
    ``element_schema`` as an array of arrays of records (``nested``) or an
    array of records.
    """
    col = F.col(column)
    if element_schema is not None:
        inner = ArrayType(element_schema)
        col = F.from_json(col, ArrayType(inner) if nested else inner)
        is_nested = nested
    else:
        dtype = df.schema[column].dataType
        is_nested = isinstance(dtype, ArrayType) and isinstance(dtype.elementType, ArrayType)
    if is_nested:
        col = F.flatten(F.array_compact(col))
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, F.explode(F.array_compact(col)).alias("record"))
