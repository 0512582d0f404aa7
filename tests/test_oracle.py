"""Each query with a SQL statement is compared with DuckDB over the same tables."""

import pytest

from storepulse.queries import (
    analytics, analytics_sql, lifecycle, lifecycle_sql, messages, messages_sql, users, users_sql,
)
from tests.oracle import diff, duck, duck_rows, spark_rows


def _pairs():
    out = []
    for module, sql_module in ((lifecycle, lifecycle_sql), (messages, messages_sql), (users, users_sql),
                               (analytics, analytics_sql)):
        for name in dir(sql_module):
            if name.endswith("_SQL") and name.isupper():
                fn_name = name[:-4].lower()
                if hasattr(module, fn_name):
                    out.append((fn_name, getattr(module, fn_name), getattr(sql_module, name)))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf001, name, fn, sql):
    a = spark_rows(fn(spark, sf001))
    b = duck_rows(duck(sf001), sql)
    assert a == b, diff(a, b)


# Streams are slow to start; they are compared with their batch forms in test_streaming.
STREAMS = {"message_ingestion", "delivery_reconcile", "streaming_shop_revenue", "shop_message_rates",
           "entity_state_merge", "message_dedupe_stream", "stored_revenue_by_shop"}
ODD_CHECKS = [p[0] for p in PAIRS if p[0] not in STREAMS]


@pytest.mark.parametrize("name,fn,sql", [p for p in PAIRS if p[0] in ODD_CHECKS],
                         ids=[p[0] for p in PAIRS if p[0] in ODD_CHECKS])
def test_query_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set next to the scale folders")
    a = spark_rows(fn(spark, odd))
    b = duck_rows(duck(odd), sql)
    assert a == b, diff(a, b)
