"""Topic bindings select routing keys like a topic exchange."""

import pytest

from storepulse.streaming.common import with_binding

CASES = [
    ("shop_1.*", ["shop_1.order_created"], ["shop_1", "shop_1.a.b", "shop_2.x"]),
    ("*.order_created", ["shop_9.order_created"], ["a.b.order_created", "order_created", "xorder_created"]),
    ("shop_1.#", ["shop_1", "shop_1.a", "shop_1.a.b"], ["shop_2.a", "shop_10.a"]),
    ("#.order_created", ["order_created", "a.order_created", "a.b.order_created"],
     ["a.order_updated", "xorder_created"]),
    ("a.#.z", ["a.z", "a.b.z", "a.b.c.z"], ["a.zz", "b.z"]),
    ("#", ["a", "a.b"], []),
]


@pytest.mark.parametrize("binding,yes,no", CASES)
def test_binding(spark, binding, yes, no):
    df = spark.createDataFrame([(k,) for k in yes + no], "routing_key string")
    got = sorted(r[0] for r in with_binding(df, binding).collect())
    assert got == sorted(yes)
