import math
import random

import numpy as np
import pytest

from storepulse.llm.exact_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, score string, dim string"


def brute_force(rows, asked, k, scale):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    found = []
    for q, a in ((i, v) for i, v in whole if i in asked):
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, block_rows", [(1.0, 10_000), (1.0, 7), (1e6, 50)])
def test_products_equal_brute_force(spark, spread, block_rows):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, spread) for _ in range(7)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(60)]  # ties
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = largest_products(df, df.where("vec_id % 10 = 0"), 5, 64, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, {i for i, _ in rows if i % 10 == 0}, 5, 64)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (None, [1.0, 1.0]),
            (7, [1e300, 0.0]), (8, [1.0, 1.0, 1.0]), (9, [0.0, 0.0]), (10, [-1.0, -1.0])]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = largest_products(df, df, 20, 2).collect()
    ordinary = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (9, [0.0, 0.0]), (10, [-1.0, -1.0])]
    assert sorted(map(tuple, found)) == brute_force(ordinary, {0, 1, 9, 10}, 20, 2)
    assert largest_products(df.limit(0), df.limit(0), 20).count() == 0


def test_few_exact_vectors_are_read(monkeypatch):
    """The bounds leave most vectors unread."""
    from storepulse.llm import exact_search as E

    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(np.floor(64 * rng.normal(0, 0.125, (4000, 64))).astype(np.int64))]
    block = E._block(rows).iloc[0]
    vectors = E._vectors(block["vectors"], 4000, 64)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, chosen):
            read.append(len(chosen))
            return np.asarray(self)[chosen]

    packed = np.frombuffer(block["cells"], np.uint8).reshape(4000, -1)
    cells = np.stack([packed & 15, packed >> 4], axis=2).reshape(4000, -1)
    middles = E._middles(cells, np.frombuffer(block["low"], np.float32), np.frombuffer(block["step"], np.float32))
    ids = np.arange(4000)
    list(E._scan(ids[:20], vectors[:20], ids, vectors.view(Counted), middles, np.frombuffer(block["distances"], np.float32), 20))
    assert sum(read) < 0.1 * 20 * 4000
