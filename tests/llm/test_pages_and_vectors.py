"""URL verdicts and nearest neighbours on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm import vector_index
from storepulse.llm.url_filter import judge_urls
from storepulse.llm.vector_index import build_index, search_index

RULES = {"org/": "allow", "a.org/x/": "block", "com/": "block"}


def test_rules_and_parts(spark):
    urls = ["http://A.org/x/1?q", "https://b.a.org/x", "ftp://a.org", "x://aorg.net/", None, "", "no scheme", "http://ba.org/x/#f", "http://a.org/x/1?q"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert found[0] == found[8] == ("a.org", "/x/1", "a.org/x/", "block")
    assert found[1] == ("b.a.org", "/x", "org/", "allow") and found[7] == ("ba.org", "/x/", "org/", "allow")
    assert found[2][:3] == ("a.org", "", None) and found[3][:3] == ("aorg.net", "/", None)
    assert found[4] == found[5] == ("", "", None, "allow") and found[6][:3] == ("", "", None)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_model_tells_url_kinds_apart(spark):
    rng = np.random.default_rng(3)
    words = ["casino", "bonus", "cheap", "pills"], ["library", "history", "museum", "garden"]
    rows = []
    for i in range(1500):
        good = i % 2
        top = ("com", "org")[good] if i % 3 else "net"
        rows.append((i, f"http://s{i}.{top}/" + "-".join(rng.choice(words[good], 3)), good))
    pages = spark.createDataFrame(rows, "page_id long, url string, good int")
    judged = judge_urls(pages, RULES).where("rule is null")
    assert judged.where((F.col("verdict") == "allow") == (F.col("good") == 1)).count() >= 0.97 * judged.count() > 400


def brute_force(rows, queries, k):
    found = {}
    for q, v in queries:
        scores = [(-(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)).round(12), i) for i, w in rows if i != q]
        found[q] = [i for _, i in sorted(scores)[:k]]
    return found


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SHARD_ROWS", 700)
    monkeypatch.setattr(vector_index, "QUERY_BLOCK", 20)
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search_index(build_index(table, 5), table.where("vec_id % 50 = 0"), 5).collect()
    expected = brute_force(list(enumerate(vectors)), [(i, vectors[i]) for i in range(0, 3000, 50)], 5)
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in expected}
    assert got[100] == [101, 102, 103, 104, 105] and got[150] == [100, 101, 102, 103, 104]
    assert sum(len(set(got[q]) & set(expected[q])) for q in expected) >= 0.9 * 5 * len(expected)


def test_vectors_without_direction(spark):
    rows = [(0, [1.0, 0.0]), (50, [0.0, 0.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [2.0, 0.0]), (4, [2.0, 0.0]),
            (5, [float("inf"), 0.0]), (6, [-1.0, 0.0]), (7, [1.0, 1.0, 1.0]), (None, [1.0, 0.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search_index(build_index(table, 5), table.where("vec_id % 50 = 0"), 5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 4, 1.0), (0, 2, 6, -1.0)]
    assert search_index(build_index(table.limit(0), 5), table.limit(0), 5).count() == 0
