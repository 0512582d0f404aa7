"""Queries as they are called for a folder of tables, against brute-force versions."""

import hashlib
import re

from storepulse.llm import queries as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")


def _base_spans(text):
    return {"assign": [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 8],
            "access": [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 16],
            "hex": [m.span() for m in HEX.finditer(text) if len(m[0]) >= 32]}


def _texts(spark, folder):
    return {r.doc_id: r.text or "" for r in Q.read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_secret_spans(spark, sf001):
    texts = _texts(spark, sf001)
    rows = Q.secret_spans(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for r in rows:
        base = _base_spans(texts[r.doc_id])
        order = sorted((start, n, f"{kind}:{start}:{end}") for n, (kind, spans) in enumerate(base.items()) for start, end in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, base.values()))
        assert r.base_sha256 == hashlib.sha256(",".join(x[2] for x in order).encode()).hexdigest()
        assert {x[2] for x in order} <= set(r.spans.split(","))


def test_quality_verdicts(spark, sf0001):
    texts = _texts(spark, sf0001)
    rows = Q.quality_verdicts(spark, sf0001).collect()
    assert len(rows) == len(texts) and {r.kept for r in rows} == {True, False}
    for r in rows:
        assert r.n_words == len(WORD.findall(texts[r.doc_id]))
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_source_mixture(spark, sf0001):
    texts = _texts(spark, sf0001)
    rows = Q.source_mixture(spark, sf0001).collect()
    sizes = {}
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        sizes.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert abs(sum(group[0].target for group in sizes.values()) - total) < 1e-6 * total
    for group in sizes.values():
        assert group[0].source_size == sum(r.size for r in group) and group[0].target <= 3 * group[0].source_size + 1e-6
        assert {r.target for r in group} == {group[0].target}


def test_quality_scores(spark, sf0001):
    rows = Q.quality_scores(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(_texts(spark, sf0001))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
