import random

import pytest
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.near_dup import keep_one_of_each_group, near_duplicates


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - min(size, len(words)) + 1)} if words else set()


def groups(docs, size, percent):
    """Every pair compared, for a few hundred documents."""
    sets = {i: shingles(t, size) for i, t in docs}
    lowest = {i: i for i in sets}

    def find(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                lowest[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def changed_copies(n, seed):
    """Made-up texts and copies of copies with a few words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts[-40:]).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
        else:
            words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 60, 120]))]
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 4)])
def test_groups_equal_brute_force(frame, size, percent, block):
    docs = changed_copies(250, size)
    found = near_duplicates(frame([(i, t, "s") for i, t in docs]), shingle_words=size, min_percent=percent, block=block).collect()
    expected = groups(docs, size, percent)
    assert len(set(expected.values())) < 200
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(docs[r.doc_id][1], size)) for r in found)


def test_odd_rows(frame, odd_rows):
    found = near_duplicates(frame(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (None, None, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True), (6, 1, False), (7, 7, True), (8, 1, False)}
    kept = keep_one_of_each_group(frame(odd_rows))
    assert kept.columns == frame([]).columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    # Of the rows with id 1, equal ones leave one; the one with another text has the same id and stays.
    assert len(rows) == 8 + 0 and [r[0] for r in rows].count(1) == 2


def test_empty_table(frame):
    assert near_duplicates(frame([])).count() == 0
    assert keep_one_of_each_group(frame([])).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(10, 60)]
    found = connected_components(spark.createDataFrame([*path, *star, (3, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 60)]}
    assert len(found) == 61 + 51


def test_very_many_repeated_rows_beside_a_near_copy(spark):
    """Repeated rows count as one text, however many there are."""
    text = " ".join(f"w{i}" for i in range(200))
    rows = spark.range(50_000).select(F.lit(7).alias("doc_id"), F.lit(text).alias("text")).union(
        spark.createDataFrame([(3, text + " more"), (9, "something else altogether, as five words")], "doc_id int, text string"))
    found = near_duplicates(rows).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(3, 3, 1), (7, 3, 50_000), (9, 9, 1)]
