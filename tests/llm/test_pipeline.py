"""The corpus pipeline over small made-up documents, stage by stage and as a whole."""

import random

import corpus_pipeline as P

JUNK, COPY, NEAR, ALONE = 900, 901, 902, 903
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _text(seed, words=120):
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefghinorstu", k=rng.randint(3, 8))) for _ in range(12)) for _ in range(words // 12))


def _write(spark, scratch, name, rows):
    folder = f"{scratch}/{name}"
    full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
    spark.createDataFrame(full, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_decides_and_keeps_clean_documents(spark, scratch):
    clean = [(i, _text(i), f"s{i % 3}") for i in range(30)]
    near = _text(0).rsplit(" ", 2)[0] + " other end"
    odd = [(JUNK, "word " * 500, "s0"), (COPY, _text(1), "s2"), (NEAR, near, "s1"), (ALONE, _text(77), None),
           (904, None, "s0"), (905, "", None), (None, None, None), (906, " \n\t", "s1")]
    folder = _write(spark, scratch, "pipeline-odd", clean + odd)
    docs, ids = P.read_table(spark, folder, "documents"), {}
    for name, stage in P.STAGES:
        result = stage(spark, docs, folder)
        if name != "packing":
            assert result.columns == docs.columns
        path = f"{scratch}/pipeline-stages/{name.replace(' ', '_')}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    whole = {i for i, _, _ in clean}
    assert ids["quality rules"] == ids["line dedup"] == whole | {COPY, NEAR, ALONE}
    assert ids["near dedup"] == whole | {ALONE}
    assert ids["packing"] == ids["source mixing"] <= ids["near dedup"]

    pieces = sorted(docs.collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in pieces:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    # The mixture can hold a document several times.
    for i in ids["packing"]:
        assert sum(r.length for r in pieces if r.doc_id == i) == sum(r.doc_tokens for r in pieces if r.doc_id == i and r.start == 0)
    again = P.run(spark, folder).select("doc_id", "start", "ids_crc32").collect()
    assert sorted(again) == sorted((r.doc_id, r.start, r.ids_crc32) for r in pieces)


def test_an_empty_table_gives_no_sequences(spark, scratch):
    assert P.run(spark, _write(spark, scratch, "pipeline-empty", [])).collect() == []
