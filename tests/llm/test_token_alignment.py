import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
import tokenizers

from storepulse.llm.token_alignment import Aligner, Rows, align_tokens, joined, multiply, transposed, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Made-up texts: odd white space, special tokens' names, other scripts, bytes without a piece, and one sign that isn't given back.
TEXTS = ["Hello, world", "hello  world ", " two spaces first", "tab\tand\nnew\n\n lines", "<|endoftext|> </s> <unk> <0x41>", "日本語のテキスト and ελληνικά",
         "emoji 🎉 zero\0byte", "a ▁ sign", "▁", "▁ a", "▁", "été ﬁn", "", None, "x" * 3000, "word " * 500, " ", "un­soft", "Hello, world", "I'll 12345 don't"]


def plain(texts):
    """Every pair of tokens compared, with the tokenizers' own libraries."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
    all_links, groups = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != b"".join(b_bytes):
            all_links.append([])
            groups.append((0, 0, ""))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        a_starts, b_starts = [0, *a_ends[:-1]], [0, *b_ends[:-1]]
        all_links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if a_starts[i] < b_ends[j] and b_starts[j] < a_ends[i]])
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        side = lambda ids, ends, low, high: ",".join(str(i) for i, end in zip(ids, ends) if low < end <= high)
        groups.append((len(a), len(b), ";".join(f"{side(a, a_ends, *c)}|{side(b, b_ends, *c)}" for c in zip(cuts, cuts[1:]))))
    counts = Counter(pair for links in all_links for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(*g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for g, links in zip(groups, all_links)]


@pytest.mark.parametrize("frequent", [10**6, 20, 0])
def test_alignment_equals_every_pair_compared(spark, frame, frequent):
    docs = frame([(i, text, "a") for i, text in enumerate(TEXTS)]).repartition(3)
    found = with_link_counts(align_tokens(docs, *FILES), frequent).orderBy("doc_id").collect()
    assert [(r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found] == plain(TEXTS)
    assert all(r["n_groups"] == len(r["groups"].split(";")) for r in found if r["groups"])
    counted = [sum((len(a.split(",")) * len(b.split(","))) for a, b in (g.split("|") for g in r["groups"].split(";"))) for r in found if r["groups"]]
    assert [r["n_group_links"] for r in found if r["groups"]] == counted


def test_long_texts_are_aligned_in_stretches(monkeypatch):
    aligner = Aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    text = " ".join(t for t in TEXTS if t and "▁" not in t)
    whole = next(aligner.align_texts([text]))
    monkeypatch.setattr("storepulse.llm.token_alignment.ALIGNED_CHARACTERS", 100)
    assert len(aligner.stretches(text)) > 5
    assert list(aligner.align_texts(["a", text, None, "b"]))[1] == whole == joined([whole])


def test_new_parts_of_a_text_are_encoded_together():
    aligner, alone = (Aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()) for _ in range(2))
    calls, encode = [], aligner.second.encode
    aligner.second = SimpleNamespace(encode=lambda text, **options: calls.append(text) or encode(text, **options))
    parts = aligner.parts_of("One two, thrée\nfour  five seven eight ")
    assert aligner.encode(parts) == tuple(b"".join(side) for side in zip(*[alone.encode([part]) for part in parts], strict=True))
    # One call takes the words together; the empty start and the end with its space are encoded by themselves.
    assert sum(1 if isinstance(text, str) else len(text) for text in calls) == 3 < len(parts)
    # The sign that stands for a space isn't given back, but the parts beside it are still known by themselves.
    assert aligner.encode([" nine", " te\u2581n"]) is None
    assert aligner.encode([" nine"]) == alone.encode([" nine"])


def test_odd_rows_and_empty_tables(spark, frame, odd_rows):
    docs = frame(odd_rows)
    found = with_link_counts(align_tokens(docs, *FILES))
    assert found.count() == len(odd_rows)
    assert found.where("doc_id in (2, 3)").agg({"n_a": "sum", "count_sum": "sum"}).first()[:] == (0, 0)
    assert with_link_counts(align_tokens(docs.limit(0), *FILES)).count() == 0


def test_products_equal_those_of_dense_matrices():
    rng = np.random.default_rng(1)
    dense = [rng.integers(0, 3, shape) * (rng.random(shape) < 0.3) for shape in ((7, 9), (9, 5))]
    first, second = (Rows(np.concatenate([[0], np.cumsum((m != 0).sum(axis=1))]), np.nonzero(m)[1], m[m != 0]) for m in dense)
    for product, expected in ((multiply(first, second, 5), dense[0] @ dense[1]), (transposed(first, 9), dense[0].T)):
        found = np.zeros(expected.shape, np.int64)
        found[np.repeat(np.arange(len(expected)), np.diff(product.starts)), product.columns] = product.values
        assert (found == expected).all()
