"""Aligns the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens cover the text's bytes. Written as a sparse matrix of
tokens by bytes, A and B, the product of A and B's transpose links the tokens
that overlap, with the number of bytes they share. Where tokens of both end
together the text falls into groups; the product of the two matrices of tokens
by groups links all tokens of one group. Matrices are held in compressed rows
and multiplied row by row, those of many texts at a time.

Neither tokenizer joins text across a single space that stands between visible
characters, so a text is aligned in such parts, and frequent parts only once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from storepulse.llm.packing import SPLIT
from storepulse.session import ensure_checkpoint_dir, run_dir

#: Pairs of ids whose counts every task gets: the most frequent ones. All others are counted by a join.
FREQUENT_PAIRS = 1_000_000
#: Parts whose ids a task remembers, and characters that it aligns at a time.
REMEMBERED, ALIGNED_CHARACTERS = 250_000, 250_000
#: Bytes of results that a task hands over at a time, and rows that it takes at a time.
SENT_BYTES, TAKEN_ROWS = 8_000_000, 1000

PART_START = re.compile(r"(?<!\s)(?=\x20\S)")
ODD_SPACE = re.compile(r"\x20(?:\s|$)|\0")

RUN = "id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, pairs binary"
#: A pair of ids, how many links hold it, and whether no pair with the same id of b has more.
COUNTED = np.dtype([("pair", np.int64), ("n", np.int64), ("best", bool)])


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``, each with a value."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def incidence(ends: np.ndarray) -> Rows:
    """Tokens by what they cover, if the tokens cover all columns one after the other and end before ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(size), np.ones(size, np.int64))


def transposed(matrix: Rows, width: int) -> Rows:
    order = np.argsort(matrix.columns, kind="stable")
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    starts = np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=width))])
    return Rows(starts, rows[order], matrix.values[order])


def row_sizes(first: Rows, second: Rows) -> np.ndarray:
    """How many products each row of ``first`` times ``second`` adds up, found without multiplying."""
    fan = np.concatenate([[0], np.cumsum(np.diff(second.starts)[first.columns])])
    return fan[first.starts[1:]] - fan[first.starts[:-1]]


def multiply(first: Rows, second: Rows, width: int) -> Rows:
    """The product, row by row: each entry of a row adds the row of ``second`` that it names."""
    sizes = row_sizes(first, second)
    fan = np.diff(second.starts)[first.columns]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(rows)) + np.repeat(second.starts[first.columns] - np.cumsum(fan) + fan, fan)
    cells, products = rows * width + second.columns[at], np.repeat(first.values, fan) * second.values[at]
    if (cells[1:] < cells[:-1]).any():
        order = np.argsort(cells, kind="stable")
        cells, products = cells[order], products[order]
    new = np.flatnonzero(np.diff(cells, prepend=-1))
    cells = cells[new]
    return Rows(np.searchsorted(cells, np.arange(len(sizes) + 1) * width), cells % width, np.add.reduceat(products, new) if len(new) else products)


class Run(NamedTuple):
    """How the tokens of a stretch of text align: counts, the groups in writing, and the ids of each link."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    n_group_links: int
    groups: str
    pairs: bytes


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens.

    ``byte_level`` is the content of a byte-level tokenizer's file in JSON,
    ``pieces`` that of a model of word pieces. Strings of special tokens in a
    text are ordinary text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        content = json.loads(byte_level)
        # In such files each byte is written as one character: itself if it can be seen, else one from 256 on.
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, text)): i for text, i in content["model"]["vocab"].items() if text not in special}
        self.first = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.pieces = [self._piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        sizes = {i: len(text) for text, i in ranks.items()}
        self.first_sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.second_sizes = np.array([len(piece) for piece in self.pieces])
        # Each id in writing, with what follows it: inside its side of a group, or at the end of the side.
        self.written = [f"{i}{mark}" for i in range(len(self.first_sizes)) for mark in ",|"] + [f"{i}{mark}" for i in range(len(self.pieces)) for mark in ",;"]
        # The ids of recent parts and of those before them; empty if the bytes aren't given back.
        self.known: dict[str, tuple[bytes, ...]] = {}
        self.older: dict[str, tuple[bytes, ...]] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def parts_of(self, text: str) -> list[str]:
        """The parts of a text after one space, with which every text is read."""
        text = " " + text
        return PART_START.split(text) if ODD_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")[1:]

    def encode(self, parts: list[str]) -> tuple[bytes, bytes] | None:
        """Both tokenizers' ids of consecutive parts; None if the second one's tokens don't give back the text."""
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            self._learn({parts[i] for i in missing})
            for i in missing:
                found[i] = self.known[parts[i]]
        if () in found:
            return None
        first, second = zip(*found, strict=True)
        return b"".join(first), b"".join(second)

    def _learn(self, parts: Iterable[str]) -> None:
        """Remembers the ids of parts: those between visible characters are encoded as one text and cut again."""
        together, alone = [], []
        for part in parts:
            ids = self.older.get(part)
            if ids is not None:
                self.known[part] = ids
            elif len(part) < 2 or part[1].isspace() or part[-1].isspace():
                alone.append(part)
            else:
                together.append(part)
        if together and not self._learn_together(together):
            alone += together
        # The second tokenizer puts the leading space before a text by itself.
        for part, ids in zip(alone, self.second.encode([part[1:] for part in alone], num_threads=1) if alone else [], strict=True):
            same = b"".join(map(self.pieces.__getitem__, ids)) == part.encode()
            self.known[part] = (array("I", self.first.encode_ordinary(part)).tobytes(), array("I", ids).tobytes()) if same else ()

    def _learn_together(self, parts: list[str]) -> bool:
        """False, and nothing is learned, if the tokens don't give back all parts or don't end with them."""
        text = "".join(parts)
        second = self.second.encode(text[1:])
        if b"".join(map(self.pieces.__getitem__, second)) != text.encode():
            return False
        ends = np.cumsum([len(part) if part.isascii() else len(part.encode()) for part in parts])
        sides = []
        for ids, sizes in ((self.first.encode_ordinary(text), self.first_sizes), (second, self.second_sizes)):
            ids = np.array(ids, np.uint32)
            covered = np.cumsum(sizes[ids])
            last = np.searchsorted(covered, ends)
            if (covered[last] != ends).any():
                return False
            cuts, written = [0, *(4 * (last + 1)).tolist()], ids.tobytes()
            sides.append([written[i:j] for i, j in pairwise(cuts)])
        self.known.update(zip(parts, zip(*sides, strict=True), strict=True))
        return True

    def align(self, encoded: list[tuple[bytes, bytes]]) -> list[Run]:
        """The alignment of each stretch of text, from its ids; all are multiplied together."""
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*encoded, strict=True))
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        links = multiply(incidence(a_ends), transposed(incidence(b_ends), int(b_ends[-1])), len(b))
        pairs = (np.repeat(a, np.diff(links.starts)) << 32) + b[links.columns]

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_groups, b_groups = (Rows(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), np.ones(len(ends), np.int64)) for ends in (a_ends, b_ends))
        a_members, b_members = (transposed(groups, len(cuts)).starts for groups in (a_groups, b_groups))
        # Two groups' tokens may be very many pairs, so they are counted, not written out.
        group_links = np.concatenate([[0], np.cumsum(row_sizes(a_groups, transposed(b_groups, len(cuts))))])
        written = np.empty(len(a) + len(b), np.int64)
        at = np.arange(len(a))
        written[at + b_members[a_groups.columns]] = 2 * a + (at + 1 == a_members[a_groups.columns + 1])
        at = np.arange(len(b))
        written[at + a_members[b_groups.columns + 1]] = 2 * (len(self.first_sizes) + b) + (at + 1 == b_members[b_groups.columns + 1])

        runs, i, j, group = [], 0, 0, 0
        for first, second in encoded:
            i_end, j_end = i + len(first) // 4, j + len(second) // 4
            group_end = int(a_groups.columns[i_end - 1]) + 1
            own = pairs[links.starts[i]:links.starts[i_end]]
            text = "".join(map(self.written.__getitem__, written[i + j:i_end + j_end].tolist()))
            runs.append(Run(i_end - i, j_end - j, group_end - group, len(own), int(group_links[i_end] - group_links[i]), text[:-1], own.tobytes()))
            i, j, group = i_end, j_end, group_end
        return runs

    def align_texts(self, texts: Iterable[str | None]) -> Iterator[Run]:
        """One run for each text; a null or empty text has no tokens, nor has one that the tokens don't give back."""
        waiting: list[tuple[bytes, bytes] | None] = []
        size = 0
        for text in texts:
            stretches = self.stretches(text) if text else []
            if len(stretches) > 1:
                yield from self._aligned(waiting)
                waiting = []
                encoded = [self.encode(parts) for parts in stretches]
                yield NOTHING if None in encoded else joined([self.align([stretch])[0] for stretch in encoded])
                continue
            waiting.append(self.encode(stretches[0]) if stretches else None)
            size += len(text or "")
            if size > ALIGNED_CHARACTERS:
                yield from self._aligned(waiting)
                waiting, size = [], 0
        yield from self._aligned(waiting)

    def _aligned(self, encoded: list[tuple[bytes, bytes] | None]) -> Iterator[Run]:
        given = [ids for ids in encoded if ids]
        found = iter(self.align(given) if given else [])
        return (next(found) if ids else NOTHING for ids in encoded)

    def stretches(self, text: str) -> list[list[str]]:
        """The text's parts, in stretches that can be aligned at a time: tokens of both end between parts."""
        parts = self.parts_of(text)
        if len(text) <= ALIGNED_CHARACTERS:
            return [parts]
        ends = np.cumsum([len(part) for part in parts]) // ALIGNED_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(parts)]
        return [parts[i:j] for i, j in pairwise(cuts)]


NOTHING = Run(0, 0, 0, 0, 0, "", b"")


def joined(runs: list[Run]) -> Run:
    """The alignment of consecutive stretches as one."""
    *counts, groups, pairs = zip(*runs, strict=True)
    return Run(*map(sum, counts), ";".join(groups), b"".join(pairs))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and one of word pieces (b) align in each text.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches
    between places where tokens of both end), ``n_links`` (pairs of tokens that
    overlap), ``n_group_links`` (pairs of tokens in one group), ``groups``
    (each group's ids of a, then of b, as in ``1,2|3;4|5,6``) and ``pairs``: of
    each link the id of b and that of a, as little-endian unsigned 32-bit
    integers.

    Every row gives one row, repeated rows and null ids included. Null and
    empty texts have no tokens, nor have texts whose bytes the second tokenizer
    doesn't give back, as when they hold its own sign for a space. Other
    columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((open(byte_level_file, encoding="utf-8").read(), open(piece_file, "rb").read()))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        for frame in frames:
            runs, size = [], 0
            for doc, run in zip(frame["id"].astype("Int64"), aligner.align_texts(frame["text"]), strict=True):
                runs.append((doc, *run))
                size += len(run.groups) + len(run.pairs)
                # Groups and links take several times the room of the texts, so they leave in small frames.
                if size > SENT_BYTES:
                    yield pd.DataFrame(runs, columns=["id", *Run._fields]).astype({"id": "Int64"})
                    runs, size = [], 0
            yield pd.DataFrame(runs, columns=["id", *Run._fields]).astype({"id": "Int64"})

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInPandas(
        align, RUN).withColumnRenamed("id", id_column)


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds how common each text's links are among those of all texts, and drops ``pairs``.

    A pair of ids counts as often as links hold it. ``count_sum`` adds the
    counts of the text's links, ``n_best`` is the number of links whose pair
    has the highest count among those with the same id of b.

    The most frequent pairs, up to ``frequent``, are sent to every task. Only
    links of rarer pairs are shuffled, and none of their keys can be hot.
    """
    # A row's links may take many times the room of its text: few rows at a time keep tasks small.
    spark = aligned.sparkSession
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, TAKEN_ROWS)
    try:
        return _counted_links(aligned, frequent)
    finally:
        spark.conf.set(setting, before)


def _counted_links(aligned: DataFrame, frequent: int) -> DataFrame:
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    path = run_dir(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    links = spark.read.parquet(path)

    counts = links.select("pairs").mapInPandas(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)).checkpoint()
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint()

    # Pairs by the number of binary digits of their count: some sixty rows at most.
    digits = F.length(F.bin("n"))
    sizes = {r["digits"]: r["size"] for r in counts.groupBy(digits.alias("digits")).agg(F.count("*").alias("size")).collect()}
    least = 1 + next((d for d in range(64, 0, -1) if sum(n for e, n in sizes.items() if e >= d) > frequent), 0)
    packed = counts.where(digits >= least).mapInPandas(_packed, "pairs binary").collect()
    known = np.sort(np.concatenate([np.empty(0, COUNTED), *(np.frombuffer(r["pairs"], COUNTED) for r in packed)]), order="pair")
    table = spark.sparkContext.broadcast(known)

    kept = [c for c in links.columns if c != "pairs"]
    schema = StructType([links.schema[c] for c in kept]).add("frequent_sum", "long").add("frequent_best", "long").add("rare", ArrayType(LongType()))
    summed = links.mapInPandas(lambda frames: (_summed(frame, table.value) for frame in frames), schema).checkpoint()
    rare = (summed.select("row", F.explode("rare").alias("pair")).join(counts.where(digits < least), "pair")
            .groupBy("row").agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best")))
    zero = F.lit(0).cast("long")
    return summed.join(rare, "row", "left").select(
        *[c for c in kept if c != "row"], (F.col("frequent_best") + F.coalesce("rare_best", zero)).alias("n_best"),
        (F.col("frequent_sum") + F.coalesce("rare_sum", zero)).alias("count_sum"))


def _slices(pairs: pd.Series) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows whose links together take some 16 MB, and these links."""
    groups = np.cumsum([len(x) for x in pairs]) >> 24
    for i, j in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(pairs)]):
        yield slice(i, j), np.frombuffer(b"".join(pairs.iloc[i:j]), np.int64)


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, links in _slices(frame["pairs"]):
            pairs, n = np.unique(links, return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"pairs": [frame.to_records(index=False).astype(COUNTED).tobytes()]})


def _summed(frame: pd.DataFrame, known: np.ndarray) -> pd.DataFrame:
    """Sums the counts of each row's links; those not in ``known`` are listed instead."""
    sums, best, rare = [], [], []
    for rows, links in _slices(frame["pairs"]):
        sizes = np.array([len(x) // 8 for x in frame["pairs"].iloc[rows]])
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.minimum(np.searchsorted(known["pair"], links), max(len(known) - 1, 0))
        found = known["pair"][at] == links if len(known) else np.zeros(len(links), bool)
        at = at[found]
        total = np.zeros(len(sizes), np.int64)
        np.add.at(total, row[found], known["n"][at])
        sums += total.tolist()
        best += np.bincount(row[found][known["best"][at]], minlength=len(sizes)).tolist()
        rare += np.split(links[~found], np.cumsum(np.bincount(row[~found], minlength=len(sizes)))[:-1])
    return frame.drop(columns="pairs").assign(frequent_sum=sums, frequent_best=best, rare=rare)
