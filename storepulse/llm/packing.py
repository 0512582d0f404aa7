"""Packs tokenised documents into sequences of fixed length.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, each into the open pack that holds least so far. Packs with the same
contents are one pattern with a count, so planning takes thousands of steps
for any number of documents, and patterns are joined back to the pieces by
their rank among pieces of their length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

#: Rows that one task numbers.
RANKED_ROWS = 100_000

PIECES = "doc long, start long, length long, ids_crc32 long, doc_tokens long"


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns, each the lengths in a pack and the number of such packs.

    Every step uses up a length or a pattern, so there are at most about twice
    as many patterns as lengths.
    """
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((r for r, packs in room.items() if packs and r >= length), default=None)
            if free is None:
                room[capacity - length].append(([length], left))
                break
            lengths, count = room[free].pop()
            used = min(count, left)
            if count > used:
                room[free].append((lengths, count - used))
            room[free - length].append(([*lengths, length], used))
            left -= used
    return [pattern for packs in room.values() for pattern in packs]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and ``end_id``; a null text counts
    as empty, so every row gives at least one piece, repeated rows and null
    ids included. Longer documents are cut every ``capacity`` tokens. Columns:
    the id, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's first place in
    its sequence). Sequences have no gaps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    pieces = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).mapInPandas(
        lambda frames: _pieces(frames, tokenizer.value, capacity, end_id), PIECES).checkpoint()
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    ranges, first_rank, sequences = [], defaultdict(int), 0
    for lengths, count in plan_packs(histogram, capacity):
        offset = 0
        for length in lengths:
            ranges.append((length, first_rank[length], first_rank[length] + count, sequences, offset))
            first_rank[length] += count
            offset += length
        sequences += count
    plan = docs.sparkSession.createDataFrame(
        ranges, "length long, first_rank long, end_rank long, first_sequence long, offset long")

    parts = sum(histogram.values()) // RANKED_ROWS + 1
    part = F.pmod(F.xxhash64("doc", "start", "ids_crc32"), F.lit(parts))
    counts = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc", "start", "ids_crc32")
    ranked = (pieces.withColumn("part", part).withColumn("row", F.row_number().over(within) - 1)
              .join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("row")))
    # At most a few rows for each length up to the capacity, whatever the input's size.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1))
    return placed.select(F.col("doc").alias(id_column), "start", ranked["length"], "ids_crc32", "doc_tokens",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


#: How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokens(dict):
    """The ids, as bytes, of text between spaces; emptied at a quarter million entries to bound memory.

    A byte-level vocabulary never merges across a single space that a visible
    character follows, so a text's ids are those of such parts, one after the
    other. ``ids_of`` encodes texts with other runs of white space whole.
    ``description`` is the content of a tokenizer file in JSON.
    """

    WHOLE = re.compile(r"\x20(?:\s|$)|<\||\x00")

    def __init__(self, description: str):
        import tiktoken

        content = json.loads(description)
        # In such files each byte is written as one character: itself if it can be seen, else one from 256 on.
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, text)): i for text, i in content["model"]["vocab"].items() if text not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= 250_000:
            self.clear()
        self[part] = found = array("I", self.encoding.encode_ordinary(part)).tobytes()
        return found

    def encoded(self, text: str) -> bytes:
        """A whole text's ids; the strings of special tokens are those tokens."""
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def ids_of(self, text: str) -> bytes:
        if self.WHOLE.search(text):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def _pieces(frames: Iterator[pd.DataFrame], description: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    tokens = WordTokens(description)
    end = array("I", [end_id]).tobytes()
    for frame in frames:
        found = []
        for doc, text in zip(frame["doc"].astype("Int64"), frame["text"], strict=True):
            ids = tokens.ids_of(text or "") + end
            for at in range(0, len(ids), 4 * capacity):
                piece = ids[at:at + 4 * capacity]
                found.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
        yield pd.DataFrame(found, columns=["doc", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc": "Int64"})
