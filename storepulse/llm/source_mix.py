"""Mixes the sources of a corpus to target weights.

Each source's documents form streams of words that are cut into fixed-length
blocks. The mixture is a list of slots, dealt over output shards: each shard
draws how many of its slots each source gets from a multinomial distribution.
A source's slots are mapped to its blocks through a pseudorandom permutation
of their indexes, pass after pass, so every block is used equally often, give
or take one. Slots and blocks are then joined by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.text import WORD
from storepulse.session import ensure_checkpoint_dir

BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
#: Documents, and words, that one stream holds on average; a source has as many streams as it needs.
STREAM_ROWS, STREAM_WORDS = 20_000, 20_000_000
SEED = 7


def target_sizes(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Shares all words by weight; a source stops at ``most`` times its size, the others share the excess."""
    targets, capped = [0.0] * len(sizes), [size == 0 for size in sizes]
    while not all(capped):
        left = sum(sizes) - sum(most * s for s, c in zip(sizes, capped, strict=True) if c)
        weight = sum(w for w, c in zip(weights, capped, strict=True) if not c)
        targets = [float(most * s) if c else left * w / weight for s, w, c in zip(sizes, weights, capped, strict=True)]
        over = [not c and t > most * s for t, s, c in zip(targets, sizes, capped, strict=True)]
        if not any(over):
            break
        capped = [c or o for c, o in zip(capped, over, strict=True)]
    else:
        targets = [float(most * s) for s in sizes]
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each index's place in a pseudorandom permutation of 0 to ``size`` - 1: a Feistel network, repeated while outside."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = found[todo] >> half, found[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40) & mask)
        found[todo] = left << half | right
        todo = todo[found[todo] >= size]
    return found.astype(np.int64)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block_words: int = BLOCK_WORDS,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mixture uses each part of each document.

    Sources, in the order of their code points with null last, have the
    weights in turn, repeating. They share as many words as the corpus has; no
    source is repeated more than ``most`` times. One row for each input row:
    ``row`` (all its columns), ``size`` in words, ``source_size``, ``target``
    (the source's), ``taken`` (words used, repeats counted) and ``parts``: the
    first word, number of words and uses of each of its parts. A null or blank
    text has no words and takes none. Repeated rows are separate documents.

    Only one row for each source comes to the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                        words.alias("size"), F.xxhash64(id_column, text_column).alias("order"))
    totals = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(totals))], most)
    sources = spark.createDataFrame(
        [(i, r[0], r[1], targets[i], max(r[2] // STREAM_ROWS, r[1] // STREAM_WORDS) + 1) for i, r in enumerate(totals)],
        "source_id int, source string, source_size long, target double, streams long")

    in_stream = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn(
        "stream", F.pmod("order", "streams"))
    # The streams' sizes come from the narrow columns alone, before the texts are moved.
    streams = (in_stream.groupBy("source_id", "stream").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
               .withColumn("first", F.sum("blocks").over(Window.partitionBy("source_id").orderBy("stream")) - F.col("blocks")).checkpoint())
    blocks = dict(streams.groupBy("source_id").agg(F.sum("blocks")).collect())
    uses = _block_uses(spark, [blocks.get(i, 0) for i in range(len(totals))], sizes, targets)
    used = (streams.where("blocks > 0")
            .select("source_id", "stream", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("at", "block"), "first")
            .withColumn("block", F.col("first") + F.col("block")).join(uses.hint("merge"), ["source_id", "block"], "left")
            .groupBy("source_id", "stream").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("used"))
            .select("source_id", "stream", F.col("used.uses").alias("used")))

    order = Window.partitionBy("source_id", "stream").orderBy("order", "id", "size")
    placed = in_stream.withColumn("begin", F.sum("size").over(order) - F.col("size")).join(used, ["source_id", "stream"], "left")
    first = F.floor(F.col("begin") / block_words)
    last = F.floor((F.col("begin") + F.col("size") - 1) / block_words)

    def part(uses, i):
        start = F.greatest((first + i) * block_words, "begin")
        end = F.least((first + i + 1) * block_words, F.col("begin") + F.col("size"))
        return F.struct((start - F.col("begin")).alias("first_word"), (end - start).alias("words"), uses.alias("uses"))

    parts = F.when(F.col("size") > 0, F.transform(F.slice("used", (first + 1).cast("int"), (last - first + 1).cast("int")), part))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"] * p["uses"])
    return (placed.withColumn("parts", parts)
            .select("row", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"), "parts"))


def _block_uses(spark, blocks: list[int], sizes: list[int], targets: list[float]) -> DataFrame:
    """``source_id``, ``block`` and ``uses``: the mixture's slots, counted by the block they map to."""
    slots = [round(t * n / s) if s else 0 for t, n, s in zip(targets, blocks, sizes, strict=True)]
    total = sum(slots)
    share = np.array(slots) / max(total, 1)
    shards = spark.range(-(-total // SHARD_SLOTS))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                counts = np.random.default_rng([SEED, shard]).multinomial(min(SHARD_SLOTS, total - shard * SHARD_SLOTS), share)
                yield pd.DataFrame({"shard": shard, "source_id": np.arange(len(counts)), "n": counts})

    draws = shards.mapInPandas(draw, "shard long, source_id int, n long").where("n > 0")
    before = Window.partitionBy("source_id").orderBy("shard")
    draws = draws.withColumn("before", F.sum("n").over(before) - F.col("n")).checkpoint()
    drawn = dict(draws.groupBy("source_id").agg(F.sum("n")).collect())
    drawn = np.array([drawn.get(i, 0) for i in range(len(slots))])
    # A source that was drawn too often hands its last slots to those drawn too seldom.
    over, short = np.maximum(drawn - slots, 0), np.maximum(slots - drawn, 0)
    over_before, short_before = np.cumsum(over) - over, np.cumsum(short)

    def to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source, n, at in zip(frame["source_id"], frame["n"], frame["before"], strict=True):
                slot = np.arange(at, at + n)
                owner = np.full(n, source)
                if over[source]:
                    extra = slot >= slots[source]
                    number = slot[extra] - slots[source] + over_before[source]
                    owner[extra] = taker = np.searchsorted(short_before, number, side="right")
                    slot[extra] = drawn[taker] + number - (short_before - short)[taker]
                for own in np.unique(owner):
                    yield pd.DataFrame({"source_id": own, "block": permuted(slot[owner == own] % blocks[own], blocks[own], int(own))})

    return (draws.mapInPandas(to_blocks, "source_id int, block long")
            .groupBy("source_id", "block").agg(F.count("*").cast("int").alias("uses")))


def mixed_documents(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mixture as documents with the same columns.

    A document that is used three times gives three rows. Where only parts of
    it are used again, the further row's text holds those parts. Documents
    without words add nothing and are left out.
    """
    mixed = mix_sources(docs, text_column=text_column, **options).where("taken > 0")
    text, least = F.col("row")[text_column], F.array_min("parts.uses")
    # A document's parts differ by one use at most, so a text is cut into words once or not at all.
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    again = F.flatten(F.transform(F.filter("parts", lambda p: p["uses"] > least), lambda p: F.slice(
        F.col("words"), (p["first_word"] + 1).cast("int"), p["words"].cast("int"))))
    rest = F.when(F.array_max("parts.uses") > least, words)
    rows = mixed.select("row", "parts", least.alias("least"), F.explode(F.array(rest)).alias("words")).select(
        "row", F.explode(F.concat(F.array_repeat(F.lit(None).cast("string"), F.col("least")),
                                  F.when(F.col("words").isNotNull(), F.array(F.array_join(again, ""))).otherwise(F.array().cast("array<string>")))).alias("part"))
    return rows.select(*[F.coalesce("part", text).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
