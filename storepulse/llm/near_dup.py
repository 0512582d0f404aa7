"""Near-duplicate documents by MinHash, verified on whole shingle sets.

1. Each text becomes its set of distinct word shingles. Documents with equal
   sets form one class; everything after works on classes, so a text copied a
   million times costs one member.
2. A class has 125 minima of universal hash functions, in 25 bands of 5. Two
   classes with similarity 0.8 share no band with probability 5e-5, at 0.85
   with 4e-7.
3. Classes of one band bucket are compared by one byte of each minimum. Pairs
   that may reach the threshold, less a margin for the estimate's error, join
   classes to candidate groups.
4. In each candidate group the whole shingle sets are compared. Only pairs that
   reach the threshold exactly link.
5. Linked classes' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.grouped import link_groups
from storepulse.llm.text import HALF, MULTIPLIER, WordHashes, shingle_hashes, word_hashes
from storepulse.session import ensure_checkpoint_dir

BANDS, ROWS = 25, 5
#: Estimates may lie this far below the threshold: over four standard errors at 0.8.
MARGIN = 0.15
#: Members of a group that one task compares.
BLOCK = 1024

FEATURES = "doc long, text_key long, set_a long, set_b long, n_shingles long, minima binary, bands array<long>"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    min_percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The group of near duplicates of each document.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``min_percent`` percent.
    Returns one row for each input row: the id, ``text_key`` (a hash of the
    text), ``n_shingles``, ``component_id`` (the smallest id reachable through
    links, the document's own included) and ``kept`` (whether that is its own
    id).

    A text of fewer words is one shingle. A null or blank text has no shingles
    and is linked with nothing. A row without an id is linked with nothing, has
    a null ``component_id`` and is kept. Rows that share an id are judged each
    by its own text. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = docs.select(
        F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).cast("binary").alias("text")).mapInPandas(
        lambda frames: _features(frames, shingle_words), FEATURES).checkpoint()
    with_set = features.where("doc is not null and n_shingles > 0")
    classes = (with_set.groupBy("set_a", "set_b")
               .agg(F.min("doc").alias("lowest"), F.first("minima").alias("minima"), F.first("bands").alias("bands"))
               .select("*", F.monotonically_increasing_id().alias("node")).checkpoint())

    candidates = connected_components(_candidate_edges(classes, min_percent / 100 - MARGIN, block))
    links = connected_components(_exact_edges(docs, id_column, text_column, classes, candidates, shingle_words, min_percent, block))
    members = classes.join(links, "node", "left").select(
        "set_a", "set_b", "lowest", F.coalesce("component", "node").alias("component"))
    lowest = members.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = members.join(lowest, "component").select("set_a", "set_b", "component_id")
    alone = F.col("doc").isNull() | (F.col("n_shingles") == 0)
    return (features.select("doc", "text_key", "n_shingles", *(F.when(~alone, F.col(c)).alias(c) for c in ("set_a", "set_b")))
            .join(found, ["set_a", "set_b"], "left")
            .select(F.col("doc").alias(id_column), "text_key", "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest id stays.

    Columns stay as they are. Of rows with the same id and text one stays.
    Documents without text or id all stay.
    """
    groups = near_duplicates(docs, id_column, text_column, **options)
    out = (groups.where("not kept").select(F.col(id_column).alias("id"), "text_key")
           .distinct())
    row = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"))
    left = row.join(out, ["id", "text_key"], "left_anti")
    repeated = (groups.where(F.col("kept") & (F.col("n_shingles") > 0) & F.col(id_column).isNotNull())
                .groupBy(F.col(id_column).alias("id"), "text_key").count().where("count > 1"))
    if repeated.isEmpty():
        return left.select("row.*")
    twice = left.join(repeated, ["id", "text_key"], "left")
    once = twice.where("count is not null").groupBy("id", "text_key").agg(F.first("row").alias("row"))
    return twice.where("count is null").select("row").union(once.select("row")).select("row.*")


def _features(frames: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    rng = np.random.default_rng(20_240_601)
    factors, offsets = (rng.integers(0, 2**63, BANDS * ROWS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1) for _ in "ab")
    seeds = np.arange(BANDS, dtype=np.uint64)[:, None]
    for frame in frames:
        found = []
        for text in frame.pop("text"):
            shingles = np.unique(shingle_hashes(word_hashes(text, known), shingle_words))
            if not len(shingles):
                found.append((0, 0, 0, b"", None))
                continue
            digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
            low = np.full((BANDS * ROWS, 1), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), 256):  # in pieces that stay in the processor's cache
                low = np.minimum(low, (factors * shingles[start:start + 256] + offsets).min(axis=1, keepdims=True))
            low >>= np.uint64(32)
            keys = _band_keys(np.hstack([seeds, low.reshape(BANDS, ROWS)]))
            found.append((digest[0], digest[1], len(shingles), (low & np.uint64(255)).astype(np.uint8).tobytes(), keys))
        more = pd.DataFrame(found, columns=["set_a", "set_b", "n_shingles", "minima", "bands"])
        yield pd.concat([frame.reset_index(drop=True), more], axis=1)


def _band_keys(bands: np.ndarray) -> np.ndarray:
    """One key for each row: its band's number and minima hashed together."""
    found = np.zeros(len(bands), np.uint64)
    for column in bands.T:
        found = (found ^ column) * MULTIPLIER
        found ^= found >> HALF
    return found.view(np.int64)


def _candidate_edges(classes: DataFrame, least: float, block: int) -> DataFrame:
    """Edges between classes of one bucket whose estimated similarity is at least ``least``."""
    # One byte of a minimum also agrees by chance, once in 256 times.
    least_equal = int(np.floor(BANDS * ROWS * (least + (1 - least) / 256)))

    def alike(loads: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        minima = np.frombuffer(b"".join(loads), np.uint8).reshape(len(loads), -1)
        return (minima[i] == minima[j]).sum(axis=1) >= least_equal

    buckets = classes.select("node", F.explode("bands").alias("grp"))
    counts = buckets.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    largest, total = counts.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    rows = (buckets.join(counts, "grp").join(classes.select("node", F.col("minima").alias("load")), "node")
            .select("grp", "node", "load", "size"))
    return link_groups(rows, alike, block, largest, total)


def _exact_edges(docs: DataFrame, id_column: str, text_column: str, classes: DataFrame, candidates: DataFrame,
                 shingle_words: int, min_percent: int, block: int) -> DataFrame:
    """Edges between classes of one candidate group that reach the threshold on their whole shingle sets."""
    def alike(loads: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.fromiter((_reaches(loads[x], loads[y], min_percent) for x, y in zip(i, j, strict=True)), bool, len(i))

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        done: set[int] = set()
        for frame in frames:
            # Repeated rows of one class need only one set.
            frame = frame[~frame["node"].isin(done) & ~frame.duplicated(["node", "text_key"])]
            found = [np.unique(shingle_hashes(word_hashes(x, known), shingle_words)).tobytes() for x in frame.pop("text")]
            digests = [np.frombuffer(xxhash.xxh3_128_digest(x), np.int64) for x in found]
            # Another text may have the same id.
            same = np.array([(*d,) == (a, b) for d, a, b in zip(digests, frame["set_a"], frame["set_b"], strict=True)], bool)
            frame = frame.assign(load=found)[same].drop_duplicates("node")
            done.update(frame["node"])
            yield frame[["grp", "node", "load", "size"]]

    candidates = candidates.withColumnRenamed("component", "grp")
    counts = candidates.groupBy("grp").agg(F.count("*").alias("size")).checkpoint()
    largest, total = counts.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = candidates.join(counts, "grp").join(classes.select("node", "set_a", "set_b", F.col("lowest").alias("id")), "node")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).cast("binary").alias("text"))
    rows = texts.join(wanted, "id").mapInPandas(sets, "grp long, node long, load binary, size long")
    return link_groups(rows, alike, block, largest, total)


def _reaches(one: bytes, other: bytes, min_percent: int) -> bool:
    if 100 * min(len(one), len(other)) < min_percent * max(len(one), len(other)):
        return False
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    both = np.concatenate([a, b])
    both.sort(kind="stable")  # two sorted runs, merged in one pass
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= min_percent * (len(both) - shared)
