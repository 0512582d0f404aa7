"""Scores documents for quality with a generalised additive model.

Each feature of a text has a table with one value for each of its bins, and a
few pairs of features have tables over both. A score is the sum of the
looked-up values. The tables are learned by boosting very small trees on one
feature after the other, round after round, and on pairs after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import WordHashes, shingle_hashes
from storepulse.session import ensure_checkpoint_dir

FEATURES = ["log_words", "word_length", "distinct_words", "commonest_word", "repeated_triples", "symbols", "digits", "capitals",
            "punctuation", "not_ascii", "sentence_length", "line_length", "repeated_lines", "byte_entropy"]
BINS, PAIR_BINS = 64, 8
RATE, SHRINK = 0.15, 5.0


def text_features(text: bytes | None, known: WordHashes) -> list[float]:
    """The values of FEATURES for a whole text; zeros for a null or blank one."""
    words = text.lower().split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    often = np.unique(hashes, return_counts=True)[1]
    triples = shingle_hashes(hashes, 3)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = counts[counts > 0] / size

    def of(characters: bytes) -> int:
        return int(counts[list(characters)].sum())

    return [np.log1p(n), size / n, len(often) / n, often.max() / n, 1 - len(np.unique(triples)) / len(triples), of(b"#*$%&|<>=_{}[]\\^~@") / n,
            of(b"0123456789") / size, of(bytes(range(65, 91))) / n, of(b".,;:!?") / n, counts[128:].sum() / size,
            n / (1 + of(b".!?")), n / len(lines), 1 - len(set(lines)) / len(lines), float(-(share * np.log2(share)).sum())]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``probability`` adds up their values."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        bins = [np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T, strict=False)]
        for table, at in zip(self.tables, bins, strict=True):
            total += table[at]
        for (i, j), table in self.pairs.items():
            total += table[_coarse(bins[i], self.edges[i]), _coarse(bins[j], self.edges[j])]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 60, n_pairs: int = 6) -> AdditiveModel:
    """Learns the tables; with labels of one kind, or none, the model is their smoothed share."""
    model = AdditiveModel(base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    if not 0 < labels.sum() < len(labels):
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, features.T, strict=True)]
    total = np.full(len(labels), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, at in zip(model.tables, bins, strict=True):
            step = _tree(*sums(at, len(table)))
            table += step
            total += step[at]

    coarse = [_coarse(b, e) for b, e in zip(bins, model.edges, strict=True)]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}
    gains = {pair: _quadrants(*sums(at, PAIR_BINS**2))[1] for pair, at in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            step, _ = _quadrants(*sums(cells[pair], PAIR_BINS**2))
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (len(edges) + 1)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step of a tree with up to three leaves over the ordered bins."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        best = (0.0, 0)
        for low, high in zip(cuts, cuts[1:], strict=False):
            g, h = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            gain = g**2 / (h + SHRINK) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINK) - g[-1] ** 2 / (h[-1] + SHRINK)
            if high - low > 1:
                best = max(best, (float(gain[:-1].max()), low + int(gain[:-1].argmax()) + 1))
        if best[1]:
            cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for low, high in zip(cuts, cuts[1:], strict=False):
        step[low:high] = RATE * gradient[low:high].sum() / (weight[low:high].sum() + SHRINK)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step and gain of the best tree that cuts each of two features once."""
    gradient, weight = (x.reshape(PAIR_BINS, PAIR_BINS) for x in (gradient, weight))
    best, step = -1.0, np.zeros_like(gradient)
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            values = [(gradient[p].sum(), weight[p].sum() + SHRINK) for p in parts]
            gain = sum(g * g / h for g, h in values)
            if gain > best:
                best, step = gain, np.zeros_like(gradient)
                for p, (g, h) in zip(parts, values, strict=True):
                    step[p] = RATE * g / h
    return step, best


def score_quality(docs: DataFrame, labels: DataFrame, held_out: int = 5, max_training_rows: int = 200_000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The id, ``held_out`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document.

    Labels are joined by id. Documents whose id, as text, has a CRC-32
    divisible by ``held_out`` are never learned from. The model is fitted on
    the driver on about ``max_training_rows`` labelled documents at most,
    chosen by a hash of their id: 14 numbers each. All documents are scored on
    their whole text. Null and blank texts have zero for every feature and are
    scored like others; repeated rows and null ids stay, null labels don't count.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"].astype("Int64"), "features": [text_features(t, known) for t in frame["text"]]})

    features = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
                .mapInPandas(measure, "id long, features array<double>")
                .withColumn("held_out", F.coalesce(F.crc32(F.col("id").cast("string")) % held_out == 0, F.lit(False))).checkpoint())
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
    share = min(1.0, max_training_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = features.where("not held_out").join(chosen, "id").select("features", "label").toPandas()
    order = np.lexsort([*np.stack(rows["features"]).T, rows["label"]]) if len(rows) else []
    rows = rows.iloc[order]  # sums of floating-point numbers depend on the order
    model = fit_additive_model(np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES))), rows["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(features)) if len(features) else [])

    return features.select(F.col("id").alias(id_column), "held_out", score("features").alias("score"))
