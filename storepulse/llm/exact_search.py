"""Exact search for the largest inner products, by vector-approximation files.

Vectors lie in blocks. Beside its exact vectors a block holds an approximation
file: for each component one of 16 cells, and for each vector its distance
from the middle of its cells. A query scans the cells first, which bounds every
product from both sides, and then reads exact vectors in the order of these
bounds until no unread one can enter its ``k`` best. Queries and candidates meet
in pairs of blocks, and the blocks' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.sinks import stage

CELLS = 16
#: Vectors in a block; a task compares QUERY_ROWS queries with a block at a time.
BLOCK_ROWS, QUERY_ROWS = 16_384, 256
#: Exact vectors that a query reads between two looks at the bounds.
STEP = 32

BLOCK = "dim int, ids binary, vectors binary, cells binary, low binary, step binary, distances binary"
FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as a long; null if a component is null, not finite or beyond 64 bits."""
    scaled = F.transform(vector, lambda x: F.lit(float(scale)) * x.cast("double"))
    usable = F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float(2**63)), F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64, id_column: str = "vec_id",
                     vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Products are those of ``floor(scale * x)``, in 64 bits. Equal scores go to
    the smaller id. A vector isn't compared with rows of its own id, nor with
    vectors of another length. Rows whose id or vector is null take no part,
    nor do vectors with a component that is null, not finite or too large.
    With fewer candidates than ``k`` all are returned. Repeated rows count each;
    other columns are ignored.
    """
    def blocks(rows: DataFrame, label: str) -> DataFrame:
        vector = whole_components(F.col(vector_column), scale)
        whole = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("v")).where("id is not null and size(v) > 0")
        return stage(whole.mapInPandas(lambda frames: _blocks(frames, block_rows), BLOCK), label)

    asked = blocks(queries, "query-blocks").select(*[F.col(c).alias(f"q_{c}") for c in ("dim", "ids", "vectors")])
    # One row stands for thousands of vectors: what meets here are blocks, not rows.
    met = blocks(vectors, "vector-blocks").crossJoin(asked)
    found = met.mapInPandas(lambda frames: _search(frames, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(frames: Iterator[pd.DataFrame], block_rows: int) -> Iterator[pd.DataFrame]:
    """The partition's vectors in blocks of up to ``block_rows``, those of each length apart."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
    for frame in frames:
        for row in zip(frame["id"], frame["v"], strict=True):
            rows = waiting.setdefault(len(row[1]), [])
            rows.append(row)
            if len(rows) == block_rows:
                yield _block(waiting.pop(len(row[1])))
    for rows in waiting.values():
        yield _block(rows)


def _block(rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    ids, vectors = np.array([i for i, _ in rows]), np.stack([v for _, v in rows]).astype(np.int64)
    low = vectors.min(axis=0).astype(np.float32)
    step = ((vectors.max(axis=0) - low) / CELLS + 1e-3).astype(np.float32)
    cells = np.clip((vectors - low) / step, 0, CELLS - 1).astype(np.uint8)
    distances = np.linalg.norm(vectors - _middles(cells, low, step).astype(float), axis=1)
    small = np.int16 if np.abs(vectors).max() < 2**15 else np.int64
    cells = np.pad(cells, ((0, 0), (0, cells.shape[1] % 2)))
    return pd.DataFrame({"dim": [vectors.shape[1]], "ids": [ids.tobytes()], "vectors": [vectors.astype(small).tobytes()],
                         "cells": [(cells[:, ::2] | cells[:, 1::2] << 4).tobytes()], "low": [low.tobytes()], "step": [step.tobytes()],
                         "distances": [distances.astype(np.float32).tobytes()]})


def _middles(cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> np.ndarray:
    return low + (cells + np.float32(0.5)) * step


def _vectors(stored: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(stored, f"<i{len(stored) // (rows * dim)}").reshape(rows, dim)


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for pair in frame.itertuples(index=False):
            if pair.dim != pair.q_dim:
                continue
            ids, query_ids = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.q_ids, np.int64)
            vectors, queries = _vectors(pair.vectors, len(ids), pair.dim), _vectors(pair.q_vectors, len(query_ids), pair.dim)
            packed = np.frombuffer(pair.cells, np.uint8).reshape(len(ids), -1)
            cells = np.stack([packed & 15, packed >> 4], axis=2).reshape(len(ids), -1)[:, :pair.dim]
            middles = _middles(cells, np.frombuffer(pair.low, np.float32), np.frombuffer(pair.step, np.float32))
            distances = np.frombuffer(pair.distances, np.float32)
            for at in range(0, len(queries), QUERY_ROWS):
                some = queries[at:at + QUERY_ROWS]
                yield from _scan(query_ids[at:at + QUERY_ROWS], some, ids, vectors, middles, distances, k)


def _scan(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, middles: np.ndarray,
          distances: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    lengths = np.linalg.norm(queries.astype(float), axis=1)
    products = queries.astype(np.float32) @ middles.T
    # What single precision may lose in a sum of so many terms, besides the distance itself.
    rounding = (queries.shape[1] + 8) * 2.0**-22 * (np.linalg.norm(middles.astype(float), axis=1) + distances)
    slack = distances + rounding
    for query_id, query, length, near in zip(query_ids, queries, lengths, products, strict=True):
        wide = (length * slack).astype(np.float32) * np.float32(1.00001)
        upper, lower = near + wide, near - wide
        others = ids != query_id
        lower[~others] = -np.inf
        certain = np.partition(lower, -k)[-k] if len(ids) > k else -np.inf
        chosen = np.flatnonzero((upper >= certain) & others)
        chosen = chosen[np.argsort(-upper[chosen])]
        scores, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(chosen), STEP):
            if len(scores) == k and scores[-1] > upper[chosen[at]]:
                break
            more = chosen[at:at + STEP]
            scores = np.concatenate([scores, vectors[more].astype(np.int64) @ query.astype(np.int64)])
            best = np.concatenate([best, ids[more]])
            order = np.lexsort((best, -scores))[:k]
            scores, best = scores[order], best[order]
        if len(best):
            yield pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores})
