"""Approximate nearest neighbours by cosine, from one navigable graph for each shard.

Distinct vectors are dealt to shards of bounded size. A shard's index is a
hierarchical navigable small-world graph: layers of ever fewer nodes, each
node with a fixed number of links, stored as flat arrays. A search descends
from the top layer and widens on the lowest. Queries visit every shard in
blocks; the shards' results are merged by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

SHARD_ROWS, QUERY_BLOCK = 4096, 1024
LINKS, CANDIDATES, BEAM = 16, 64, 128

INDEX = "dim int, shard long, ids binary, vectors binary, layer_sizes array<int>, nodes binary, links binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or missing component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each shard: its vectors, ids and graph. Save it to search it again.

    Equal vectors share one node that carries their ``k`` + 1 smallest ids:
    no others can be among any query's ``k`` nearest, as ties go to the
    smaller id. Vectors without a direction are left out.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_column)
    rows = vectors.where(F.col(id_column).isNotNull() & usable(vector)).select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("v"))
    first = rows.distinct().withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    nodes = first.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    shards = nodes.count() // SHARD_ROWS + 1

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ids", key=lambda ids: ids.str[0])
        vectors = np.stack(frame["v"])
        ids = np.full((len(frame), k + 1), -1)
        for row, own in zip(ids, frame["ids"], strict=True):
            row[:len(own)] = own
        layers = build_graph(unit(vectors).astype(np.float32))
        return pd.DataFrame({"dim": [vectors.shape[1]], "shard": frame["shard"].iloc[0], "ids": ids.tobytes(), "vectors": vectors.tobytes(),
                             "layer_sizes": [[len(nodes) for nodes, _ in layers]],
                             "nodes": np.concatenate([nodes for nodes, _ in layers]).astype(np.int32).tobytes(),
                             "links": np.concatenate([links for _, links in layers]).astype(np.int32).tobytes()})

    dealt = nodes.withColumn("dim", F.size("v")).withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)))
    return dealt.groupBy("dim", "shard").applyInPandas(build, INDEX)


def search_index(index: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    A query never finds its own id. Ties go to the smaller id. Queries without
    an id or a direction have no result, nor have those whose length no
    indexed vector shares. Of several queries with one id the smallest vector counts.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    vector = F.col(vector_column)
    asked = (queries.where(F.col(id_column).isNotNull() & usable(vector)).groupBy(F.col(id_column).cast("long").alias("id"))
             .agg(F.min(vector.cast("array<double>")).alias("v")).withColumn("dim", F.size("v")).checkpoint())
    blocks = asked.count() // QUERY_BLOCK + 1
    index = index.checkpoint()
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    met = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = _search_shard(index.iloc[0], queries["id"].to_numpy(), np.stack(queries["v"]), k) if len(queries) and len(index) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dim", "shard", "block"]
    found = met.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers from the lowest up: their nodes, and for each node its links (node numbers, -1 where none)."""
    layers, nodes = [], np.arange(len(vectors))
    order = np.random.default_rng(5).permutation(len(vectors))
    while True:
        layers.append((nodes, _links(vectors, nodes)))
        if len(nodes) <= LINKS:
            return layers
        nodes = np.sort(order[:len(nodes) // LINKS])


def _links(vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Links each node to near nodes that lie in different directions, and those back to it.

    A shard is small, so the candidates are its truly nearest nodes rather
    than those that a search of the unfinished graph finds.
    """
    own = vectors[nodes]
    n, many = len(own), min(CANDIDATES, len(own) - 1)
    links = np.full((n, 2 * LINKS), -1)
    if not many:
        return links
    near = np.empty((n, many), int)
    for at in range(0, n, 512):
        like = own[at:at + 512] @ own.T
        like[np.arange(len(like)), np.arange(at, at + len(like))] = -2
        top = np.argpartition(-like, many - 1, axis=1)[:, :many]
        near[at:at + 512] = np.take_along_axis(top, np.argsort(-np.take_along_axis(like, top, 1), axis=1, kind="stable"), 1)
    chosen, count = np.full((n, LINKS), -1), np.zeros(n, int)
    for candidate in near.T:
        like = (own * own[candidate]).sum(axis=1)
        closer = np.einsum("nld,nd->nl", own[chosen], own[candidate]) > like[:, None]
        take = (count < LINKS) & ~(closer & (chosen >= 0)).any(axis=1)
        chosen[take, count[take]] = candidate[take]
        count += take
    links[:, :LINKS] = chosen
    for source, target in zip(*np.nonzero(chosen >= 0), strict=True):
        back = chosen[source, target]
        if count[back] < 2 * LINKS and source not in links[back]:
            links[back, count[back]] = source
            count[back] += 1
    return np.where(links >= 0, nodes[links], -1)


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the nodes in its beam, nearest first, -1 where fewer; all queries take each step together."""
    at = np.full((len(queries), 1), layers[-1][0][0])
    for depth in range(len(layers) - 1, -1, -1):
        at = _widen(vectors, *layers[depth], queries, at, beam if depth == 0 else LINKS)
    return at


def _widen(vectors: np.ndarray, nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    found = np.full((len(queries), beam), -1)
    found[:, :start.shape[1]] = start[:, :beam]
    seen[rows, found] = True
    like = np.where(found >= 0, np.einsum("qbd,qd->qb", vectors[found], queries), -np.inf)
    done = found < 0
    while not done.all():
        # The nearest nodes whose links are still to be followed, four at a time.
        turn = np.argsort(np.where(done, np.inf, -like), axis=1, kind="stable")[:, :4]
        open_ = ~np.take_along_axis(done, turn, 1)
        np.put_along_axis(done, turn, True, 1)
        place = np.searchsorted(nodes, np.take_along_axis(found, turn, 1)).clip(max=len(nodes) - 1)
        new = np.where(open_[:, :, None], links[place], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        more = np.where(new >= 0, np.einsum("qbd,qd->qb", vectors[new], queries), -np.inf)
        found, like, done = (np.concatenate(x, axis=1) for x in ((found, new), (like, more), (done, new < 0)))
        keep = np.argsort(-like, axis=1, kind="stable")[:, :beam]
        found, like, done = (np.take_along_axis(x, keep, 1) for x in (found, like, done))
    return found


def _search_shard(index: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    vectors = np.frombuffer(index["vectors"]).reshape(-1, index["dim"])
    ids = np.frombuffer(index["ids"], np.int64).reshape(len(vectors), -1)
    cuts = np.cumsum(index["layer_sizes"])[:-1]
    layers = list(zip(np.split(np.frombuffer(index["nodes"], np.int32), cuts),
                      np.split(np.frombuffer(index["links"], np.int32).reshape(-1, 2 * LINKS), cuts), strict=True))
    found = search_graph(unit(vectors).astype(np.float32), layers, unit(queries).astype(np.float32), BEAM)
    results = []
    for query_id, query, nodes in zip(query_ids, queries, found, strict=True):
        nodes = nodes[nodes >= 0]
        own = vectors[nodes]
        score = (own * query).sum(axis=1) / (np.sqrt((own * own).sum(axis=1)) * np.sqrt((query * query).sum()))
        flat, scores = ids[nodes].ravel(), np.repeat(score, ids.shape[1])
        usable_ids = (flat >= 0) & (flat != query_id)
        flat, scores = flat[usable_ids], scores[usable_ids]
        best = np.lexsort([flat, -scores])[:k]
        results += zip([query_id] * len(best), flat[best], scores[best], strict=True)
    return results
