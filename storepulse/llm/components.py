"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir


EDGES_A_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected with.

    ``edges`` has the columns ``a`` and ``b``; nodes without an edge do not
    appear in the result. Alternates two steps until no edge changes. The
    large star ties the larger neighbours of each node to its smallest
    neighbour; the small star does so with the smaller ones. Each node's
    smallest neighbour comes from an aggregate that combines before the
    shuffle, and is joined back to the edges, so a node with very many
    neighbours never has them gathered in one task. Each round's edges go to
    the checkpoint folder, from which a lost executor's share is read again.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        # Edges never grow in number, so a few large files hold them, whatever the shuffle's partitions.
        edges = small.coalesce(before[0] // EDGES_A_FILE + 1).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
