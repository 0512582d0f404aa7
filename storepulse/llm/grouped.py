"""Links between the members of groups, with every task's share bounded.

Rows come as ``grp`` (a group's key), ``node``, ``load`` (what is compared, as
bytes) and ``size`` (the group's number of members). The result is a set of
edges ``a``, ``b`` that connects exactly those members which a chain of links
connects: links inside what is already connected add nothing and are left out,
so the edges stay fewer than the members.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

#: linked(loads, i, j): for the pairs i[k], j[k] of positions, whether they are linked.
Linked = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

EDGES = "a long, b long"


def link_groups(rows: DataFrame, linked: Linked, block: int, largest: int, total: int) -> DataFrame:
    """Edges between linked members of each group; ``largest`` is the largest group's size, ``total`` that of all.

    A group of up to ``block`` members is compared in one task. In a larger
    one, all members are first compared with one leader. Those linked with it
    are connected already; only pairs with at least one of the others are
    left, and they meet in tasks of at most two blocks. A tight group so costs
    one comparison a member, whatever its size, and no pair is skipped.
    """
    small = _whole_groups(rows.where(F.col("size") <= block).select("grp", "node", "load", F.lit(0).alias("part")),
                          total, linked, block)
    if largest <= block:
        return small
    ensure_checkpoint_dir(rows.sparkSession)
    large = rows.where(F.col("size") > block)
    leaders = (large.groupBy("grp").agg(F.min(F.struct("node", "load")).alias("first"))
               .select("grp", F.col("first.node").alias("leader"), F.col("first.load").alias("leader_load")))
    judged = (large.join(leaders, "grp").mapInPandas(
        lambda frames: (_with_leader(f, linked) for f in frames),
        "grp long, node long, load binary, size long, leader long, linked boolean").checkpoint())
    rest = judged.where("not linked")
    counts = rest.groupBy("grp").agg(F.ceil(F.count("*") / block).alias("rest_blocks"))
    blocks = F.ceil(F.col("size") / block)
    spread = judged.join(counts, "grp")
    # Every member meets every block of the rest, in the cell of its own block and that one.
    members = spread.select("grp", "node", "load", F.pmod(F.xxhash64("node"), blocks).alias("x"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1)).alias("y"), F.lit(0).alias("part"))
    others = spread.where("not linked").select(
        "grp", "node", "load", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("x"),
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("rest_blocks")).alias("y"), F.lit(1).alias("part"))
    cells = members.union(others).select(F.xxhash64("grp", "x", "y").alias("grp"), "node", "load", "part").checkpoint()
    stars = judged.where("linked and node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    return small.union(stars).union(_whole_groups(cells, cells.count(), linked, block))


def _with_leader(frame: pd.DataFrame, linked: Linked) -> pd.DataFrame:
    n = len(frame)
    loads = np.concatenate([frame["load"].to_numpy(), frame["leader_load"].to_numpy()])
    own = (frame["node"] == frame["leader"]).to_numpy()
    return frame.drop(columns="leader_load").assign(linked=own | linked(loads, np.arange(n), np.arange(n) + n))


def _whole_groups(rows: DataFrame, total: int, linked: Linked, block: int) -> DataFrame:
    """Compares the members of each group; with two parts, only those of different parts.

    A task takes some four blocks of rows at a time: many small groups, or a few large ones.
    """
    bundle = F.pmod(F.xxhash64("grp", F.lit(2)), F.lit(total // (4 * block) + 1))
    return rows.groupBy(bundle.alias("bundle")).applyInPandas(lambda frame: _edges(frame.sort_values("grp", kind="stable"), linked), EDGES)


def _edges(frame: pd.DataFrame, linked: Linked) -> pd.DataFrame:
    # A node may come from several tasks.
    frame = frame.drop_duplicates(["grp", "part", "node"])
    groups, nodes = frame["grp"].to_numpy(), frame["node"].to_numpy()
    loads, parts = frame["load"].to_numpy(), frame["part"].to_numpy()
    crossed = bool(parts.any())
    root = np.arange(len(nodes))
    number = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0)  # of each node's group
    apart = np.bincount(number) - 1 if len(nodes) else root  # by group: edges until all its nodes are connected

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found: list[tuple[int, int]] = []
    first = np.arange(len(nodes))
    step = 1
    # Neighbours at distance 1, 2, ... within the groups; long groups last longest.
    while len(first := first[first + step < len(nodes)]) and len(first := first[groups[first] == groups[first + step]]):
        first = first[apart[number[first]] > 0]
        pairs = first[[find(i) != find(i + step) for i in first.tolist()]]
        if crossed:
            pairs = pairs[parts[pairs] != parts[pairs + step]]
        if len(pairs):
            for i in pairs[linked(loads, pairs, pairs + step)].tolist():
                x, y = find(i), find(i + step)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    apart[number[i]] -= 1
                    found.append((nodes[i], nodes[i + step]))
        step += 1
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
