"""Repairs the turn order of conversations with the fewest edits.

A conversation is in order if it is empty, or an optional system turn followed
by pairs of a user's and an assistant's turn. A generalised LR parser for this
grammar reads the turns and at each one tries all edits: keep it, delete it,
give it the other role, insert a missing turn. Its stacks share their lower
parts, and stacks with equal tops merge into the one with the least cost and
then the least record of edits.

A conversation may be longer than one task should hold. Turns are therefore
sorted over all tasks, which cuts very long conversations into parts. Each part
is parsed from every top that an earlier one may leave, and these small tables
are joined along the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
COST = {KEEP: 0, DELETE: 4, REROLE: 3, INSERT: 3}
TRUNCATED_COST = 3

# States of the parser: nothing read, a system turn, a user's turn that waits for its answer, complete pairs.
EMPTY, SYSTEM, ASKED, PAIRS = range(4)
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (PAIRS, "u"): ASKED}
COMPLETE = (EMPTY, PAIRS)

#: Turns that one table of repairs covers at first; tables of longer runs are joined from these.
RUN = 24


class Stack(NamedTuple):
    """A parser state and the stack below it, which other stacks share."""

    state: int
    below: Stack | None = None


#: The stacks that a part of a conversation may start with, by their top.
STARTS = {EMPTY: Stack(EMPTY), SYSTEM: Stack(SYSTEM, Stack(EMPTY)), ASKED: Stack(ASKED, Stack(EMPTY)), PAIRS: Stack(PAIRS, Stack(EMPTY))}

#: By the states before and after some turns: the least cost and record of edits.
Repairs = dict[int, dict[int, tuple[int, str]]]

TABLE = "array<struct<start: int, end: int, cost: long, edits: string>>"
CHAINED = "gaps long, illegal long, cost long, audit string, own array<struct<part: int, state: int, edits: string>>"


def push(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of this role, or None if the grammar has no such turn here."""
    if role == "a" and stack.state == ASKED:
        below = stack.below  # the question and its answer are a pair, and pairs in a row are one
        return Stack(PAIRS, below.below if below.state == PAIRS else below)
    state = SHIFT.get((stack.state, role))
    return None if state is None else Stack(state, stack)


def _missing_role(state: int) -> str:
    """The only role that can be inserted in a state."""
    return "a" if state == ASKED else "u"


def _parse(turns: str, start: Stack) -> dict[int, tuple[int, str]]:
    """The least cost and record of edits for each top that the turns can leave on ``start``."""
    def merge(tops: dict, cost: int, edits: str, stack: Stack | None) -> bool:
        if stack is None or (stack.state in tops and tops[stack.state][:2] <= (cost, edits)):
            return False
        tops[stack.state] = (cost, edits, stack)
        return True

    def with_inserts(tops: dict) -> dict:
        waiting = list(tops.values())
        for cost, edits, stack in waiting:
            more = (cost + COST[INSERT], edits + INSERT, push(stack, _missing_role(stack.state)))
            if merge(tops, *more):
                waiting.append(more)
        return tops

    tops = with_inserts({start.state: (0, "", start)})
    for turn in turns:
        after: dict = {}
        for cost, edits, stack in tops.values():
            merge(after, cost + COST[DELETE], edits + DELETE, stack)
            if turn != "-":
                cost += TRUNCATED_COST * turn.isupper()
                merge(after, cost + COST[KEEP], edits + KEEP, push(stack, turn.lower()))
                merge(after, cost + COST[REROLE], edits + REROLE, push(stack, _missing_role(stack.state)))
        tops = with_inserts(after)
    return {state: (cost, edits) for state, (cost, edits, _) in tops.items()}


@lru_cache(maxsize=20_000)
def _short_repairs(turns: str) -> Repairs:
    return {state: _parse(turns, stack) for state, stack in STARTS.items()}


def join_repairs(first: Repairs, second: Repairs) -> Repairs:
    """The repairs of two runs of turns, one after the other."""
    joined: Repairs = {}
    for start, middles in first.items():
        ends = joined[start] = {}
        for middle, (cost, edits) in middles.items():
            for end, (more, further) in second[middle].items():
                both = (cost + more, edits + further)
                ends[end] = min(ends.get(end, both), both)
    return joined


def repairs(turns: str) -> Repairs:
    """The repairs of turns written as the initials of their roles.

    An initial is in upper case if the turn's text is truncated; ``-`` is a
    turn that has to go.
    """
    if len(turns) <= RUN:
        return _short_repairs(turns)
    half = len(turns) // 2
    return join_repairs(repairs(turns[:half]), repairs(turns[half:]))


def replay(edits: str, rows: Sequence[tuple[str, str]], state: int = EMPTY) -> tuple[list[tuple[str, str]], int]:
    """The turns that a record of edits leaves of ``rows``, as role and text, and the parser's state after them."""
    left, stack, rest = [], STARTS[state], iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = {"u": "user", "a": "assistant"}[_missing_role(stack.state)]
        stack = push(stack, role[0])
        left.append((role, text))
    return left, stack.state


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Conversations with their turns in order, and the faults that they had.

    Returns one row for each part of a conversation, numbered by ``part``; all
    but very long conversations have one. ``turns`` are the part's repaired
    turns as ``role`` and ``text``. The other columns describe the whole
    conversation: ``gaps`` (turn numbers left out), ``blank``, ``duplicate``
    and ``truncated`` (turns whose first fault this is), ``illegal`` (pairs of
    neighbours whose roles can't follow each other), ``cost`` and ``audit``
    (the initial of each edit: keep, delete, rerole, insert).

    A turn is blank without a visible character, a duplicate if an earlier turn
    has the same role and text, and truncated if it doesn't end in ``.``, ``!``
    or ``?``. Blank and duplicate turns are always deleted. Turns are read by
    number, nulls first, and those with the same number by role and text. Null
    roles and texts count as one space. Rows without an id form a conversation.
    Other columns are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = (turns.select(F.col(id_column).cast("long").alias("conv"), F.col(turn_column).cast("long").alias("turn"),
                         F.coalesce(role_column, F.lit(" ")).alias("role"), F.coalesce(text_column, F.lit(" ")).alias("text"))
            .groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("text_key", F.sha2("text", 256)))
    # Only the row with the lowest number of its role and text finds a match, so no key of this join is hot.
    same = ["conv", "role", "text_key"]
    first = (rows.groupBy(*same).agg(F.min(F.struct("turn")).alias("low"))
             .select(*[F.col(c).alias(f"f_{c}") for c in same], F.col("low.turn").alias("f_turn")))
    rows = rows.join(first, [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in [*same, "turn"]], "left")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("f_role").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    initial = F.left("role", F.lit(1))
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
              .otherwise(F.col("initial")))
    rows = (rows.withColumn("fault", fault).withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("x"))
            .withColumn("symbol", symbol).withColumn("opening", F.left("text", F.lit(64)))
            .repartitionByRange("conv", "turn", "role", "opening").withColumn("part", F.spark_partition_id()))

    # Further copies of a row are duplicates of the first, unless they are blank.
    repeated = F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("copies")).otherwise(F.col("copies") - 1)
    parts = rows.groupBy("conv", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copies", "initial", "symbol"))).alias("rows"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"), F.sum(repeated).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("numbers")).checkpoint()

    def written(first: Callable[[Column], Column], further: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform("rows", lambda x: F.concat(first(x), F.repeat(further(x), (x["copies"] - 1).cast("int")))), "")

    initials = written(lambda x: x["initial"], lambda x: x["initial"])
    symbols = written(lambda x: x["symbol"], lambda x: F.lit("-"))
    counts = ["blank", "duplicate", "truncated"]
    narrow = parts.select("conv", *counts, F.struct("part", "low", "high", "numbers", initials.alias("initials"),
                                                    F.pandas_udf(_tables, TABLE)(symbols).alias("table")).alias("known"))
    whole = narrow.groupBy("conv").agg(*[F.sum(c).alias(c) for c in counts], F.collect_list("known").alias("known"))
    chained = whole.select("conv", *counts, F.pandas_udf(_chained, CHAINED)("known").alias("c"))
    edits = chained.select("*", F.explode("c.own").alias("own"))
    back = parts.select(F.col("conv").alias("p_conv"), F.col("part").alias("p_part"), "rows")
    met = edits.join(back, F.col("conv").eqNullSafe(F.col("p_conv")) & (F.col("own.part") == F.col("p_part")))
    left = F.pandas_udf(_left, "array<struct<role: string, text: string>>")("own.edits", "own.state", "rows")
    return met.select(F.col("conv").alias(id_column), F.col("own.part").alias("part"), "c.gaps", *counts,
                      "c.illegal", "c.cost", "c.audit", left.alias("turns"))


def _tables(symbols: pd.Series) -> pd.Series:
    return symbols.map(lambda turns: [{"start": start, "end": end, "cost": cost, "edits": edits}
                                      for start, ends in repairs(turns).items() for end, (cost, edits) in ends.items()])


def _chained(conversations: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_chain(sorted(parts, key=lambda part: part["part"])) for parts in conversations],
                        columns=["gaps", "illegal", "cost", "audit", "own"])


def _chain(parts: Sequence[dict]) -> tuple:
    """Joins the parts' repairs, and gives each part its own edits and the state that it starts in."""
    total: Repairs = {EMPTY: {EMPTY: (0, "")}}
    for part in parts:
        table: Repairs = {state: {} for state in STARTS}
        for x in part["table"]:
            table[x["start"]][x["end"]] = (x["cost"], x["edits"])
        total = join_repairs(total, table)
    cost, audit = min(total[EMPTY][state] for state in COMPLETE if state in total[EMPTY])

    own, at, state = [], 0, EMPTY
    for part in parts:
        end = len(audit)
        if part is not parts[-1]:
            end = at
            for _ in part["initials"]:
                end = re.compile("[^I]").search(audit, end).end()
        own.append({"part": part["part"], "state": state, "edits": audit[at:end]})
        state = replay(audit[at:end], [(initial, "") for initial in part["initials"]], state)[1]
        at = end

    initials = "".join(part["initials"] for part in parts)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
    numbered = [part for part in parts if part["numbers"]]
    # One turn's rows may lie on both sides of a cut.
    numbers = sum(part["numbers"] for part in numbered) - sum(a["high"] == b["low"] for a, b in pairwise(numbered))
    gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - numbers if numbered else 0
    return gaps, illegal, cost, audit, own


def _left(edits: pd.Series, states: pd.Series, rows: pd.Series) -> pd.Series:
    found = []
    for own, state, part in zip(edits, states, rows, strict=True):
        turns = [(x["role"], x["text"]) for x in part for _ in range(x["copies"])]
        found.append([{"role": role, "text": text} for role, text in replay(own, turns, state)[0]])
    return pd.Series(found, dtype=object)


def turns_digest(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The id and ``repaired_sha256`` of each conversation: of its ``role:text`` lines, joined by newlines.

    A conversation's parts are read in order, one at a time, as a digest can't
    be joined from those of parts.
    """
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = digest = None
        for frame in frames:
            done = []
            for conv, first, lines in zip(frame["id"].astype("Int64").astype(object), frame["first"], frame["lines"], strict=True):
                if first:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest, empty = conv, hashlib.sha256(), True
                if lines is not None:
                    digest.update((lines if empty else "\n" + lines).encode())
                    empty = False
            yield pd.DataFrame(done, columns=["id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["id", "repaired_sha256"])

    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    first = F.lag("part").over(Window.partitionBy("id").orderBy("part")).isNull()
    ordered = repaired.select(F.col(id_column).alias("id"), "part", F.when(F.size("turns") > 0, lines).alias("lines")).withColumn("first", first)
    return ordered.mapInPandas(digests, "id long, repaired_sha256 string").withColumnRenamed("id", id_column)
