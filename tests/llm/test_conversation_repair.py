import hashlib
import itertools
import random
import re

import pytest

from storepulse.llm.conversation_repair import repair_conversations, repairs, turns_digest

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
IN_ORDER = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """All records of edits with at most that cost, tried one by one, for a few turns."""
    best = None
    # Between two turns, two inserted ones at most are of use.
    for edits in itertools.product("DKR", repeat=len(turns)):
        for inserted in itertools.product((0, 1, 2), repeat=len(turns) + 1):
            cost, audit, options = 3 * sum(inserted), "", []
            for turn, edit, before in zip([*turns, ""], [*edits, ""], inserted):
                audit += "I" * before + edit
                options += ["ua"] * before
                if edit == "D":
                    cost += 4
                elif edit and turn == "-":
                    cost = 10**6
                elif edit:
                    cost += 3 * (edit == "R") + 3 * turn.isupper()
                    options.append("ua" if edit == "R" else turn.lower())
            if (best is None or (cost, audit) < best) and any(IN_ORDER.fullmatch("".join(r)) for r in itertools.product(*options)):
                best = cost, audit
    return best


def test_repairs_are_the_cheapest_edits():
    rng = random.Random(2)
    for n in range(5):
        for _ in range(3 + 9 * n):
            turns = "".join(rng.choice("suaxSUA-") for _ in range(n))
            ends = repairs(turns)[0]
            assert min(ends[s] for s in (0, 3) if s in ends) == cheapest(turns), turns


def plain(rows):
    """One conversation at a time, in memory."""
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv))
        seen, symbols, counts = set(), "", dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        initials = [r[:1] if r[:1] and r[0] in "sua" else "x" for *_, r, _ in own]
        for (*_, role, text), initial in zip(own, initials):
            fault = ("blank" if not VISIBLE.search(text) else "duplicate" if (role, text) in seen
                     else "" if VISIBLE.findall(text)[-1] in ".!?" else "truncated")
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            symbols += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        ends = repairs(symbols)[0]
        cost, audit = min(ends[s] for s in (0, 3) if s in ends)
        left, rest = [], iter(own)
        for edit in audit:
            row = next(rest) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                other = "assistant" if left and left[-1][0][0] == "u" else "user"
                left.append((row[2] if edit == "K" else other, row[3]))
        numbers = {t for known, t, *_ in own if known}
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
                       sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
                       hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())
    return found


def made_up_turns():
    """Made-up turns: short conversations, one with a third of all rows, repeated rows, nulls and blanks."""
    rng = random.Random(4)
    rows = [(rng.choice([*range(40), None]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
             rng.choice(["Yes.", "No", " ", "", None, f"Word {rng.random()}.", "Well! \n"])) for _ in range(700)]
    rows += [(7, i, ("user", "assistant")[(i + i // 50) % 2], f"Turn {i}." if i % 7 else "Fine.") for i in range(500)]
    return rows + [(3, 1, "user", "Again.")] * 200


@pytest.mark.parametrize("merged", [True, False])
def test_odd_conversations_equal_those_repaired_in_memory(spark, merged):
    rows = made_up_turns()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, str(merged).lower())
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "conv_id long, turn long, role string, text string, part string, cost int")
    repaired = repair_conversations(df).checkpoint()
    spark.conf.set(setting, "true")
    assert merged or repaired.where("conv_id = 7").count() > 1  # the long one lies in several parts
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    digests = {r[0]: r[1] for r in turns_digest(repaired).collect()}
    assert {r[0]: (*r[1:], digests[r[0]]) for r in repaired.select("conv_id", *columns).distinct().collect()} == plain(rows)
    assert repair_conversations(df.limit(0)).count() == 0 == turns_digest(repaired.limit(0)).count()
