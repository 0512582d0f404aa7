"""Filters URLs by host rules and, where none fits, by a character language model.

Two character models are learned, from URLs that rules accept and from URLs
that rules reject. A URL's score is the difference of its log-likelihoods,
divided by its length. The cut-off is calibrated on judged URLs that the
models haven't seen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

#: Characters before a character that the models look at, at most.
ORDER = 5
#: A context is used from this many occurrences on; below, the next shorter one.
LEAST_SEEN = 4
#: Weight of the next shorter context's probability, in occurrences.
SMOOTHING = 2.0
HELD_OUT = 5
START = "\u0002"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, ``A-Z`` lower-cased, and the path; both empty for a null URL or one without ``://``."""
    pattern, url = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, such as ``example.org/en/``, that fits; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """Every row with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps rules to ``allow`` or ``block``. Where a rule fits, the
    verdict is the rule's and ``score`` is null. Other URLs are allowed if
    their score reaches the calibrated cut-off. A null or empty URL has no
    score and is allowed, as nothing speaks against it; so is every URL if the
    rules accept none or reject none. Repeated URLs are scored once. The added
    columns replace columns of the same names.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col(url_column)
    host, path = host_and_path(url)
    rule = fitting_rule(host, path, list(rules))
    verdicts = F.coalesce(*[F.when(rule == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = (pages.where(url != "").select(url.alias("url"), verdicts.alias("judged")).distinct()
            .withColumn("key", F.xxhash64("url")).withColumn("held_out", F.pmod("key", F.lit(HELD_OUT)) == 0))
    windows = urls.select("key", "judged", "held_out", F.explode(_windows(F.col("url"))).alias("window"))

    ratios = _log_ratios(windows)
    needed = F.col("judged").isNull() | F.col("held_out")
    scores = (windows.where(needed).join(ratios, "window").groupBy("key")
              .agg(F.avg("ratio").alias("score"), F.first("judged").alias("judged")).checkpoint())
    cut = _cut_off(scores.where("judged is not null"))

    rows = pages.select(F.struct("*").alias("row"), F.when(rule.isNull(), F.xxhash64(url)).alias("key"),
                        F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), verdicts.alias("judged")).alias("new"))
    scored = rows.join(scores.where("judged is null").select("key", "score"), "key", "left")
    below = F.coalesce(F.col("score") < F.lit(cut), F.lit(False))
    added = {"host": F.col("new.host"), "path": F.col("new.path"), "rule": F.col("new.rule"), "score": F.col("score"),
             "verdict": F.coalesce("new.judged", F.when(below, "block").otherwise("allow"))}
    return scored.select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in added],
                         *[column.alias(name) for name, column in added.items()])


def _windows(url: Column) -> Column:
    """For each character, itself after the up to ``ORDER`` characters before it."""
    padded = F.concat(F.lit(START), url)
    return F.transform(F.sequence(F.lit(2), F.length(padded)), lambda i: F.substring(
        padded, F.greatest(i - ORDER, F.lit(1)), F.least(i, F.lit(ORDER + 1))))


def _log_ratios(windows: DataFrame) -> DataFrame:
    """``window`` and ``ratio``: log p(last character | those before it) when accepted, less that when rejected.

    Everything is counted by distinct windows, of which there are far fewer
    than characters. Each context length smooths with the next shorter one.
    """
    learning = F.col("judged").isNotNull() & ~F.col("held_out")
    distinct = windows.groupBy("window").agg(
        F.count_if(learning & (F.col("judged") == "allow")).alias("accepted"),
        F.count_if(learning & (F.col("judged") != "allow")).alias("rejected")).checkpoint()
    grams = distinct.select("window", "accepted", "rejected", F.explode(F.sequence(F.lit(1), F.length("window"))).alias("n")).withColumn(
        "gram", F.expr("right(window, n)"))
    sums = [F.sum(c).alias(c) for c in ("accepted", "rejected")]
    counts = grams.where("accepted + rejected > 0").groupBy("gram").agg(*sums)
    contexts = (counts.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(*sums)
                .where(F.col("accepted") + F.col("rejected") >= LEAST_SEEN))
    known = (grams.select("window", "n", "gram", F.expr("left(gram, n - 1)").alias("context"))
             .join(contexts.select("context", F.struct("accepted", "rejected").alias("before")), "context")
             .join(counts.select("gram", F.struct("accepted", "rejected").alias("seen")), "gram", "left")
             .groupBy("window").agg(F.array_sort(F.collect_list(F.struct("n", "before", "seen"))).alias("levels")))

    def likelihood(label: str) -> Column:
        return F.aggregate("levels", F.lit(1 / 256), lambda p, level: (
            F.coalesce(level["seen"][label], F.lit(0)) + SMOOTHING * p) / (level["before"][label] + SMOOTHING))

    return known.select("window", (F.log(likelihood("accepted")) - F.log(likelihood("rejected"))).alias("ratio"))


def _cut_off(judged: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both kinds weighing the same.

    Scores are counted in at most 2,001 steps, so few rows reach the driver.
    """
    step = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)) * 200).cast("int")
    steps = judged.groupBy(step.alias("step")).agg(F.count_if(F.col("judged") == "allow"), F.count_if(F.col("judged") != "allow")).collect()
    accepted, rejected = sum(r[1] for r in steps), sum(r[2] for r in steps)
    if not accepted or not rejected:
        return float("-inf")
    best, cut, wrong, right = -1.0, 0.0, 0, 0
    for at, good, bad in sorted(steps):
        value = (accepted - wrong) / accepted + right / rejected
        if value > best:
            best, cut = value, (at - 0.5) / 200
        wrong, right = wrong + good, right + bad
    return cut
