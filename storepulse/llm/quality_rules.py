"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once for each text. The ledger holds what was measured
and one bit for each rule that failed, so a later policy, a set of rules in
force, is applied to the stored bits without reading a text again, and the
effect of leaving out a rule is a count over bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import WORD

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Name and condition of each rule; a rule's place is its bit. Add new rules at the end.
RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    ("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    ("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
]

#: The rules in force under each policy.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "standard": ["few_words", "repeated_words", "many_symbols", "duplicate_lines", "odd_word_length"],
}


def measurements(text: Column) -> Column:
    """What the rules look at, as a struct of longs; a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words inside any three-word
    sequence that occurs twice or more in the text.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: _let(lines, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"))))


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, the measurements and ``failed``, the bits of the rules it fails.

    Repeated rows stay repeated, null ids stay null, other columns are ignored.
    """
    measured = docs.select(F.col(id_column), F.explode(F.array(measurements(F.col(text_column)))).alias("m"))
    return measured.select(id_column, "m.*", _failed_bits(F.col("m")).alias("failed"))


def passes(failed: Column, policy: str = "standard") -> Column:
    """Whether no rule of the policy has failed."""
    return failed.bitwiseAND(F.lit(_mask(policy))) == 0


def passing_documents(docs: DataFrame, policy: str = "standard", text_column: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    failed = _let(measurements(F.col(text_column)), _failed_bits)
    return docs.where(passes(failed, policy))


def ablation(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that fail no other rule of it.

    The second figure is how many documents would return without the rule. An
    empty ledger gives zeros. Documents are first counted by their bits, so at
    most one row for each set of failed rules is left to look at.
    """
    spark = ledger.sparkSession
    rules = spark.createDataFrame([(name, _bit(name)) for name in POLICIES[policy]], "rule string, bit long")
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(_mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (rules.join(counts, hit, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("failing_only_this")))


def _bit(rule: str) -> int:
    return 1 << [name for name, _ in RULES].index(rule)


def _mask(policy: str) -> int:
    return sum(_bit(rule) for rule in POLICIES[policy])


def _failed_bits(m: Column) -> Column:
    bits = F.lit(0).cast("long")
    for name, fails in RULES:
        bits = bits + F.when(fails(m), F.lit(_bit(name))).otherwise(F.lit(0))
    return bits


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word sequences that occur more than once.

    Each sequence becomes one long: its hash above its position, which takes
    only as many bits as the text's length needs. Sorted, equal sequences
    stand side by side.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n + 1)).cast("int")
    keyed = F.transform(words, lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits)
                        .bitwiseOR(i.cast("long")))

    def positions(keys: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0, F.lit(False))

        again = F.transform(keys, lambda x, i: F.when(
            same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)),
            x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))
        return F.sort_array(F.array_compact(again))

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda p, i: F.least(F.coalesce(F.get(found, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    counted = _let(F.sort_array(F.slice(keyed, F.lit(1), n - 2)), lambda keys: _let(positions(keys), covered))
    return F.when(n < 4, F.lit(0).cast("long")).otherwise(counted)
