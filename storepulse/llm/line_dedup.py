"""Removal of boilerplate lines that occur across many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import ensure_checkpoint_dir

#: Of an estimate's standard errors, how far below the threshold it may lie.
ERRORS = 4
LG_K = 12
#: The share of documents that a line of no length must be in; it halves with every so many bytes, as chance repeats get rarer.
LEAST_SHARE, HALVING_BYTES = 0.02, 5
#: ASCII white space, of which a plain trim removes only the first.
WHITE_SPACE = " \t\n\v\f\r"


def boilerplate_lines(docs: DataFrame, min_sites: int = 10, site_column: str = "source", text_column: str = "text") -> DataFrame:
    """``line``, the hashes of the lines that occur on at least ``min_sites`` distinct sites, and not by chance.

    In a large corpus, any short line occurs on many sites. So a line must
    also be in a share of the documents that doesn't depend on their number:
    of all documents, or of the others on a site where one has it. Short lines
    need a larger share. Lines without letters or digits, such as a closing
    brace, are never boilerplate.

    Each line's sites go into a HyperLogLog sketch; sketches merge before and
    after the shuffle, so a line on every page of the crawl costs one sketch a
    task. Sites and documents are counted exactly for the lines whose estimate
    reaches the threshold or lies within four standard errors below it. Lines
    count without the white space around them; blank lines and rows without a
    site don't count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sited = docs.where(F.col(site_column).isNotNull()).select(F.col(site_column).cast("string").alias("site"), F.col(text_column).alias("text"))
    margin = ERRORS * 1.04 / 2 ** (LG_K / 2) * min_sites
    likely = (sited.select("site", F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
              .groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("sites"))
              .where(F.col("sites") >= min_sites - max(margin, 1)).select("line"))
    lines = F.array_distinct(F.transform(_lines(F.col("text")), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.octet_length(line).alias("bytes"), line.rlike(r"[\p{L}\p{N}]").alias("worded"))))
    sizes = sited.groupBy("site").agg(F.count("*").alias("site_docs"))
    counted = (sited.select("site", F.inline(lines)).where("worded").join(likely, "line", "left_semi")
               .groupBy("line", "bytes", "site").agg(F.count("*").alias("docs")).join(sizes, "site")
               .groupBy("line", "bytes").agg(F.count("*").alias("sites"), F.sum("docs").alias("docs"), F.sum("site_docs").alias("site_docs"))
               .where(F.col("sites") >= min_sites))
    everything = sizes.agg(F.sum("site_docs").alias("all_docs"))
    least = LEAST_SHARE * F.pow(F.lit(2.0), -F.col("bytes") / HALVING_BYTES)
    others = F.col("docs") - F.col("sites")
    return counted.crossJoin(F.broadcast(everything)).where(
        (F.col("docs") >= least * F.col("all_docs")) | ((others > 0) & (others >= least * (F.col("site_docs") - F.col("sites"))))
    ).select("line").checkpoint()


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, max_share: float = 0.5, site_column: str = "source",
                       text_column: str = "text") -> DataFrame:
    """The documents without lines that occur on at least ``min_sites`` distinct sites.

    Text that is copied as a whole to many sites stays, for document
    deduplication to judge, so it isn't lost from all its sites at once; see
    ``_copied_lines``. So does a text that has nothing but boilerplate lines.
    Every row and column is kept and ``lines_removed`` is added. Null and empty
    texts stay, and repeated rows are treated alike. The text's other lines
    keep their order and white space.
    """
    found = boilerplate_lines(docs, min_sites, site_column, text_column)
    text = F.col(text_column)
    # What is removed depends on the text alone, so texts, not rows, are the key.
    hashes = docs.select(F.xxhash64(text).alias("key"), F.length(text).alias("length"), _line_hashes(text).alias("line"),
                         F.transform(_lines(text), F.length).alias("chars"))
    beside = F.arrays_zip("line", F.concat(F.array(F.lit(None).cast("long")), "line").alias("before"),
                          F.slice("line", 2, 2**31 - 1).alias("after"), "chars")
    shared = (hashes.where(F.size("line") > 0).select("key", "length", F.inline(beside).alias("line", "before", "after", "chars"))
              .join(found, "line").groupBy("key", "line")
              .agg(*[F.max(c).alias(c) for c in ("before", "after", "chars", "length")]).checkpoint())
    hits = shared.join(_copied_lines(shared, max_share), "line", "left_anti").groupBy("key").agg(F.collect_set("line").alias("found"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("key")).join(hits, "key", "left")
    lines = F.split(F.col("row")[text_column], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("found", F.xxhash64(_trimmed(line))))
    rows = rows.select("row", F.when(F.col("found").isNotNull(), F.struct(
        F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("removed"))).alias("new"))
    enough = F.col("new.text").rlike(r"\S")
    columns = [F.col("row")[c].alias(c) if c != text_column
               else F.when(enough, F.col("new.text")).otherwise(F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"]
    return rows.select(*columns, F.when(enough, F.col("new.removed")).otherwise(0).alias("lines_removed"))


def _copied_lines(shared: DataFrame, max_share: float) -> DataFrame:
    """``line``, those of the shared lines that belong to copied texts instead of standing around different ones.

    Most of the different texts with such a line have over ``max_share`` of
    their characters in shared lines, and most have the same line before or
    after it, or none at all on either side. ``shared`` has a row for each
    different text and shared line.
    """
    mostly = shared.groupBy("key").agg((F.sum("chars") > max_share * F.max("length")).alias("mostly_shared"))
    texts = F.count("*")

    def same(side: str) -> Column:
        there, different = F.count(side), F.approx_count_distinct(side)
        return (there * 2 > texts) & ((different == 1) | (different * 2 <= there))

    alone = F.count_if(F.col("before").isNull() & F.col("after").isNull()) * 2 > texts
    return (shared.join(mostly, "key").groupBy("line")
            .agg((F.count_if("mostly_shared") * 2 > texts).alias("in_copies"), (same("before") | same("after") | alone).alias("same_beside"))
            .where(F.col("in_copies") & F.col("same_beside")).select("line"))


def _lines(text: Column) -> Column:
    """The lines that aren't blank, without the white space around them."""
    return F.filter(F.transform(F.split(text, "\n"), _trimmed), lambda line: line != "")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _line_hashes(text: Column) -> Column:
    """Hashes of the lines that aren't blank.

    64 bits are enough: a wrong removal needs a line to share its hash with
    one of the few boilerplate lines, not with any other line.
    """
    return F.transform(_lines(text), lambda line: F.xxhash64(line))
