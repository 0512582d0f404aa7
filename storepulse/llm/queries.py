"""The operators of this package over a folder of tables, with their usual parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.exact_search import largest_products
from storepulse.llm.license_scan import find_licenses
from storepulse.llm.line_dedup import remove_boilerplate
from storepulse.llm.near_dup import near_duplicates
from storepulse.llm.packing import pack_documents
from storepulse.llm.quality_model import score_quality
from storepulse.llm.quality_rules import passes, quality_ledger
from storepulse.llm.secret_scan import KINDS, digest, find_secrets, spans_text
from storepulse.llm.source_mix import mix_sources
from storepulse.llm.token_alignment import align_tokens, with_link_counts
from storepulse.llm.url_filter import judge_urls
from storepulse.llm.vector_index import build_index, search_index
from storepulse.sources.tables import table_path

#: Sites to take, and parts of them to leave out.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture with source weights 1, 2, 3, repeating, takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("row.doc_id", "row.source", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by host rules and else by its URL's characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts by form, all spans, and a digest of those found by form alone."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def summary(starts: pd.Series, ends: pd.Series, kinds: pd.Series) -> pd.DataFrame:
        rows = []
        for found in zip(starts, ends, kinds, strict=True):
            spans = list(zip(*found, strict=True))
            base = [s for s in spans if s[2] in KINDS[:3]]
            rows.append((*(sum(s[2] == kind for s in base) for kind in KINDS[:3]), digest(spans_text(base)), spans_text(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", summary("secrets.start", "secrets.end", "secrets.kind").alias("s")).select("doc_id", "s.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document, and whether it is good enough."""
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir, TOKENIZER))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors, 5), vectors.where("vec_id % 50 = 0"), 5)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measured on each document, the rules it failed, and whether it is kept."""
    return quality_ledger(read_table(spark, data_dir, "documents")).select(
        "*", (~passes(F.col("failed"), "base")).alias("base_failed"), passes(F.col("failed")).alias("kept"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level tokenizer's tokens and word pieces overlap in each document, and how usual their links are."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir, TOKENIZER), os.path.join(tokenizer_dir, PIECES))
    # The groups in writing take more room than the texts: only their digest is kept.
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector, in sixty-fourths."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20, scale=64)
