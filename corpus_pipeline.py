"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes each stage's result as Parquet and reads it again for the next one, so
a stage starts from stored rows and a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.line_dedup import remove_boilerplate
from storepulse.llm.near_dup import keep_one_of_each_group
from storepulse.llm.packing import pack_documents
from storepulse.llm.quality_rules import passing_documents
from storepulse.llm.queries import TOKENIZER, read_table
from storepulse.llm.source_mix import mixed_documents
from storepulse.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes boilerplate lines that many sources share; every document stays."""
    return _same_columns(remove_boilerplate(docs), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out text so that the sources meet their target weights."""
    return _same_columns(mixed_documents(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lays the documents' tokens out in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns, with the length that the new text has."""
    return result.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])
