"""Prepare the documents table for training: drop poor texts, near duplicates
and test items, take out secrets, and encode what is left.

Each stage takes all that the one before it kept. Stages are written out, so a
later failure repeats none of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontaminate, piece_encoding, quality_rules, secret_scan, simhash
from cadence.llm.columns import documents, stored


def good_texts(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return simhash.keep_one(docs)


def no_test_items(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents without items of the benchmark table."""
    return decontaminate.keep_clean(docs, spark.read.parquet(f"{tables_root}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """All documents, secrets replaced by a mark."""
    return docs.withColumn("text", secret_scan.redacted("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Piece ids and their places in the text."""
    return piece_encoding.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_test_items),
    ("secret scans", no_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_root), name.replace(" ", "-"))
    return docs
