"""Prepare a document corpus for training: each stage's result is written, then read by the next.

Quality rules drop bad documents, repeated lines go and so do documents made of nothing else,
one document of each group of near copies stays, documents with benchmark passages go, and what
is left is packed into fixed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premiumlake.llm import jaccard, leaks, lines, packing, quality
from premiumlake.llm.tables import stored
from premiumlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return lines.drop_repeated_lines(docs, keep_emptied=False)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard.keep_one_of_similar(docs)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return leaks.drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaking_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "_"))
    return docs
