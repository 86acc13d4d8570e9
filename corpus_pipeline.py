"""Prepare a document corpus for language-model training.

``STAGES`` names the steps in order.  Each takes the session, the documents that
the step before kept and the data folder, and returns the documents it keeps,
with the same columns; the last one returns where each piece of each document
lies in the training sequences.  ``run`` writes every step's result as Parquet
and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from tessera.llm.session import prepare
from tessera.session import store
from tessera.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents that lack one; drop those in none, which are empty or without a letter."""
    prepare(spark)
    return language_id.keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    prepare(spark)
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicate texts."""
    prepare(spark)
    return near_dedup.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    prepare(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences, measured in UTF-8 bytes."""
    prepare(spark)
    return packing.pack(docs, F.octet_length("text"))


STAGES = [
    ("language", with_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` of a data folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
