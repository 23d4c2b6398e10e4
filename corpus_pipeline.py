"""From raw documents to token files for language-model training.

Each stage takes the documents that the one before kept, and its result is
written to a table of its own, so a stage that fails is not paid for twice by
those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import jobs
from forecourt.operators.common import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return jobs.drop_toxic(spark, docs, folder)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jobs.drop_near_duplicates(spark, docs, folder)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return jobs.drop_benchmark(spark, docs, folder)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that domains, languages and sources have their target weights."""
    return jobs.take_mix(spark, docs, folder)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token sequences and return each document's place in them."""
    return jobs.to_sequences(spark, docs, folder)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("sequences", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the last stage's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
