"""One job per operator over a folder of tables: ``documents``, ``labels``, ``benchmark``.

Each function takes a Spark session and the folder, and returns the
operator's full result over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (decontamination, language, mixing, near_duplicates, passages, pseudonyms, quality_rules,
                            sequences, token_counts, toxicity, whitening)
from forecourt.operators.common import scratch_path

# Weights of the training mix. Tables of cells and fields teach less than prose; English leads the other languages.
# None stands for all languages not named, unknown ones included.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"prose": 0.9, "table": 0.1},
               "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05}}
END_OF_DOCUMENT = 2


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """Remainder that deals documents into folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _domain() -> Column:
    """"table" for text laid out in cells, else "prose"."""
    return F.when(F.col("text").like("%|%|%|%"), "table").otherwise("prose")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, substituted words included."""
    return decontamination.benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 80 per cent common two-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), shingle_words=2, percent=80)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to read, per epoch, for half of the corpus's tokens in the target mix."""
    docs = _read(spark, folder, "documents").withColumn("domain", _domain())
    return mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.5, epochs=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    return toxicity.toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels"), _fold(3) != 1)


def _tokenizer() -> str:
    """Content of ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _write_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    out = scratch_path(spark, "sequences")
    return sequences.read_documents(spark, out, sequences.write_sequences(docs, out, _tokenizer(), END_OF_DOCUMENT))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences and list them as read back from the files.

    The files go to a new folder below the session's checkpoint folder. The
    tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return _write_sequences(spark, _read(spark, folder, "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents not predicted to be toxic."""
    scores = toxicity.toxicity(docs, _read(spark, folder, "labels"), _fold(3) != 1)
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: links of 80 per cent common five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return decontamination.without_benchmark(docs, _read(spark, folder, "benchmark")).select(docs.columns)


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a one-epoch mix of half the tokens; the one in which a source's budget ends is kept whole."""
    mix = mixing.mix_sources(docs.withColumn("domain", _domain()), MIX_LEVELS, MIX_WEIGHTS, share=0.5, epochs=1)
    return docs.join(mix.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def to_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token sequences; returns their places in the files."""
    return _write_sequences(spark, docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    return language.identify_languages(_read(spark, folder, "documents"), _fold(4) != 2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    return quality_rules.quality_verdicts(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: bytes = b"change me in production") -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced. Pass a secret ``key``."""
    return pseudonyms.pseudonymise(_read(spark, folder, "documents"), key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(_read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 512 tokens."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer(), limit=512)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's four leading principal components, scaled to unit variance."""
    return whitening.whiten(_read(spark, folder, "embeddings"), "vec_id", "embedding", most=4)
