"""Find benchmark passages in training text, also where some words were substituted.

Spaced seeds: a mask names the positions of a window that must agree and
ignores the others, so a substituted word spoils only the windows in which
it falls on a named position. Every window of every text and of every
benchmark item is hashed under each mask, the hashes are joined, and each hit
gives an alignment of an item with a text. The alignment counts when, within
some run of up to ``PASSAGE_WORDS`` aligned words, enough words agree. Items
shorter than a window have no room for ignored positions and match word for word.

All of it is DataFrame expressions: windows come from shifted copies of the word array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions that must agree, within a window of nine words.
MASKS = ((0, 1, 3, 4, 6, 8), (0, 2, 3, 5, 7, 8))
WINDOW = 9
PASSAGE_WORDS = 25
# The benchmark's window hashes are sent to every executor up to this many rows (about 32 MB); beyond, Spark joins by shuffle.
BROADCAST_ROWS = 1_000_000


def word_array(text: str) -> Column:
    """The lower-cased words of a text column; null for a null text."""
    # Splitting at a single character avoids regular expressions.
    return F.array_remove(F.split(F.translate(F.lower(text), "\t\n\x0b\f\r", "     "), " "), "")


def window_hashes(rows: DataFrame, key: str, window: int = WINDOW, masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """(key, at, seed): for each window of ``words`` and each mask, a hash of the words that the mask names."""
    count = F.size("words") - F.lit(window - 1)
    columns = F.arrays_zip(*[F.slice("words", F.lit(k + 1), count).alias(f"w{k}") for k in range(window)])
    windows = rows.where(count > 0).select(key, F.posexplode(columns).alias("at", "w"))
    seeds = [F.xxhash64(F.lit(m), *[F.col(f"w.w{k}") for k in mask]) for m, mask in enumerate(masks)]
    return windows.select(key, "at", F.explode(F.array(*seeds)).alias("seed"))


def _best_agreement(item_words: Column, text_words: Column) -> Column:
    """Most agreeing words in any run of ``PASSAGE_WORDS`` aligned ones (or in the whole item, if that is shorter)."""
    agree = F.zip_with(item_words, text_words, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))

    def best(flags: Column) -> Column:
        last = F.greatest(F.size(flags) - PASSAGE_WORDS + 1, F.lit(1))
        return F.array_max(F.transform(F.sequence(F.lit(1), last), lambda i: F.aggregate(
            F.slice(flags, i, PASSAGE_WORDS), F.lit(0), lambda total, one: total + one)))

    # As a lambda's argument the flags are computed once, not for every run.
    return F.transform(F.array(agree), best)[0]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80, shortest: int = 5) -> DataFrame:
    """(doc_id, item_id, at_word, agreeing_words, compared_words) of each document that holds a benchmark passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. One row per document and item: the
    alignment with the most agreeing words, then the earliest. A passage
    counts from ``percent`` per cent agreeing words in a run of
    ``PASSAGE_WORDS`` aligned words, or in the whole item where that is
    shorter. Items of fewer words than a window (nine) match where all their
    words follow each other; those of fewer than ``shortest`` words occur in
    clean text by chance and match nothing, as do null and empty texts. Repeated
    items are found each under its own id; empty tables give an empty result.
    """
    items = benchmark.select("item_id", word_array("text").alias("words"))
    texts = docs.select("doc_id", "text")
    worded = texts.select("doc_id", word_array("text").alias("words"))
    size = F.size("words")
    # At most a handful of lengths, each with a mask of its own that names every word.
    short = [r.n for r in items.where((size >= shortest) & (size < WINDOW)).select(size.alias("n")).distinct().collect()]
    forms = [(WINDOW, MASKS, items)] + [(n, [range(n)], items.where(size == n)) for n in sorted(short)]

    def hits_of(window: int, masks: Sequence[Sequence[int]], of: DataFrame) -> DataFrame:
        seeds = window_hashes(of, "item_id", window, masks).withColumnRenamed("at", "item_at")
        if seeds.count() <= BROADCAST_ROWS:
            seeds = F.broadcast(seeds)
        return (window_hashes(worded, "doc_id", window, masks).join(seeds, "seed")
                .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")))

    hits = reduce(DataFrame.unionAll, [hits_of(*form) for form in forms]).distinct()
    # Where an alignment reaches over an end of the text, only the part inside can agree.
    item_part = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    text_part = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size(item_part))
    compared = F.least(F.size("item_words"), F.lit(PASSAGE_WORDS))
    found = (hits.join(texts, "doc_id").join(items.withColumnRenamed("words", "item_words"), "item_id")
             .withColumn("words", word_array("text"))
             .select("doc_id", "item_id", F.greatest("shift", F.lit(0)).alias("at_word"),
                     _best_agreement(item_part, text_part).alias("agreeing_words"),
                     compared.alias("compared_words"))
             .where(F.col("agreeing_words") * 100 >= F.col("compared_words") * percent))
    best = F.max_by(F.struct("at_word", "agreeing_words", "compared_words"),
                    F.struct("agreeing_words", -F.col("at_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, percent: int = 80, shortest: int = 5) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return docs.join(benchmark_passages(docs, benchmark, percent, shortest).select("doc_id").distinct(), "doc_id", "left_anti")
