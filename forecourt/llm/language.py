"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters
in order. A text is ranked the same way, and its distance to a profile is the
sum, over the text's n-grams, of how many places each is out of order; one that the profile
lacks counts as the full length of the profile. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
_BITS = np.uint64(21)


class LetterCodes:
    """Maps code points to themselves if they are letters, else to 0; learns each character once."""

    def __init__(self) -> None:
        self.table = np.full(0x110000, -1, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.table[points]
        if (codes < 0).any():
            for point in np.unique(points[codes < 0]):
                self.table[point] = point if chr(point).isalpha() else 0
            codes = self.table[points]
        return codes


def ngram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters and their counts; a word's edge counts as a character."""
    letters = codes > 0
    if not letters.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    edge = padded == 0
    padded = padded[~edge | np.concatenate([[True], ~edge[:-1]])]  # one mark between words
    inner = padded > 0
    pairs = padded[:-1] << _BITS | padded[1:]
    triples = pairs[:-1] << _BITS | padded[2:]
    marked = np.uint64(1) << np.uint64(63)  # keeps an edge in front apart from a shorter n-gram
    grams = np.concatenate([padded[inner], pairs | marked, triples[inner[1:-1]]])
    return np.unique(grams, return_counts=True)


def top_ngrams(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties in order of the n-gram."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, totals = LetterCodes(), {}

    def emit(lang: str, parts: list) -> pa.RecordBatch:
        grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
        return pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                               ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            parts = totals.setdefault(lang, [])
            parts.append(ngram_counts(codes(text)))
            if len(parts) >= 500:
                yield emit(lang, totals.pop(lang))
    for lang, parts in totals.items():
        yield emit(lang, parts)


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each value of ``lang``, from the whole texts of ``docs``; rows with a null are skipped."""
    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInArrow(_language_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE).collect()
    profiles: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the nearest profile's language, from the text alone.

    ``score`` is 1 minus the distance as a share of the largest possible one.
    A null text, one without a letter, or an empty set of profiles gives "und" with score 0; equal
    distances go to the first language in alphabetical order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = LetterCodes()
        sorted_profiles = {lang: (np.sort(p), np.argsort(p)) for lang, p in sorted(profiles.items())}
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text").to_pylist():
                own = top_ngrams(*ngram_counts(codes(text or "")))
                ranks, best, least = np.arange(len(own)), UNKNOWN, PROFILE * len(own)
                for lang, (grams, places) in sorted_profiles.items() if len(own) else ():
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    distance = int(np.where(grams[at] == own, np.abs(places[at] - ranks), PROFILE).sum())
                    if distance < least or best == UNKNOWN:
                        best, least = lang, distance
                langs.append(best)
                scores.append(1 - least / (PROFILE * len(own)) if len(own) and best != UNKNOWN else 0.0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def identify_languages(docs: DataFrame, may_learn: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document.

    Profiles are learned from the documents that meet ``may_learn``, a
    condition on ``doc_id``; the others are marked ``held_out``. ``docs`` needs
    ``doc_id``, ``text`` and ``lang``. An empty table gives an empty result.
    """
    predicted = predict(docs, learn_profiles(docs.where(may_learn)))
    return predicted.select("doc_id", (~F.coalesce(may_learn, F.lit(False))).alias("held_out"), "lang_pred", "score")
