"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Clean labels are not needed: a text without a confirmation may still be
toxic, so the classifier minimises the non-negative positive-unlabelled risk

    prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))

where R+ and R- are mean logistic losses against the labels 1 and 0, and
``prior`` is the share of toxic texts among all. The second term estimates
the loss on clean texts; once it would fall below zero the model has begun to
learn the sample by heart, and the step is turned round instead.

Features are counts of words and of word beginnings (A-Z lower-cased), so
inflected and compound forms share what they have in common. The features
that set confirmed texts apart are chosen by a likelihood-ratio test over all texts.

The risk counts all unlabelled texts, too. The steps are taken on a sample whose
loss is shifted by the difference between its slope and that of all texts;
a few rounds of this come to the weights that all texts together would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import Block, blocks, words
from forecourt.operators.common import materialise

BUCKETS = 1 << 20
FEATURES = 1_024
PREFIX_BYTES = range(4, 12)
# Least G statistic of a feature. Among a million features, chance alone seldom reaches it.
LEAST_G = 12.0
# Most confirmed texts that are learned from, and unlabelled texts that steps are taken on, chosen by a hash of doc_id.
MOST_CONFIRMED = 6_000
MOST_UNLABELLED = 18_000
# Rounds in which the slope over all texts corrects that of the sample.
ROUNDS = 2


def word_features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of each word, then of each word beginning of 4 to 11 bytes."""
    found = words(block)
    length = found.end - found.start
    mask = np.uint64(BUCKETS - 1)
    yield found.row, (found.hash & mask).astype(np.int64)
    for size in PREFIX_BYTES:
        long = length >= size
        start = found.start[long]
        yield found.row[long], (found.span_hash(start, start + size) + np.uint64(size) & mask).astype(np.int64)


def feature_counts(texts: pa.Array, place: np.ndarray, features: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: (number of texts, row, place, log-damped count) of the features they hold, in order."""
    for block in blocks(texts):
        held = []
        for row, bucket in word_features(block):
            at = place[bucket]
            known = at < features
            held.append(row[known] * features + at[known])
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        yield block.rows, pairs // features, pairs % features, np.log1p(counts)


def slope(x: np.ndarray, theta: np.ndarray, target: float) -> tuple[float, np.ndarray]:
    """Mean logistic loss of texts against one label, and its gradient; the last of ``theta`` is the bias."""
    z = x @ theta[:-1].astype(np.float32) + np.float32(theta[-1])
    error = 1 / (1 + np.exp(-z)) - np.float32(target)  # all in single precision, else the product copies x
    return float(np.logaddexp(0, z if target == 0 else -z).mean()), np.append(error @ x, error.sum()) / len(x)


def fit(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, start: np.ndarray | None = None,
        whole: tuple[float, np.ndarray] | None = None, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights, then bias, with the least non-negative positive-unlabelled risk, by Adam.

    ``whole`` is the loss and gradient of all unlabelled texts at ``start``, which the sample's are shifted to.
    """
    theta = np.append(np.zeros(confirmed.shape[1]), -2.0) if start is None else start.copy()
    origin, shift, tilt = theta.copy(), 0.0, np.zeros(len(theta))
    if whole is not None:
        shift, tilt = (a - b for a, b in zip(whole, slope(unlabelled, theta, 0.0)))
    first, second = np.zeros(len(theta)), np.zeros(len(theta))
    for step in range(1, steps + 1):
        _, toxic_up = slope(confirmed, theta, 1.0)
        toxic_loss, toxic_down = slope(confirmed, theta, 0.0)
        clean_loss, clean_down = slope(unlabelled, theta, 0.0)
        clean_loss += shift + tilt @ (theta - origin)
        clean = clean_down + tilt - prior * toxic_down
        gradient = prior * toxic_up + clean if clean_loss >= prior * toxic_loss else -clean
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature bucket, how many confirmed texts and how many of all texts hold it."""
    held = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        confirmed = np.asarray(batch.column("confirmed"))
        for block in blocks(batch.column("text")):
            pairs = np.unique(np.concatenate([row * BUCKETS + bucket for row, bucket in word_features(block)]))
            row, bucket = pairs // BUCKETS, pairs % BUCKETS
            toxic = confirmed[block.first_row + row].astype(bool)
            held[1] += np.bincount(bucket[toxic], minlength=BUCKETS)
            held[0] += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(held.any(axis=0))
    for at in range(0, len(used), 50_000):
        some = used[at:at + 50_000]
        yield pa.record_batch([pa.array(some), pa.array(held[1][some]), pa.array(held[0][some])],
                              ["bucket", "confirmed", "unlabelled"])


def _likelihood_ratio(confirmed: Column, unlabelled: Column, n_confirmed: int, n_unlabelled: int) -> Column:
    """How far two shares of texts holding a feature are from one common share (the G statistic)."""
    def entropy(held: Column, total: float) -> Column:
        share = held / F.lit(float(total))
        return F.lit(float(total)) * sum(F.when(p > 0, p * F.log(p)).otherwise(0.0) for p in (share, 1 - share))
    return (entropy(confirmed, n_confirmed) + entropy(unlabelled, n_unlabelled)
            - entropy(confirmed + unlabelled, n_confirmed + n_unlabelled))


def _fewest(rows: DataFrame, most: int) -> DataFrame:
    return rows.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(most)


def choose_features(docs: DataFrame, toxic_ids: list[int]) -> np.ndarray:
    """The buckets whose share among the texts of ``toxic_ids`` differs most from that among all ``docs``."""
    marks = docs.sparkSession.createDataFrame([(i, True) for i in toxic_ids], "doc_id long, confirmed boolean")
    held = (docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id", "left")
            .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"))
            .mapInArrow(_document_counts, "bucket long, confirmed long, unlabelled long")
            .groupBy("bucket").agg(F.sum("confirmed").alias("confirmed"), F.sum("unlabelled").alias("unlabelled")))
    ratio = _likelihood_ratio(F.col("confirmed"), F.col("unlabelled"), len(toxic_ids), docs.select("doc_id").count())
    best = (held.withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_G).orderBy(F.desc("ratio"), "bucket")
            .limit(FEATURES).select("bucket").collect())
    return np.array([r.bucket for r in best], np.int64)


def text_vectors(docs: DataFrame, features: np.ndarray) -> DataFrame:
    """(doc_id, places, counts): the features that each text holds and their damped counts, as 16-bit numbers."""
    place = np.full(BUCKETS, max(len(features), 1), np.int64)
    place[features] = np.arange(len(features))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for rows, row, at, count in feature_counts(batch.column("text"), place, max(len(features), 1)):
                ends = pa.py_buffer((2 * np.searchsorted(row, np.arange(rows + 1))).astype(np.int32))
                packed = [pa.Array.from_buffers(pa.binary(), rows, [None, ends, pa.py_buffer(part)])
                          for part in (at.astype(np.uint16), count.astype(np.float16))]
                yield pa.record_batch([batch.column("doc_id").slice(first, rows), *packed], ["doc_id", "places", "counts"])
                first += rows

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, places binary, counts binary")


def _linear(batch: pa.RecordBatch, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(z, row, place, count): the linear score of each vector, and the entries of all."""
    packed = batch.column("places").to_pylist()
    row = np.repeat(np.arange(len(packed)), [len(p) // 2 for p in packed])
    place = np.frombuffer(b"".join(packed), np.uint16)
    count = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.float16).astype(np.float64)
    return np.bincount(row, count * theta[place], len(packed)) + theta[-1], row, place, count


def whole_slope(vectors: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray]:
    """``slope`` against the label 0 over all ``vectors``, summed in their tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(theta) + 2)  # gradient, loss, number of texts
        for batch in batches:
            z, row, place, count = _linear(batch, theta)
            error = 1 / (1 + np.exp(-z))
            sums[:-3] += np.bincount(place, count * error[row], len(theta) - 1)
            sums[-3:] += error.sum(), np.logaddexp(0, z).sum(), len(z)
        yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "part"])

    rows = vectors.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).collect()
    total = np.zeros(len(theta) + 2)
    total[[r["at"] for r in rows]] = [r.total for r in rows]
    return total[-2] / total[-1], total[:-2] / total[-1]


def learn(vectors: DataFrame, toxic_ids: list[int], features: int, prior: float) -> np.ndarray:
    """Weights and bias from the ``vectors`` of all texts to learn from, of which ``toxic_ids`` are confirmed toxic."""
    # The unlabelled sample stands for all texts, confirmed ones included, as the prior does.
    chosen = {True: toxic_ids, False: [r.doc_id for r in _fewest(vectors.select("doc_id"), MOST_UNLABELLED).collect()]}
    marks = vectors.sparkSession.createDataFrame([(i, mark) for mark in chosen for i in chosen[mark]],
                                                 "doc_id long, confirmed boolean")
    # Filled row by row, so the driver never holds the sample twice.
    arrays = {mark: np.zeros((len(ids), features), np.float32) for mark, ids in chosen.items()}
    filled = {True: 0, False: 0}
    for r in vectors.join(F.broadcast(marks), "doc_id").drop("doc_id").toLocalIterator():
        arrays[r.confirmed][filled[r.confirmed], np.frombuffer(r.places, np.uint16)] = np.frombuffer(r.counts, np.float16)
        filled[r.confirmed] += 1
    theta = fit(arrays[True], arrays[False], prior)
    for _ in range(ROUNDS):
        theta = fit(arrays[True], arrays[False], prior, theta, whole_slope(vectors, theta), steps=100, rate=0.01)
    return theta


def score(vectors: DataFrame, theta: np.ndarray) -> DataFrame:
    """(doc_id, score) of every vector: the modelled chance, 0 to 1, that its whole text is toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-_linear(batch, theta)[0])))],
                                  ["doc_id", "score"])

    return vectors.mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` needs ``doc_id``
    and ``toxic``. ``may_learn`` is a condition on ``doc_id``: only the texts
    and labels of documents that meet it are learned from, the others are
    marked ``held_out``. Labels that are null or 0 do not confirm anything;
    the share of 1 among the known ones gives the class prior. ``predicted``
    is 1 from a score of 0.7. Repeated labels count once; empty texts get the
    score of a text without any feature; an empty table gives an empty result.
    """
    usable = labels.select("doc_id", "toxic").where(may_learn & F.col("toxic").isNotNull()).distinct()
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where(may_learn)
    toxic = usable.where("toxic = 1").select("doc_id").distinct().join(known.select("doc_id"), "doc_id", "left_semi")
    toxic_ids = [r.doc_id for r in _fewest(toxic, MOST_CONFIRMED).collect()] if prior else []
    if toxic_ids:
        features = choose_features(known, toxic_ids)
        vectors = materialise(text_vectors(texts, features))
        scores = score(vectors, learn(vectors.where(may_learn), toxic_ids, len(features), min(max(prior, 0.01), 0.9)))
    else:  # nothing to learn from
        scores = texts.select("doc_id", F.lit(0.0).alias("score"))
    return (scores
            .withColumn("held_out", ~F.coalesce(may_learn, F.lit(False)))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
            .select("doc_id", "held_out", "score", "predicted"))
