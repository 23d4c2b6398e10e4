"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The covariance is summed in parallel over the distinct vectors. It is as wide
as a vector, however many there are, so its leading eigenpairs are found in
one place, by slicing the spectrum: the LDL' factors of the covariance less a
shift have as many negative pivots as it has eigenvalues below the shift
(Sylvester's law of inertia). Bisection on these counts isolates the
eigenvalue with a given number, Rayleigh quotient iteration then converges to
it cubically, and two more counts certify that it has that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import materialise

_PIVOT = (1 + 17 ** 0.5) / 8  # the bound of Bunch and Kaufman, which keeps the factors small


def negative_pivots(matrix: np.ndarray) -> int:
    """Number of negative eigenvalues of a symmetric matrix, from its LDL' factors with 1 x 1 and 2 x 2 pivots."""
    a, k, count = np.array(matrix, float), 0, 0

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while k < len(a) - 1:
        column = np.abs(a[k + 1:, k])
        far = k + 1 + int(column.argmax())
        largest, size = column.max(), 1
        if largest > 0 and abs(a[k, k]) < _PIVOT * largest:
            others = np.abs(a[k:, far])
            others[far - k] = 0
            if abs(a[k, k]) * others.max() < _PIVOT * largest ** 2:
                if abs(a[far, far]) >= _PIVOT * others.max():
                    swap(k, far)
                else:
                    swap(k + 1, far)
                    size = 2
        rest = a[k + size:, k:k + size]
        if size == 2:
            count += 1  # such a block has one eigenvalue of each sign
            a[k + 2:, k + 2:] -= rest @ np.linalg.solve(a[k:k + 2, k:k + 2], rest.T)
        elif a[k, k]:
            count += a[k, k] < 0
            a[k + 1:, k + 1:] -= np.outer(rest / a[k, k], rest)
        k += size
    return int(count + (k < len(a) and a[k, k] < 0))


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a covariance, largest first.

    Gives ``most`` pairs, or fewer if the others are zero but for rounding. Of
    an eigenvalue that occurs repeatedly, the vectors are orthogonal.
    """
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)
    least = 8 * np.finfo(float).eps * size * scale
    unit = np.eye(size)

    def above(shift: float) -> int:
        return size - negative_pivots(matrix - shift * unit)

    values, vectors, rest = [], [], np.array(matrix, float)
    while scale and len(values) < min(most, size):
        number = len(values) + 1
        low, high, over_high = 16 * least, scale + least, 0
        over_low = above(low)
        if over_low < number:
            break  # the others are zero but for rounding

        def halve() -> float:
            nonlocal low, high, over_low, over_high
            middle = (low + high) / 2
            count = above(middle)
            if count >= number:
                low, over_low = middle, count
            else:
                high, over_high = middle, count
            return (low + high) / 2

        value = (low + high) / 2
        while (over_low != number or over_high != number - 1) and high - low > least:
            value = halve()
        # Eigenvalues found before are moved to zero, so of equal ones the next vector is orthogonal to them.
        draws = np.random.default_rng(number)
        vector, last = draws.normal(size=size), np.inf
        for _ in range(1000):
            try:
                vector = np.linalg.solve(rest - value * unit, vector)
            except np.linalg.LinAlgError:
                value += least / 8
                continue
            for found in vectors:
                vector -= (found @ vector) * found
            vector /= np.linalg.norm(vector)
            value = vector @ rest @ vector
            error = np.linalg.norm(rest @ vector - value * vector)
            slack = least if high - low > least else 8 * least  # eigenvalues closer than that count as equal
            if not low - slack <= value <= high + slack:
                value, vector = halve(), draws.normal(size=size)  # it went to a neighbour
            elif error <= least and error >= last / 2:
                break  # as exact as rounding allows
            last = error
        else:
            raise ArithmeticError(f"eigenvalue {number} was not reached")
        if above(value - 16 * least) < number or above(value + 16 * least) >= number:
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors.append(vector)
        rest -= value * np.outer(vector, vector)
    return np.array(values), np.array(vectors).reshape(len(values), size).T


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_of_products(fit: DataFrame, width: int, centre: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Sum over ``fit`` of the outer product of (x - centre) projected, added up by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((project.shape[1],) * 2)
        for batch in batches:
            y = (_rows(batch.column("x"), width) - centre) @ project
            total += y.T @ y
        i, j = np.indices(total.shape)
        yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "value"])

    out = np.zeros((project.shape[1],) * 2)
    sums = fit.select("x").mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value"))
    for i, j, value in sums.collect():  # as many rows as the covariance has entries
        out[i, j] = value
    return out


@dataclass
class Whitening:
    """What a fit found: vectors are centred, projected on ``components`` and divided by the root of ``variances``."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, most: int = 4) -> Whitening:
    """Fit on each distinct vector of ``x`` (array of long, all of one length) once."""
    fit = materialise(vectors.select("x").distinct())
    sums = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v"), F.count("v")).orderBy("i").collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    count, totals, width = sums[0][2], np.array([s[1] for s in sums]), len(sums)
    covariance = _sum_of_products(fit, width, totals / count, np.eye(width)) / count
    values, components = leading_eigenpairs((covariance + covariance.T) / 2, most)
    found = Whitening(count, totals, values, components, float(np.trace(covariance)), 0.0)
    if len(values):
        white = _sum_of_products(fit, width, totals / count, found.projection) / count
        found.identity_error = float(np.abs(white - np.eye(len(values))).max())
    return found


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def whiten(embeddings: DataFrame, key: str, vector: str, most: int = 4, steps: int = 256) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error), a row per vector and component.

    Entries are first rounded down to multiples of 1 / ``steps``, as whole
    numbers x, so that equal vectors stay equal and sums are exact. The fit
    takes each distinct vector once, n in all. ``deviation`` is the sum over
    dimensions of (n x - sum)^2, null where that exceeds a long; ``explained``
    is the component's share of all variance; ``identity_error`` says how far
    the whitened fit vectors are from unit covariance.

    Rows whose vector is null or has a null, infinite or NaN entry are left
    out, and so are those of another length than most. Repeated rows are
    whitened each. Components without variance are left out, so a table that
    is empty or holds one distinct vector gives no rows.
    """
    kept = embeddings.where(F.col(vector).isNotNull() & _usable(F.col(vector).cast("array<double>")))
    lengths = kept.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    x = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * steps))
    rows = kept.where(F.size(vector) == width).select(F.col(key), x.alias("x"))
    fit = fit_whitening(rows, most)
    numbers = np.arange(1, len(fit.variances) + 1, dtype=np.int32)
    explained = fit.variances / fit.total_variance if len(numbers) else fit.variances

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(numbers):
                continue
            values = _rows(batch.column("x"), width)
            apart = values * fit.count - fit.sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            deviation = pa.array((apart ** 2).sum(axis=1), mask=too_large)
            white = (values - fit.sums / fit.count) @ fit.projection
            each = np.repeat(np.arange(len(values)), len(numbers))
            size = len(each)
            yield pa.record_batch(
                [batch.column(key).take(pa.array(each)), np.tile(numbers, len(values)), np.full(size, fit.count),
                 deviation.take(pa.array(each)), white.ravel(), np.tile(explained, len(values)),
                 np.full(size, fit.identity_error)],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, "
                                  "deviation long, whitened double, explained double, identity_error double")
