"""Whitening of embeddings: the directions in which they vary most, and each vector's place along them in units of spread.

Spark adds up the sums and the centred scatter matrix of all vectors. Only such matrices, whose size depends on the vectors'
length and not on their number, reach the driver. There a pivoted Cholesky factorisation turns the scatter matrix into a
triangular factor, and one-sided Jacobi rotations make the factor's columns orthogonal. The lengths of the rotated
columns are then the square roots of the eigenvalues, and their directions are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SWEEPS = 60
COLUMNS = ("component int", "n long", "deviation decimal(38,0)", "whitened double", "explained double", "identity_error double")


@dataclass(frozen=True)
class Whitening:
    """``components`` has one unit vector a column, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``matrix`` (positive semidefinite), triangular but for the order of its rows.

    Each step takes the row with the largest remaining variance and ends when only rounding errors are left, so L has as many
    columns as the matrix has rank.
    """
    left = np.diag(matrix).astype(float)
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros((len(left), 0))
    while factor.shape[1] < len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        factor = np.column_stack([factor, column])
        left -= column ** 2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` after plane rotations that leave every two of them orthogonal, longest first.

    The columns are paired as in a round-robin tournament, so half of them turn at once.
    """
    columns = np.array(factor, float).T
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    half, seats = len(columns) // 2, np.arange(len(columns))
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(columns) - 1):
            one, other = seats[:half], seats[half:][::-1]
            a, b = columns[one], columns[other]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            far = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if far.any():
                turned = True
                slope = (bb[far] - aa[far]) / (2 * ab[far])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = (1 / np.hypot(1.0, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[one[far]] = cosine * a[far] - sine * b[far]
                columns[other[far]] = sine * a[far] + cosine * b[far]
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    return columns[np.argsort(-(columns ** 2).sum(1), kind="stable")][:factor.shape[1]].T


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _total(vectors: DataFrame, length: int, add: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``add`` over blocks of vectors. Each task sends one array, and Spark sums these entry by entry."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = add(_matrix(batch.column(0), length)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["part"])

    entries = vectors.mapInArrow(parts, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    rows = entries.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def comparable(rows: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has no null entry and the length that most such vectors have (the larger one in a tie)."""
    vector = F.col(vector_column)
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (length["length"] if length else 0))


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """The whitening of a table with one column of integer vectors of one length; None for an empty table.

    It has up to ``most`` components, fewer if the vectors span fewer dimensions: directions without spread have none.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size(vectors.columns[0])).alias("length")).first()
    n, length = size["n"], size["length"]
    if n == 0:
        return None
    sums = _total(vectors, length, lambda block: block.sum(0), "long")
    mean = sums / n

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return centred.T @ centred

    covariance = _total(vectors, length, scatter).reshape(length, length) / n
    columns = orthogonal_columns(cholesky(covariance))[:, :most]
    eigenvalues = (columns ** 2).sum(0)
    return Whitening(n, sums, columns / np.sqrt(eigenvalues), eigenvalues, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity: the largest absolute difference."""
    def scatter(block: np.ndarray) -> np.ndarray:
        whitened = model.project(block)
        return whitened.T @ whitened

    k = len(model.eigenvalues)
    return float(np.abs(_total(vectors, len(model.sums), scatter).reshape(k, k) / model.n - np.eye(k)).max())


def deviations(vectors: np.ndarray, model: Whitening) -> list[Decimal]:
    """Exact squared distances from the mean, times the squared number of vectors."""
    apart = vectors * model.n - model.sums
    fits = float(np.abs(apart).max(initial=0)) ** 2 * len(model.sums) < 2 ** 62
    return [Decimal(int(v)) for v in np.square(apart if fits else apart.astype(object)).sum(1)]


def whiten(rows: DataFrame, id_column: str, vector_column: str, most: int = 8) -> DataFrame:
    """Every vector along each of the first ``most`` components of all vectors.

    Vectors are arrays of integers (fixed-point numbers), which keeps sums exact. Rows are left out if their vector is
    null, empty, holds a null or has another length than most. One row per vector and ``component`` (from 1): the number
    of vectors ``n``, the squared distance from the mean times n squared (``deviation``), the place along the component in
    standard deviations (``whitened``), the component's share of all variance (``explained``) and ``identity_error``.
    Repeated rows and ids count as often as they occur. Without spread there are no components and so no rows.
    """
    schema = ", ".join((f"id {rows.schema[id_column].dataType.simpleString()}", *COLUMNS))
    whole = comparable(rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector")
    model = fit(whole.select("vector"), most)
    if model is None or not len(model.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    error, k = identity_error(whole.select("vector"), model), len(model.eigenvalues)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), len(model.sums))
            count = len(vectors)
            each = np.repeat(np.arange(count), k)
            columns = [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), count)),
                       pa.array(np.full(count * k, model.n)),
                       pa.array(deviations(vectors, model), pa.decimal128(38, 0)).take(pa.array(each)),
                       pa.array(model.project(vectors).ravel()), pa.array(np.tile(model.eigenvalues / model.trace, count)),
                       pa.array(np.full(count * k, error))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *(c.split()[0] for c in COLUMNS)])

    return whole.mapInArrow(place, schema).withColumnRenamed("id", id_column)
