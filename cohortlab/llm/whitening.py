"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Spark sums the covariance; its size depends on the vectors' length alone, so the
eigenvalues are found on the driver, by slicing the spectrum.  Factoring the
covariance, brought to three diagonals, less a shift s as L D L' shows how many
eigenvalues exceed s, by the signs of D.  Bisection with these counts isolates each leading eigenvalue, and
Rayleigh quotient iteration then finds it and its vector.  The counts just below
and above the result certify that it has the number it was sought for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table
from cohortlab.session import reliable_checkpoint

EPSILON = float(np.finfo(np.float64).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the one beside it of a matrix with the same eigenvalues, by reflections."""
    a, beside = matrix.copy(), np.zeros(max(0, len(matrix) - 1))
    for i in range(len(a) - 1):
        mirror = a[i + 1:, i].copy()
        beside[i] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[i]
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            rest = a[i + 1:, i + 1:]
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.diagonal(a), beside


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive ones of D where L D L' is the matrix less the shift."""
    least = EPSILON * max(float(np.abs(diagonal).max()), float(np.abs(beside).max(initial=0.0)), 1e-290)
    positive, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < least:  # an eigenvalue at the shift itself doesn't exceed it
            pivot = -least
        positive += pivot > 0
    return positive


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that rounding can't tell from 0 are left out, so there may be
    fewer.  Equal ones get perpendicular vectors.
    """
    trace, size = float(np.trace(covariance)), len(covariance)
    rounding = 8 * size * EPSILON * trace
    narrowed = tridiagonal(covariance)
    rank = eigenvalues_above(*narrowed, rounding) if trace > 0 else 0
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(min(most, rank)):
        # More than number eigenvalues exceed low, and no more than number exceed high.
        low, above_low, high, above_high = rounding, rank, trace + rounding, 0
        while True:
            narrow = high - low <= rounding
            if narrow or (above_low, above_high) == (number + 1, number):
                value, vector = _rayleigh(covariance, (low + high) / 2, vectors)
                if low - narrow * rounding < value <= high + narrow * rounding:
                    break
                if high - low <= rounding / 4:
                    raise ArithmeticError(f"found no eigenvalue {number + 1} between {low} and {high}")
            middle = (low + high) / 2
            above = eigenvalues_above(*narrowed, middle)
            if above > number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, perpendicular to the vectors ``found`` before."""
    vector, eye = np.random.default_rng(len(found)).standard_normal(len(matrix)), np.eye(len(matrix))
    value, least = shift, np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + EPSILON * np.trace(matrix)) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        if step:  # the first two steps keep the shift, which draws the vector to the eigenvalue sought
            value = float(vector @ matrix @ vector)
            error = float(np.linalg.norm(matrix @ vector - value * vector))
            if least / 2 <= error <= EPSILON ** 0.5 * np.trace(matrix):  # it gains no more digits
                break
            least = error
    return value, vector


class Whitening(NamedTuple):
    """What whitens vectors of one length: count, mean and sums of the fitted ones, and their leading components."""
    n: int
    sums: list[int]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector, the sum of (n * x - sum of all x) squared: exact, or null beyond 64 bits."""
        most = self.n * max(map(abs, (int(vectors.max()), int(vectors.min())))) + max(map(abs, self.sums))
        exact = np.int64 if len(self.sums) * most ** 2 < 1 << 63 else object
        squares = ((vectors.astype(exact) * self.n - np.array(self.sums, exact)) ** 2).sum(1).tolist()
        return [v if v < 1 << 63 else None for v in squares]


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, matrix) for each length among the batch's vectors."""
    vectors = batch.column(column)
    lengths = np.asarray(vectors.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, np.asarray(vectors.take(pa.array(rows)).flatten()).reshape(len(rows), -1)


def _summed(vectors: DataFrame, products: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length, the sum of ``products`` over all batches; the driver gets as many numbers as one batch gives."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, matrix in _by_length(batch, 0):
                sums[length] = sums.get(length, 0.0) + products(length, matrix)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([v.ravel() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["length", "products"])
    cells = vectors.mapInArrow(partial, "length int, products array<double>").select("length", F.posexplode("products"))
    out: dict[int, dict[int, float]] = {}
    for length, at, value in cells.groupBy("length", "pos").agg(F.sum("col")).collect():
        out.setdefault(length, {})[at] = value
    return {length: np.array([v for _, v in sorted(cells.items())]) for length, cells in out.items()}


def fit_whitening(vectors: DataFrame, components: int) -> tuple[dict[int, Whitening], dict[int, float]]:
    """Per length of the vectors in column x: how to whiten them, and how far the result's covariance is from the identity.

    Equal vectors count once.  The error is the largest over all pairs of
    components, measured on the whitened vectors.
    """
    once = reliable_checkpoint(vectors.select("x").distinct())
    sums: dict[int, list] = {}
    for length, at, n, total in once.select(F.size("x"), F.posexplode("x")).toDF("length", "at", "value").groupBy("length", "at").agg(
            F.count(F.lit(1)), F.sum(F.col("value").cast("decimal(38,0)"))).collect():  # as many rows as vectors have entries
        sums.setdefault(length, []).append((at, n, int(total)))
    counts = {length: rows[0][1] for length, rows in sums.items()}
    totals = {length: [total for _, _, total in sorted(rows)] for length, rows in sums.items()}
    means = {length: np.array([t / counts[length] for t in row]) for length, row in totals.items()}

    def centred(length: int, matrix: np.ndarray) -> np.ndarray:
        matrix = matrix - means[length]
        return matrix.T @ matrix
    found = {}
    for length, products in _summed(once, centred).items():
        covariance = products.reshape(length, length) / counts[length]
        covariance = (covariance + covariance.T) / 2
        variances, vectors_found = leading_components(covariance, components)
        found[length] = Whitening(counts[length], totals[length], means[length], vectors_found, variances, float(np.trace(covariance)))

    def white(length: int, matrix: np.ndarray) -> np.ndarray:
        matrix = found[length].apply(matrix)
        return matrix.T @ matrix
    errors = dict.fromkeys(found, 0.0)
    for length, products in _summed(once, white).items():
        size = len(found[length].variances)
        errors[length] = float(np.abs(products.reshape(size, size) / counts[length] - np.eye(size)).max(initial=0.0))
    return found, errors


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Return (id, component, n, deviation, whitened, explained, identity_error) per row and component.

    Entries are scaled and rounded down to whole numbers.  n is the number of
    different vectors, which alone count towards means and covariances.
    deviation is the vector's squared distance from their mean, times n squared,
    as a whole number; null beyond 64 bits.  whitened is the vector's component
    in units of its standard deviation, explained the component's share of all
    variance, and identity_error how far the whitened vectors' covariance is
    from the identity.

    Null and empty vectors and those with null or non-finite entries are left
    out.  Repeated rows and null ids stay.  Vectors of another length are
    whitened by themselves.  There are fewer components where the vectors vary
    in fewer directions, so none if all are equal.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "size(v) > 0 AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))").select(
        "id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    found, errors = fit_whitening(rows, components)
    schema = ("id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, matrix in _by_length(batch, 1):
                fit = found[length]
                size = len(fit.variances)
                each = np.repeat(np.arange(len(at)), size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at[each])),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(each), fit.n)),
                    pa.array(fit.deviations(matrix), pa.int64()).take(pa.array(each)),
                    pa.array(fit.apply(matrix).ravel()),
                    pa.array(np.tile(fit.variances / fit.total_variance if size else fit.variances, len(at))),
                    pa.array(np.full(len(each), errors[length]))], names=[c.split()[0] for c in schema.split(", ")])
    return rows.mapInArrow(apply, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, base_dir, "embeddings"))
