"""Whitening embeddings with the principal components of their covariance.

Entries are rounded to whole steps, so that counts, sums and deviations are exact and copies are
recognised; the covariance is taken over distinct vectors, so that no group of copies bends it. Spark
adds up the sums and products; what reaches the driver is one matrix of the embedding's dimensions.

Its eigenvectors come from spectral divide and conquer: the polar factor of the matrix less a shift
is its sign, from which follow the projectors on the eigenvectors above and below the shift; each of
the two invariant subspaces is split again until one component is left. Polar factors come from the
dynamically weighted Halley iteration (QDWH), which needs only QR factorisations and linear solves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.frames import free_name, with_arrow_column
from waitlens.session import stored

STEPS, OFFSET = 64, 1_000_000
#: Components whose variance is below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-12
EPSILON = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which is its sign."""
    size, x = len(matrix), matrix / np.linalg.norm(matrix)
    low = EPSILON / size  # no singular value is smaller, unless it is zero in effect
    while True:
        root = math.cbrt(4 * (1 - low * low) / low**4)
        a = math.sqrt(1 + root) + math.sqrt(8 - 4 * root + 8 * (2 - low * low) / (low * low * math.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))
            x = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        else:
            x = b / c * x + (a - b / c) * np.linalg.solve(np.eye(size) + c * x @ x, x)
        x = (x + x.T) / 2
        if 1 - low < EPSILON:
            return x
        low = min(1.0, low * (a + b * low * low) / (1 + c * low * low))


def split_spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces with the larger and the smaller eigenvalues; None if all are equal.

    The shift is the mean eigenvalue. If one lies on it, its sign is undefined; then nearby shifts are
    tried, and the one that leaves the two subspaces least entangled counts.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / math.sqrt(size)
    start = np.random.default_rng(size).standard_normal((size, size))
    best, least = None, math.inf
    for step in (0, 0.05, -0.05, 0.15, -0.15, 0.35, -0.35):
        projector = (polar_factor(matrix - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            upper, _ = np.linalg.qr(projector @ start[:, :rank])
            basis, _ = np.linalg.qr(projector @ upper, mode="complete")
            entangled = np.linalg.norm(basis[:, :rank].T @ matrix @ basis[:, rank:])
            if entangled < least:
                best, least = (basis[:, :rank], basis[:, rank:]), entangled
            if entangled <= 10 * size * EPSILON * np.linalg.norm(matrix):
                break
    return best


def principal_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix in falling order and their unit eigenvectors as columns.

    Eigenvalues of zero are left out.
    """
    found, rounding = [], 4 * len(matrix) * EPSILON * np.linalg.norm(matrix)
    open_ = [np.eye(len(matrix))] if rounding else []
    while open_ and len(found) < most:
        basis = open_.pop()
        part = basis.T @ matrix @ basis
        alike = np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= rounding
        sides = None if alike else split_spectrum((part + part.T) / 2)
        if sides:
            open_ += [basis @ sides[1], basis @ sides[0]]  # the larger eigenvalues come next
        else:
            found += list(basis.T)
    vectors = np.array(found[:most]).reshape(-1, len(matrix)).T
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > NO_VARIANCE * values.max(initial=0)]
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What was fitted: distinct vectors, their sums per dimension, and one scaled component per column."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """Each vector's distance from the mean, times the count: whole numbers."""
        return self.count * steps - self.sums

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.deviations(steps) / self.count @ self.components


def _steps(rows: DataFrame, vector_column: str, dimensions: int | None = None) -> DataFrame:
    """The rows whose vector is usable, with its entries as whole steps in the new last column."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite if dimensions is None else finite & (F.size(vector) == dimensions))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("long") + OFFSET)
    return usable.withColumn(free_name(rows, "_steps"), steps)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimensions)


def _total(vectors: DataFrame, dimensions: int, kind: str, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `compute` over all batches of vectors: partial sums per partition, added entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(_matrix(batch.column(0), dimensions)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    parts = vectors.mapInArrow(run, f"entry long, value {kind}")
    return np.array([x.value for x in sorted(parts.groupBy("entry").agg(F.sum("value").alias("value")).collect())])


def _covariance(vectors: DataFrame, fitted: Whitening) -> np.ndarray:
    """The covariance of the vectors' projections on the components."""
    def products(steps: np.ndarray) -> np.ndarray:
        projected = fitted.project(steps)
        return projected.T @ projected

    dimensions, components = fitted.components.shape
    return _total(vectors, dimensions, "double", products).reshape(components, components) / fitted.count


def fit_whitening(embeddings: DataFrame, most: int = 16, vector_column: str = "embedding") -> Whitening:
    """Fit up to `most` components to the distinct vectors; without usable vectors there are none.

    Vectors that are null or empty or hold null or non-finite entries are left out, and so are those
    that have another length than most. Components without variance are left out.
    """
    lengths = _steps(embeddings.select(vector_column), vector_column).groupBy(F.size(vector_column).alias("length")).count()
    common = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    if not common:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    vectors = _steps(embeddings.select(vector_column), vector_column, common.length)
    vectors = stored(vectors.select(vectors.columns[-1]).distinct(), "distinct-vectors")
    sums = _total(vectors, common.length, "long", lambda steps: steps.sum(axis=0))
    unscaled = Whitening(vectors.count(), sums, np.eye(common.length), np.ones(common.length))
    covariance = _covariance(vectors, unscaled)
    values, components = principal_components(covariance, most)
    fitted = replace(unscaled, components=components / np.sqrt(values), explained=values / (np.trace(covariance) or 1.0))
    if not len(values):
        return fitted
    return replace(fitted, identity_error=float(np.abs(_covariance(vectors, fitted) - np.eye(len(values))).max()))


def _squared_lengths(vectors: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers, also beyond 64 bits."""
    if float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2.0**62:
        return pa.array((vectors * vectors).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in vectors.tolist()], pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, fitted: Whitening, vector_column: str = "embedding") -> tuple[DataFrame, str]:
    """The rows with usable vectors and the name of their new struct column.

    It holds `whitened`, the vector in the fitted components, each with unit variance, and `deviation`,
    the exact squared distance from the mean, times the squared count.
    """
    def run(batch: pa.RecordBatch) -> pa.Array:
        steps = _matrix(batch.column(batch.num_columns - 1), len(fitted.sums))
        whitened = fitted.project(steps)
        ends = pa.array(np.arange(len(steps) + 1) * whitened.shape[1], pa.int32())
        return pa.StructArray.from_arrays([_squared_lengths(fitted.deviations(steps)), pa.ListArray.from_arrays(ends, whitened.ravel())],
                                          ["deviation", "whitened"])

    name, rows = free_name(embeddings, "whitening"), _steps(embeddings, vector_column, len(fitted.sums))
    steps = rows.columns[-1]
    return with_arrow_column(rows, name, "struct<deviation:decimal(38,0),whitened:array<double>>", run).drop(steps), name
