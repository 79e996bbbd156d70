"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the moments of all vectors; the driver then only holds matrices whose size depends on the
dimension. Eigenvectors of the covariance are found in single precision and corrected by Ogita-Aishima
iterations, which are matrix products in extended precision and double the number of right digits each
time. Eigenvalues that are too close to be told apart that way are solved again on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm.vectors import matrix
from tablefeed.session import ship_package

# Precision of the corrections; where the platform has no wider type this is double precision.
WIDE = np.longdouble


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know about the vectors it was fitted on."""

    n: int
    sums: np.ndarray  # of each dimension, whole numbers
    values: np.ndarray  # variances of the components, falling
    vectors: np.ndarray  # components as columns
    total: float  # variance of all dimensions together

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance."""
        return self.values / self.total if self.total else np.zeros(len(self.values))

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, with no digits lost to a mean far from zero."""
        near = self._near
        return (x - near) - (self.sums - self.n * near) / self.n

    @property
    def _near(self) -> np.ndarray:
        return (2 * self.sums + self.n) // (2 * self.n)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance is 0 in all of them."""
        scale = np.where(self.values > 0, 1 / np.sqrt(np.where(self.values > 0, self.values, 1)), 0)
        return self.centred(x) @ self.vectors * scale


def steps(vector: str | Column, per_unit: int = 64, zero: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers of steps, ``per_unit`` to a unit, counted from ``-zero``."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(column.cast("array<double>"), lambda c: F.floor(c * per_unit) + zero)


def complete(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has entries, none of them null or non-finite."""
    entries = F.col(vector).cast("array<double>")
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where((F.size(vector) > 0) & ~odd)


def fit(vectors: DataFrame, vector: str, components: int | None = None) -> Whitening | None:
    """Mean and principal components of a column of whole-number vectors; None if there are no rows.

    Vectors must all have one length. They are read twice: for the sums, then for the products of
    what is left of each vector after subtracting the whole number nearest the mean. Those are exact
    in double precision as long as they stay below 2**53, so results do not depend on how rows are
    spread over tasks, and a mean far from zero costs no digits.
    """
    lengths = [r[0] for r in vectors.select(F.size(vector)).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {lengths[0]} and {lengths[1]}")
    if not lengths:
        return None
    first = _summed(vectors, vector, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.sum(0)]))
    n, sums = int(first[0, 0]), first[1]
    near = (2 * sums + n) // (2 * n)
    products = _summed(vectors, vector, lambda x: (x - near).astype(float).T @ (x - near))
    left = (sums - n * near).astype(WIDE)
    covariance = (products.astype(WIDE) - np.outer(left, left) / n) / n
    values, components_ = eigenvectors(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    # Below this, a variance is what rounding leaves of none at all.
    least = values.max() * len(sums) * np.finfo(float).eps
    values = np.where(values > least, values, 0)[order]
    return Whitening(n, sums, values.astype(float), components_[:, order].astype(float), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, vector: str, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors departs from the identity.

    Measured on all vectors. Components without variance, which cannot be scaled to one, are left out.
    """
    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.vstack([white.sum(0), white.T @ white])

    mean, *products = _summed(vectors, vector, moments) / model.n
    varied = model.values > 0
    departures = (np.array(products) - np.outer(mean, mean) - np.eye(len(mean)))[np.ix_(varied, varied)]
    return float(np.abs(departures).max(initial=0))


def with_whitened(vectors: DataFrame, vector: str, model: Whitening, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns, ``whitened``, an array of the components, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times the square of the number of vectors
    fitted: a whole number, exact, and null where a long cannot hold it.
    """
    ship_package(vectors.sparkSession)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(pa.table({"vector": pa.chunked_array([batch["vector"]])}))
            white = model.apply(x)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch["row"], lists, pa.array(deviations(x, model), pa.int64())], ["row", "whitened", "deviation"])

    rows = vectors.select(F.struct(*keep).alias("row"), F.col(vector).alias("vector"))
    schema = T.StructType([rows.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    return rows.mapInArrow(whiten, schema).select("row.*", "whitened", "deviation")


def deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """The sum over dimensions of ``(n * x - sum)**2`` for each row."""
    near = model._near
    # n * x - S, written so that the large parts cancel before the product.
    apart, left = x - near, model.sums - model.n * near
    if model.n * float(np.abs(apart).max(initial=0) + 1) * np.sqrt(x.shape[1]) < 2**31:
        return ((model.n * apart - left) ** 2).sum(1).tolist()
    exact = ((model.n * apart.astype(object) - left.astype(object)) ** 2).sum(1)
    return [v if v < 2**63 else None for v in exact]


def _summed(vectors: DataFrame, vector: str, moments: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a matrix that ``moments`` gives for a block of them.

    Each task adds up its own blocks; the rows of the tasks' matrices are then added in parallel.
    """
    ship_package(vectors.sparkSession)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = moments(matrix(pa.table({"vector": pa.chunked_array([batch["vector"]])})))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["place", "sums"])

    kind = moments(np.zeros((1, len(vectors.select(vector).first()[0])), np.int64)).dtype

    def add(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["sums"].to_pylist()), kind).reshape(len(table), -1)
        return pa.table({"place": table["place"][:1], "sums": pa.array([rows.sum(0).tobytes()], pa.binary())})

    parts = vectors.select(F.col(vector).alias("vector")).mapInArrow(of_task, "place int, sums binary")
    rows = sorted(parts.groupBy("place").applyInArrow(add, "place int, sums binary").collect())
    return np.array([np.frombuffer(r.sums, kind) for r in rows])


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of a symmetric matrix, to double precision or better."""
    a = np.asarray(a, WIDE)
    return _solve(a, np.abs(a).max(initial=0) * np.finfo(WIDE).eps)


def _solve(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`eigenvectors`; a matrix with no entry above ``noise`` is nothing but rounding errors."""
    n, common = len(a), np.trace(a) / max(1, len(a))
    a = a - common * np.eye(n, dtype=WIDE)  # what all eigenvalues share would hide how far they are apart
    size = np.abs(a).max(initial=0)
    if size <= n * noise:
        return np.diag(a) + common, np.eye(n, dtype=WIDE)
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(WIDE)
    best = np.inf
    for _ in range(20):
        values, correction, close = _correction(a, x, n * noise)
        x = x + x @ correction
        order = np.argsort(values)
        values, x = values[order], x[:, order]
        for group in np.split(np.arange(n), np.flatnonzero(np.diff(values) > close) + 1):
            if 1 < len(group) < n:
                part = x[:, group]
                middle = values[group].mean() * np.eye(n, dtype=WIDE)
                inner = part.T @ ((a - middle) @ part)
                x[:, group] = part @ _solve((inner + inner.T) / 2, noise)[1]
        change = np.abs(correction).max()
        if change >= best / 2:
            break
        best = change
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    return values + common, x


def _correction(a: np.ndarray, x: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues for approximate eigenvectors, the factor that corrects these, and how close is too close.

    The factor comes from how far the vectors are from being orthogonal and from making the matrix
    diagonal. For eigenvalues that are too close for the second part, only the first one is used.
    """
    off = np.eye(len(a)) - x.T @ x
    inner = x.T @ (a @ x)
    values = np.diag(inner) / (1 - np.diag(off))
    errors = np.linalg.norm((inner - np.diag(values)).astype(float)) + np.abs(values).max() * np.linalg.norm(off.astype(float))
    close = max(2 * errors, noise)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    turn = np.where(apart, (inner + values * off) / np.where(apart, gaps, 1), 0)
    # The turn and its transpose add up to ``off``; kept so exactly, small gaps cannot spoil the right angles.
    return values, (turn - turn.T + off) / 2, close
