"""Exact search for the highest inner products of integer vectors.

Vectors are cut into segments, and each segment is summed up by its mean and
standard deviation. Two segments of equal length have an inner product of at
most length * (mean * mean + deviation * deviation), just as their distance is
at least what their means and deviations differ by. Summed over segments this
bounds a pair's score; few long segments rule out most pairs, more and shorter ones
some of the rest, and only survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm import vectors as V
from tablefeed.session import ship_package

# Vectors, and queries, that one task compares.
TASK_VECTORS = 8192
TASK_QUERIES = 1024
# Segments at each resolution, coarse to fine.
SEGMENTS = (4, 16)
_BLOCK = 1024


def highest_products(embeddings: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` other rows with the highest inner product, for each row where ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Components are scaled and rounded down to integers
    first, and scores are exact while they fit 64 bits. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id. Rows that ``vectors.usable`` leaves out take no
    part. All queries are compared with all rows, in blocks that each fit one task.
    """
    ship_package(embeddings.sparkSession)
    rows = V.usable(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    queries = rows.where(is_query)
    parts, blocks = rows.count() // TASK_VECTORS + 1, queries.count() // TASK_QUERIES + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)))
        )

    groups = dealt(queries, "block", blocks, "part", parts).groupBy("part", "block").cogroup(dealt(rows, "part", parts, "block", blocks).groupBy("part", "block"))
    return V.ranked(groups.applyInArrow(lambda q, v: _search(q, v, k), V.MATCHES + "long"), k)


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that the inner product of two summaries is the bound."""
    padded = np.zeros((len(vectors), -(-vectors.shape[1] // segments) * segments))
    padded[:, : vectors.shape[1]] = vectors
    cut = padded.reshape(len(vectors), segments, -1)
    return np.concatenate([cut.mean(2), cut.std(2)], axis=1) * np.sqrt(cut.shape[2])


def _search(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    query, ids, scores = (np.empty(0, np.int64) for _ in range(3))
    asking = queries["vec_id"].to_numpy()
    if len(queries) and len(entries):
        x, y, own = V.matrix(queries), V.matrix(entries), entries["vec_id"].to_numpy()
        kept = V.without_more_copies(own, y, k)
        y, own = y[kept], own[kept]
        levels = [(summary(x, s), summary(y, s)) for s in SEGMENTS]
        least = np.full(len(x), -np.inf)  # each query's k-th best score so far
        for start in range(0, len(y), _BLOCK):
            block = slice(start, start + _BLOCK)
            alive = asking[:, None] != own[block]
            for a, b in levels:
                bound = a @ b[block].T
                alive &= bound >= (least - 1e-9 * np.abs(bound).max() - 1e-6)[:, None]  # less a little for rounding
            i, j = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            alive, exact = alive[np.ix_(i, j)], products(x[i], y[block][j])
            # Rounded scores keep their order, so no score is below the bar that was not before rounding.
            rounded = np.where(alive, exact.astype(float), -np.inf)
            row, column = np.nonzero(alive & (rounded >= np.maximum(V.kth_highest(rounded, k), least[i])[:, None]))
            query = np.concatenate((query, i[row]))
            ids = np.concatenate((ids, own[block][j[column]]))
            scores = np.concatenate((scores, exact[row, column]))
            top = V.best(query, ids, scores, k)
            query, ids, scores = query[top], ids[top], scores[top]
            full = np.bincount(query, minlength=len(x)) >= k
            worst = np.full(len(x), np.inf)
            np.minimum.at(worst, query, scores)
            least = np.where(full, worst, -np.inf)
    return pa.table({"query_id": pa.array(asking[query], pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.int64())})


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    if len(x) and len(y) and float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[1] < 2**53:
        return (x.astype(float) @ y.T.astype(float)).astype(np.int64)  # floats hold every sum exactly
    return x @ y.T
