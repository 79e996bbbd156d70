"""What the vector searches share: usable vectors, and the best matches of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCHES = "query_id long, vec_id long, score "


def usable(embeddings: DataFrame, vector: str = "embedding", id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are rows whose id or vector is null, vectors holding a null or a non-finite
    component, and vectors whose length is not the table's most common one.
    """
    rows = embeddings.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
    rows = rows.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    common = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("times")).orderBy(F.desc("times"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    return np.array(table[column].combine_chunks().flatten()).reshape(len(table), -1)


def without_more_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places, by ascending id, of all rows but those with ``k + 1`` equal vectors of smaller ids.

    Those can be among no query's best ``k``, since equal vectors score the same and smaller ids come first.
    """
    seen: dict[bytes, int] = {}
    places = []
    for i in np.argsort(ids, kind="stable"):
        key = vectors[i].tobytes()
        seen[key] = seen.get(key, 0) + 1
        if seen[key] <= k + 1:
            places.append(i)
    return np.array(places, int)


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, below all numbers where a row has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best matches over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
