"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised separately, so ``k`` centroids for each half
make ``k * k`` cells. A query visits cells in order of the summed distance of their
two centroids, by a heap over centroid pairs, until they hold the wanted share of all
vectors; what lies in these cells is compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm import vectors as V
from tablefeed.session import new_work_dir, ship_package

# Vectors, and queries, that one task compares.
TASK_VECTORS = 8192
TASK_QUERIES = 4096


def scaled(x: np.ndarray) -> np.ndarray:
    """Rows times a power of two each, which loses no digit, so that squares of very small or large numbers can be summed."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])


def unit(x: np.ndarray) -> np.ndarray:
    x = scaled(x)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1), 0)


def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (x.shape[1] + 1) // 2
    return x[:, :middle], x[:, middle:]


def fit(sample: np.ndarray, k: int = 32, steps: int = 12) -> list[np.ndarray]:
    """``k``-means centroids of each half of unit vectors."""
    out = []
    for half in halves(sample):
        chosen = np.random.default_rng(0).permutation(len(half))[:k]
        centroids = half[chosen]
        for _ in range(steps):
            of = distances(half, centroids).argmin(1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, of, half)
            n = np.bincount(of, minlength=len(centroids))
            centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
        out.append(centroids)
    return out


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by ascending sum of their centroids' distances, until they hold ``wanted`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    x, y = first[a].tolist(), second[b].tolist()
    heap, cells, held = [(x[0] + y[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(y) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return cells


def nearest(embeddings: DataFrame, is_query, k: int = 5, visit: float = 0.6, centroids: int = 32, max_sample: int = 8192) -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, found for each row where ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the exact cosine; ties go to the smaller id. Centroids are fitted on at most
    ``max_sample`` vectors, and every vector is indexed. ``visit`` is the share of all vectors
    compared with a query, and at least ``k`` others are if there are so many: vectors without clusters, whose neighbours are hardly nearer than the
    rest, need about half for nine in ten true neighbours; clustered ones need far less. Zero
    vectors take no part, nor do those that ``vectors.usable`` leaves out. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = V.usable(embeddings).where(F.exists("vector", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = fit(unit(V.matrix(sample)), centroids)
    n_second = len(model[1])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (distances(h, c).argmin(1) for h, c in zip(halves(unit(V.matrix(pa.table(batch)))), model))
                yield batch.append_column("cell", pa.array(first * n_second + second, pa.int32()))

    path = new_work_dir(spark, "multi-index")
    rows.mapInArrow(assigned, "vec_id long, vector array<double>, cell int").write.parquet(path)
    index = spark.read.parquet(path)
    sizes = np.zeros(len(model[0]) * n_second, int)
    for cell, n in index.groupBy("cell").agg(F.count("*")).collect():  # one row per cell
        sizes[cell] = n

    # Tasks take runs of neighbouring cells; a cell too large for one task is dealt to several.
    tasks = np.maximum(1, -(-sizes // TASK_VECTORS))
    start, free, held = np.zeros(len(sizes), int), 0, 0
    for cell, size in enumerate(sizes):
        if held and held + size > TASK_VECTORS:
            free, held = free + 1, 0
        start[cell] = free
        held += size
        if tasks[cell] > 1:
            free, held = free + tasks[cell], 0
    queries = index.where(is_query)
    blocks = queries.count() // TASK_QUERIES + 1

    wanted = max(visit * sizes.sum(), k + 1)  # a query is one of the vectors it visits

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            near = [distances(h, c) for h, c in zip(halves(unit(V.matrix(pa.table(batch)))), model)] if batch.num_rows else [[], []]
            for i, (first, second) in enumerate(zip(*near)):
                cells = np.array(cells_by_distance(first, second, sizes, wanted))
                for task in np.unique(np.concatenate([np.arange(start[c], start[c] + tasks[c]) for c in cells])):
                    out.append((i, task, cells[(start[cells] <= task) & (task < start[cells] + tasks[cells])].tolist()))
            columns = [batch.take(pa.array([o[0] for o in out], pa.int64()))[c] for c in ("vec_id", "vector")]
            columns += [pa.array([o[1] for o in out], pa.int32()), pa.array([o[2] for o in out], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "task", "cells"])

    asked = queries.select("vec_id", "vector").mapInArrow(visits, "vec_id long, vector array<double>, task int, cells array<int>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    placed = spark.createDataFrame([(c, int(start[c]), int(tasks[c])) for c in np.flatnonzero(sizes).tolist()], "of int, start int, tasks int")
    held = index.join(placed, F.col("cell") == F.col("of")).select(
        "vec_id", "vector", "cell", (F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("tasks"))).cast("int").alias("task"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    groups = asked.groupBy("task", "block").cogroup(held.groupBy("task", "block"))
    return V.ranked(groups.applyInArrow(lambda q, v: _compare(q, v, k), V.MATCHES + "double"), k)


def _compare(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """The best matches among the entries of one task that lie in the cells each query visits."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    asking = queries["vec_id"].to_numpy()
    if len(queries) and len(entries):
        x, y, ids = V.matrix(queries), V.matrix(entries), entries["vec_id"].to_numpy()
        kept = V.without_more_copies(ids, y, k)
        x, y, ids, cell = scaled(x), scaled(y[kept]), ids[kept], entries["cell"].to_numpy()[kept]
        lengths = [np.sqrt((m * m).sum(1)) for m in (x, y)]
        units = [m / n[:, None] for m, n in zip((x, y), lengths)]
        least = np.full(len(x), -np.inf)  # no more than each query's k-th best score so far
        lists = queries["cells"].combine_chunks()
        visitor = np.repeat(np.arange(len(queries)), lists.value_lengths().to_numpy())
        visited = lists.flatten().to_numpy()
        for c in np.unique(cell):
            q, e = visitor[visited == c], np.flatnonzero(cell == c)
            for i in range(0, len(q), 256):
                part = q[i : i + 256]
                near = units[0][part] @ units[1][e].T
                near[asking[part][:, None] == ids[e]] = -np.inf
                least[part] = np.maximum(least[part], V.kth_highest(near, k))
                row, column = np.nonzero((near >= least[part][:, None] - 1e-9) & (near > -np.inf))
                row, column = part[row], e[column]
                # Summed row by row, so that equal vectors get equal scores whatever their places.
                scores = (y[column] * x[row]).sum(1) / (lengths[0][row] * lengths[1][column])
                found.append((row, ids[column], scores))
    query, ids, scores = (np.concatenate(parts) for parts in zip(*found))
    top = V.best(query, ids, scores, k)
    return pa.table({"query_id": pa.array(asking[query[top]], pa.int64()), "vec_id": pa.array(ids[top], pa.int64()), "score": scores[top]})
