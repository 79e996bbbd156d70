"""Session helpers shared by the jobs: work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows and bytes a join side may hold before it is broadcast instead of shuffled.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 256 << 20

# Rows that one task of a large aggregation gets on average.
ROWS_PER_TASK = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (spark.checkpoint.dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tablefeed/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for what is started inside the ``with`` block; the earlier ones return after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` may be broadcast. A row counts as its length in JSON plus eight bytes a column, about what it takes in memory."""
    row = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    rows, size = df.limit(max_rows + 1).select(row.alias("size")).agg(F.count("*"), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when :func:`is_small` allows it; otherwise leave the join strategy to Catalyst
    (sort-merge, with AQE skew handling)."""
    return F.broadcast(df) if is_small(df) else df


def tasks_for(df: DataFrame) -> int:
    """How many tasks to spread ``df`` over, so that what one of them holds does not grow with the table.

    Columns of small numbers take few bytes in Parquet, so tasks cut by file size may get many millions of rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Executor-side functions are pickled by reference to their modules, so
    workers must import ``tablefeed``. The package is zipped into the shared
    folder and added with ``addPyFile``; clusters that install the package on
    every node get the same modules either way.
    """
    import io
    import os
    import zipfile

    from tablefeed.sources.archives import filesystem

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = f"{shared_dir(spark)}/tablefeed/pkg-{app}-{uuid.uuid4().hex[:8]}.zip"
    filesys, path = filesystem(target)
    filesys.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesys.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
