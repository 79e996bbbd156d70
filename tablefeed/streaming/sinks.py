"""Exactly-once keyed sinks for Structured Streaming queries.

``KeyedSink`` is a ``foreachBatch`` target: each micro-batch's updated rows
are written to the folder of that batch id, replacing it if the batch is
replayed after a failure, so a restart neither loses nor doubles rows.
Readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.session import settings


class KeyedSink:
    """Upserts keyed rows batch by batch into ``path``."""

    def __init__(self, path: str, key: list[str]):
        self.path = path.rstrip("/")
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, spark: SparkSession, schema: str | None = None, before: int | None = None) -> DataFrame:
        """The latest row of every key (among batches before ``before`` if given;
        the batch folders are partitions, so later ones are never opened)."""
        from pyarrow import fs

        from tablefeed.sources.archives import filesystem

        filesys, base = filesystem(self.path)
        if filesys.get_file_info(base).type == fs.FileType.NotFound:
            if schema is None:
                raise ValueError(f"nothing written to {self.path}")
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        value_cols = [c for c in rows.columns if c not in self.key and c not in ("__batch", "batch")]
        latest = F.max_by(F.struct(*value_cols), F.col("__batch")).alias("v")
        return rows.groupBy(*self.key).agg(latest).select(*self.key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


# State is kept in RocksDB, on disk and within a fixed share of memory, since the default store holds every key on the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting looks every key up once more
}


def run_to_end(spark: SparkSession, writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available, then wait."""
    with settings(spark, STATE_STORE):  # a query keeps the settings that it starts with
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
