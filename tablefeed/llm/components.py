"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.session import new_work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node but the smallest ones themselves.

    Alternates two steps until nothing changes: link each node's larger neighbours,
    and then its smaller ones, to the smallest node known to it. Every round
    is written to the shared folder, so a lost executor costs one round at most. A node
    with very many links is one row of the minima and its links are the side of a
    join that adaptive execution can split.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    before = None
    for step in range(1_000):
        path = f"{folder}/{step}"
        links.write.parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = _small_star(_large_star(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("least"))
    larger = both.join(smallest, F.col("a") == F.col("node")).where("b > a")
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    others = links.join(smallest, F.col("a") == F.col("node")).where("b != least")
    return smallest.toDF("a", "b").unionByName(others.select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
