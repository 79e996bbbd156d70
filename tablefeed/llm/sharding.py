"""Training shards that all hold the corpus' mixture of sources.

Rows get a seeded random order within each source. Sorting by fractional rank,
the share of its source that comes before a row, interleaves the sources
in proportion, and cutting that order into equal runs gives every shard the
same mixture and, within one row, the same size.

A source can hold most rows and the final order spans all of them, so neither is
ranked by one task: rows are first counted in narrow ranges of the sort key,
and each row's rank is the count of all lower ranges plus its place in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of the sort key, as a power of two; one range of one source is ranked by one task.
RANGE_BITS = 12


def interleaved_shards(docs: DataFrame, shards: int = 16, text: str = "text", id: str = "doc_id", source: str = "source", seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one for a separator; a null text has none.
    Shards are numbered from 0 and differ by one row at most; slots run from 0 in each
    shard without gaps. Rows without a source form a source of their own. Equal rows take
    any of their places; rows with a null id share one random key and are ordered by text checksum.
    """
    rows = docs.select(
        F.col(id).alias("doc_id"),
        F.col(source).alias("source"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id)).alias("key"),
    )
    rows = rows.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS).cast("int"))

    counts = docs.select(F.col(source).alias("s"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id)), 64 - RANGE_BITS).cast("int").alias("r"))
    counts = counts.groupBy("s", "r").agg(F.count("*").alias("n"))
    of_source = Window.partitionBy("s")
    counts = counts.select("s", "r", _before("n", of_source.orderBy("r")).alias("before"), F.sum("n").over(of_source).alias("in_source"))
    ranked = rows.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    place = F.row_number().over(Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_crc32"))
    ranked = ranked.withColumn("share", (F.col("before") + place - 0.5) / F.col("in_source"))
    ranked = ranked.withColumn("part", F.floor(F.col("share") * (1 << RANGE_BITS)).cast("int"))
    ranked = ranked.select("doc_id", "source", "size", "text_crc32", "key", "share", "part")

    totals = ranked.groupBy(F.col("part").alias("p")).agg(F.count("*").alias("n"))
    everywhere = Window.partitionBy()  # one row per range
    totals = totals.select("p", _before("n", everywhere.orderBy("p")).alias("before"), F.sum("n").over(everywhere).alias("total"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("share", "key", "doc_id", "text_crc32"))
    placed = ranked.join(totals, F.col("part") == F.col("p")).withColumn("rank", F.col("before") + place - 1)
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).cast("long").alias("slot")
    )


def _before(n: str, window) -> Column:
    """The sum of ``n`` over all earlier rows."""
    return F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
