"""Labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id as text; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents, picked by a hash of the id.

    The picked labels are few enough to broadcast, so the documents are read once and not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("labelled_id"), F.col(label).alias("label"))
    picked = known.distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
    found = docs.join(F.broadcast(picked), F.col(id) == F.col("labelled_id"))
    return found.select(F.col(text).alias("text"), F.col("label").alias(label)).limit(max_rows)
