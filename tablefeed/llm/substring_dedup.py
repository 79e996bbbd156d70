"""Removal of passages that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Spark
counts the hashes over the whole corpus, and each document loses the words
that repeated windows cover; overlapping windows merge into maximal intervals.

Documents are dealt into blocks by a hash of their row. A block sends the sorted
distinct hashes of its windows to the buckets that count them, one packed row
per bucket, and gets back one bit per hash. A passage that many documents
share therefore reaches its bucket once per block, however often it occurs,
and neither texts nor positions travel with the hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm.words import span_hashes, text_bytes, word_spans
from tablefeed.session import ship_package

# UTF-8 bytes of text in one block, which one task holds in memory.
BLOCK_BYTES = 6_000_000

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def remove_repeats(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), window: int = 35) -> DataFrame:
    """Each document without the words covered by a repeated window.

    A window is repeated when its words also start anywhere else in ``docs``,
    the same document included; windows are judged on the input, not on what is
    left. Returns one row per input row: the ``keep`` columns as struct ``row``,
    ``n_words``, ``n_removed``, the ``removed`` word intervals and ``kept_text``,
    the remaining words joined by one space.

    A null or blank text has no words and gives an empty ``kept_text``; texts
    shorter than the window are never cut; repeated rows are texts like any
    other and so remove each other's long passages. Distinct windows share a
    64-bit hash with a chance of about 2**-64 per pair.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    blocks = docs.select(
        F.pmod(F.xxhash64(*(F.col(c) for c in keep)), F.lit(n)).cast("int").alias("block"),
        F.col(text).alias("text"),
        F.struct(*keep).alias("row"),
    )
    hashes = blocks.groupBy("block").applyInArrow(
        lambda table: _hashes_by_bucket(table, window, n), "bucket int, block int, n int, hashes binary"
    )
    flags = hashes.groupBy("bucket").applyInArrow(_flag_repeated, "bucket int, block int, n int, repeated binary")
    schema = T.StructType(
        [
            blocks.schema["row"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("removed", _SPANS),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return (
        blocks.groupBy("block")
        .cogroup(flags.groupBy("block"))
        .applyInArrow(lambda table, found: _cut(table, found, window), schema)
    )


def _windows(table: pa.Table, window: int):
    """The block's bytes and text offsets, words before each text, window starts and window hashes."""
    data, offsets = text_bytes(table["text"])
    starts, ends, before = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    at = np.arange(len(words))
    at = at[at + window <= np.repeat(before[1:], np.diff(before))]
    return data, offsets, before, at, span_hashes(words, at, at + window)


def _hashes_by_bucket(table: pa.Table, window: int, n: int) -> pa.Table:
    """The distinct window hashes of one block, packed by the bucket that counts them."""
    hashes = np.unique(_windows(table, window)[-1])
    cuts = np.searchsorted(hashes >> np.uint64(32), np.array([(b << 32) // n for b in range(n + 1)], np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32()),
            "n": pa.array(np.diff(cuts)[full], pa.int32()),
            "hashes": pa.array([_packed(hashes[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
        }
    )


def _packed(hashes: np.ndarray) -> bytes:
    """Differences of sorted hashes, byte place by byte place: the leading ones are zero and compress away."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    places = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(places.T).view(np.uint64).ravel(), dtype=np.uint64)


def _flag_repeated(table: pa.Table) -> pa.Table:
    """For every block's hashes in one bucket, a bit that says whether another block has the hash too."""
    parts = [_unpacked(x.as_py()) for x in table["hashes"]]
    every = np.sort(np.concatenate(parts))
    again = np.unique(every[1:][every[1:] == every[:-1]])
    flags = [np.packbits(np.isin(part, again, assume_unique=True)).tobytes() for part in parts]
    return table.drop_columns("hashes").append_column("repeated", pa.array(flags, pa.binary()))


def _cut(table: pa.Table, found: pa.Table, window: int) -> pa.Table:
    """The documents of one block without the words that repeated windows cover."""
    data, offsets, before, at, hashes = _windows(table, window)
    distinct, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    found = found.sort_by("bucket")
    flags = [np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=n.as_py()) for bits, n in zip(found["repeated"], found["n"])]
    elsewhere = np.concatenate(flags).astype(bool) if flags else np.zeros(0, bool)
    if len(elsewhere) != len(distinct):
        raise RuntimeError("the documents changed while their windows were counted")
    repeated = at[(elsewhere | (times > 1))[which]]
    depth = np.zeros(before[-1] + 1, np.int32)
    depth[repeated] += 1
    depth[repeated + window] -= 1
    removed = np.cumsum(depth[:-1]) > 0

    kept, spans, counts = [], [], []
    for i in range(len(table)):
        words = data[offsets[i] : offsets[i + 1]].tobytes().split()
        gone = removed[before[i] : before[i + 1]]
        counts.append(int(np.count_nonzero(gone)))
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)) if counts[-1] else np.empty(0, int)
        spans.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
        kept.append(b" ".join(compress(words, ~gone) if counts[-1] else words))
    return pa.table(
        {
            "row": table["row"],
            "n_words": pa.array(np.diff(before), pa.int64()),
            "n_removed": pa.array(counts, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )
