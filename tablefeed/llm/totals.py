"""Exact corpus-wide totals of keys that blocks of documents count on their own.

A block sends each of its distinct keys once, with its count, to the bucket that owns that range of keys.
The bucket adds the counts up and answers every block. However often a key occurs, its bucket gets it once
per block, so frequent keys need no special care, and no task holds all keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ASKED = "bucket int, block long, n int, keys binary, counts binary"
ANSWERED = "bucket int, block long, n int, totals binary, summary array<long>"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte place by byte place, which compresses well, since the leading ones are mostly zero."""
    return zstandard.ZstdCompressor(1).compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(places: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(places), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(steps: bytes) -> np.ndarray:
    return np.cumsum(unpacked(steps), dtype=np.uint64)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches one at a time, for blocks that are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def asked(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The rows that ask for the totals of a block's ``keys``, which ascend and are spread evenly over 64 bits."""
    borders = np.array([(b << 32) // buckets for b in range(buckets + 1)], np.uint64)
    cuts = np.searchsorted(keys >> np.uint64(32), borders)
    full = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[b], cuts[b + 1]) for b in full]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(full, pa.int32()),
            pa.array(np.full(len(full), block), pa.int64()),
            pa.array(np.diff(cuts)[full], pa.int32()),
            pa.array([packed_keys(keys[s]) for s in spans], pa.binary()),
            pa.array([packed(counts[s]) for s in spans], pa.binary()),
        ],
        ["bucket", "block", "n", "keys", "counts"],
    )


def answered(questions: DataFrame, summarise: Callable[[np.ndarray, np.ndarray], Sequence[int]]) -> DataFrame:
    """The totals of all asked keys, for each block in the order of its keys.

    ``summarise`` gets the distinct keys and totals of a bucket; what it returns comes with the bucket's first row.
    """

    def add(table: pa.Table) -> pa.Table:
        parts = [unpacked_keys(k) for k in table["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, place, np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]).astype(np.int64))
        ends = np.cumsum([len(p) for p in parts])
        answers = [packed(totals[place[end - len(p) : end]]) for p, end in zip(parts, ends)]
        summary = [list(map(int, summarise(keys, totals)))] + [None] * (len(parts) - 1)
        return pa.table({**{c: table[c] for c in ("bucket", "block", "n")}, "totals": pa.array(answers, pa.binary()), "summary": pa.array(summary, pa.list_(pa.int64()))})

    return questions.groupBy("bucket").applyInArrow(add, ANSWERED)


def of_block(answers: pa.Table) -> np.ndarray:
    """A block's totals, in the order of the keys it asked for."""
    parts = answers.sort_by("bucket")["totals"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(p).astype(np.int64) for p in parts)])
