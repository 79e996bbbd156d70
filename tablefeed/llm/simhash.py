"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are majority votes of the hashes of a text's shingles, so
similar texts differ in few bits. Two fingerprints within the radius agree in
all but ``radius`` of any parts the bits are cut into; fingerprints are
grouped by every choice of agreeing parts, and compared within the groups.

The comparison is bit-sliced: one machine word holds the same bit of 64
fingerprints, and the distances of 64 pairs are counted at once by bitwise
carry-save counters. A block of pairs is abandoned as soon as all its distances
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablefeed.llm.components import connected_components
from tablefeed.session import new_work_dir, ship_package

# Fingerprints of one group that one task compares with each other.
GROUP = 4096
_PARTS = 5
_BLOCK = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    Words are cut at ASCII white space and only A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        votes += np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id linked to it.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    components are all documents that links lead to. Equal texts are always linked;
    texts without words are linked with each other. Null ids are never a ``component_id``
    unless all ids of a component are null.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    path = new_work_dir(spark, "fingerprints")
    docs.select(F.col(id).alias("doc_id"), fingerprints(F.col(text)).alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    # A link's ends share a component, so components of distinct fingerprints carry over to all documents.
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    named = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("component_id"))
    named = named.join(least, F.col("component") == F.col("c")).select(F.col("fingerprint").alias("f"), "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("f")).select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``radius`` of each other, directly or through others."""
    parts = max(_PARTS, radius + 1)
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum((1 << edges[p + 1]) - (1 << edges[p]) for p in chosen) for chosen in combinations(range(parts), parts - radius)]
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits")) for i, mask in enumerate(masks)]
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")

    # A large group is cut into chunks, and every pair of chunks is compared by a task of its own.
    large = keyed.groupBy(F.col("choice").alias("c"), F.col("bits").alias("k")).agg(F.count("*").alias("n")).where(F.col("n") > GROUP)
    keyed = keyed.join(large, (F.col("choice") == F.col("c")) & (F.col("bits") == F.col("k")), "left")
    keyed = keyed.withColumn("chunks", F.coalesce(F.ceil(F.col("n") * 2 / GROUP), F.lit(1)).cast("int"))
    keyed = keyed.withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    keyed = keyed.select("choice", "bits", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "fingerprint")
    group = ["choice", "bits", "low", "high"]
    dealt = keyed.repartition(*group).sortWithinPartitions(*group, "fingerprint")
    return dealt.mapInArrow(lambda batches: _links(batches, radius), "a long, b long").distinct()


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within the sorted groups of one partition; a group that goes on in the next batch is kept back."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        ids, fingerprints = _groups(rest)
        whole = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
        if whole:
            yield _joined(fingerprints[:whole], ids[:whole], radius)
            rest = rest.slice(whole)
    if rest is not None and len(rest):
        ids, fingerprints = _groups(rest)
        yield _joined(fingerprints, ids, radius)


def _groups(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's group, and the fingerprints."""
    changed = np.zeros(len(table), bool)
    for name in ("choice", "bits", "low", "high"):
        column = table[name].to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.cumsum(changed), table["fingerprint"].to_numpy().view(np.uint64)


def _joined(fingerprints: np.ndarray, group: np.ndarray, radius: int) -> pa.RecordBatch:
    label = join_groups(fingerprints, group, radius)
    linked = np.flatnonzero(label != np.arange(len(label)))
    ends = [pa.array(fingerprints[i].view(np.int64)) for i in (linked, label[linked])]
    return pa.RecordBatch.from_arrays(ends, ["a", "b"])


def join_groups(fingerprints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one of its sorted group that links within ``radius`` lead to.

    Compares each fingerprint with the next, the one after it, and so on. Groups no larger
    than the gap, and groups that are joined already, drop out as the gap doubles.
    """
    label = np.arange(len(fingerprints))
    active, gap = label, 1
    while True:
        _, of, sizes = np.unique(group[active], return_inverse=True, return_counts=True)
        joined = np.ones(len(sizes), bool)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        np.logical_and.at(joined, of, label[active] == label[active][first][of])
        active = active[((sizes > gap) & ~joined)[of]]
        if not len(active):
            return label
        planes, own = _planes(fingerprints[active]), group[active]
        left, right = [], []
        for shift in range(gap, min(2 * gap, len(active))):
            near = np.flatnonzero(_within(planes, shift, radius)[: len(active) - shift])
            near = near[own[near] == own[near + shift]]
            left.append(active[near])
            right.append(active[near + shift])
        _merge(label, np.concatenate(left), np.concatenate(right))
        gap *= 2


def _planes(fingerprints: np.ndarray) -> np.ndarray:
    """Bit planes: word w of plane p holds bit p of fingerprints 64 w to 64 w + 63."""
    words = len(fingerprints) // 64 + 1
    padded = np.zeros(words * 64, np.uint64)
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _within(planes: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Whether each fingerprint and the one ``shift`` places on differ in at most ``radius`` bits."""
    skip, odd = divmod(shift, 64)
    words = planes.shape[1]
    far = np.full(words, ~np.uint64(0))
    for start in range(0, words - skip, _BLOCK):
        stop = min(start + _BLOCK, words - skip)
        here, there = planes[:, start:stop], planes[:, start + skip : stop + skip]
        if odd:
            after = planes[:, start + skip + 1 : stop + skip + 1]
            there = there >> np.uint64(odd)
            there[:, : after.shape[1]] |= after << np.uint64(64 - odd)
        unequal = here ^ there
        # Counters start so that they run over just beyond the radius.
        bits = radius.bit_length()
        counters = [np.full(stop - start, ~np.uint64(0) if (1 << bits) - 1 - radius >> b & 1 else np.uint64(0)) for b in range(bits)]
        over = np.zeros(stop - start, np.uint64)
        for p in range(64):
            carry = unequal[p]
            for b in range(bits):
                counters[b], carry = counters[b] ^ carry, counters[b] & carry
            over |= carry
            if p % 8 == 7 and (over == ~np.uint64(0)).all():
                break
        far[start:stop] = over
    return np.unpackbits(~far.view(np.uint8), bitorder="little").astype(bool)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the links a-b join the smallest label among them."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]
