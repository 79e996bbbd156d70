"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; what is left over is packed
whole. Each task packs a large random group of pieces: best fit first, then a
local search that empties underfull sequences by moving and exchanging pieces
with the others for as long as that changes anything. Every step takes tokens
from an emptier sequence to a fuller one, which increases the sum of squared
fills, so the search ends.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm.byte_bpe import SPLIT_PATTERN
from tablefeed.session import ship_package

# Pieces that one task packs together; each group wastes less than one sequence more than one large group would.
GROUP = 50_000


@lru_cache(maxsize=2)
def _encoding(lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), capacity: int = 1024, end: int = 2) -> DataFrame:
    """Each document's tokens in pieces of at most ``capacity``: the ``keep`` columns, ``piece``, ``start``, ``length`` and ``ids``.

    ``ranks`` is the path of a byte-level .tiktoken vocabulary; names of special tokens in a text are
    ordinary text. ``end`` follows each document's tokens, so a null or empty text is a piece of one token. All pieces of a longer document but the
    first are full. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    with open(ranks, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary.value)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, out = batch.slice(i, 500), []
                for row, content in enumerate(part["text"].to_pylist()):
                    ids = encoding.encode_to_numpy(content or "", disallowed_special=()).astype("<u4").tobytes() + last
                    n = len(ids) // 4
                    starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                    out += [(row, p, a, b - a, ids[4 * a : 4 * b]) for p, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                rows, *columns = zip(*out)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                arrays = [part["row"].take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "piece", "start", "length", "ids"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string("piece int, start long, length long, ids binary").fields])
    return rows.mapInArrow(cut, schema).select("row.*", "piece", "start", "length", "ids")


def packed(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` each one is packed into and its ``offset`` there.

    Lengths are from 1 to ``capacity``. Offsets have no gaps. ``pieces`` is read twice, to count and to pack, so
    anything costly should be written first.
    """
    ship_package(pieces.sparkSession)
    groups = pieces.count() // GROUP + 1

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = pack_lengths(table["length"].to_numpy(), capacity)
        first = table["group"][0].as_py() << 32
        return pa.table({"row": table["row"], "sequence_id": pa.array(bins + first, pa.int64()), "offset": pa.array(offsets, pa.int64())})

    group = F.pmod(F.xxhash64(*(F.col(c) for c in pieces.columns)), F.lit(groups)).cast("long")
    rows = pieces.select(group.alias("group"), F.struct(*pieces.columns).alias("row"), F.col(length).cast("long").alias("length"))
    schema = T.StructType([rows.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return rows.groupBy("group").applyInArrow(pack, schema).select("row.*", "sequence_id", "offset")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for each length, and its offset there, in as few bins as best fit and local search find."""
    by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item, n in enumerate(lengths.tolist()):
        by_length[n].append(item)
    bins = best_fit([len(items) for items in by_length], capacity)
    empty_underfull(bins, capacity)
    of, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, contents in enumerate(b for b in bins if b):
        at = 0
        for n in contents:
            item = by_length[n].pop()
            of[item], offsets[item] = number, at
            at += n
    return of, offsets


def best_fit(counts: list[int], capacity: int) -> list[list[int]]:
    """Bins of lengths, filled from the longest down, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for n in range(capacity, 0, -1):
        for _ in range(counts[n]):
            fitting = rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                chosen = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, chosen = capacity, len(bins)
                bins.append([])
            bins[chosen].append(n)
            by_room[room - n].append(chosen)
            rooms |= 1 << room - n
    return bins


class _Underfull:
    """Underfull bins by their room and the lengths they hold; every bin also holds the length 0."""

    def __init__(self, capacity: int):
        self.bins: list[dict[int, set[int]]] = [{} for _ in range(capacity + 1)]
        self.lengths = [0] * (capacity + 1)  # bit n is set if a bin with this room holds length n
        self.taken: list[int | None] = [None] * (capacity + 1)  # what takes() found since the lengths last changed
        self.rooms = 0  # bit r is set if a bin has room r

    def add(self, number: int, contents: list[int], room: int) -> None:
        at = self.bins[room]
        for n in {0, *contents}:
            if n not in at:
                at[n] = set()
                self.lengths[room] |= 1 << n
                self.taken[room] = None
            at[n].add(number)
        self.rooms |= 1 << room

    def remove(self, number: int, contents: list[int], room: int) -> None:
        at = self.bins[room]
        for n in {0, *contents}:
            at[n].remove(number)
            if not at[n]:
                del at[n]
                self.lengths[room] ^= 1 << n
                self.taken[room] = None
        if not at:
            self.rooms ^= 1 << room

    def takes(self, room: int) -> int:
        """Bits of the totals that a bin with this room can take in, giving at most one shorter piece back."""
        found = self.taken[room]
        if found is None:
            found, width = self.lengths[room] << 1, 1
            while width < room:
                more = min(width, room - width)
                found |= found << more
                width += more
            self.taken[room] = found
        return found

    def fullest(self, totals: int) -> int:
        """The smallest room of a bin that can take in one of ``totals``; 0 if none can."""
        left = self.rooms
        while left:
            room = (left & -left).bit_length() - 1
            if self.takes(room) & totals:
                return room
            left &= left - 1
        return 0


def empty_underfull(bins: list[list[int]], capacity: int) -> None:
    """Empty underfull bins into fuller ones until no step is left or the tokens need all bins.

    Each pass takes the bins from the emptiest up. A bin gives any of its pieces to the
    fullest bin that has room for them or can make it by giving one shorter piece back, and goes on
    until it is empty or no fuller bin takes anything. Passes end when a whole one changes nothing.
    """
    rooms = [capacity - sum(b) for b in bins]
    used, needed = sum(map(bool, bins)), -(-sum(map(sum, bins)) // capacity)
    changed = True
    while changed and used > needed:
        changed = False
        others = _Underfull(capacity)
        for number, contents in enumerate(bins):
            if contents and rooms[number]:
                others.add(number, contents, rooms[number])
        while others.rooms and used > needed:
            room = others.rooms.bit_length() - 1
            number = next(iter(others.bins[room][0]))
            others.remove(number, bins[number], room)
            while bins[number] and _give(number, bins, rooms, others):
                changed = True
            used -= not bins[number]


def _give(number: int, bins: list[list[int]], rooms: list[int], others: _Underfull) -> bool:
    """Move as many tokens as one step can from a bin to the fullest of ``others`` that takes any."""
    donor = bins[number]
    totals = [1]  # bit t of the k-th is set if some of the first k pieces have the total t
    for n in donor:
        totals.append(totals[-1] | totals[-1] << n)
    given = totals[-1] ^ 1
    room = moved = others.fullest(given)
    if not room:
        return False
    while not (fitting := given & others.lengths[room] << moved):
        moved -= 1
    total = (fitting & -fitting).bit_length() - 1
    back = total - moved
    taker = next(iter(others.bins[room][back]))
    others.remove(taker, bins[taker], room)
    if back:
        bins[taker].remove(back)
    for k in range(len(donor) - 1, -1, -1):
        if not totals[k] >> total & 1:
            total -= donor[k]
            bins[taker].append(donor.pop(k))
    if back:
        donor.append(back)
    rooms[number] += moved
    rooms[taker] -= moved
    if rooms[taker]:
        others.add(taker, bins[taker], rooms[taker])
    return True
