"""Words of whole Arrow columns of text, found and hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are ASCII, so words can be cut in the
UTF-8 bytes that Arrow hands over, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))

# Values hashed at a time: bounds the memory of the running sums.
_STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15


class Remembered(dict):
    """The results of ``function`` by argument, for arguments that come up again.

    At most twice ``limit`` results are kept: a full generation is set aside, and
    what is not asked for again before the next one fills is forgotten. Results
    of very long strings are not kept.
    """

    def __init__(self, function: Callable, limit: int = 150_000):
        super().__init__()
        self.function = function
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, key: Hashable):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if not isinstance(key, str) or len(key) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a column and the offsets of its texts; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of ``values[start:end]`` for sorted spans.

    Running sums of value times power give each span's hash in constant time;
    multiplying by the inverse power makes it independent of the position.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STRETCH, "right")))
        part = values[starts[i] : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        n = max(_STRETCH, len(part)) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_BASE, n)[: len(part)], out=sums[1:])
        first = starts[i:j] - starts[i]
        out[i:j] = (sums[ends[i:j] - starts[i]] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first]
        i = j
    return _mixed(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, so that any bits of a hash can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
