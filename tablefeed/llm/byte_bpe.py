"""Byte-level byte-pair encoding and decoding of whole columns of text.

Merging pair by pair takes more than linear time on long pieces. Encoding here
looks up the longest match at each position in a trie of the vocabulary and
takes it, backtracking where two adjacent tokens could not stand side by side
in a merged text. A chain of tokens whose
neighbours are all compatible is the one that the merges produce.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm.words import Remembered
from tablefeed.session import ship_package

# How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_NONE = 1 << 40


def token_bytes(lines: bytes) -> dict[int, bytes]:
    """The bytes of every token in a .tiktoken file's lines, by rank."""
    return {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines.splitlines() if line)}


class BytePairEncoder:
    """Encodes with the ranks of a .tiktoken file's lines."""

    def __init__(self, lines: bytes, pattern: str = SPLIT_PATTERN):
        self.tokens = token_bytes(lines)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.split = regex.compile(pattern).findall
        # Each byte becomes the Latin-1 character of the same number, as the trie holds text.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.length = {rank: len(token) for token, rank in self.ranks.items()}
        self.parts = Remembered(self._last_merge)
        self.shorter = Remembered(self._longest_prefix)
        self.compatible = Remembered(self._compatible, 250_000)
        self.encoded_piece = Remembered(self._packed_piece, 200_000)

    def _last_merge(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge forms ``token``; one of itself alone if merging its bytes never gives it."""
        piece = self.tokens[token]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NONE:
                return token, token
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[-1]]

    def _longest_prefix(self, token: int) -> int | bool:
        """The longest other token that ``token`` begins with, or False."""
        piece = self.tokens[token]
        return next((self.ranks[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ranks), False)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens leaves just these two.

        Undoes the merges on both sides of the border, latest first. The tokens
        change if those at the border could at any time have merged with each
        other before the merge that really came next. Of equal merges the
        leftmost comes first.
        """
        left, right = pair
        following = _NONE
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], _NONE) < following:
                return False
            undo_left = self.length[left] > 1 and (self.length[right] == 1 or left > right)
            if undo_left:
                following, left = left, self.parts[left][1]
            elif self.length[right] > 1:
                following, right = right + 1, self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        characters = piece.decode("latin-1")
        reach, token_of = self.automaton.longest_prefix, self.automaton.get
        length, shorter, compatible, longest = self.length, self.shorter, self.compatible, self.longest
        # One pass finds the longest tokens from left to right. Most often they are compatible, and only
        # what follows the first pair that is not has to be searched.
        chain = [token for _, token in self.automaton.iter_long(characters)]
        wrong = next((i for i, pair in enumerate(zip(chain, chain[1:]), 1) if not compatible[pair]), 0)
        if not wrong:
            return chain
        del chain[wrong:]
        last = chain[-1]
        dead = set()  # positions that no compatible chain leads on from
        at, n = sum(length[token] for token in chain), len(piece)
        while at < n:
            # The longest token from here; the trie may lead further, towards tokens that do not match.
            ahead = characters[at : at + longest]
            size = reach(ahead)
            while (token := token_of(ahead[:size], None)) is None:
                size -= 1
            while last is not None and not (compatible[last, token] and at + length[token] not in dead):
                token = shorter[token]
                while token is False:
                    dead.add(at)
                    token = chain.pop()
                    at -= length[token]
                    last = chain[-1] if chain else None
                    token = shorter[token]
            chain.append(token)
            last = token
            at += length[token]
        return chain

    def _packed_piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The token ids of ``text`` as little-endian 32-bit numbers."""
        return b"".join(map(self.encoded_piece.__getitem__, self.split(text or "")))


@lru_cache(maxsize=2)
def _encoder(lines: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(lines, pattern)


def encode(docs: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The token ids of each text: the ``keep`` columns and ``ids``, an array.

    ``ranks`` is the path of a .tiktoken vocabulary, read once by the driver.
    Each match of ``pattern`` is encoded on its own and special tokens are
    ordinary text. A null or empty text has no tokens; every row gives one row.
    """
    vocabulary = _shared_bytes(docs, ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value, pattern)
        for batch in batches:
            for part in _slices(batch):
                ids = [encoder.encode(x) for x in part["text"].to_pylist()]
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part["row"], column], ["row", "ids"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encoded, schema).select("row.*", "ids")


def decode(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that its token ids stand for.

    Null ids give null. The bytes need not be valid UTF-8, since a token can end inside a character.
    """
    vocabulary = _shared_bytes(encoded, ranks)

    place = [c.lower() for c in encoded.columns].index(ids.lower())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(vocabulary.value)
        tokens = pa.array(map(known.get, range(max(known) + 1)), pa.large_binary())
        for batch in batches:
            for part in _slices(batch):
                lists = part["row"].field(place)
                taken = tokens.take(lists.flatten())
                if taken.null_count:
                    raise ValueError("the vocabulary has no token for some of the ids")
                # Arrow keeps the taken tokens end to end, so each text is one stretch of their bytes.
                _, offsets, data = taken.buffers()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])].tolist() if len(taken) else [0] * (len(part) + 1)
                joined = memoryview(data or b"")
                texts = [bytes(joined[a:b]) if valid else None for a, b, valid in zip(ends, ends[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(texts, pa.binary())], ["row", "decoded"])

    rows = encoded.select(F.struct(*encoded.columns).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(decoded, schema).select("row.*", "decoded")


def _shared_bytes(df: DataFrame, path: str):
    """The bytes of a vocabulary file (at most a few MB), broadcast to the executors."""
    ship_package(df.sparkSession)
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that what is made of few texts is in memory at a time."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
