"""Alignment of two tokenizers' tokens over the same text, and how often tokens are linked.

Both tokenizers cut the bytes of a text. Where both have a token's end, the text falls into groups of tokens that
stand for the same bytes; tokens are linked if they share any. Links are counted over the whole corpus, which tells
the usual partner of a token from a chance one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablefeed.llm import totals
from tablefeed.llm.byte_bpe import SPLIT_PATTERN, token_bytes
from tablefeed.session import new_work_dir, ship_package

# Documents aligned at a time, links after which a block is full, and links to a bucket of pairs.
STEP = 100
BLOCK_LINKS = 1_500_000
BUCKET_LINKS = 20_000_000
# An odd factor spreads pairs of small numbers over 64 bits; its inverse gives them back.
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)


class Tokens:
    """A tokenizer: a function from texts to arrays of ids, and the bytes of each token."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array(list(map(len, tokens)))

    def changed(self, ids: np.ndarray, borders: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """For each text, whether its tokens, those between two ``borders``, are other bytes than its own."""
        _, offsets, data = self.tokens.take(pa.array(ids)).buffers()
        at = np.frombuffer(offsets, np.int64)[borders].tolist() if len(ids) else [0] * len(borders)
        joined = memoryview(data or b"")
        return np.array([bytes(joined[x:y]) != text for x, y, text in zip(at, at[1:], texts)], bool)


@lru_cache(maxsize=1)
def byte_tokens(lines: bytes) -> Tokens:
    """The byte-level tokenizer of a .tiktoken file's lines, with a space before each text."""
    known = token_bytes(lines)
    encoding = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in known.items()}, special_tokens={})
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    return Tokens(lambda texts: [encode(" " + t) for t in texts], [known.get(i, b"") for i in range(max(known) + 1)])


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> Tokens:
    """The tokenizer of a sentencepiece model, which puts a space before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [(i, pieces.id_to_piece(i)) for i in range(pieces.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
    return Tokens(lambda texts: [np.array(ids, np.uint32) for ids in pieces.encode(texts, num_threads=1)], tokens)


def cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of each side end at or before each byte where both have an end."""
    index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(index_a.keys() & index_b.keys())
    return list(map(index_a.__getitem__, common)), list(map(index_b.__getitem__, common))


class Groups:
    """The groups of some documents, with all tokens of each side in one array."""

    def __init__(self, texts: list[str | None], a: Tokens, b: Tokens):
        texts = [text or "" for text in texts]
        spelt = [f" {text}".encode() if text else b"" for text in texts]
        sides, changed = [], np.array([not text for text in texts], bool)
        for side in (a, b):
            ids = side.encode(texts)
            borders = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, np.uint32), *ids])
            changed |= side.changed(flat, borders, spelt)
            sides.append((side, flat, np.diff(borders)))
        parts = []
        for side, flat, counts in sides:
            flat = flat[np.repeat(~changed, counts)].astype(np.int64)
            borders = np.cumsum([0, *np.where(changed, 0, counts)])
            parts.append((flat, borders, np.cumsum(side.lengths[flat])))
        (self.a, from_a, self.ends_a), (self.b, from_b, self.ends_b) = parts
        cuts_a, cuts_b, self.counts = [np.zeros(1, int)], [np.zeros(1, int)], []
        for x, next_x, y, next_y in zip(from_a, from_a[1:], from_b, from_b[1:]):
            found = cuts(self.ends_a[x:next_x], self.ends_b[y:next_y])
            self.counts.append(len(found[0]))
            cuts_a.append(np.array(found[0], int) + x)
            cuts_b.append(np.array(found[1], int) + y)
        self.cuts_a, self.cuts_b = np.concatenate(cuts_a), np.concatenate(cuts_b)
        self.ends = np.cumsum([0, *self.counts])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both ids of every link, document by document, and the number of links before each document."""
        n_a, n_b = np.diff(self.cuts_a), np.diff(self.cuts_b)
        groups = np.arange(len(n_a))
        group_a, group_b = np.repeat(groups, n_a), np.repeat(groups, n_b)
        # A token alone on its side is linked with all of the other side.
        alone = np.flatnonzero(n_a[group_b] == 1)
        many = np.flatnonzero((n_b[group_a] == 1) & (n_a[group_a] > 1))
        # With several on both sides, the stretches between neighbouring ends each lie in one token of either side.
        several = (n_a > 1) & (n_b > 1)
        ends = np.union1d(self.ends_a[several[group_a]], self.ends_b[several[group_b]])
        crossed_a, crossed_b = np.searchsorted(self.ends_a, ends), np.searchsorted(self.ends_b, ends)
        left = np.concatenate([self.cuts_a[group_b[alone]], many, crossed_a])
        right = np.concatenate([alone, self.cuts_b[group_a[many]], crossed_b])
        order = np.argsort(left, kind="stable")
        return self.a[left[order]], self.b[right[order]], np.searchsorted(left[order], self.cuts_a[self.ends])

    def written(self, numbers: pa.Array) -> list[str]:
        """Each document's groups as text; ``numbers`` holds every id after each of ``;``, ``|`` and ``,``."""
        n = len(numbers) // 3
        groups = np.arange(len(self.cuts_a) - 1)
        place_a = np.arange(len(self.a)) + self.cuts_b[np.repeat(groups, np.diff(self.cuts_a))]
        place_b = np.arange(len(self.b)) + self.cuts_a[1:][np.repeat(groups, np.diff(self.cuts_b))]
        parts = np.empty(len(self.a) + len(self.b), np.int64)
        parts[place_a], parts[place_b] = self.a + 2 * n, self.b + 2 * n
        parts[self.cuts_a[:-1] + self.cuts_b[:-1]] -= 2 * n
        parts[self.cuts_a[1:] + self.cuts_b[:-1]] -= n
        taken = numbers.take(pa.array(parts))
        _, offsets, data = taken.buffers()
        ends = (self.cuts_a + self.cuts_b)[self.ends]
        at = np.frombuffer(offsets, np.int64)[ends] if len(parts) else np.zeros(len(ends), np.int64)
        joined = memoryview(data or b"")
        return [str(joined[x + 1 : y], "ascii") for x, y in zip(at.tolist(), at[1:].tolist())]


def linked(
    docs: DataFrame,
    ranks: str,
    pieces: str,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    groups: Callable[[str], str] = str,
) -> DataFrame:
    """The tokens of each text by two vocabularies, in groups that stand for the same bytes, and how usual their links are.

    ``ranks`` is the path of a byte-level .tiktoken vocabulary (a) and ``pieces`` that of a sentencepiece model (b), which
    puts a space before each text; so does this for a. Names of special tokens are plain text. Returns one row per row of
    ``docs``: the ``keep`` columns; the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links
    ``n_links``; ``groups``, written as ``a1,a2|b1;a3|b2,b3``, or what the function of that name makes of it where the text
    is read, such as a digest; ``n_best``, the number of links to the partner that the b token has most often in all of
    ``docs``, ties included; and ``count_sum``, how often all of the row's links occur there.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes, such as one with its own sign for a
    space. Texts of any length are aligned whole, and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "links")
    _blocks(docs, ranks, pieces, text, keep, groups).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = (blocks.agg(F.sum("links")).first()[0] or 0) // BUCKET_LINKS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in totals.rows(batches):
            keys = totals.unpacked_keys(row["pairs"])
            counts = np.bincount(totals.unpacked(row["places"]).astype(np.int64), minlength=len(keys))
            yield totals.asked(row["block"], keys, counts, buckets)

    questions = blocks.select("block", "pairs", "places").mapInArrow(ask, totals.ASKED)
    totals.answered(questions, _highest).write.parquet(f"{folder}/counts")
    answers = spark.read.parquet(f"{folder}/counts")
    # One number for each id of the vocabulary, however large the corpus is.
    highest = answers.select(F.posexplode("summary").alias("id", "n")).where("n > 0").groupBy("id").agg(F.max("n").alias("n")).collect()
    best = np.zeros(max((r.id for r in highest), default=0) + 1, np.int64)
    best[[r.id for r in highest]] = [r.n for r in highest]

    def count(block: pa.Table, found: pa.Table) -> pa.Table:
        (row,) = block.select(["lengths", "pairs", "places"]).to_pylist()
        ids, times = _second(totals.unpacked_keys(row["pairs"])), totals.of_block(found)
        places, before = totals.unpacked(row["places"]).astype(np.int64), np.cumsum([0, *row["lengths"]])
        sums = [np.diff(np.append(0, np.cumsum(x[places]))[before]) for x in (times == best[ids], times)]
        counts = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (np.diff(before), *sums)], ["n_links", "n_best", "count_sum"])
        return pa.table({"rows": block["rows"], "counts": pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), counts)})

    counts = T._parse_datatype_string("counts array<struct<n_links: long, n_best: long, count_sum: long>>")
    schema = T.StructType([T.StructField("rows", blocks.schema["rows"].dataType), *counts.fields])
    counted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, schema)
    return counted.select(F.explode(F.arrays_zip("rows", "counts")).alias("r")).select("r.rows.row.*", "r.rows.tokens.*", "r.counts.*")


def _blocks(docs: DataFrame, ranks: str, pieces: str, text: str, keep: tuple[str, ...], describe: Callable[[str], str]) -> DataFrame:
    """Some documents to a row, with the distinct linked pairs of all and the place of every link's pair among them."""
    files = []
    for path in (ranks, pieces):
        with open(path, "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokens(files[0].value), piece_tokens(files[1].value)
        numbers = pa.array([f"{sign}{i}" for sign in ";|," for i in range(max(len(a.tokens), len(b.tokens)))], pa.large_string())
        number = TaskContext.get().partitionId() << 32
        rows, lengths, pairs = [], [], []

        def block() -> pa.RecordBatch:
            distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
            values = [number, rows, len(places), lengths, totals.packed_keys(distinct), totals.packed(places)]
            return pa.RecordBatch.from_arrays([pa.array([v], to) for v, to in zip(values, types)], columns)

        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                groups = Groups(part["text"].to_pylist(), a, b)
                left, right, before = groups.links()
                tokens = [np.diff(c[groups.ends]).tolist() for c in (groups.cuts_a, groups.cuts_b)]
                described = zip(*tokens, groups.counts, map(describe, groups.written(numbers)))
                rows += [{"row": row, "tokens": dict(zip(names, t))} for row, t in zip(part["row"].to_pylist(), described)]
                lengths += np.diff(before).tolist()
                pairs.append((left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) * np.uint64(_SPREAD))
                if sum(map(len, pairs)) >= BLOCK_LINKS:
                    yield block()
                    number, rows, lengths, pairs = number + 1, [], [], []
        if rows:
            yield block()

    texts = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    found = T._parse_datatype_string("n_a long, n_b long, n_groups long, groups string")
    names = found.names
    row = T.StructType([texts.schema["row"], T.StructField("tokens", found)])
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("rows", T.ArrayType(row)),
        *T._parse_datatype_string("links long, lengths array<long>, pairs binary, places binary").fields,
    ])
    types, columns = to_arrow_schema(schema).types, schema.names
    return texts.mapInArrow(align, schema)


def _second(keys: np.ndarray) -> np.ndarray:
    """The second id of each spread pair."""
    return (keys * np.uint64(_GATHER) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _highest(keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """For each second id up to the largest, the highest count of its pairs."""
    ids = _second(keys)
    found = np.zeros(ids.max(initial=-1) + 1, np.int64)
    np.maximum.at(found, ids, counts)
    return found.tolist()
