"""A Katz backoff language model that learns from part of a corpus and scores all of it.

A token seen after the word before it gets the discounted share of that pair; one never seen there gets what the
discounts left over, spread by how frequent tokens are in general; and words never seen at all share what is
left over in turn. Weights are chosen so that the probabilities after every word add up to one.

Documents are turned into blocks of word numbers once. Blocks look the counts of their words and pairs up in
tables partitioned by key, so no task or broadcast holds a vocabulary, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablefeed.llm import totals
from tablefeed.llm.words import span_hashes, text_bytes, word_spans
from tablefeed.session import new_work_dir, ship_package

# Counts up to this one are discounted by how many words or pairs have each count.
RELIABLE = 5
# UTF-8 bytes of text in a block, unless one text is longer, and bytes of text to a bucket of counts.
BLOCK_BYTES = 6_000_000
BUCKET_BYTES = 16_000_000
# What follows the last word of a document, and so comes before the first word of the next one.
END = np.uint64(1)

_SCORES = """
    scores array<struct<n_tokens: long, n_known: long, base_score: double, score: double>>,
    contexts array<struct<word: long, lost: double, seen: double>>,
    open array<struct<word: long, docs: array<int>, times: array<int>>>
"""


def with_scores(docs: DataFrame, learn: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",), base: float = 0.1) -> DataFrame:
    """The log10 probability of every text under a model of the texts of the rows where ``learn`` holds.

    Tokens are the words of a text, with A to Z lower-cased, and one end. Returns one row per row of ``docs``: the
    ``keep`` columns, ``n_tokens``, ``n_known`` (tokens that were learnt from), ``train_tokens`` (all tokens learnt
    from), ``base_score`` (by single tokens, each count raised by ``base``) and ``score``. A null or blank text is
    an end alone; repeated rows count as often as they occur; a null ``learn`` is false. If nothing is learnt,
    every token is unknown, which is then certain.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "language-model")
    _blocks(docs, learn, text, keep).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = (blocks.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in totals.rows(batches):
            block = _Block(row)
            yield totals.asked(row["block"], block.keys, block.counts, buckets)

    questions = blocks.select("block", "lengths", "learn", "words", "ids").mapInArrow(ask, totals.ASKED)
    totals.answered(questions, _counts_of_counts).write.parquet(f"{folder}/counts")
    answers = spark.read.parquet(f"{folder}/counts")
    summed = answers.select(F.posexplode("summary").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).collect()
    model = _Discounts([r.n for r in sorted(summed)] or [0] * 2 * (RELIABLE + 3), base)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        return _scored(block, totals.of_block(found), model)

    rows = T.StructField("rows", blocks.schema["rows"].dataType)
    schema = T.StructType([T.StructField("block", T.LongType()), rows, *T._parse_datatype_string(_SCORES).fields])
    blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    # What a word's discounts leave over comes from all blocks; only pairs that were never seen need it.
    left = scored.select(F.explode("contexts").alias("c")).groupBy("c.word").agg(F.sum("c.lost").alias("lost"), F.sum("c.seen").alias("seen"))
    weight = left.select("word", F.log10(F.col("lost") / (1 - F.col("seen"))).alias("weight"))
    unseen = scored.select("block", F.explode("open").alias("o")).select("block", "o.*").join(weight, "word")
    parts = unseen.select("block", "weight", F.explode(F.arrays_zip("docs", "times")).alias("d"))
    backoff = parts.groupBy("block", F.col("d.docs").alias("place")).agg(F.sum(F.col("weight") * F.col("d.times")).alias("backoff"))
    each = scored.select("block", F.posexplode(F.arrays_zip("rows", "scores")).alias("place", "r"))
    return each.join(backoff, ["block", "place"], "left").select(
        "r.rows.*",
        "r.scores.n_tokens",
        "r.scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "r.scores.base_score",
        (F.col("r.scores.score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )


def _blocks(docs: DataFrame, learn: Column, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Stretches of the documents, one to a row, as the distinct word hashes of each and numbers for its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
                letters = data[offsets[start] : offsets[end]].copy()
                letters[(letters >= 65) & (letters <= 90)] += 32
                starts, ends, before = word_spans(letters, offsets[start : end + 1] - offsets[start])
                words, ids = np.unique(span_hashes(letters, starts, ends), return_inverse=True)
                part = batch.slice(start, end - start)
                values = [number, part["row"].to_pylist(), len(letters), np.diff(before).tolist(), part["learn"].to_pylist(), totals.packed_keys(words), totals.packed(ids)]
                yield pa.RecordBatch.from_arrays([pa.array([v], to) for v, to in zip(values, types)], names)
                number, start = number + 1, end

    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
        *T._parse_datatype_string("bytes long, lengths array<int>, learn array<boolean>, words binary, ids binary").fields,
    ])
    types, names = to_arrow_schema(schema).types, schema.names
    return rows.mapInArrow(encode, schema)


class _Block:
    """The tokens of a block's documents one after another, and the keys of its words and pairs."""

    def __init__(self, row: dict):
        words = np.append(totals.unpacked_keys(row["words"]), END)
        lengths = np.array(row["lengths"], np.int64)
        self.ends = np.cumsum(lengths + 1)
        self.ids = np.full(self.ends[-1], len(words) - 1)
        inner = np.ones(len(self.ids), bool)
        inner[self.ends - 1] = False
        self.ids[inner] = totals.unpacked(row["ids"])
        self.doc = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.learnt = np.array(row["learn"], bool)[self.doc]
        self.words = words
        self.before = np.append(len(words) - 1, self.ids[:-1])
        # Pairs are told apart within the block by number, and by hash outside it.
        pairs, self.pair = np.unique(self.before * len(words) + self.ids, return_inverse=True)
        ends = np.stack([words[pairs // len(words)], words[pairs % len(words)]], 1).ravel()
        starts = np.arange(0, len(ends), 2)
        # The last bit tells words from pairs.
        keys = np.concatenate([words | np.uint64(1), span_hashes(ends, starts, starts + 2) & ~np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        counts = [np.bincount(x[self.learnt], minlength=n) for x, n in ((self.ids, len(words)), (self.pair, len(pairs)))]
        self.counts = np.concatenate(counts)[self.order]


def _counts_of_counts(keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """For words, then pairs: how many have each count from 1 to one more than is reliable, how many there are, and their total."""
    found = []
    for own in (counts[keys & np.uint64(1) == 1], counts[keys & np.uint64(1) == 0]):
        found += [*np.bincount(own[own <= RELIABLE + 1], minlength=RELIABLE + 2)[1:].tolist(), np.count_nonzero(own), own.sum()]
    return found


def lost(of_count: list[int]) -> np.ndarray:
    """What counts lose: entry r is for count r, the last one for all larger counts.

    Good-Turing discounts up to the largest count for which they make sense, one half if they do for none. Larger counts,
    which Katz leaves whole, lose as much as the last one, so that something is left over after every word.
    """
    for k in range(len(of_count) - 1, 0, -1):
        if min(of_count[: k + 1]) > 0:
            common = (k + 1) * of_count[k] / of_count[0]
            kept = [((r + 1) * of_count[r] / of_count[r - 1] / r - common) for r in range(1, k + 1)]
            if common < 1 and all(0 < x < 1 - common for x in kept):
                return np.array([0.0, *(r * (1 - x / (1 - common)) for r, x in enumerate(kept, 1))])
    return np.array([0.0, 0.5])


class _Discounts:
    """Corpus-wide numbers that every probability needs."""

    def __init__(self, summary: list[int], base: float):
        half = len(summary) // 2
        *words, self.types, self.tokens = summary[:half]
        self.of_words, self.of_pairs = lost(words), lost(summary[half:-2])
        small = len(self.of_words) - 1
        rest = self.types - sum(words[:small])
        self.unknown = (sum(self.of_words[1:] * words[:small]) + rest * self.of_words[-1]) / self.tokens if self.tokens else 1.0
        self.base = base

    def words(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by their counts; all words of count 0 together have one."""
        return np.where(counts > 0, (counts - _loss(self.of_words, counts)) / max(1, self.tokens), self.unknown)

    def plain(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + self.base) / (self.tokens + self.base * (self.types + 1)))


def _loss(of: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return of[np.minimum(counts, len(of) - 1)]


def _scored(table: pa.Table, answers: np.ndarray, model: _Discounts) -> pa.Table:
    """Each document's score as far as the block's counts give it, and what the weights of unseen pairs take."""
    row = table.select(["lengths", "learn", "words", "ids"]).to_pylist()[0]
    block = _Block(row)
    counts = np.empty(len(answers), np.int64)
    counts[block.order] = answers
    of_word, of_pair = counts[: len(block.words)], counts[len(block.words) :]
    single = model.words(of_word)
    count, pair, context = of_word[block.ids], of_pair[block.pair], of_word[block.before]
    chance = np.where(pair > 0, (pair - _loss(model.of_pairs, pair)) / np.maximum(context, 1), single[block.ids])
    starts = np.append(0, block.ends[:-1])
    sums = [np.add.reduceat(x, starts) for x in (np.ones(len(count), np.int64), (count > 0).astype(np.int64), model.plain(of_word)[block.ids], np.log10(chance))]

    # Every learnt pair is met as often as it was counted, so each time carries that fraction of it.
    own = np.flatnonzero(block.learnt)
    before, times = block.before[own], pair[own]
    size = len(block.words)
    gone = np.bincount(before, _loss(model.of_pairs, times) / times / context[own], size)
    seen = np.bincount(before, single[block.ids[own]] / times, size)
    used = np.flatnonzero(gone)
    open_ = np.flatnonzero((pair == 0) & (context > 0))
    where, often = np.unique(block.before[open_] * len(starts) + block.doc[open_], return_counts=True)
    words, firsts = np.unique(where // len(starts), return_index=True)
    names = block.words.view(np.int64)
    contexts = pa.StructArray.from_arrays([pa.array(names[used]), pa.array(gone[used], pa.float64()), pa.array(seen[used], pa.float64())], ["word", "lost", "seen"])
    offsets = pa.array(np.append(firsts, len(where)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (where % len(starts), often)]
    unseen = pa.StructArray.from_arrays([pa.array(names[words]), *lists], ["word", "docs", "times"])
    scores = pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_tokens", "n_known", "base_score", "score"])
    whole = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in (("scores", scores), ("contexts", contexts), ("open", unseen))}
    return pa.table({"block": table["block"], "rows": table["rows"], **whole})
