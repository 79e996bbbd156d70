"""The language model against a plain one with dictionaries, and its promise that probabilities add up to one."""

import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import jobs, katz


class Plain:
    """A word-pair model of lists of words, written from the definition."""

    def __init__(self, texts):
        texts = [[None, *words, None] for words in texts]
        self.words = Counter(w for t in texts for w in t[1:])
        self.pairs = Counter(p for t in texts for p in zip(t, t[1:]))
        self.n = sum(self.words.values())
        self.word_loss, self.pair_loss = map(self.losses, (self.words, self.pairs))
        self.left = sum(self.word_loss(c) for c in self.words.values()) / self.n if self.n else 1.0
        self.after = {}
        for (a, b), c in self.pairs.items():
            self.after.setdefault(a, {})[b] = c

    @staticmethod
    def losses(counts):
        of = Counter(counts.values())
        found = katz.lost([of[r] for r in range(1, 7)])
        return lambda c: found[min(c, len(found) - 1)]

    def word(self, w):
        return (self.words[w] - self.word_loss(self.words[w])) / self.n if self.words[w] else self.left

    def pair(self, a, b):
        if a not in self.after:
            return self.word(b)
        after, total = self.after[a], sum(self.after[a].values())
        if b in after:
            return (after[b] - self.pair_loss(after[b])) / total
        spare = sum(map(self.pair_loss, after.values())) / total
        return spare / (1 - sum(map(self.word, after))) * self.word(b)

    def score(self, words):
        return sum(math.log10(self.pair(a, b)) for a, b in zip([None, *words], [*words, None]))


def split(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_probabilities_add_up_to_one():
    model = Plain([split("a b a c a b d d a b"), split("b a"), split("c c c c c c c c"), [], split("a b")] * 3 + [split(f"e{i} a") for i in range(9)])
    unknown = "never seen"
    for before in [*model.words, unknown]:
        assert sum(model.pair(before, w) for w in [*model.words, unknown]) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("counts", [[0] * 6, [5, 0, 0, 0, 0, 0], [100, 40, 22, 15, 11, 9], [3, 9, 1, 0, 0, 7], [1, 1, 1, 1, 1, 1]])
def test_discounts_take_part_of_each_count(counts):
    found = katz.lost(counts)
    assert found[0] == 0 and all(0 < x < r for r, x in enumerate(found[1:], 1))


def test_documents_score_as_by_hand(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    held = {r.doc_id: crc32(str(r.doc_id).encode()) % 10 == 0 for r in rows}
    words = {r.doc_id: split(r.text) for r in rows}
    model = Plain([w for i, w in words.items() if not held[i]])
    found = jobs.language_model_scores(spark, data_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("n_tokens", "bigint"), ("n_known", "bigint"), ("train_tokens", "bigint"), ("base_score", "double"), ("score", "double")]
    found = found.collect()
    assert sorted(r.doc_id for r in found) == sorted(words)
    gain = 0.0
    for r in found:
        counts = [model.words[w] for w in [*words[r.doc_id], None]]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(counts), sum(c > 0 for c in counts), model.n)
        assert r.base_score == pytest.approx(sum(math.log10((c + 0.1) / (model.n + 0.1 * (len(model.words) + 1))) for c in counts))
        assert r.score == pytest.approx(model.score(words[r.doc_id]))
        gain += r.held_out * (r.score - r.base_score)
    assert gain > 0


def test_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET_BYTES", 40)
    texts = [None, "", " \n", "a b a b", "A B A B", "a b a b", "x" * 50_000, "b a Ä a b", "a z", "new words"]
    rows = [(None if i == 3 else i % 7, t, 1.0, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, block string").repartition(3)
    for learn, taught in ((F.lit(True), texts), (F.expr("text like '%b%'"), [t for t in texts if t and "b" in t]), (F.lit(False), [])):
        model = Plain([split(t) for t in taught])
        found = katz.with_scores(docs, learn, keep=("text", "block")).collect()
        assert sorted(r.text or "" for r in found) == sorted(t or "" for t in texts)
        for r in found:
            assert r.score == pytest.approx(model.score(split(r.text)), abs=1e-12) and r.train_tokens == model.n
    assert katz.with_scores(docs.where("false"), F.lit(True)).collect() == []
