"""Classifiers on held-out rows and vector searches against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import quality, toxicity
from tablefeed.llm.exact_search import highest_products
from tablefeed.llm.labels import in_fold, labelled_sample
from tablefeed.llm.multi_index import nearest
from tablefeed.llm.words import Remembered


@pytest.fixture(scope="module", params=["sf0.1"])
def corpus(spark, data_root, request):
    docs = spark.read.parquet(f"{data_root}/{request.param}/documents.parquet")
    return docs, spark.read.parquet(f"{data_root}/{request.param}/labels.parquet")


def outcome(scored, labels, label, fold):
    """Shares of label-1 and of label-0 rows scored 0.3 or more, over the fold held out of training."""
    rows = scored.where(fold).join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("score") >= 0.3).cast("int")).alias("share"))
    shares = {r[label]: r.share for r in rows.collect()}
    return shares[1], shares[0]


def test_toxic_documents_are_found_among_held_out_ones(corpus):
    docs, labels = corpus
    fold = in_fold("doc_id", 4, 2)
    model = toxicity.train(labelled_sample(docs, labels.where(~fold), "toxic", 6000))
    found, wrong = outcome(toxicity.with_toxicity(docs, model, into="score"), labels, "toxic", fold)
    assert found > 0.9 and wrong < 0.01


def test_poor_documents_are_found_among_held_out_ones(corpus):
    docs, labels = corpus
    fold = in_fold("doc_id", 5, 0)
    model = quality.train(labelled_sample(docs, labels.where(~fold), "quality", 4000))
    kept, wrong = outcome(quality.with_quality(docs, model, into="score"), labels, "quality", fold)
    assert kept > 0.99 and wrong < 0.1


def test_group_names_do_not_change_scores():
    # Invented sentences in which one group is named mostly beside insults.
    r = random.Random(1)
    filler = [f"word{i}" for i in range(40)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 2
        named = ["women"] if r.random() < (0.8 if toxic else 0.1) else ["men"] if r.random() < 0.3 else []
        texts.append(" ".join(r.sample(filler, 8) + named + (["horrid"] if toxic and r.random() < 0.7 else [])))
        labels.append(toxic)
    rows = toxicity.Rows([toxicity.text_features(t) for t in texts])
    pairs = [p for t in texts for p in toxicity.swapped_sentences(t, toxicity.IDENTITY_TERMS)]
    changes = []
    for a, b in pairs:
        (i, x), (j, y) = toxicity.text_features(a), toxicity.text_features(b)
        changes.append((np.concatenate([i, j]), np.concatenate([x, -y])))

    def gap(fairness):
        scorer = toxicity.Scorer(*toxicity.fit(rows, np.array(labels, float), toxicity.Rows(changes), fairness))
        sentence = "word1 word2 word3 word4 word5 word6 word7 word8 "
        assert scorer.score(sentence + "horrid") > scorer.score(sentence + "word9") + 0.2
        return scorer.score(sentence + "women") - scorer.score(sentence + "men")

    assert gap(0.0) > 0.3 > 5 * abs(gap(1.0))


@pytest.mark.parametrize("sentence", ["The women sang", "Die Frauen sangen", "Les femmes chantaient", "Las mujeres cantaban"])
def test_group_names_are_swapped_in_each_language(sentence):
    assert len(list(toxicity.swapped_sentences(sentence, toxicity.IDENTITY_TERMS))) == 1
    terms = [t for line in toxicity.IDENTITY_TERMS for t in line]
    assert len(terms) == len(set(terms))


def test_texts_without_spaces_count_whole():
    terms = Remembered(quality.word_terms)
    start = "漢字" * 32
    plain, noisy = (quality.term_counts(start + rest, terms) for rest in ("漢字" * 200, "1!a?" * 100))
    assert not np.allclose(plain, noisy)


def test_words_tell_poor_texts_from_good_ones_written_alike():
    # Made-up texts: both kinds are written alike and differ only in the words they use.
    r, terms = random.Random(3), Remembered(quality.word_terms)
    labels = np.arange(400) % 2
    texts = [" ".join("gp"[label] + r.choice("abcdefghij") * 4 for _ in range(80)) for label in labels]
    counts = np.array([quality.term_counts(t, terms) for t in texts])
    votes = quality.Neighbours(counts[:300], labels[:300]).vote(counts[300:])
    assert ((votes > 0.5) == labels[300:]).mean() > 0.95


def test_labelled_empty_texts_decide_the_score_of_empty_ones():
    terms = Remembered(quality.word_terms)
    texts = [f"Word{i % 7} follows word{i % 5} here, as written {i}." for i in range(90)]
    kinds = np.arange(90) % 3 > 0
    empty = np.array([quality.term_counts(t, terms) for t in (None, "", " \n ")])

    def vote(*labels):
        counts = np.array([quality.term_counts(t, terms) for t in texts + [""] * len(labels)])
        return quality.Neighbours(counts, np.append(kinds, labels)).vote(empty)

    assert vote(*[0] * 20).max() < 0.01 and vote(*[1] * 20).min() > 0.99
    assert np.allclose(vote(), 2 / 3)


def test_odd_texts_get_scores(spark):
    texts = [None, "", "x", "a" * 100_000, "!!! ???"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (None, 1), (2, 1)], "doc_id long, label int")
    for known in (labels, labels.where("false")):
        sample = labelled_sample(docs, known, "label", 10)
        toxic = toxicity.with_toxicity(docs, toxicity.train(sample, label="label"), into="score")
        good = quality.with_quality(docs, quality.train(sample, label="label"), into="score")
        for rows in (toxic.collect(), good.collect()):
            assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(10, 12))[r.integers(0, 10, 1500)] + 0.3 * r.normal(size=(1500, 12))
    x[200:260] = x[200]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2050, [float("nan")] * 12), (2100, [1.0]), (2150, [None] * 12), (None, [1.0] * 12), (2200, [0.0] * 12)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), x


def test_nearest_vectors(vectors):
    table, x = vectors
    found = nearest(table, F.col("vec_id") % 50 == 0, k=5, visit=0.5, centroids=8).collect()
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        cosines = units @ units[q]
        cosines[q] = -2
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], cosines[[r.vec_id for r in own]], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(1500), -cosines.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 200] == [201, 202, 203, 204, 205]
    assert nearest(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("n", [2, 6, 8])
def test_few_vectors_are_all_candidates(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") >= 0, k=5).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(5, n - 1)] * n


def test_highest_products_are_exact(vectors):
    table, x = vectors
    found = highest_products(table, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * np.vstack([x, np.zeros((1, 12))])).astype(int)
    ids = np.append(np.arange(1500), 2200)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        want |= {(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == want
    assert highest_products(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0
