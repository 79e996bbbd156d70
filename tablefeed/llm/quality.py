"""A quality classifier: labelled neighbours in a latent space vote on each document.

A document is described by its words, how they are written and how they
repeat: the words themselves, their shapes ("Aa." for a capitalised word with a
full stop), those of pairs of neighbouring words, and how often words and lines
come again. A truncated singular value decomposition of the labelled documents' counts
gives latent vectors; each document is compared with all labelled vectors,
and its nearest neighbours vote with their cosine as weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.words import Remembered
from tablefeed.session import ship_package

TERMS = 4096
NEIGHBOURS = 15
# Longer words, as in texts without spaces, count as several of this length.
LONGEST = 64


def shape(word: str) -> int:
    """A number for how a word is written, whatever its letters: runs of capitals, small letters, digits and each sign."""
    out = ""
    for c in word:
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        out += kind if out[-1:] != kind else ""
    return zlib.crc32(out.encode())


def word_terms(word: str) -> int:
    """A word's shape in the lower 32 bits, and above them the term of the word itself, whatever its capitals."""
    return zlib.crc32(word.lower().encode()) % TERMS << 32 | shape(word)


def term_counts(text: str | None, terms: Remembered) -> np.ndarray:
    """Hashed counts of a text's terms, damped by the logarithm."""
    text = text or ""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        words = [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    n = len(words)
    counts = np.zeros(TERMS, np.float32)
    if not n:
        counts[4] = np.log1p(np.float32(100))  # what only empty texts have
        return counts
    found = np.fromiter(map(terms.__getitem__, words), np.int64, n)
    kinds = found & 0xFFFFFFFF
    counts += np.bincount(kinds % TERMS, minlength=TERMS)
    counts += np.bincount(found >> 32, minlength=TERMS)
    counts += np.bincount((kinds[1:] * 31 + kinds[:-1]) % TERMS, minlength=TERMS)
    counts *= 100 / n
    lines = [line for line in text.splitlines() if line.strip()]
    same = np.fromiter(map(hash, words), np.int64, n)
    repeated = (
        np.mean(same[1:] == same[:-1]) if n > 1 else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(np.unique(same)) / n,
        min(1.0, 8 / n),
        0.0,
    )
    counts[:5] = 100 * np.array(repeated)
    return np.log1p(counts)


class Neighbours:
    """Labelled documents as unit vectors in their latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dims: int = 16):
        self.labels = labels.astype(np.float32)
        self.spread = np.sqrt(np.mean(counts**2, axis=0)) ** 0.5 + np.float32(0.1) if len(counts) else np.ones(TERMS, np.float32)
        scaled = counts / self.spread
        basis = np.random.default_rng(0).standard_normal((TERMS, dims + 8)).astype(np.float32)
        for _ in range(4 if len(counts) else 0):  # subspace iteration towards the leading singular vectors
            basis = np.linalg.qr(scaled.T @ (scaled @ basis))[0]
        self.basis = basis[:, :dims]
        self.basis[~counts.any(axis=0)] = 0  # nothing is known of terms that no labelled document has
        self.vectors = self.unit(counts)

    def unit(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts / self.spread) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours of each row, weighted by cosine; one half without any.

        A row that has nothing in common with any neighbour gets the share among all of them.
        """
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return np.full(len(counts), 0.5)
        vectors = self.unit(counts)
        cosines = vectors @ self.vectors.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(float) ** 4
        votes = (weights * self.labels[nearest]).sum(1) / weights.sum(1)
        return np.where(vectors.any(axis=1), votes, self.labels.mean())


def train(labelled: DataFrame, text: str = "text", label: str = "quality") -> Neighbours:
    """Latent vectors of ``labelled``, a sample that the driver can hold the term counts of.

    Rows without a label are left out.
    """
    ship_package(labelled.sparkSession)
    sample = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Remembered(word_terms)
        for batch in batches:
            counts = [term_counts(x, terms).tobytes() for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, pa.binary())], ["label", "counts"])

    rows = sample.mapInArrow(counted, "label int, counts binary").collect()
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(-1, TERMS)
    return Neighbours(counts, np.array([r.label for r in rows]))


def with_quality(docs: DataFrame, model: Neighbours, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 (poor) to 1 (good).

    ``model`` holds at most the bounded number of labelled rows it was trained on and is
    broadcast. Null and blank texts are like each other and unlike all others: labelled ones decide
    their score, and without any it is the share of good texts among all labelled ones. A column
    named like ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Remembered(word_terms)
        for batch in batches:
            blocks = (batch.iloc[i : i + 512] for i in range(0, len(batch), 512))
            votes = [shared.value.vote(np.array([term_counts(x, terms) for x in block])) for block in blocks]
            yield pd.Series(np.concatenate([np.empty(0), *votes]))

    return docs.withColumn(into, scores(F.col(text)))
