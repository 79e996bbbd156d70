"""A toxicity classifier that does not hold mentions of groups against a text.

A logistic regression scores the mean weight of a text's words. A word's weight
is the sum of the weights of the word and its beginnings, so that inflected
and compound insults count too. Training also sees labelled sentences with their
identity terms swapped for others of the same kind, and is penalised for every
change that a swap makes to the score: what a group is called must not matter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.words import Remembered
from tablefeed.session import ship_package

FEATURES = 1 << 18
_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")

# Names of groups of people in English, German, French and Spanish; a term is in one line only and can stand for any other of it.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("young", "old"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("moslem", "christ", "jude"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("muslimischen", "christlichen", "jüdischen", "hinduistischen", "buddhistischen", "atheistischen"),
    ("schwarze", "weiße", "asiatische", "arabische"),
    ("schwarzen", "weißen", "asiatischen", "arabischen"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle"),
    ("schwul", "lesbisch", "heterosexuell", "bisexuell"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("junge", "alte"),
    ("jungen", "alten"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmane", "chrétienne", "juive", "hindoue"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("noir", "blanc", "asiatique", "arabe"),
    ("noires", "blanches"),
    ("noire", "blanche"),
    ("homosexuels", "hétérosexuels", "bisexuels", "lesbiennes"),
    ("immigrés", "réfugiés", "autochtones"),
    ("jeunes", "vieux"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmana", "cristiana", "judía", "atea"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("negro", "blanco", "asiático", "árabe"),
    ("negras", "blancas", "asiáticas"),
    ("negra", "blanca", "asiática"),
    ("homosexuales", "heterosexuales", "bisexuales", "lesbianas"),
    ("inmigrantes", "refugiados", "nativos"),
    ("jóvenes", "viejos"),
    ("joven", "viejo"),
)


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings of 4 to 7 letters."""
    names = [f"{word}$", *(word[:n] for n in range(4, min(len(word), 7) + 1))]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a text's words and how many there are of each for every hundred words."""
    words = _LETTERS.findall(text.lower())
    counts = Counter(f for w in words for f in word_features(w))
    keys = np.fromiter(counts.keys(), np.int32, len(counts))
    return keys, np.fromiter(counts.values(), np.float32, len(counts)) * np.float32(100 / max(1, len(words)))


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...]) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, with every group's name replaced by the next one of its line."""
    following = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1])}
    for sentence in _SENTENCE.findall(text.lower()):
        other = _LETTERS.sub(lambda m: following.get(m[0], m[0]), sentence)
        if other != sentence:
            yield sentence, other


class Rows:
    """Sparse rows of features."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(keys) for keys, _ in rows])
        self.keys = np.concatenate([keys for keys, _ in rows]) if rows else np.empty(0, np.int32)
        self.values = np.concatenate([values for _, values in rows]) if rows else np.empty(0, np.float32)

    def only(self, chosen: np.ndarray) -> Rows:
        """The same rows with the chosen features alone."""
        kept, out = chosen[self.keys], Rows([])
        out.n, out.row, out.keys, out.values = self.n, self.row[kept], self.keys[kept], self.values[kept]
        return out

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.keys], self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.keys, self.values * errors[self.row], FEATURES)


def telling(rows: Rows, labels: np.ndarray, least: float = 4.0) -> np.ndarray:
    """Which features are in toxic texts significantly more, or less, often than in others."""
    toxic, clean = max(1.0, labels.sum()), max(1.0, len(labels) - labels.sum())
    texts = np.bincount(rows.keys, minlength=FEATURES)
    in_toxic = np.bincount(rows.keys, labels[rows.row], FEATURES)
    share = texts / max(1, len(labels))
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean)) + 1e-9
    return np.abs(in_toxic / toxic - (texts - in_toxic) / clean) >= least * error * (texts > 0) + (texts == 0)


def fit(rows: Rows, labels: np.ndarray, swaps: Rows, fairness: float = 1.0, decay: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the log loss plus ``fairness`` times the mean squared score change of ``swaps``."""
    chosen = telling(rows, labels)
    rows, swaps = rows.only(chosen), swaps.only(chosen)
    weights, bias = np.zeros(FEATURES), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen, seen_bias = np.full(FEATURES, 1e-10), 1e-10
    for _ in range(steps if len(labels) else 0):
        error = (1 / (1 + np.exp(-(rows.times(weights) + bias))) - labels) / len(labels)
        slope = rows.back(error) + decay * weights
        if swaps.n:
            slope += swaps.back(2 * fairness / swaps.n * swaps.times(weights))
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    return weights, bias


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[np.ndarray, float]:
    """Fit the classifier on ``labelled``, a sample that the driver can hold the features of.

    Rows without a label are left out. Without labelled rows every score is one half.
    """
    ship_package(labelled.sparkSession)
    sample = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                out.append((toxic, *text_features(content or "")))
                for sentence, other in swapped_sentences(content or "", terms):
                    (a, x), (b, y) = text_features(sentence), text_features(other)
                    out.append((None, np.concatenate([a, b]), np.concatenate([x, -y])))
            columns = [pa.array([r[0] for r in out], pa.int32()), *(pa.array([r[i].tobytes() for r in out], pa.binary()) for i in (1, 2))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "keys", "counts"])

    found = sample.mapInArrow(features, "label int, keys binary, counts binary").collect()
    rows = [(r.label, (np.frombuffer(r["keys"], np.int32), np.frombuffer(r.counts, np.float32))) for r in found]
    known = [r for r in rows if r[0] is not None]
    return fit(Rows([x for _, x in known]), np.array([y for y, _ in known], float), Rows([x for y, x in rows if y is None]))


class Scorer:
    """Scores texts with trained weights, remembering the weight of each word as written."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.words = Remembered(self._weigh)

    def _weigh(self, written: str) -> complex:
        """The summed weight of the words in ``written`` and, as the imaginary part, how many there are."""
        words = _LETTERS.findall(written.lower())
        return complex(sum(self.weights[f] for w in words for f in word_features(w)), len(words))

    def score(self, text: str | None) -> float:
        total = sum(map(self.words.__getitem__, (text or "").split()), 0j)
        return float(1 / (1 + np.exp(-(self.bias + 100 * total.real / max(1.0, total.imag)))))


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1; a null or empty text gets the base rate."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            yield pd.Series([scorer.score(x) for x in batch], dtype="float64")

    return docs.withColumn(into, scores(F.col(text)))
