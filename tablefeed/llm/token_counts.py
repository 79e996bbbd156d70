"""Greedy longest-match token counts in linear time.

Longest-match tokenization of a word usually starts again after every token.
Here a trie of the vocabulary has failure links: when no token goes on with the next
byte, the link leads to the node for what is left once the tokens matched so far
are taken off, and a number stored with it says how many tokens these are. Each byte
is read once, and counting needs no token to be built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.words import Remembered
from tablefeed.session import ship_package


class LongestMatch:
    """An automaton over a vocabulary that holds every single byte it will meet."""

    def __init__(self, tokens: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][byte]
            ends[node] = True
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    following.append(node)
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.link[parent], self.popped[parent]
                    while at >= 0 and byte not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at][byte], popped
            level = following

    def count(self, word: bytes) -> int:
        """How many tokens the longest matches from left to right cut ``word`` into."""
        node = tokens = 0
        for byte in word:
            while byte not in self.next[node]:
                if self.link[node] < 0:
                    raise ValueError(f"the vocabulary has no token for byte {byte}")
                tokens += self.popped[node]
                node = self.link[node]
            node = self.next[node][byte]
        while node:
            tokens += self.popped[node]
            node = self.link[node]
        return tokens


@lru_cache(maxsize=2)
def _counts(lines: bytes) -> Remembered:
    automaton = LongestMatch([base64.b64decode(line.split()[0]) for line in lines.splitlines() if line])
    return Remembered(lambda word: automaton.count(b" " + word.encode()))


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of longest-match tokens of each whole text.

    ``vocabulary`` is the path of a .tiktoken file of byte strings. Words are cut at white
    space and matched with a space before them. A null or blank text has none.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _counts(lines.value)
        for batch in batches:
            yield pd.Series([sum(map(known.__getitem__, (x or "").split())) for x in batch], dtype="int64")

    return docs.withColumn(into, counted(F.col(text)))
