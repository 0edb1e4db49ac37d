"""Removal of word passages that an earlier document has, by matching statistics on suffix automata.

A suffix automaton accepts every passage of the texts it was built from. Reading another text through
it gives, at each word, the longest passage ending there that the automaton knows; where that is as
long as a window, the window is a copy. ``estrela.llm.passages`` splits the corpus into shards of
places that can agree, so each automaton stays small and is read only by what may match it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.passages import Alphabet, covered, find_passages
from estrela.llm.rolling import joined_words
from estrela.llm.text import byte_words

WINDOW = 50
# Kinds of pieces around one anchor that one automaton reads.
KINDS_PER_TASK = 3_000
WORDS = Alphabet(joined_words, lambda symbols: symbols)


class SuffixAutomaton:
    """All stretches of the sequences added so far."""

    def __init__(self) -> None:
        self.following: list[dict] = [{}]
        self.shorter = [-1]
        self.longest = [0]

    def _state(self, following: dict, shorter: int, longest: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.longest) - 1

    def _split(self, before: int, symbol: int, state: int) -> int:
        """A state for the stretches of ``state`` that fit behind ``before``."""
        if self.longest[state] == self.longest[before] + 1:
            return state
        copy = self._state(dict(self.following[state]), self.shorter[state], self.longest[before] + 1)
        self.shorter[state] = copy
        while before >= 0 and self.following[before].get(symbol) == state:
            self.following[before][symbol] = copy
            before = self.shorter[before]
        return copy

    def add(self, sequence: list[int]) -> None:
        """Learn every stretch of ``sequence``."""
        last = 0
        for symbol in sequence:
            known = self.following[last].get(symbol)
            if known is not None:
                last = self._split(last, symbol, known)
                continue
            new, before = self._state({}, 0, self.longest[last] + 1), last
            while before >= 0 and symbol not in self.following[before]:
                self.following[before][symbol] = new
                before = self.shorter[before]
            if before >= 0:
                self.shorter[new] = self._split(before, symbol, self.following[before][symbol])
            last = new

    def matching_statistics(self, sequence: list[int]) -> list[int]:
        """At each symbol, the length of the longest known stretch that ends with it."""
        state, length, found = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.following[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if symbol in self.following[state]:
                state, length = self.following[state][symbol], length + 1
            found.append(length)
        return found


def _known_before(pieces: list[np.ndarray], anchors: np.ndarray, docs: np.ndarray, length: int) -> list[np.ndarray]:
    """Which windows of each piece stand in a piece with its anchor from an earlier document."""
    found, automaton, waiting = [], SuffixAutomaton(), []
    for i, piece in enumerate(pieces):
        if i and anchors[i] != anchors[i - 1]:
            automaton, waiting = SuffixAutomaton(), []
        elif i and docs[i] != docs[i - 1]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        sequence = piece.tolist()
        found.append(np.array(automaton.matching_statistics(sequence)[length - 1:]) >= length)
        waiting.append(sequence)
    return found


def remove_known_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each document without the passages that documents with smaller keys have.

    A word goes if it lies in a window of ``window`` words that also starts in such a document; windows
    are judged on the input. Columns: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space. Null texts have no words.
    """
    spans = find_passages(docs, WORDS, window, lambda p, a, d: _known_before(p, a, d, window), True, key, text, KINDS_PER_TASK)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t, lows, highs in zip(batch[key], batch[text], batch["lows"], batch["highs"]):
                words = byte_words(t)
                gone = covered(lows, highs, len(words))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((k, len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept"])

    whole = docs.select(F.col(key).cast("long").alias(key), text)
    return whole.join(spans, key, "left").mapInPandas(
        cut, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
