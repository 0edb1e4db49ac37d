"""Exact removal of byte strings that stand more than once in a corpus, by longest previous factors.

In suffix order, the earlier copy of a string is the nearest smaller position among the neighbours
that share enough of their beginning. Suffixes are therefore sorted by their first ``length`` bytes
only, and those that agree form a run: the least position of a run has no previous factor of that
length, every other one has. ``estrela.llm.passages`` brings together the places that can agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.passages import Alphabet, covered, find_passages
from estrela.llm.rolling import byte_values, joined_bytes

LENGTH = 200
# Kinds of pieces around one anchor that a task sorts at once, a few megabytes.
KINDS_PER_TASK = 20_000
BYTES = Alphabet(joined_bytes, lambda symbols: byte_values()[symbols])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[:len(keys)])
    return rank


def suffix_ranks(text: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """The place in suffix order of the suffixes at ``starts``, by their first ``length`` bytes; equals share one.

    The known order for some length gives the order for a few times that length, by sorting the ranks
    of as many neighbours as fit into one 64-bit key. Text ends with zeros as far as need be.
    """
    rank, known, bits = text.astype(np.uint64), 1, 8
    while known < length:
        reach = min(length, known * (64 // bits))
        padded = np.concatenate([rank, np.zeros(reach, np.uint64)])
        keys = np.zeros(len(rank), np.uint64)
        for at in range(0, reach, known):
            step = min(at, reach - known)
            keys = (keys << np.uint64(bits)) | padded[step:step + len(rank)]
        rank, known = _ranks(keys if reach < length else keys[starts]), reach
        bits = max(int(rank.max(initial=0)).bit_length(), 1)
    return rank if length > 1 else rank[starts]


def previous_factors(text: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """For each position in ``starts`` (default: all), the first one whose ``length`` bytes are equal.

    A position that is its own first has no earlier copy of that length.
    """
    starts = np.arange(max(len(text) - length + 1, 0)) if starts is None else starts
    rank = suffix_ranks(text, length, starts)
    order = np.argsort(rank, kind="stable")
    begins = np.concatenate([[True], np.diff(rank[order]) != 0])[:len(order)]
    first = np.empty(len(starts), np.int64)
    if len(starts):
        # The smallest position of each run of equals in suffix order.
        first[order] = np.minimum.reduceat(starts[order], np.flatnonzero(begins))[np.cumsum(begins) - 1]
    return first


def _copied(pieces: list[np.ndarray], docs: np.ndarray, length: int, keep_first: bool) -> list[np.ndarray]:
    """Which windows of each piece have a copy before or after them or, with ``keep_first``, in an earlier document.

    Copies have a common anchor, and its pieces stand in the order of their documents.
    """
    ends = np.cumsum([len(p) for p in pieces])
    starts = np.concatenate([np.arange(e - len(p), e - length + 1) for p, e in zip(pieces, ends, strict=True)])
    first = previous_factors(np.concatenate(pieces), length, starts)
    if keep_first:
        doc = np.repeat(docs, [len(p) for p in pieces])
        copies = doc[first] < doc[starts]
    else:
        copies = np.bincount(first, minlength=ends[-1])[first] > 1
    return np.split(copies, np.cumsum([len(p) - length + 1 for p in pieces])[:-1])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """What is left of each document once its repeated byte strings are gone.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same
    document included; with ``keep_first``, only if the other one is in a document with a smaller key.
    Strings are judged on the input. Columns: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept`` (bytes, as a cut may fall inside a character). Null texts are empty.
    """
    spans = find_passages(docs, BYTES, length, lambda p, a, d: _copied(p, d, length, keep_first), keep_first, key, text, KINDS_PER_TASK)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t, lows, highs in zip(batch[key], batch[text], batch["lows"], batch["highs"]):
                data, _ = joined_bytes([t])
                gone = covered(lows, highs, len(data))
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((k, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = docs.select(F.col(key).cast("long").alias(key), text)
    return whole.join(spans, key, "left").mapInPandas(
        cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
