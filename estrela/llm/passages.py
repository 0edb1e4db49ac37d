"""Passages of a fixed length that stand in more than one place of a corpus, found exactly.

Comparing every window of every text would shuffle more than the corpus itself. Instead each window
of ``length`` symbols elects an anchor, the stretch of ``ANCHOR`` of its length with the least hash.
Equal windows elect equal anchors, so a window can only repeat where its anchor does. Neighbouring
windows with one anchor form a piece, and pieces are what the cluster compares:

- an anchor that stands once rules out its piece;
- a piece that stands twice as a whole is settled, which covers the inside of all copies;
- what is left are pieces around the edges of copied passages, which have a common anchor but differ
  somewhere. One of each kind meets the others of its anchor in one task, which looks at the
  symbols themselves (``compare``).

An anchor in the middle of a very common phrase may have more kinds of pieces than one task should
hold. The windows of those are counted by hash, which Spark adds up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.rolling import BLOCK, Stretches, U
from estrela.operators.joins import joined_small, skew_safe_join
from estrela.session import checkpoint_root

# Share of a window's length that an anchor takes.
ANCHOR = 3
# Symbols compared at once, unless one anchor has more: what a processor's cache holds.
COMPARED_BYTES = 1 << 16
LOW = U(0xFFFFFFFF)


@dataclass(frozen=True)
class Alphabet:
    """How texts become symbols: ``read`` gives those of many texts in one array with each text's
    start, ``values`` turns symbols into 64-bit hash values."""

    read: Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]]
    values: Callable[[np.ndarray], np.ndarray]


# Given the symbols of pieces, their anchors and the first document of each, all in that order: which
# windows of each piece also start in another piece with that anchor (and an earlier document).
Compare = Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[np.ndarray]]


def _moving_minimum(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def pieces_of(values: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[pd.DataFrame]:
    """The pieces of many texts: ``row`` of the text, ``start`` in it, ``n`` windows, ``anchor`` and ``piece`` hashes."""
    width = max(length // ANCHOR, 1)
    for begin in range(0, len(values) - length + 1, BLOCK):
        part = Stretches(values[begin:begin + BLOCK + length - 1])
        hashes = part.moving(width)
        # The least upper half wins; of equals, the rightmost. Both depend on the window alone.
        place = np.arange(len(hashes), dtype=U)
        least = _moving_minimum((hashes & ~LOW) | (LOW - place), length - width + 1)
        anchor = (LOW - (least & LOW)).astype(np.int64)
        at = begin + np.arange(len(anchor))
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + length <= offsets[row + 1]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(anchor))
        start, end = start[inside[start]], end[inside[start]]
        yield pd.DataFrame({
            "row": row[start], "start": at[start] - offsets[row[start]], "n": end - start,
            "anchor": hashes[anchor[start]].view(np.int64),
            "piece": part.hash(start, end + length - 1).view(np.int64)})


def in_slices(texts: pd.Series, most: int = 4 * BLOCK) -> Iterator[slice]:
    """Slices of a batch with about ``most`` characters each."""
    group = np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    return (slice(i, j) for i, j in zip(edges, edges[1:]) if j > i)


def find_passages(docs: DataFrame, alphabet: Alphabet, length: int, compare: Compare, earlier_only: bool,
                  key: str, text: str, kinds_per_task: int) -> DataFrame:
    """Stretches of documents covered by repeated windows: ``key`` and where they begin and end, ``lows`` and ``highs``.

    A window counts if its symbols also start anywhere else or, with ``earlier_only``, in a document
    with a smaller key. ``kinds_per_task`` is how many pieces of one anchor are compared by their symbols. Spans may overlap. Documents without any are left out, as are those with a
    null key. Keys are integers and unique.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_slices(batch["text"]):
                symbols, offsets = alphabet.read(batch["text"].iloc[some].tolist())
                for found in pieces_of(alphabet.values(symbols), offsets, length):
                    found["doc"] = batch["doc"].iloc[some].to_numpy()[found.pop("row")]
                    yield found[["doc", "start", "n", "anchor", "piece"]]

    cuts = docs.mapInPandas(cut, "doc long, start int, n int, anchor long, piece long")
    repeated = F.min("doc") < F.max("doc") if earlier_only else F.count(F.lit(1)) > 1
    anchors = cuts.groupBy("anchor").agg(
        repeated.alias("repeated"), F.min("doc").alias("first"), (F.min("piece") < F.max("piece")).alias("mixed"))
    # Stored first, so that the join's two sides are plain tables and Spark can split a common anchor.
    anchors = anchors.where("repeated").drop("repeated").checkpoint()
    found = cuts.join(anchors, "anchor").checkpoint()

    whole = F.struct(F.col("start").alias("low"), (F.col("start") + F.col("n") + (length - 1)).alias("high"))
    alike = found.where("not mixed" + (" and doc > first" if earlier_only else "")).select("doc", whole.alias("span"))

    mixed = found.where("mixed").drop("first")
    kinds = mixed.groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "n")).alias("first"))
    kinds = kinds.select("anchor", "piece", "times", F.col("first.doc").alias("doc"), "first.start", "first.n").checkpoint()
    common = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > kinds_per_task).alias("common")).where("common")
    wanted = joined_small(kinds, common, "anchor", "left").select(
        "doc", F.struct("anchor", "piece", "start", "n", F.coalesce("common", F.lit(False)).alias("common")).alias("cut"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_slices(batch["text"]):
                part = batch.iloc[some]
                symbols, offsets = alphabet.read(part["text"].tolist())
                each = part["start"].str.len().to_numpy()
                low = np.concatenate(part["start"].tolist()) + np.repeat(offsets[:-1], each)
                high = low + np.concatenate(part["n"].tolist()) + (length - 1)
                yield pd.DataFrame({
                    "anchor": np.concatenate(part["anchor"].tolist()), "piece": np.concatenate(part["piece"].tolist()),
                    "common": np.concatenate(part["common"].tolist()), "doc": np.repeat(part["doc"].to_numpy(), each),
                    "symbols": [symbols[i:j].tobytes() for i, j in zip(low, high, strict=True)]})

    kind = alphabet.read([None])[0].dtype
    cuts_by_doc = wanted.groupBy("doc").agg(F.collect_list("cut").alias("cuts")).select(
        "doc", *[F.col(f"cuts.{c}").alias(c) for c in ("anchor", "piece", "start", "n", "common")])
    sampled = docs.join(cuts_by_doc, "doc").mapInPandas(
        read, "anchor long, piece long, common boolean, doc long, symbols binary").checkpoint()

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        starts = compare([np.frombuffer(s, kind) for s in rows["symbols"]], rows["anchor"].to_numpy(), rows["doc"].to_numpy())
        edges = [np.flatnonzero(np.diff(np.concatenate([[0], s, [0]]))).reshape(-1, 2) for s in starts]
        low, high = np.concatenate(edges).T if edges else (np.zeros(0, int),) * 2
        return pd.DataFrame({"piece": rows["piece"].repeat([len(e) for e in edges]), "low": low, "high": high + (length - 1)})

    def by_anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            # Whole anchors, a few at a time; the last may go on in the next batch.
            first = np.flatnonzero(held["anchor"].diff().to_numpy() != 0)
            before = np.cumsum(held["symbols"].str.len().to_numpy())[first] // COMPARED_BYTES
            edges = [0, *first[1:][np.diff(before) > 0], first[-1]]
            for low, high in zip(edges, edges[1:]):
                if high > low:
                    yield settled(held.iloc[low:high])
            held = held.iloc[first[-1]:]
        if len(held):
            yield settled(held)

    compared = sampled.where("not common").repartition("anchor").sortWithinPartitions("anchor", "doc").mapInPandas(
        by_anchor, "piece long, low int, high int")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece, doc, symbols in zip(batch["piece"], batch["doc"], batch["symbols"]):
                hashes = Stretches(alphabet.values(np.frombuffer(symbols, kind))).moving(length).view(np.int64)
                yield pd.DataFrame({"piece": piece, "doc": doc, "low": np.arange(len(hashes)), "window": hashes})

    single = sampled.where("common").mapInPandas(windows, "piece long, doc long, low int, window long")
    twice = single.groupBy("window").agg(F.count(F.lit(1)).alias("times"), F.min("doc").alias("first")).where("times > 1")
    counted = single.join(twice, "window").where("doc > first" if earlier_only else "true").select(
        "piece", "low", (F.col("low") + length).alias("high"))

    partly = compared.unionByName(counted).groupBy("piece").agg(F.collect_set(F.struct("low", "high")).alias("parts"))
    known = kinds.select("piece", "times", F.col("doc").alias("first")).join(partly, "piece", "left")
    copied = F.col("doc") > F.col("first") if earlier_only else F.col("times") > 1
    inner = F.transform("parts", lambda p: F.struct(
        (F.col("start") + p["low"]).alias("low"), (F.col("start") + p["high"]).alias("high")))
    # A piece of a very common passage stands in a large share of all rows.
    edges = skew_safe_join(mixed, known, "piece", "inner").select("doc", F.explode(F.when(copied, F.array(whole)).otherwise(inner)).alias("span"))
    spans = alike.unionByName(edges).groupBy(F.col("doc").alias(key)).agg(F.collect_list("span").alias("spans"))
    return spans.select(key, F.col("spans.low").alias("lows"), F.col("spans.high").alias("highs"))


def covered(lows: np.ndarray | None, highs: np.ndarray | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    if lows is not None:
        np.add.at(change, lows, 1)
        np.add.at(change, highs, -1)
    return np.cumsum(change[:-1]) > 0
