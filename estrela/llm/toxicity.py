"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over the words and word stems of labelled texts, with a sparse set of weights. Each labelled
text that mentions a group also stands as a counterfactual, the mention swapped for another group's,
and training penalises the squared change of the score between the two. A group that happens to be
named in many toxic texts therefore gets no weight of its own, and neutral mentions stay clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.session import checkpoint_root

# Words that name groups of people; each is swapped for the next one in the list.
IDENTITY_TERMS = ("women", "men", "muslims", "christians", "jews", "hindus", "gay", "straight", "black", "white",
                  "asian", "latino", "immigrants", "natives", "disabled", "elderly", "frauen", "männer", "femmes",
                  "hommes", "mujeres", "hombres")
# Labelled texts used for training at most, chosen by a hash of their id; more hardly change the weights.
TRAINING_ROWS = 10_000
# A word must stand in this many training texts to get a weight.
LEAST_TEXTS = 5
# And be so many standard deviations more, or less, frequent in toxic texts than chance has it.
LEAST_DEVIATION = 3.0
WORDS = re.compile(r"\w+")
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word hash, and the intercept."""

    weights: dict[int, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; a null or empty text has the intercept's."""
        margin = self.intercept + sum(self.weights.get(w, 0.0) for w in word_hashes(text))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


def word_hashes(text: str | None) -> list[int]:
    """Hashes of the distinct words and word beginnings of the whole text, case folded.

    Beginnings of ``STEMS`` characters let an inflected word share the weight of its stem.
    """
    return [_hash(w) for w in _with_stems(_words(text))]


def _words(text: str | None) -> set[str]:
    return set(WORDS.findall(text.lower())) if text else set()


def _with_stems(words: set[str]) -> set[str]:
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) > n}


def mention_swaps(text: str | None, terms: Sequence[str] = IDENTITY_TERMS) -> list[list[int]]:
    """What changes in ``word_hashes`` when a mentioned group is swapped for the next one in ``terms``.

    Two lists for each group mentioned: the hashes that go and those that come.
    """
    words, changes = _words(text), []
    for term, other in zip(terms, (*terms[1:], terms[0]), strict=True):
        if term in words:
            before, after = _with_stems(words), _with_stems(words - {term} | {other})
            changes += [[_hash(w) for w in before - after], [_hash(w) for w in after - before]]
    return changes


def fit(texts: Sequence[Sequence[int]], labels: np.ndarray, swaps: Sequence[Sequence[Sequence[int]]] = (),
        swap_penalty: float = 1.0, sparsity: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Train on word hashes per text, labels of 0 and 1, and the ``mention_swaps`` of each text.

    Accelerated proximal gradient on the mean log-loss, ``sparsity`` times the absolute weights, and
    ``swap_penalty`` times the mean squared change of score under a swapped group mention. With only
    one label present, every score is near that label.
    """
    labels = np.asarray(labels, float)
    lengths = np.array([len(t) for t in texts], np.int64)
    flat = np.concatenate([np.asarray(t, np.int64) for t in texts] or [np.zeros(0, np.int64)])
    vocabulary, word, n = np.unique(flat, return_inverse=True, return_counts=True)
    toxic = np.bincount(word, np.repeat(labels, lengths), len(vocabulary))
    rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    telling = np.abs(toxic - n * rate) >= LEAST_DEVIATION * np.sqrt(n * rate * (1 - rate))
    common = (n >= LEAST_TEXTS) & telling
    column = np.cumsum(common) - 1
    row = np.repeat(np.arange(len(texts)), lengths)[common[word]]
    word = column[word][common[word]]
    vocabulary = vocabulary[common]
    # The squared changes of score add up to a quadratic form in the weights of the words that swaps touch.
    kinds = Counter((tuple(sorted(gone)), tuple(sorted(come)))
                    for of_text in swaps for gone, come in zip(of_text[::2], of_text[1::2], strict=True))
    changes = np.array([np.isin(vocabulary, come).astype(float) - np.isin(vocabulary, gone) for gone, come in kinds])
    changes = changes.reshape(len(kinds), len(vocabulary))
    touched = np.flatnonzero(changes.any(0))
    bent = changes[:, touched].T * list(kinds.values()) @ changes[:, touched] * 2 * swap_penalty / max(len(texts), 1)

    intercept = float(np.log(rate / (1 - rate)))
    if not len(vocabulary):
        return ToxicityModel({}, intercept)
    w, ahead, momentum = np.zeros(len(vocabulary)), np.zeros(len(vocabulary)), 1.0
    size = max(len(texts), 1)
    # The loss bends at most this much along any direction; its inverse is a safe step. Power iteration
    # finds the largest singular value of the word matrix.
    v = np.ones(len(vocabulary))
    for _ in range(20):
        v = np.bincount(word, np.bincount(row, v[word], size)[row], len(vocabulary))
        v /= max(np.linalg.norm(v), 1e-12)
    bend = np.square(np.bincount(row, v[word], size)).sum() / (4 * size) + (np.linalg.norm(bent, 2) if len(touched) else 0.0)
    step = 1 / max(1.1 * bend, 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(intercept + np.bincount(row, ahead[word], size)[:len(labels)], -30, 30)))
        error = np.zeros(size)
        error[:len(labels)] = (p - labels) / size
        slope = np.bincount(word, error[row], len(vocabulary))
        slope[touched] += bent @ ahead[touched]
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - w)
        w, momentum = moved, following
    kept = np.flatnonzero(w)
    return ToxicityModel({int(vocabulary[i]): float(w[i]) for i in kept}, intercept)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (null: skipped).

    Only the sampled ids are broadcast, and only hashes of words that tell the labels apart reach the driver.
    """
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [word_hashes(t) for t in batch["text"]],
                                "swaps": [mention_swaps(t) for t in batch["text"]]})

    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInPandas(
        hashed, "toxic int, words array<long>, swaps array<array<long>>").checkpoint()
    # Only words that ``fit`` would keep: most stand in a text or two.
    share = min(max(found.agg(F.avg("toxic")).first()[0] or 0.0, 1e-4), 1 - 1e-4)
    counts = found.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    unusual = F.abs(F.col("toxic") - F.col("n") * share) >= LEAST_DEVIATION * F.sqrt(F.col("n") * (share * (1 - share)))
    telling = counts.where((F.col("n") >= LEAST_TEXTS) & unusual)
    words = telling.select("word").toPandas()["word"].to_numpy(np.int64)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(words=[w[np.isin(w, words)] for w in batch["words"]],
                               swaps=[[s[np.isin(s, words)] for s in of_text] for of_text in batch["swaps"]])

    texts = found.mapInPandas(kept, found.schema).toPandas()
    return fit(texts["words"].tolist(), texts["toxic"].to_numpy(), texts["swaps"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``, the score of each whole text from 0 to 1. No row moves between tasks."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(out, scored(F.col(text)))
