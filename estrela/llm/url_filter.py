"""Judging URLs by rules, and by character language models where no rule fits.

URLs that a rule accepts or rejects train two Markov models over characters. A URL's score is the
difference of its log-likelihoods under the two, divided by its length, and the threshold is
calibrated on URLs held out from training.

The models are of variable order: each context of up to three characters is smoothed with the next
shorter one. Characters are folded to a small alphabet, so a model has at most 40^4 counts whatever
the size of the corpus; that bound is why the counts may be sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = LOWER + "0./-_?=&#:%~+"  # 0 stands for every digit; anything else is one further symbol
SYMBOLS = 40
ORDER = 3
# Share of rule-judged URLs that calibrate the threshold instead of training: one in five.
HELD_OUT = 5
BINS = 400


@dataclass(frozen=True)
class Rule:
    """A host with a path prefix, and the verdict for what it covers."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct of ``rule`` and ``verdict``; else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _codes(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each URL: the code of it and its three predecessors, and the URL's row."""
    table = np.full(256, SYMBOLS - 1, np.int64)
    for i, c in enumerate(ALPHABET):
        table[ord(c)] = i
    table[ord("1"):ord("9") + 1] = table[ord("0")]
    # A mark of ORDER characters begins each URL, so its first characters have a context too.
    raw = [b"\xff" * ORDER + u.lower().encode("utf-8", "replace") for u in urls]
    row = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    symbols = table[np.frombuffer(b"".join(raw), np.uint8)]
    code = np.zeros(max(len(symbols) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        code = code * SYMBOLS + symbols[k:k + len(code)]
    inside = row[ORDER:] == row[:len(code)]
    return code[inside], row[ORDER:][inside]


def count_grams(urls: DataFrame, by: str) -> DataFrame:
    """Counts of ``gram`` codes in ``url`` for each value of the boolean column ``by``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code, row = _codes(batch["url"])
            both, n = np.unique(code * 2 + batch["label"].to_numpy(np.int64)[row], return_counts=True)
            yield pd.DataFrame({"label": both % 2 == 1, "gram": both // 2, "n": n})

    grams = urls.select("url", F.col(by).alias("label")).mapInPandas(counted, "label boolean, gram long, n long")
    return grams.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def log_likelihoods(gram: Sequence[int], n: Sequence[int]) -> np.ndarray:
    """Log-probability of a character after its context, for every gram code.

    Each context gives as much weight to the next shorter one as it has distinct successors
    (Witten-Bell smoothing); the shortest is smoothed with the uniform distribution.
    """
    counts = np.zeros(SYMBOLS ** (ORDER + 1))
    counts[np.asarray(gram, np.int64)] = n
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for k in range(1, ORDER + 2):
        seen = counts.reshape(-1, SYMBOLS ** k).sum(0).reshape(-1, SYMBOLS)
        kinds = np.maximum((seen > 0).sum(1, keepdims=True), 1)
        shorter = np.tile(p.reshape(-1, SYMBOLS), (len(seen) // (len(p) // SYMBOLS), 1))
        p = ((seen + kinds * shorter) / (seen.sum(1, keepdims=True) + kinds)).ravel()
    return np.log(p).astype(np.float32)


def train_ratio(urls: DataFrame, by: str) -> np.ndarray:
    """Log-likelihood ratio of accepted to rejected for every gram code, learnt from all of ``urls``.

    Only the counts reach the driver: at most 2 * SYMBOLS^(ORDER + 1) rows. A label without URLs
    gets the uniform distribution.
    """
    found = count_grams(urls, by).toPandas()
    accepted, rejected = (found[found["label"] == label] for label in (True, False))
    return log_likelihoods(accepted["gram"], accepted["n"]) - log_likelihoods(rejected["gram"], rejected["n"])


def score_urls(urls: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``urls`` with ``score``: the mean log-likelihood ratio per character, above 0 if it reads like
    accepted URLs. Null and empty URLs score 0.
    """
    shared = urls.sparkSession.sparkContext.broadcast(ratio)

    @F.pandas_udf("double")
    def score(url: pd.Series) -> pd.Series:
        code, row = _codes(url)
        length = np.bincount(row, minlength=len(url))
        return pd.Series(np.bincount(row, shared.value[code], len(url)) / np.maximum(length, 1))

    return urls.withColumn("score", score(F.coalesce("url", F.lit(""))))


def calibrated_threshold(scored: DataFrame, label: str) -> float:
    """The score that best separates accepted from rejected rows (balanced accuracy).

    Scores meet the driver as a histogram of ``BINS`` bins. Without rows of both kinds it is 0.
    """
    edge = 4.0
    position = (F.least(F.greatest("score", F.lit(-edge)), F.lit(edge)) + edge) * (BINS / (2 * edge))
    rows = scored.groupBy(F.floor(position).alias("bin"), F.col(label).alias("label")).count().collect()
    counts = np.zeros((2, BINS + 1))
    for r in rows:
        counts[int(r["label"]), r["bin"]] += r["count"]
    if not counts.sum(1).all():
        return 0.0
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(counts / counts.sum(1, keepdims=True), axis=1)], axis=1)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best.mean() * 2 * edge / BINS - edge)  # the middle of the gap, if there is one


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (with ``page_id`` and ``url``) as ``page_id, host, path, rule, verdict, score``.

    A fitting rule decides; the language models decide the rest. A null URL has an empty host and path
    and a score of 0. Repeated URLs count as often as they stand.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = judged.where(F.col("match").isNotNull()).select("url", (F.col("match.verdict") == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    ratio = train_ratio(known.where(~held_out), "accepted")
    threshold = calibrated_threshold(score_urls(known.where(held_out), ratio), "accepted")
    learnt = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return score_urls(judged, ratio).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), learnt).alias("verdict"), "score")
