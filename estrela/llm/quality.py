"""Quality rules learnt from labelled text statistics.

Each whole text is reduced to a row of statistics. From labelled rows, sequential covering learns an
ordered list of rules: it grows a conjunction of thresholds that singles out poor texts, prunes it on
rows kept aside, removes the rows it covers and starts again. The list becomes one Spark conditional
expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.llm.text import byte_words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")
# Labelled rows used for learning at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# A rule must cover so many rows that it was grown on, and be right this often on rows kept aside.
LEAST_COVERED, LEAST_PRECISION = 8, 0.8


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    n = len(words) - 2
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    covered = np.zeros(n + 2, bool)
    for half in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            covered[half + shift] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one whole text; all 0 for a null or empty one."""
    if not text:
        return (0,) * len(STATISTICS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(raw) - len(raw.translate(None, CAPITALS)), text.count("!"))


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``STATISTICS`` of every document, one row each."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([text_statistics(t) for t in batch[text]], columns=STATISTICS, dtype="int64")
            yield rows.assign(**{key: batch[key].to_numpy()})

    chosen = docs.select(key, text)
    kind = chosen.schema[key].dataType.simpleString()
    return chosen.mapInPandas(measured, ", ".join([f"{c} long" for c in STATISTICS] + [f"`{key}` {kind}"]))


def shares(of) -> dict:
    """The features that rules may test: shares of words, characters and lines.

    ``of`` maps a statistic's name to its column, a pandas series or a Spark column alike.
    """
    words, chars, lines = of("n_words") + 1, of("word_chars") + 1, of("n_lines") + 1
    return {"words": of("n_words"), "word_length": of("word_chars") / words, "symbols_per_word": of("n_symbols") / words,
            "repeated_lines": of("n_dup_lines") / lines, "repeated_words": of("n_repeat_words") / words,
            "capitals": of("n_capitals") / chars, "exclamations_per_word": of("n_exclamations") / words}


@dataclass(frozen=True)
class Condition:
    """``feature`` above ``threshold``, or at most as high."""

    feature: str
    above: bool
    threshold: float

    def __call__(self, features: dict):
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, features: dict):
    """Which rows meet every condition of ``rule``."""
    met = rule[0](features)
    for condition in rule[1:]:
        met = met & condition(features)
    return met


def _grown(features: dict[str, np.ndarray], poor: np.ndarray, left: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until only poor rows are covered."""
    rule: Rule = ()
    while (good := (left & ~poor).sum()) and len(rule) < 4:
        p, best = (left & poor).sum(), (0.0, None, None)
        for name, values in features.items():
            for threshold in np.unique(np.quantile(values[left], np.linspace(0, 1, 41), method="lower")):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    met = left & condition(features)
                    hit = (met & poor).sum()
                    gain = hit * (np.log2(max(hit, 1e-9) / max(met.sum(), 1)) - np.log2(p / (p + good)))
                    if hit >= LEAST_COVERED and gain > best[0] + 1e-9:
                        best = (gain, condition, met)
        if best[1] is None:
            break
        rule, left = (*rule, best[1]), best[2]
    return rule


def learn_rules(statistics: pd.DataFrame, poor: Sequence[bool], most: int = 20) -> list[Rule]:
    """An ordered list of at most ``most`` rules for poor texts; a text that meets none is kept.

    Every third row is kept aside for pruning: conditions go from the end of a rule while the rule
    stays as good there. Learning ends at the first rule that is not right often enough.
    """
    features = {k: np.asarray(v, float) for k, v in shares(statistics.__getitem__).items()}
    poor = np.asarray(poor, bool)
    aside = np.arange(len(poor)) % 3 == 0
    left, rules = np.ones(len(poor), bool), []
    worth = lambda rule: (lambda met: (2.0 * (met & poor).sum() - met.sum()) / max(met.sum(), 1))(covers(rule, features) & left & aside)
    while len(rules) < most and (left & poor & ~aside).sum() >= LEAST_COVERED:
        rule = _grown(features, poor, left & ~aside)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule)
        left &= ~covers(rule, features)
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """Number of the first rule that a row of statistics meets, as ``rule``; 0 if it meets none."""
    features = shares(F.col)
    chosen = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(covers(rule, features), F.lit(number)).otherwise(chosen)
    return chosen


def train_quality(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled rows: ``labels`` has ``doc_id`` and ``quality`` (0 poor, 1
    good, null skipped). Without poor rows the list is empty and everything is kept.
    """
    sample = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = statistics.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return learn_rules(found, found["quality"] == 0)
