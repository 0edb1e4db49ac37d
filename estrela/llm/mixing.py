"""Mixing sources to target weights by repeating documents.

The words of each source are counted, the mix's budget is shared out by weight, and a source whose
target is 1.4 times its size gives each document once, and a second time with probability 0.4. The
draw is a hash of the document's key, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.llm.text import word_count
from estrela.operators.joins import joined_small

SEED = 17
NAME, MISSING = "__source", "__no_source"


def _keyed(df: DataFrame, source: str) -> DataFrame:
    """The source as two non-null columns, so that rows without a source join like any other."""
    return df.withColumns({NAME: F.coalesce(F.col(source).cast("string"), F.lit("")), MISSING: F.col(source).isNull()})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source_size``, its ``target`` and its repetition ``rate``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take ``weights``
    in turn and share ``share`` times all sizes. No target passes ``most`` times its source's size;
    what lies above is shared again by weight. With the sources sorted by how soon they fill up, the
    level that each unit of weight reaches is the greatest of the levels found when the sources
    before each one are full. A source without words has target and rate 0.
    """
    totals = _keyed(sizes, "source").groupBy(NAME, MISSING).agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so these windows are over a small table.
    turn = F.row_number().over(Window.orderBy(MISSING, NAME)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = totals.withColumn("w", weight).withColumn("full", F.lit(float(most)) * F.col("source_size"))
    by_filling = Window.orderBy(F.col("full") / F.col("w"), MISSING, NAME)
    earlier, everything = by_filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))) / (
        F.sum("w").over(everything) - F.coalesce(F.sum("w").over(earlier), F.lit(0.0)))
    levels = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("level") * F.col("w"), F.col("full"))
    return levels.select(NAME, MISSING, "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))


def copies(rate: Column, *key: Column, seed: int = SEED) -> Column:
    """Copies of a document: the whole part of ``rate``, plus one with the fraction as probability."""
    u = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (u < rate - F.floor(rate)).cast("long")).cast("int")


def with_copies(docs: DataFrame, targets: DataFrame, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times that the mix takes each.

    Columns of ``docs`` with those names are replaced.
    """
    added = ("source_size", "target", "rate")
    joined = joined_small(_keyed(docs, source), targets.withColumnsRenamed({c: f"__{c}" for c in added}), [NAME, MISSING], "left")
    return joined.withColumns({"source_size": F.col("__source_size"), "target": F.col("__target"),
                               "copies": copies(F.col("__rate"), F.col(key))}).select(
        *[c for c in docs.columns if c not in (*added, "copies")], "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with its columns.

    ``docs`` has ``doc_id``, ``text`` and ``source``; sizes are words. A null text has none and
    follows its source's rate. Documents without an id are drawn by their text.
    """
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, share, most)
    names = docs.columns
    rated = joined_small(_keyed(docs, "source"), targets.select(NAME, MISSING, F.col("rate").alias("__rate")), [NAME, MISSING], "left")
    times = copies(F.col("__rate"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return rated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.greatest(times, F.lit(1))))).where(
        F.col("__copy") <= times).select(*names)
