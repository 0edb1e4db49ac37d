"""Ordered work within groups of any size: running sums, positions and neighbouring rows.

A window ``... OVER (PARTITION BY g ORDER BY v)`` sorts each group in one task, so a group that
holds a third of the rows is sorted by one core. Here the rows are range-partitioned on (g, v)
instead: a large group then spans several contiguous ranges, each handled by its own task. What a
range needs from the ranges before it (a running sum, a row count, the last row) comes through a
table with at most one row per (range, group), which is at most ranges + groups rows.

The range assignment is stored with the rows (a reliable checkpoint), so the per-range summaries and
the rows agree on it even when a task is re-run after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.operators.joins import joined_small
from estrela.session import checkpoint_root

PART = "__range"
GROUP = "__group"


def _group_key(group: str) -> Column:
    """A non-null string key per group that keeps a null group apart from every value."""
    c = F.col(group)
    return F.concat(F.when(c.isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(c.cast("string"), F.lit("")))


def _placed(df: DataFrame, group: str, order: str, ranges: int | None) -> DataFrame:
    """``df`` range-partitioned on (group, order), with the range number stored in ``PART``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn(GROUP, _group_key(group))
    return keyed.repartitionByRange(n, GROUP, order).withColumn(PART, F.spark_partition_id()).checkpoint()


def running_sum(df: DataFrame, group: str, order: str, weight: str, out: str = "running",
                total: str = "group_total", ranges: int | None = None) -> DataFrame:
    """One row per distinct (``group``, ``order``): ``weight`` summed over its rows, ``out`` = the sum
    of ``weight`` over the group's rows with ``order`` up to and including this value, and ``total``
    = the group's whole sum. ``ranges`` (default: the session's shuffle partitions) is the number of
    range partitions.
    """
    # Ties in ``order`` are summed first so each (group, order) value is one row of one range.
    ties = df.groupBy(group, order).agg(F.sum(weight).alias("__tie"))
    placed = _placed(ties, group, order, ranges)

    sums = placed.groupBy(PART, GROUP).agg(F.sum("__tie").alias("__s"))
    earlier = Window.partitionBy(GROUP).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        PART, GROUP,
        F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__s").over(Window.partitionBy(GROUP)).alias(total),
    )
    within = Window.partitionBy(PART, GROUP).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.select(PART, GROUP, group, order, "__tie", F.sum("__tie").over(within).alias("__in"))
    with_offsets = joined_small(ranked, offsets, [PART, GROUP])
    return with_offsets.select(
        group, order, F.col("__tie").alias(weight), (F.col("__before") + F.col("__in")).alias(out), total
    )


def in_order(df: DataFrame, group: str, order: str, carry: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Every row of ``df`` with its place among the rows of its ``group`` sorted by ``order``.

    Adds ``position`` (1 for the first row, as ``row_number()``), ``prev_<c>`` for each column ``c``
    in ``carry`` (the previous row's value, null on the first row, as ``lag``) and ``has_next``
    (whether a later row exists, as ``lead(...) IS NOT NULL``). Rows that tie on ``order`` are
    placed in an arbitrary order among themselves, as in a window.
    """
    placed = _placed(df, group, order, ranges)
    here = Window.partitionBy(PART, GROUP).orderBy(order)
    local = placed.select(
        *df.columns, PART, GROUP,
        F.row_number().over(here).alias("__pos_here"),
        *[F.lag(c).over(here).alias(f"__lag_{c}") for c in carry],
        F.lead(F.lit(1)).over(here).isNotNull().alias("__next_here"),
    )
    summary = [F.count(F.lit(1)).alias("__rows")]
    if carry:
        summary.append(F.max_by(F.struct(*carry), order).alias("__last"))
    ends = placed.groupBy(PART, GROUP).agg(*summary)
    across = Window.partitionBy(GROUP).orderBy(PART)
    edges = ends.select(
        PART, GROUP,
        F.coalesce(F.sum("__rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__rows_before"),
        *([F.lag("__last").over(across).alias("__before")] if carry else []),
        F.lead(PART).over(across).isNotNull().alias("__later"),
    )
    joined = joined_small(local, edges, [PART, GROUP])
    first_here = F.col("__pos_here") == 1
    return joined.select(
        *df.columns,
        (F.col("__rows_before") + F.col("__pos_here")).alias("position"),
        *[F.when(first_here, F.col("__before")[c]).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}") for c in carry],
        (F.col("__next_here") | F.col("__later")).alias("has_next"),
    )


def later_minimum(df: DataFrame, order: str, value: str, out: str = "later_min",
                  ranges: int | None = None) -> DataFrame:
    """Every row of ``df`` with ``out`` = the least ``value`` among rows whose ``order`` is greater
    (null when there is none), a suffix minimum over all rows. ``order`` values must be unique.

    The rows are range-partitioned on ``order``; each range takes its own suffix minimum, and the
    minimum of the ranges after it comes from a table with one row per range.
    """
    one = "__all"
    placed = _placed(df.withColumn(one, F.lit(0)), one, order, ranges)
    after_here = Window.partitionBy(PART).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(*df.columns, PART, F.min(value).over(after_here).alias("__here"))
    per_range = placed.groupBy(PART).agg(F.min(value).alias("__m"))
    later_ranges = Window.orderBy(F.col(PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = per_range.select(PART, F.min("__m").over(later_ranges).alias("__after"))
    joined = joined_small(local, edges, [PART])
    return joined.select(*df.columns, F.least("__here", "__after").alias(out))
