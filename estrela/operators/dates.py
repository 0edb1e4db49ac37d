"""Date bounds and dense date spines.

A spine is generated from one aggregate row with ``sequence``; its size is the number of days
(or months) in the span, which depends on the date range and not on the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: ``first_date``, ``last_date`` and ``days`` (both ends counted). All null on no dates."""
    bounds = df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))
    return bounds.select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("days"),
    )


def date_spine(df: DataFrame, col: str, name: str = "data") -> DataFrame:
    """Every day from the least to the greatest non-null value of ``col``; no rows when there is none."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    days = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias(name))


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_spine(df: DataFrame, col: str, name: str = "month") -> DataFrame:
    """First day of every month from the month of the least date to that of the greatest."""
    bounds = df.agg(month_start(F.min(col)).alias("lo"), month_start(F.max(col)).alias("hi"))
    months = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(F.explode(months).alias(name))
