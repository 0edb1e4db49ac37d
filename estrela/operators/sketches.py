"""Frequent keys with bounded memory.

``heavy_hitters`` finds keys holding a large share of all rows without shuffling every distinct
key: a frequent-items pass (Spark's ``freqItems``, a mergeable summary holding at most
``1 / support`` candidates) proposes candidates, and a second pass counts only those candidates
exactly. The candidate list is bounded by ``1 / support`` entries, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, report_share: float = 0.015, support: float = 0.01) -> DataFrame:
    """Non-null ``key`` values holding at least ``report_share`` of all rows, with their exact counts.

    Every value at or above ``support`` of the rows is a candidate, so every value at or above
    ``report_share`` (>= ``support``) is found; values below ``support`` are never reported.
    """
    if report_share < support:
        raise ValueError("report_share must be at least support")
    spark = df.sparkSession
    found = df.select(key).stat.freqItems([key], support).first()
    candidates = [v for v in (found[0] or []) if v is not None]
    if not candidates:
        return spark.createDataFrame([], f"{key} string, rows_estimate bigint")
    bucket = F.when(F.col(key).isin(*candidates), F.col(key))
    # At most len(candidates) + 1 groups: the candidates and everything else (null).
    counts = df.groupBy(bucket.alias(key)).agg(F.count(F.lit(1)).alias("c"))
    with_total = counts.withColumn("n", F.sum("c").over(Window.partitionBy()))
    return (
        with_total.where(F.col(key).isNotNull() & (F.col("c") >= F.ceil(F.col("n") * F.lit(report_share))))
        .select(key, F.col("c").cast("bigint").alias("rows_estimate"))
    )
