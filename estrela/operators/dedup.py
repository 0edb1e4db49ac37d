"""Keep one row per key.

``keep_first`` ranks rows inside each key with ``row_number`` and keeps rank 1. Spark plans this as a
``WindowGroupLimit``: a partial top-1 runs on the map side before the shuffle, so even a key that holds
a large share of all rows sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Collation used for person and institution names: ICU root order at tertiary strength
# (base letters, then accents, then case with lower before upper; spaces and punctuation count).
NAME_COLLATION = "UNICODE"


def collated(c: Column | str, collation: str = NAME_COLLATION) -> Column:
    return F.collate(F.col(c) if isinstance(c, str) else c, collation)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order_by``; add a full tie-break to make it unique."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rank = "__rank_in_key"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def binary_tiebreak(cols: Sequence[str]) -> list[Column]:
    """Code-point ascending, nulls last, on every given column."""
    return [F.col(c).asc_nulls_last() for c in cols]
