"""Joins of a large table to a keyed table (at most one row per key) that stay balanced under skew.

A plain shuffle join sends every row of one key to one task. When a key holds a large share of the
rows (a placeholder award id), or many rows have a null key, that task gets all of them. These joins
salt such rows instead:

- hot keys are found by a frequent-items pass over the key column (at most ``1 / support``
  candidates, so the list is bounded);
- rows of a hot key, and rows with a null key, get a salt spread over ``salts`` values; all other
  rows get salt 0;
- the keyed side is replicated once per salt for the hot keys only (at most ``salts / support``
  extra rows, since it has one row per key), and both sides join on (key, salt).

A hot key's rows are thereby spread over ``salts`` tasks, and null keys (which never match) are
spread too. The result is the plain join's.

``joined_small`` is for the other common case, a side that is small because it is metadata: it is
broadcast only after its row count is checked, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by ``joined_small``.
BROADCAST_ROWS = 1_000_000
SALT = "__salt"


def hot_keys(df: DataFrame, key: str, support: float = 0.01) -> list:
    """Non-null values of ``key`` that may hold at least ``support`` of the rows (bounded list)."""
    found = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support).first()
    return [v for v in (found[0] or []) if v is not None]


def hot_keys_by_column(df: DataFrame, keys: list[str], support: float = 0.01) -> dict[str, list]:
    """``hot_keys`` of several key columns from one frequent-items pass over ``df``.

    Shares are taken over all rows, null keys included, so a column with many nulls reports only
    values that are hot among all rows.
    """
    found = df.select(*keys).stat.freqItems(list(keys), support).first()
    return {k: [v for v in (found[i] or []) if v is not None] for i, k in enumerate(keys)}


def skew_safe_join(big: DataFrame, keyed: DataFrame, key: str, how: str = "left", support: float = 0.01,
                   hot: list | None = None, salts: int | None = None) -> DataFrame:
    """``big JOIN keyed USING (key)`` for a ``keyed`` side with at most one row per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``hot`` may pass hot keys found earlier
    (for example once before an iterative loop). ``salts`` defaults to the session's parallelism.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(big, key, support)
    n = max(2, salts or big.sparkSession.sparkContext.defaultParallelism)
    k = F.col(key)
    is_hot = k.isin(*hot) if hot else F.lit(False)
    # A salt from the row's own values is the same when a lost task runs again; a row's position may not
    # be. Spark cannot hash maps.
    hashable = [c for c, kind in big.dtypes if "map<" not in kind]
    spread = F.pmod(F.xxhash64(*hashable), F.lit(n))
    salted_big = big.withColumn(SALT, F.when(is_hot | k.isNull(), spread).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0))).cast("array<int>")
    salted_keyed = keyed.withColumn(SALT, F.explode(copies))
    extra = [c for c in keyed.columns if c != key and c not in big.columns] if how in ("left", "inner") else []
    return salted_big.join(salted_keyed, [key, SALT], how).select(*big.columns, *extra)


def skew_safe_left_join(big: DataFrame, keyed: DataFrame, key: str, support: float = 0.01,
                        hot: list | None = None) -> DataFrame:
    """``big LEFT JOIN keyed USING (key)`` for a ``keyed`` side with at most one row per key."""
    return skew_safe_join(big, keyed, key, "left", support, hot=hot)


def joined_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join to a side expected to be small: broadcast it when it has at most ``max_rows`` rows."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
