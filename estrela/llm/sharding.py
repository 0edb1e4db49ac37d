"""Rendezvous hashing of record keys over weighted shards.

Every shard draws a number from the record's key and its own number, and the record goes to the
shard whose weighted draw is best. A new shard can only win records, never move one between two old
shards, so growing from n to n + 1 equal shards moves about 1 / (n + 1) of the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.operators.joins import joined_small
from estrela.session import checkpoint_root

# Rows that one task numbers at a time within a shard.
ROWS_PER_BLOCK = 100_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``; null keys share one shard.

    A shard's draw u is uniform in (0, 1), and its score is -ln(u) / weight: the least score falls
    on each shard in proportion to its weight. Shards of weight 0 get nothing.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights need at least one positive value and no negative one")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            u = (F.pmod(F.xxhash64(F.lit(shard), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
            draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], out: str = "shard") -> DataFrame:
    """``records`` with the column ``out``: each record's shard by its ``key``.

    No row moves between tasks. An existing column ``out`` is replaced. Repeated keys go to the same
    shard; an empty table stays empty.
    """
    return records.withColumn(out, shard_of(F.col(key), weights))


def number_slots(records: DataFrame, shard: str, key: str, out: str = "slot",
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``records`` with ``out``: a gapless number from 0 within each shard.

    A shard may hold any number of rows, so it is cut into blocks by a hash of the key. Rows are
    numbered within their block, and a table with one row per block says where each block starts.
    Rows that tie on ``key`` are numbered by all their columns. Pass narrow rows: they are stored.
    """
    checkpoint_root(records.sparkSession)
    rows = records.checkpoint()
    blocks = 1 + rows.count() // rows_per_block
    names = rows.columns
    placed = rows.withColumn("__block", F.pmod(F.xxhash64(F.lit("block"), *names), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(shard, "__block").count().select(
        shard, "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard, "__block").orderBy(key, *[c for c in names if c not in (shard, key)])
    numbered = placed.withColumn("__row", F.row_number().over(within) - 1)
    return joined_small(numbered, starts, [shard, "__block"]).select(
        *names, (F.col("__start") + F.col("__row")).alias(out))
