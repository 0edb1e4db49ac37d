"""Silver as it stood after each day of the update feed, kept in one table that holds every row once.

A row of silver stands from the day its update arrived until the day a greater update of its id arrives. Stored
with these two days, all versions together take the room of silver and its updates, not of one copy a day, and
any version is a filter. All days are worked out at once, by joins and groupings over rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.casts import lenient_cast
from estrela.operators.joins import skew_safe_join
from estrela.plans import models, updates
from estrela.session import checkpoint_root

VERSIONS = ("silver", "silver_bolsas_por_dia")


def utc_day(timestamp: str) -> Column:
    """A timestamp's UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def silver_versions(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Silver rows with ``valid_from`` (null: since the start) and ``valid_until`` (null: still there).

    Updates that do not cast, name no id or have no arrival time take no part. An update that arrives after a
    greater one of its id never holds. Each id's updates are reduced to one per day before they are ordered.
    """
    values = F.struct(*[lenient_cast(f.source, f.type).alias(f.target) for f in models.SILVER_FIELDS])
    daily = feed.where(F.col("_id").isNotNull() & F.col("received_at").isNotNull() & updates.is_valid()).groupBy(
        F.col("_id").alias("key"), utc_day("received_at").alias("valid_from")).agg(
        F.max("update_id").alias("update_id"), F.max_by(values, "update_id").alias("row"))
    by_day = Window.partitionBy("key").orderBy("valid_from")
    greatest = F.max("update_id").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    checkpoint_root(silver.sparkSession)
    held = daily.withColumn("greatest", greatest).where("greatest is null or update_id > greatest").withColumn(
        "valid_until", F.lead("valid_from").over(by_day)).checkpoint()
    replaced = held.where("greatest is null").select(F.col("key").alias("id"), F.col("valid_from").alias("valid_until"))
    landed = skew_safe_join(silver, replaced, "id").withColumn("valid_from", F.lit(None).cast("date"))
    return landed.select("valid_from", "valid_until", *models.SILVER_COLUMNS).unionByName(
        held.select("valid_from", "valid_until", "row.*"))


def silver_on(versions: DataFrame, day: datetime.date) -> DataFrame:
    """Silver as it stood at the end of ``day``."""
    stands = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))) & (
        F.col("valid_until").isNull() | (F.col("valid_until") > F.lit(day)))
    return versions.where(stands).select(*models.SILVER_COLUMNS)


def daily_changes(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """Per day on which any update arrived: ``rows`` of that day's silver, and whole rows ``removed`` and ``added``.

    Whole rows are compared as in a multiset, so an update that repeats the row it replaces changes nothing.
    """
    turns = versions.select("*", F.explode(F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("n")),
        F.struct(F.col("valid_until").alias("day"), F.lit(-1).alias("n")))).alias("turn")).where("turn.day is not null")
    net = turns.groupBy("turn.day", *models.SILVER_COLUMNS).agg(F.sum("turn.n").alias("n"))
    changes = net.groupBy("day").agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.sum(F.greatest("n", F.lit(0))).alias("added"))
    days = feed.where("received_at is not null").select(utc_day("received_at").alias("day")).distinct()
    start = versions.where("valid_from is null").count()
    # One row per day of the feed, so this window over all of them stays small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(changes, "day", "left").fillna(0, ["removed", "added"])
    return filled.select("day", (F.lit(start) + F.sum(F.col("added") - F.col("removed")).over(so_far)).alias("rows"), "removed", "added")
