"""Bringing silver and all gold tables up to date with an update batch, without a rebuild.

The batch is reduced to signed row differences of silver: the rows that leave and those that come. Every
gold table follows from these and from its own present rows:

- the fact table is a projection of silver, so its differences are silver's;
- institutions are kept per source row id, and only ids in the batch are worked out again;
- a holder is the first name of an award id. A name that comes is compared with the present holder; only where
  the present holder's own name leaves are all names of that award id read again;
- the calendar spans the first to the last date. It grows with dates that come, and silver's dates are read
  again only if one on either end leaves.

Other rows are copied as they are. All tables are swapped in together with the record of applied updates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators.joins import skew_safe_join
from estrela.plans import models, updates, warehouse
from estrela.session import checkpoint_root
from estrela.sinks.tables import Version, ensure_layers, finish_publishing, publish_together, write_version

CHANGE = "__change"
REPORT = "table_name string, rows bigint, removed bigint, added bigint"


def signed_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each row that ``before`` and ``after`` do not hold equally often, with how many more ``after`` has in ``CHANGE``.

    Whole rows are compared, nulls equal to nulls.
    """
    both = before.withColumn(CHANGE, F.lit(-1)).unionByName(after.withColumn(CHANGE, F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def removed_and_added(difference: DataFrame) -> tuple[int, int]:
    r = difference.agg(F.sum(F.greatest(-F.col(CHANGE), F.lit(0))), F.sum(F.greatest(CHANGE, F.lit(0)))).first()
    return r[0] or 0, r[1] or 0


@dataclass(frozen=True)
class Part:
    """A new version of a table that replaces the rows of some keys, and what that changes."""

    table: DataFrame
    difference: DataFrame


def replace_keys(table: DataFrame, key: str, keys: DataFrame, rows: DataFrame) -> Part:
    """``table`` with ``rows`` in place of all it holds for ``keys`` (one row per key value)."""
    old = skew_safe_join(table, keys, key, "left_semi")
    kept = skew_safe_join(table, keys, key, "left_anti")
    return Part(kept.unionByName(rows), signed_difference(old, rows))


def update_holders(holders: DataFrame, difference: DataFrame, silver: DataFrame) -> Part:
    """The holder dimension after ``difference`` (of silver, see ``signed_difference``) has led to ``silver``."""
    names = difference.where("id_bolsa is not null and bolsista != ''").select("id_bolsa", "bolsista", CHANGE)
    leaving = names.where(F.col(CHANGE) < 0).select("id_bolsa", "bolsista").distinct()
    coming = names.where(F.col(CHANGE) > 0).select("id_bolsa", "bolsista").distinct()
    # One row per award id each, stored because several steps read them.
    reread = holders.join(leaving, ["id_bolsa", "bolsista"], "left_semi").select("id_bolsa").checkpoint()
    compared = coming.join(reread, "id_bolsa", "left_anti")
    present = holders.join(compared.select("id_bolsa").distinct(), "id_bolsa", "left_semi")
    fresh = models.dim_holders(present.unionByName(compared)).unionByName(
        models.dim_holders(skew_safe_join(silver, reread, "id_bolsa", "left_semi"))).checkpoint()
    # An award id may lose its last name, so the keys are not only those that have a holder now.
    return replace_keys(holders, "id_bolsa", reread.unionByName(fresh.select("id_bolsa")).distinct(), fresh)


def update_calendar(calendar: DataFrame, difference: DataFrame, silver: DataFrame) -> DataFrame | None:
    """The calendar after ``difference``, or None where it stays as it is."""
    day = F.col("data_disponibilizacao")
    first, last = calendar.agg(F.min("data"), F.max("data")).first()
    leaves, low, high = difference.agg(
        F.max((F.col(CHANGE) < 0) & day.isin(first, last)) if first else F.lit(False),
        F.min(F.when(F.col(CHANGE) > 0, day)), F.max(F.when(F.col(CHANGE) > 0, day))).first()
    if leaves:
        bounds = silver.agg(F.min(day), F.max(day)).first()
    else:
        bounds = min(filter(None, [first, low]), default=None), max(filter(None, [last, high]), default=None)
    if tuple(bounds) == (first, last):
        return None
    days = silver.sparkSession.createDataFrame([(b,) for b in bounds], "data_disponibilizacao date")
    return models.dim_calendar(days)


def update_warehouse(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Apply an update batch to the published silver and gold tables.

    One row per table: ``table_name``, its ``rows`` now, and how many were ``removed`` and ``added``. Updates
    applied before change nothing when they come again, and then no table is written. Bronze and raw stay as they are.
    """
    ensure_layers(spark, [updates.OPS_LAYER])
    finish_publishing(spark)
    checkpoint_root(spark)
    present = {t: spark.table(".".join(t)) for t in (
        warehouse.SILVER, warehouse.GOLD_FACT, warehouse.GOLD_HOLDERS, warehouse.GOLD_INSTITUTIONS, warehouse.GOLD_CALENDAR)}
    fresh = updates.fresh_updates(spark, feed)
    records = updates.record_versions(spark, feed, fresh)
    ids, rows = fresh.select("id"), fresh.select(*models.SILVER_COLUMNS)

    silver = replace_keys(present[warehouse.SILVER], "id", ids, rows)
    difference = silver.difference.checkpoint()
    changes = {warehouse.SILVER: difference}
    versions: dict[tuple[str, str], Version] = {}
    if not difference.isEmpty():
        versions[warehouse.SILVER] = write_version(silver.table, *warehouse.SILVER)
        merged = spark.read.schema(present[warehouse.SILVER].schema).parquet(versions[warehouse.SILVER].path)
        facts = difference.groupBy(*models.FACT_COLUMNS).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)
        gold = {
            warehouse.GOLD_FACT: Part(models.fact_awards(merged), facts),
            warehouse.GOLD_INSTITUTIONS: replace_keys(
                present[warehouse.GOLD_INSTITUTIONS], "id", ids, models.dim_institutions(rows)),
            warehouse.GOLD_HOLDERS: update_holders(present[warehouse.GOLD_HOLDERS], difference, merged),
        }
        calendar = update_calendar(present[warehouse.GOLD_CALENDAR], difference, merged)
        if calendar is not None:
            gold[warehouse.GOLD_CALENDAR] = Part(calendar, signed_difference(present[warehouse.GOLD_CALENDAR], calendar))
        for table, part in gold.items():
            versions[table] = write_version(part.table, *table)
            changes[table] = part.difference
    # Counted before the swap, while the tables still hold the earlier rows.
    report = [(t[1], versions[t].rows if t in versions else df.count(), *(removed_and_added(changes[t]) if t in changes else (0, 0)))
              for t, df in present.items()]
    publish_together(spark, [*versions.values(), *records])
    return spark.createDataFrame(report, REPORT)
