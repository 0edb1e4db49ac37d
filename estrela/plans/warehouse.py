"""Full and partial warehouse builds over the catalogue.

``build_warehouse`` rebuilds every layer in a fixed order and stops at the first failure. Silver is
written once and read back by the four gold models, so the landed text is parsed a single time.
Every table is replaced through a staging table (see ``estrela.sinks.tables``), so a failed step
leaves that table and all later ones with their previous contents. The four gold tables are
written concurrently and published in order.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators.fingerprint import fingerprint
from estrela.plans import models, updates
from estrela.sinks.tables import (
    Written,
    catalogue_objects,
    ensure_layers,
    publish_version,
    publish_view,
    refresh_table,
    write_version,
)

# Fixed catalogue names of the warehouse outputs.
BRONZE = ("bronze", "bolsas_de_cotas_concedidas")
RAW = ("raw", "raw_bolsas_concedidas")
SILVER = ("silver", "silver_bolsas_concedidas")
GOLD_HOLDERS = ("gold", "bolsistas")
GOLD_CALENDAR = ("gold", "calendario")
GOLD_FACT = ("gold", "fato_bolsa")
GOLD_INSTITUTIONS = ("gold", "instituicoes")

REPORT_SCHEMA = "layer string, table_name string, rows bigint"


def _report(spark: SparkSession, written: list[Written]) -> DataFrame:
    rows = [(w.layer, w.table_name, w.rows) for w in written]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def publish_raw_view(spark: SparkSession) -> DataFrame:
    """The raw layer's view over the bronze table: always shows the bronze table's current rows."""
    return publish_view(spark, RAW[0], RAW[1], BRONZE[0], BRONZE[1])


def refresh_silver(spark: SparkSession, root: str | None = None) -> Written:
    """Replace the silver table by what the raw view gives now; no other layer is touched.

    A value that does not cast fails the refresh and leaves the earlier silver table in place. The new
    table holds no updates, so the record of applied ones is cleared and they can be merged again.
    """
    ensure_layers(spark, ["silver"])
    written = refresh_table(models.silver_awards(spark.table(".".join(RAW))), *SILVER, root)
    updates.reset_ledger(spark)
    return written


def refresh_gold(spark: SparkSession, silver: DataFrame, root: str | None = None) -> list[Written]:
    """Rebuild the four gold tables from ``silver`` in fixed order, stopping at the first failure.

    The four tables only read silver, so their versions are written by concurrent Spark jobs of this
    session, which keeps the cluster busy while one job's last tasks finish. They are then swapped
    into the catalogue in the fixed order; at the first write that failed, that table and every
    later one keep their previous contents, as in a build that ran the steps one by one.
    """
    ensure_layers(spark, ["gold"])
    steps = [
        (GOLD_HOLDERS, models.dim_holders),
        (GOLD_CALENDAR, models.dim_calendar),
        (GOLD_FACT, models.fact_awards),
        (GOLD_INSTITUTIONS, models.dim_institutions),
    ]

    def write(step):
        (layer, table), model = step
        return write_version(model(silver), layer, table, root)

    written = []
    with ThreadPoolExecutor(max_workers=len(steps), thread_name_prefix="gold") as pool:
        versions = [pool.submit(write, step) for step in steps]
        for version in versions:
            written.append(publish_version(spark, version.result()))
    return written


def build_warehouse(spark: SparkSession, landed: DataFrame, root: str | None = None) -> list[Written]:
    """Rebuild bronze, raw, silver and gold from the landed award text; returns rows per table.

    The new silver holds no updates, so the record of applied ones is cleared.
    """
    ensure_layers(spark)
    written = [refresh_table(models.load_bronze(landed), *BRONZE, root)]
    started = time.perf_counter()
    raw = publish_raw_view(spark)
    written.append(Written(RAW[0], RAW[1], raw.count(), "", time.perf_counter() - started))
    written.append(refresh_table(models.silver_awards(raw), *SILVER, root))
    silver = spark.table(".".join(SILVER))
    if spark.catalog.tableExists(f"{updates.OPS_LAYER}.{updates.LEDGER_TABLE}"):
        updates.reset_ledger(spark)
    written.extend(refresh_gold(spark, silver, root))
    return written


def build_warehouse_report(spark: SparkSession, landed: DataFrame, root: str | None = None) -> DataFrame:
    """``build_warehouse`` as a DataFrame of (layer, table_name, rows)."""
    return _report(spark, build_warehouse(spark, landed, root))


def refresh_gold_report(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Rebuild only gold from the existing silver table; one row per gold table with rows written."""
    silver = spark.table(".".join(SILVER))
    written = refresh_gold(spark, silver, root)
    return spark.createDataFrame([(w.table_name, w.rows) for w in written], "table_name string, rows bigint")


def refresh_silver_report(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Rebuild only silver from the existing raw view; one row with the table's name and rows written."""
    written = refresh_silver(spark, root)
    return spark.createDataFrame([(written.table_name, written.rows)], "table_name string, rows bigint")


WAREHOUSE_OBJECTS = [BRONZE, RAW, SILVER, GOLD_FACT, GOLD_HOLDERS, GOLD_INSTITUTIONS, GOLD_CALENDAR]


def published_objects(spark: SparkSession) -> DataFrame:
    """The warehouse's objects as the catalogue holds them: layer, table_name, kind, column_count.

    Other tables that jobs keep in the same schemas are not part of the warehouse and are left out.
    """
    objects = catalogue_objects(spark)
    wanted = spark.createDataFrame(WAREHOUSE_OBJECTS, "layer string, table_name string")
    return objects.join(wanted, ["layer", "table_name"], "left_semi")


FINGERPRINTS = (updates.OPS_LAYER, "warehouse_fingerprints")


def fingerprint_warehouse(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Fingerprints of all warehouse tables as published, checked against what each was made from.

    The published tables are read back and compared with their models over the layer before. The audit table gets
    both fingerprints per table and whether they agree, and is returned.
    """
    silver = spark.table(".".join(SILVER))
    made = {
        BRONZE: models.load_bronze(landed), RAW: spark.table(".".join(BRONZE)), SILVER: models.silver_awards(spark.table(".".join(RAW))),
        GOLD_FACT: models.fact_awards(silver), GOLD_HOLDERS: models.dim_holders(silver),
        GOLD_INSTITUTIONS: models.dim_institutions(silver), GOLD_CALENDAR: models.dim_calendar(silver),
    }
    found = None
    for (layer, table), expected in made.items():
        published = fingerprint(spark.table(f"{layer}.{table}")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows", "fingerprint")
        both = published.crossJoin(fingerprint(expected).select(F.col("rows").alias("made_rows"), F.col("fingerprint").alias("made_fingerprint")))
        found = both if found is None else found.unionByName(both)
    ensure_layers(spark, [FINGERPRINTS[0]])
    agree = (F.col("fingerprint") == F.col("made_fingerprint")) & (F.col("rows") == F.col("made_rows"))
    refresh_table(found.withColumn("as_made", agree), *FINGERPRINTS)
    return spark.table(".".join(FINGERPRINTS))
