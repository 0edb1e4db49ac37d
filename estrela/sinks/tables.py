"""Catalogue tables that are replaced whole, views over them, and row-count audits.

A refresh writes the new rows to a fresh versioned folder and registers them as a staging table.
Only after that write succeeds is the old table swapped out, so a failed query leaves the previous
table readable. Tables are external (``LOCATION`` under the storage root), which keeps the swap a
catalogue operation and lets a new session re-register outputs written by an earlier one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from estrela.session import storage_root

LAYERS = ("bronze", "raw", "silver", "gold")


@dataclass(frozen=True)
class Written:
    """What one refresh produced."""

    layer: str
    table_name: str
    rows: int
    path: str
    seconds: float = 0.0


def qualified(layer: str, table: str) -> str:
    return f"`{layer}`.`{table}`"


def ensure_layers(spark: SparkSession, layers=LAYERS, prefix: str = "") -> None:
    """Create the layer schemas if missing."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}`")


def table_exists(spark: SparkSession, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{table}")


def _swap_in(spark: SparkSession, layer: str, table: str, staging: str) -> None:
    """Replace ``layer.table`` by ``layer.staging``; the old table stays until the new one is in place."""
    if table_exists(spark, layer, table):
        retired = f"{table}__retired_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {qualified(layer, table)} RENAME TO {qualified(layer, retired)}")
        try:
            spark.sql(f"ALTER TABLE {qualified(layer, staging)} RENAME TO {qualified(layer, table)}")
        except Exception:
            spark.sql(f"ALTER TABLE {qualified(layer, retired)} RENAME TO {qualified(layer, table)}")
            raise
        spark.sql(f"DROP TABLE {qualified(layer, retired)}")
    else:
        spark.sql(f"ALTER TABLE {qualified(layer, staging)} RENAME TO {qualified(layer, table)}")


@dataclass(frozen=True)
class Version:
    """A new version of a table, written but not yet in the catalogue."""

    layer: str
    table_name: str
    path: str
    rows: int
    schema_ddl: str
    partition_by: tuple[str, ...]
    seconds: float


def write_version(
    df: DataFrame,
    layer: str,
    table: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> Version:
    """Write ``df`` to a fresh versioned folder; the catalogue is not touched."""
    spark = df.sparkSession
    started = time.perf_counter()
    base = (root or storage_root(spark)).rstrip("/")
    path = f"{base}/estrela/{layer}/{table}/v_{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Row counts come from the Parquet footers of the new version; no data is read again.
    rows = spark.read.schema(df.schema).parquet(path).count()
    return Version(layer, table, path, rows, df.schema.toDDL(), tuple(partition_by or ()),
                   time.perf_counter() - started)


def publish_version(spark: SparkSession, version: Version) -> Written:
    """Register ``version`` as a staging table and swap it in for its table."""
    started = time.perf_counter()
    layer, table = version.layer, version.table_name
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    partition_clause = f" PARTITIONED BY ({', '.join(version.partition_by)})" if version.partition_by else ""
    spark.sql(
        f"CREATE TABLE {qualified(layer, staging)} ({version.schema_ddl}) USING parquet"
        f"{partition_clause} LOCATION '{version.path}'"
    )
    if version.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {qualified(layer, staging)}")
    _swap_in(spark, layer, table, staging)
    return Written(layer, table, version.rows, version.path, version.seconds + time.perf_counter() - started)


def refresh_table(
    df: DataFrame,
    layer: str,
    table: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> Written:
    """Write ``df`` as a new version of ``layer.table`` and swap it in; returns the rows written."""
    return publish_version(df.sparkSession, write_version(df, layer, table, root, partition_by))


# Versions that a run has written and is about to swap in, so that a later run can finish the swap.
PENDING = ("ops", "pending_versions")
PENDING_SCHEMA = "layer string, table_name string, path string, rows bigint, schema_ddl string"


def publish_together(spark: SparkSession, versions: list[Version]) -> list[Written]:
    """Swap in several unpartitioned versions that belong together.

    The list is stored first. If the job dies between two swaps, ``finish_publishing`` swaps in the rest, so
    tables that must agree (silver and the record of applied updates, or silver and gold) never stay apart.
    """
    ensure_layers(spark, [PENDING[0]])
    rows = [(v.layer, v.table_name, v.path, v.rows, v.schema_ddl) for v in versions]
    refresh_table(spark.createDataFrame(rows, PENDING_SCHEMA).coalesce(1), *PENDING)
    written = [publish_version(spark, v) for v in versions]
    spark.sql(f"DROP TABLE {qualified(*PENDING)}")
    return written


def finish_publishing(spark: SparkSession) -> list[Written]:
    """Swap in what an interrupted ``publish_together`` left behind; usually nothing."""
    if not (spark.catalog.databaseExists(PENDING[0]) and table_exists(spark, *PENDING)):
        return []
    rows = spark.table(".".join(PENDING)).collect()
    return publish_together(spark, [Version(r.layer, r.table_name, r.path, r.rows, r.schema_ddl, (), 0.0) for r in rows])


def register_external(spark: SparkSession, layer: str, table: str, path: str) -> None:
    """Publish existing Parquet data at ``path`` as ``layer.table`` without copying it."""
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {qualified(layer, staging)} USING parquet LOCATION '{path}'")
    _swap_in(spark, layer, table, staging)


def publish_view(spark: SparkSession, layer: str, view: str, source_layer: str, source_table: str) -> DataFrame:
    """Create or replace a persistent view that passes every column of the source table through."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(layer, view)} AS "
        f"SELECT * FROM {qualified(source_layer, source_table)}"
    )
    return spark.table(f"{layer}.{view}")


def catalogue_objects(spark: SparkSession, layers=LAYERS) -> DataFrame:
    """One row per table or view in the layer schemas: layer, table_name, kind, column_count."""
    rows = []
    for layer in layers:
        if not spark.catalog.databaseExists(layer):
            continue
        for t in spark.catalog.listTables(layer):
            if t.isTemporary or "__staging_" in t.name or "__retired_" in t.name:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            columns = len(spark.table(f"{layer}.{t.name}").columns)
            rows.append((layer, t.name, kind, columns))
    return spark.createDataFrame(rows, "layer string, table_name string, kind string, column_count int")
