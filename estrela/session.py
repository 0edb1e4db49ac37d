"""Session-level helpers: reading input tables, the shared storage root and the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables_dir``, spread over the cluster."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a small input at least one partition per core.

    A table stored as one Parquet row group is read by a single task, and every step after it would
    run on one core. Such an input is redistributed round-robin; an input that already has as many
    partitions as the cluster has cores (any large table) is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def storage_root(spark: SparkSession) -> str:
    """Root for tables this library writes: the session's warehouse folder, shared on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used. Stream checkpoints live
    directly under this base, so they are found again by a later session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return (configured or f"{storage_root(spark)}/_checkpoints").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder used by ``DataFrame.checkpoint``; set from ``checkpoint_base`` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_base(spark))
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet beside the checkpoints and read back, for results that several steps read.

    Unlike a checkpoint it is compressed, and later steps read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
