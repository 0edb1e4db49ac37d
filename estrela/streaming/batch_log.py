"""An append-only log of micro-batches with exactly-once commits, for ``foreachBatch`` sinks.

Each micro-batch writes its rows to its own folder ``batch=<id>``, then writes a one-row marker
under ``_committed``. Readers only see batches that have a marker. A batch replayed after a failure
overwrites its own folder, so nothing is duplicated, and a batch that failed half-way is invisible.
The log lives next to the stream's checkpoint in the shared checkpoint folder, so the two always
agree and both survive executor and driver restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


class BatchLog:
    """Rows appended per micro-batch under ``base``, partitioned by batch id and optional columns."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    @property
    def _markers(self) -> str:
        return f"{self.base}/_committed"

    def committed(self) -> DataFrame:
        """Ids of committed batches (one small row per batch)."""
        try:
            return self.spark.read.schema(f"{BATCH} bigint").parquet(self._markers)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{BATCH} bigint")

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().where(F.col(BATCH) == batch_id).limit(1).count() > 0

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of ``batch_id`` (replacing a partial earlier attempt), then commit it."""
        data = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (
            data.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *self.partition_by)
            .parquet(self.base)
        )
        marker = self.spark.createDataFrame([(batch_id,)], f"{BATCH} bigint")
        marker.write.mode("append").parquet(self._markers)

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of committed batches, optionally only those with a batch id below ``before``."""
        full = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        try:
            rows = self.spark.read.schema(full).option("basePath", self.base).parquet(self.base)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        done = self.committed().distinct()
        if before is not None:
            done = done.where(F.col(BATCH) < before)
        return rows.join(done, BATCH, "left_semi")
