"""A table that small merges keep current without rewriting it.

Rows lie in hash buckets of their key, each bucket in a folder of its own. A merge reads and rewrites only the
buckets that its keys fall in, then adds one small manifest file naming their new folders. Until that file is
there, readers see the table as it was. A merge that dies half-way leaves only files that nobody reads, and
earlier versions stay readable. There must be one writer at a time.

Merging ten keys into a table of 4,096 buckets rewrites at most ten of them, so choose the number of buckets by
the table's size: some hundred megabytes each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
MANIFEST = "version bigint, bucket int, folder string, rows bigint"


class BucketedTable:
    """Rows of ``schema`` under the folder ``base``, bucketed by the columns ``keys``.

    The number of buckets is part of the table: open it with the number it was created with.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, keys: list[str], buckets: int = 64):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets)).cast("int")

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.base}/manifest")
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST)

    def _current(self, version: int | None = None) -> dict[int, tuple[str, int]]:
        """Folder and rows of each bucket that holds any; at most ``buckets`` entries."""
        known = self._manifest()
        if version is not None:
            known = known.where(F.col("version") <= version)
        newest = known.groupBy(BUCKET).agg(F.max_by(F.struct("folder", "rows"), "version").alias("v"))
        return {r.bucket: (r.v.folder, r.v.rows) for r in newest.collect() if r.v.rows}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.base}/data/{f}" for f in sorted(folders)])

    def version(self) -> int | None:
        """The number of the last merge (0 after ``create``), or None where there is no table yet."""
        return self._manifest().agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The table now, or as it was after merge number ``version``."""
        return self._read([folder for folder, _ in self._current(version).values()])

    def rows(self) -> int:
        """Number of rows, without reading data."""
        return sum(n for _, n in self._current().values())

    def _write(self, rows: DataFrame, version: int, touched: list[int]) -> None:
        folder = uuid.uuid4().hex
        # Rebalancing gives a bucket one file, and one that a frequent key has filled several.
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        rows.select(*columns, self._bucket().alias(BUCKET)).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(
            f"{self.base}/data/{folder}")
        written = self.spark.read.schema(f"{BUCKET} int").parquet(f"{self.base}/data/{folder}") if touched else None
        counts = {r[BUCKET]: r["count"] for r in written.groupBy(BUCKET).count().collect()} if touched else {}
        entries = [(version, b, f"{folder}/{BUCKET}={b}", counts.get(b, 0)) for b in touched]
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.base}/manifest")

    def create(self, rows: DataFrame) -> None:
        """Store the first version; a table that is there already stays as it is."""
        if self.version() is None:
            self._write(rows, 0, list(range(self.buckets)))

    def merge(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Replace the buckets that ``changes`` fall in by ``apply(their rows, changes)``; returns how many.

        ``changes`` holds the key columns and is read more than once, so store it first if it is costly. ``apply``
        may only return rows whose keys lie in those buckets.
        """
        touched = sorted(r[0] for r in changes.select(self._bucket()).distinct().collect())
        if touched:
            current = self._current()
            before = self._read([current[b][0] for b in touched if b in current])
            self._write(apply(before, changes), (self.version() or 0) + 1, touched)
        return len(touched)

    def publish_view(self, layer: str, view: str) -> None:
        """Let ``layer.view`` show the table as it is now; the view is replaced in one step."""
        folders = sorted(folder for folder, _ in self._current().values())
        columns = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        source = f"parquet.`{self.base}/data/{{{','.join(folders)}}}`"
        if not folders:
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema.fields)
            columns, source = "*", f"(SELECT {empty}) WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{view}` AS SELECT {columns} FROM {source}")
