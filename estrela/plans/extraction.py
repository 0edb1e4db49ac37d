"""Resumable extraction of paged records.

Record pages land in committed batches of a ``BatchLog``. Each batch also logs a marker row per landed
page, so a restart knows which pages are done, skips them without parsing them again, and continues
with the rest. The landed table is read from the log, each record once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from estrela.operators.dedup import keep_first
from estrela.operators.running import in_order
from estrela.session import checkpoint_base, checkpoint_root
from estrela.sources import portal
from estrela.streaming.batch_log import BATCH, BatchLog

LANDED_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("resource_id", StringType()),
    StructField("page_offset", LongType()),
    StructField("row_id", LongType()),
    StructField("record", MapType(StringType(), StringType())),
])


def extract_home(spark: SparkSession, name: str, source: str) -> str:
    digest = hashlib.sha1(f"v2|{source}".encode()).hexdigest()[:12]
    return f"{checkpoint_base(spark)}/extract/{name}-{digest}"


def _next_batch_id(log: BatchLog) -> int:
    last = log.committed().agg(F.max(BATCH).alias("m")).first()["m"]
    return 0 if last is None else int(last) + 1


def land_pages(routed: DataFrame, pages: DataFrame, home: str, pages_per_batch: int = 1024,
               stop_after_batches: int | None = None) -> BatchLog:
    """Land the records of datastore-routed resources, batch by batch, skipping responses already landed.

    A page fetched again since it landed is landed anew, and its latest response counts.

    Pages are numbered per resource in offset order; batch ``b`` lands pages ``b * pages_per_batch`` up
    to the next multiple, for every resource at once. A page whose latest response is an error fails
    the run before anything of it lands. ``stop_after_batches`` stops early, as an interrupted run would.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    log = BatchLog(spark, f"{home}/landed", LANDED_SCHEMA)
    resources = routed.where(F.col("route") == "datastore").select("resource_id").distinct()
    kept = portal.latest_pages(pages, keep_body=False).join(resources, "resource_id", "left_semi")
    done = log.read().where(F.col("row_id").isNull()).select("fetch_id")
    todo = kept.join(done, "fetch_id", "left_anti")
    ordered = in_order(todo.select("fetch_id", "resource_id", "page_offset", "ok"), "resource_id", "page_offset")
    planned = ordered.select(
        "fetch_id", "resource_id", "page_offset", "ok",
        F.floor((F.col("position") - 1) / F.lit(pages_per_batch)).cast("long").alias("step"),
    ).checkpoint()
    failed = planned.where(~F.col("ok")).select("resource_id", "page_offset").first()
    if failed is not None:
        raise RuntimeError(
            f"latest response is an error for resource {failed['resource_id']} at offset {failed['page_offset']}"
        )
    last_step = planned.agg(F.max("step").alias("m")).first()["m"]
    if last_step is None:
        return log
    batch_id = _next_batch_id(log)
    for step in range(int(last_step) + 1):
        if stop_after_batches is not None and step >= stop_after_batches:
            break
        these = planned.where(F.col("step") == step).select("fetch_id", "resource_id", "page_offset")
        bodies = pages.select("fetch_id", "body").join(these, "fetch_id")
        records = portal.page_records(bodies).join(these, ["resource_id", "page_offset"]).select(
            "fetch_id", "resource_id", "page_offset", "row_id", "record")
        markers = these.select("fetch_id", "resource_id", "page_offset", F.lit(None).cast("long").alias("row_id"),
                               F.lit(None).cast("map<string,string>").alias("record"))
        log.append(batch_id, records.unionByName(markers))
        batch_id += 1
    return log


def landed_records(log: BatchLog) -> DataFrame:
    """Each record of the response landed last for its page; when pages overlap, from the larger offset."""
    landed = log.read()
    last = landed.where(F.col("row_id").isNull()).groupBy("resource_id", "page_offset").agg(
        F.max_by("fetch_id", BATCH).alias("fetch_id"))
    records = landed.where(F.col("row_id").isNotNull()).join(last.select("fetch_id"), "fetch_id", "left_semi")
    once = keep_first(records, ["resource_id", "row_id"], [F.col("page_offset").desc()])
    return once.select("resource_id", "row_id", "record")
