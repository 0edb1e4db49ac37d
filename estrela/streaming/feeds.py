"""Structured Streaming jobs over landed feeds (the award update feed and record-search responses).

Every job reads new files of a folder as a stream, and a ``foreachBatch`` sink brings the job's tables up to date
before the next batch starts, so a reader between two batches sees all that has arrived. Merges only ever move a
row to a later update (or a page to a later response), so batch boundaries, replays after a crash and repeated
deliveries change nothing. A stop and restart resumes from the stream checkpoint. ``run_available`` drains what
is there now (``availableNow``); a long-running deployment starts the same query with a processing-time trigger
instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType, TimestampType

from estrela.operators.dedup import keep_first
from estrela.operators.joins import skew_safe_join
from estrela.plans import incremental, models, updates
from estrela.session import checkpoint_base, checkpoint_root
from estrela.sinks.bucketed import BucketedTable
from estrela.sinks.tables import ensure_layers
from estrela.sources import portal
from estrela.streaming.batch_log import BatchLog


def stream_key(name: str, source_dir: str, pattern: str) -> str:
    """Stable name for a job's log and checkpoint, derived from the source it reads."""
    digest = hashlib.sha1(f"v2|{source_dir.rstrip('/')}|{pattern}".encode()).hexdigest()[:12]
    return f"{name}-{digest}"


def stream_paths(spark: SparkSession, name: str, source_dir: str, pattern: str) -> tuple[str, str]:
    """The job's tables and its stream checkpoint, side by side in the shared checkpoint folder."""
    home = f"{checkpoint_base(spark)}/streams/{stream_key(name, source_dir, pattern)}"
    return f"{home}/tables", f"{home}/offsets"


def read_stream(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``source_dir`` under the names that match ``pattern``, as a stream.

    A name may be a file, or a folder that holds a table's part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces a plain name is a pattern too; Spark takes a path without one for a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.queryName(name.replace("-", "_"))
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _utc_day(col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


# Daily update counts -------------------------------------------------------------------------------

UPDATE_DAYS_SCHEMA = StructType([
    StructField("update_id", LongType()), StructField("_id", StringType()), StructField("day", DateType()),
])


def update_day_log(spark: SparkSession, base: str) -> BatchLog:
    return BatchLog(spark, f"{base}/updates", UPDATE_DAYS_SCHEMA, partition_by=["day"])


def log_new_updates(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's updates not seen in earlier batches (one row per update_id)."""
    fresh = batch.dropDuplicates(["update_id"]).select("update_id", "_id", _utc_day("received_at").alias("day"))
    # The log lies in one folder per day, so only the days of this batch are read again.
    first, last = fresh.agg(F.min("day"), F.max("day")).first()
    earlier = log.read(before=batch_id).where(F.col("day").between(F.lit(first), F.lit(last))).select("day", "update_id")
    log.append(batch_id, fresh.join(earlier, ["day", "update_id"], "left_anti"))


def daily_counts(log: BatchLog) -> DataFrame:
    """Per arrival day: distinct updates and distinct non-null source row ids."""
    return log.read().groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"), F.countDistinct("_id").alias("source_ids")
    )


def daily_update_counts_stream(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    base, checkpoint = stream_paths(spark, "daily-update-counts", source_dir, pattern)
    log = update_day_log(spark, base)
    run_available(read_stream(spark, source_dir, pattern, schema, max_files_per_trigger),
                  lambda df, bid: log_new_updates(log, df, bid), checkpoint, "daily_update_counts")
    return daily_counts(log)


# Updates merged into silver --------------------------------------------------------------------------

REJECTED = StructType([StructField("update_id", LongType()), *[StructField(c, StringType()) for c in ("_id", "reason", "value")]])
SILVER_VIEW = ("silver", "silver_bolsas_atualizadas")
REJECTED_VIEW = (updates.OPS_LAYER, "rejected_stream_updates")


def take_newer_updates(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``rows`` with all of an id's rows replaced by its update in ``latest``, unless they came from a later one."""
    held = rows.where("update_id is not null").select("id", F.col("update_id").alias("held"))
    newer = latest.join(held, "id", "left").where("held is null or update_id > held").drop("held")
    return skew_safe_join(rows, newer.select("id"), "id", "left_anti").unionByName(newer)


def add_rejected(rejected: DataFrame, more: DataFrame) -> DataFrame:
    return rejected.unionByName(more).dropDuplicates(["update_id"])


def stream_updates_to_silver(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                             initial_silver: DataFrame, max_files_per_trigger: int | None = None,
                             buckets: int = 64) -> DataFrame:
    """Consume the update feed and merge every batch into silver; updates that do not cast are set aside.

    ``initial_silver`` is only read by the first run. The views ``SILVER_VIEW`` and ``REJECTED_VIEW`` show both
    tables after every batch. A batch rewrites the buckets of its own ids (see ``BucketedTable``).
    """
    base, checkpoint = stream_paths(spark, "updates-to-silver", source_dir, pattern)
    ensure_layers(spark, [SILVER_VIEW[0], REJECTED_VIEW[0]])
    checkpoint_root(spark)
    # The update that a row came from stands beside it, so that a merge needs no second table.
    landed = initial_silver.withColumn("update_id", F.lit(None).cast("bigint"))
    silver = BucketedTable(spark, f"{base}/silver", landed.schema, ["id"], buckets)
    silver.create(landed)
    rejected = BucketedTable(spark, f"{base}/rejected", REJECTED, ["update_id"], buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rejected.merge(updates.quarantine(batch).checkpoint(), add_rejected)
        silver.merge(updates.latest_valid(batch).checkpoint(), take_newer_updates)
        rejected.publish_view(*REJECTED_VIEW)
        silver.publish_view(*SILVER_VIEW)

    run_available(read_stream(spark, source_dir, pattern, schema, max_files_per_trigger), merge, checkpoint, "updates_to_silver")
    rejected.publish_view(*REJECTED_VIEW)
    silver.publish_view(*SILVER_VIEW)
    return silver.read().select(*models.SILVER_COLUMNS)


# Updates carried on to gold --------------------------------------------------------------------------

def stream_updates_to_gold(spark: SparkSession, source_dir: str, pattern: str, schema: StructType, build: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Consume the update feed and bring the published silver and all gold tables up to date after every batch.

    ``build`` names the warehouse build that the stream follows. Restarts with the same name resume; a warehouse
    that was rebuilt holds no updates, so give it a new name and the feed is read from its start.
    """
    _, checkpoint = stream_paths(spark, f"updates-to-gold-{build}", source_dir, pattern)
    run_available(read_stream(spark, source_dir, pattern, schema, max_files_per_trigger),
                  lambda batch, batch_id: incremental.update_warehouse(spark, batch), checkpoint, "updates_to_gold")


# Record-search responses -----------------------------------------------------------------------------

PAGE = ["resource_id", "page_offset"]
PAGE_RECORDS = StructType([
    StructField("resource_id", StringType()), StructField("page_offset", LongType()),
    StructField("fetched_at", TimestampType()), StructField("fetch_id", LongType()),
    StructField("row_id", LongType()), StructField("record", MapType(StringType(), StringType())),
])


def take_newer_pages(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``rows`` with all records of a page replaced by those of its response in ``latest``, if that is later.

    A page whose latest response failed or is empty keeps one row without a record, so that an earlier response
    that arrives afterwards does not bring records back.
    """
    response = F.struct("fetched_at", "fetch_id")
    held = rows.groupBy(*PAGE).agg(F.max(response).alias("held"))
    newer = latest.join(held, PAGE, "left").where(F.col("held").isNull() | (response > F.col("held"))).drop("held")
    pages = newer.select(*PAGE, "fetched_at", "fetch_id")
    records = pages.join(portal.page_records(newer.where("ok")).select(*PAGE, "row_id", "record"), PAGE, "left")
    return rows.join(pages, PAGE, "left_anti").unionByName(records)


def current_records(page_rows: DataFrame) -> DataFrame:
    """The records of all pages, once each; where pages overlap, from the page with the larger offset."""
    records = page_rows.where("row_id is not null")
    return keep_first(records, ["resource_id", "row_id"], [F.col("page_offset").desc()]).select("resource_id", "row_id", "record")


def page_table(spark: SparkSession, source_dir: str, pattern: str, buckets: int = 64) -> BucketedTable:
    """The records that ``stream_page_ingest`` keeps for this source, by page."""
    base, _ = stream_paths(spark, "page-ingest", source_dir, pattern)
    return BucketedTable(spark, f"{base}/records", PAGE_RECORDS, PAGE, buckets)


def stream_page_ingest(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume page responses and keep the records of each page's latest one, parsed once when it arrives.

    Responses that name no resource or offset belong to no page and are left out.
    """
    _, checkpoint = stream_paths(spark, "page-ingest", source_dir, pattern)
    table = page_table(spark, source_dir, pattern)
    checkpoint_root(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = portal.latest_pages(batch.dropna(subset=PAGE).dropDuplicates(["fetch_id"]))
        table.merge(latest.select(*PAGE, "fetched_at", "fetch_id", "ok", "body").checkpoint(), take_newer_pages)

    run_available(read_stream(spark, source_dir, pattern, schema, max_files_per_trigger), merge, checkpoint, "page_ingest")
    return current_records(table.read())
