"""Streams over the update feed and page responses: batch boundaries and restarts change nothing."""

import glob
import json
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela import jobs
from estrela.plans import models, sql, updates, warehouse
from estrela.streaming import feeds
from tests.compare import assert_same, duck


def split_feed(spark, source, parts, order_by):
    """A fresh folder and the table cut into ``parts`` frames by ``order_by``, to be written as files."""
    folder = tempfile.mkdtemp(prefix="feed-")
    df = spark.read.parquet(source)
    bucket = F.floor(F.percent_rank().over(Window.orderBy(order_by)) * parts).cast("int")
    tagged = df.withColumn("_part", F.least(bucket, F.lit(parts - 1))).cache()
    frames = [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]
    return folder, frames


def write_part(frame, folder, name, i):
    """Land one part as a single Parquet file named like a delivered feed file."""
    staging = tempfile.mkdtemp(prefix="part-")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (produced,) = glob.glob(f"{staging}/out/part-*.parquet")
    shutil.copyfile(produced, f"{folder}/{name}-part{i}.parquet")


def test_daily_counts_survive_restart(spark, sf01):
    folder, frames = split_feed(spark, f"{sf01}/award_updates.parquet", 4, "update_id")
    schema = spark.read.parquet(f"{sf01}/award_updates.parquet").schema
    for i in range(2):
        write_part(frames[i], folder, "award_updates", i)
    feeds.daily_update_counts_stream(spark, folder, "award_updates-part*", schema, max_files_per_trigger=1)
    for i in range(2, 4):
        write_part(frames[i], folder, "award_updates", i)
    # The last part again, delivered as its own file: every update in it is a repeat.
    write_part(frames[3], folder, "award_updates", 9)
    got = feeds.daily_update_counts_stream(spark, folder, "award_updates-part*", schema, max_files_per_trigger=1)
    assert_same(got, duck(sf01), sql.load("daily_update_counts_stream"))


def test_page_ingest_latest_response_wins(spark, sf01):
    folder, frames = split_feed(spark, f"{sf01}/datastore_pages.parquet", 3, "fetched_at")
    schema = spark.read.parquet(f"{sf01}/datastore_pages.parquet").schema
    write_part(frames[0], folder, "datastore_pages", 0)
    feeds.stream_page_ingest(spark, folder, "datastore_pages-part*", schema, max_files_per_trigger=1)
    write_part(frames[1], folder, "datastore_pages", 1)
    write_part(frames[2], folder, "datastore_pages", 2)
    got = {(r.resource_id, r.row_id): r.record
           for r in feeds.stream_page_ingest(spark, folder, "datastore_pages-part*", schema).collect()}

    latest = {}
    for r in spark.read.parquet(f"{sf01}/datastore_pages.parquet").collect():
        key = (r.resource_id, r.page_offset)
        if key not in latest or (r.fetched_at, r.fetch_id) > latest[key][:2]:
            latest[key] = (r.fetched_at, r.fetch_id, r)
    expected = {}
    for (rid, offset), (_, _, r) in sorted(latest.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        try:
            doc = json.loads(r.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if r.http_status != 200 or doc.get("success") is not True:
            continue
        for rec in doc["result"]["records"]:
            expected[(rid, int(rec["_id"]))] = rec.get("valortotalprevisto")
    assert set(got) == set(expected)
    for key, amount in expected.items():
        assert got[key].get("valortotalprevisto") == amount


def test_a_table_stored_as_a_folder_streams_like_one_file(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/award_updates.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "award_updates.parquet"))
    whole, parts = (feeds.daily_update_counts_stream(spark, d, "award_updates.parquet", table.schema) for d in (sf001, str(tmp_path)))
    assert whole.count() > 0 and sorted(whole.collect()) == sorted(parts.collect())


def test_silver_is_current_after_every_batch(spark, sf001):
    """The feed arrives newest update first, so every later batch holds updates that must not win."""
    folder, frames = split_feed(spark, f"{sf001}/award_updates.parquet", 3, F.desc("update_id"))
    table = spark.read.parquet(f"{sf001}/award_updates.parquet")
    initial = models.silver_awards(spark.read.parquet(f"{sf001}/award_bronze.parquet"))
    seen = table.limit(0)
    for i, frame in enumerate(frames):
        write_part(frame, folder, "award_updates", i)
        seen = seen.unionByName(frame)
        got = feeds.stream_updates_to_silver(spark, folder, "award_updates-part*", table.schema, initial, buckets=8)
        expected = updates.apply_updates(initial, updates.latest_valid(seen))
        for current in (got, spark.table(".".join(feeds.SILVER_VIEW)).drop("update_id")):
            assert current.exceptAll(expected).count() == expected.exceptAll(current).count() == 0
        rejected = spark.table(".".join(feeds.REJECTED_VIEW))
        assert sorted(rejected.collect()) == sorted(updates.quarantine(seen).collect())


# Made-up responses: (fetch_id, page_offset, minute fetched, http_status, ids of the records)
RESPONSES = [
    [(1, 0, 1, 200, [1, 2]), (2, 2, 1, 200, [3, 4])],
    [(4, 0, 3, 200, [1, 5]), (4, 0, 3, 200, [1, 5])],  # record 2 is gone; delivered twice
    [(3, 0, 2, 200, [1, 2])],  # late: an earlier response than the one held
    [(6, 2, 5, 500, [])],  # the page's latest response failed
    [(5, 2, 4, 200, [3, 4])],  # late again: must not bring the records back
    [(7, 4, 6, 200, [5, 6]), (8, 2, 7, 200, [3])],  # record 5 is on two pages
]
CURRENT = [{1: 0, 2: 0, 3: 2, 4: 2}, {1: 0, 5: 0, 3: 2, 4: 2}, {1: 0, 5: 0, 3: 2, 4: 2}, {1: 0, 5: 0}, {1: 0, 5: 0},
           {1: 0, 5: 4, 6: 4, 3: 2}]


def test_page_records_are_current_after_every_batch(spark, sf001, tmp_path):
    schema = spark.read.parquet(f"{sf001}/datastore_pages.parquet").schema
    for i, (responses, expected) in enumerate(zip(RESPONSES, CURRENT)):
        rows = [(fetch_id, "r", offset, 2, minute, status, "application/json", json.dumps(
            {"success": status == 200, "result": {"records": [{"_id": r, "page": offset} for r in ids], "total": 9}}))
            for fetch_id, offset, minute, status, ids in responses]
        raw = spark.createDataFrame(rows, "fetch_id long, resource_id string, page_offset long, page_limit int, minute long, "
                                          "http_status int, content_type string, body string")
        write_part(raw.select(*[F.timestamp_seconds(F.col("minute") * 60).alias(f.name) if f.name == "fetched_at" else
                                F.col(f.name).cast(f.dataType) for f in schema.fields]), str(tmp_path), "pages", i)
        got = feeds.stream_page_ingest(spark, str(tmp_path), "pages-part*", schema)
        assert {r.row_id: int(r.record["page"]) for r in got.collect()} == expected, i


def test_gold_follows_the_stream_over_a_restart(spark, sf001):
    folder, frames = split_feed(spark, f"{sf001}/award_updates.parquet", 2, "received_at")
    schema = spark.read.parquet(f"{sf001}/award_updates.parquet").schema
    jobs.refresh_gold_layer(spark, sf001)
    updates.reset_ledger(spark)
    initial = models.silver_awards(spark.read.parquet(f"{sf001}/award_bronze.parquet"))
    seen = frames[0].limit(0)
    for i, frame in enumerate(frames):
        write_part(frame, folder, "award_updates", i)
        seen = seen.unionByName(frame)
        feeds.stream_updates_to_gold(spark, folder, "award_updates-part*", schema, build="test")
        merged = updates.apply_updates(initial, updates.latest_valid(seen))
        for table, model in ((warehouse.GOLD_FACT, models.fact_awards), (warehouse.GOLD_HOLDERS, models.dim_holders),
                             (warehouse.GOLD_INSTITUTIONS, models.dim_institutions), (warehouse.GOLD_CALENDAR, models.dim_calendar)):
            now, expected = spark.table(".".join(table)), model(merged)
            assert now.exceptAll(expected).count() == expected.exceptAll(now).count() == 0, table
