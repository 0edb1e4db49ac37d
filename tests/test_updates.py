"""The update feed on a few award rows made up for these tests, with results worked out by hand."""

import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from estrela.plans import models, updates, versions, warehouse

AWARD = "_id string, ano string, instituicaoexecutora_sigla string, instituicaoexecutora_nome string, programa string, " \
        "idbolsa string, bolsista string, valortotalprevisto string, datadisponibilizacao string"


def award(row_id, year, amount):
    return (row_id, year, "ufx", "universidade x", "p", "1", "ana", amount, "2024-05-01")


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([
        award("1", "2023", "10"), award("2", "2023", "20"), award("3", "2023", "30"), award("3", "2024", "31"),
        award(None, "2023", "5")], AWARD)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        (10, datetime(2025, 1, 31, 23, 59), *award("1", "2023", "10")),  # changes nothing
        (12, datetime(2025, 1, 5), *award("3", "2024", "300")),  # replaces two rows
        (11, datetime(2025, 3, 2), *award("3", "2022", "999")),  # late: a greater one is already there
        (13, datetime(2025, 3, 1), *award("2", "2024", "21")),
        (13, datetime(2025, 3, 1), *award("2", "2024", "21")),  # delivered twice
        (14, datetime(2025, 3, 9), *award("4", None, None)),  # a new row without values
        (15, datetime(2025, 4, 1), *award("1", "2O23", "1")),  # does not cast
    ]
    return spark.createDataFrame(rows, f"update_id bigint, received_at timestamp, {AWARD}")


def test_changes_hold_both_sides_of_what_the_merge_alters(landed, feed):
    silver = models.silver_awards(landed)
    latest = updates.latest_valid(feed)
    changes = updates.silver_changes(silver, latest)
    got = sorted((r.update_id, r.side, r.id, r.ano, r.valortotalprevisto) for r in changes.where("ano is not null").collect())
    assert got == [(12, "after", "3", 2024, 300.0), (12, "before", "3", 2023, 30.0), (12, "before", "3", 2024, 31.0),
                   (13, "after", "2", 2024, 21.0), (13, "before", "2", 2023, 20.0)]
    assert [(r.update_id, r.side) for r in changes.where("ano is null").collect()] == [(14, "after")]
    side = lambda name: changes.where(F.col("side") == name).select(*models.SILVER_COLUMNS)
    merged = updates.apply_updates(silver, latest)
    applied = silver.exceptAll(side("before")).unionByName(side("after"))
    assert merged.exceptAll(applied).count() == applied.exceptAll(merged).count() == 0


def test_totals_count_an_update_from_its_month_of_arrival(landed, feed):
    known = updates.totals_as_known(models.silver_awards(landed), feed)
    got = sorted(tuple(r) for r in known.fillna({"ano": -1}).collect())
    january = [(2023, 3, 35.0), (2024, 1, 300.0)]
    march = [(-1, 1, 0.0), (2023, 2, 15.0), (2024, 2, 321.0)]
    assert got == [(month, *row) for month, rows in
                   [("2025-01", january), ("2025-02", january), ("2025-03", march), ("2025-04", march)] for row in rows]


def test_an_empty_feed_changes_nothing(landed, feed):
    silver, none = models.silver_awards(landed), feed.where("false")
    assert updates.totals_as_known(silver, none).count() == 0
    assert updates.silver_changes(silver, updates.latest_valid(none)).count() == 0


def test_silver_refresh_reads_the_raw_view_and_keeps_the_old_table_on_a_bad_value(spark, landed, feed):
    warehouse.build_warehouse(spark, landed)
    updates.reset_ledger(spark)
    gold = spark.table(".".join(warehouse.GOLD_FACT)).inputFiles()
    updates.merge_into_silver(spark, feed)
    written = warehouse.refresh_silver(spark)
    table = ".".join(warehouse.SILVER)
    assert written.rows == spark.table(table).count() == 5
    assert spark.table(".".join(warehouse.GOLD_FACT)).inputFiles() == gold
    # The same updates apply again, as the refreshed table holds none of them.
    updates.merge_into_silver(spark, feed)
    assert spark.table(table).where("id = '3'").count() == 1

    warehouse.refresh_table(models.load_bronze(landed.withColumn("ano", F.lit("x"))), *warehouse.BRONZE)
    warehouse.publish_raw_view(spark)
    with pytest.raises(Exception, match="ano"):
        warehouse.refresh_silver(spark)
    assert spark.table(table).where("id = '3'").count() == 1


def test_every_day_s_silver_can_be_read(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/award_updates.parquet")
    silver = models.silver_awards(spark.read.parquet(f"{sf001}/award_bronze.parquet"))
    kept = versions.silver_versions(silver, feed).cache()
    days = sorted(r.day for r in feed.select(versions.utc_day("received_at").alias("day")).distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        arrived = feed.where(versions.utc_day("received_at") <= F.lit(day))
        expected, got = updates.apply_updates(silver, updates.latest_valid(arrived)), versions.silver_on(kept, day)
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
