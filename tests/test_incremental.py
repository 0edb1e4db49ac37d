"""Updating the warehouse in place against rebuilding it, on award rows made up for these tests and on whole tables."""

import pytest
from pyspark.sql import functions as F

from estrela import jobs
from estrela.plans import incremental, models, updates, warehouse
from estrela.sinks import tables

AWARD = ", ".join(f"{c} string" for c in models.AWARD_TEXT_COLUMNS)
GOLD = {"bolsistas": models.dim_holders, "calendario": models.dim_calendar, "fato_bolsa": models.fact_awards,
        "instituicoes": models.dim_institutions}


def award(row_id, award_id, holder, day, amount="10", name="universidade x"):
    return (row_id, "2023", "ufx", name, "p", award_id, holder, amount, day)


LANDED = [
    award("1", "A", "ana", "2023-01-01"), award("2", "A", "bia", "2023-01-05"), award("3", "B", "caio", "2023-01-09"),
    award("4", "B", "", "2023-01-09"), award("5", "C", "davi", None), award("5", "C", "davi", None), award(None, "D", "eva", "2023-01-03"),
]
FEED = [
    (1, *award("1", "A", "zoe", "2023-01-02")),  # the holder and the first day leave
    (2, *award("3", "B", None, "2023-01-09")),  # the award's only name leaves
    (3, *award("5", "C", "davi", None)),  # one row in place of two equal ones
    (4, *award("6", "E", "abel", "2023-01-20", name="instituto y")),  # all new
    (5, *award("2", "A", "bia", "2023-01-05")),  # changes nothing
    (6, *award("7", "A", "x", "2023-02-30")),  # does not cast
]


def feed_of(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], f"update_id bigint, {AWARD}, received_at timestamp")


def assert_up_to_date(spark, silver):
    """The published tables are what a rebuild from ``silver`` gives."""
    for name, model in {"silver": lambda s: s, **GOLD}.items():
        table = spark.table("silver.silver_bolsas_concedidas" if name == "silver" else f"gold.{name}")
        assert incremental.signed_difference(model(silver).select(*table.columns), table).collect() == [], name


@pytest.fixture
def built(spark):
    landed = spark.createDataFrame(LANDED, AWARD)
    warehouse.build_warehouse(spark, landed)
    return models.silver_awards(models.load_bronze(landed))


def test_gold_follows_what_leaves_and_comes(spark, built):
    report = {r.table_name: tuple(r)[1:] for r in incremental.update_warehouse(spark, feed_of(spark, FEED)).collect()}
    # Row 3 changes nothing but its holder, and of the two equal rows 5 one goes.
    assert report == {"silver_bolsas_concedidas": (7, 3, 3), "fato_bolsa": (7, 2, 2), "bolsistas": (4, 2, 2),
                      "instituicoes": (6, 0, 1), "calendario": (19, 1, 11)}
    assert_up_to_date(spark, updates.apply_updates(built, updates.latest_valid(feed_of(spark, FEED))))
    assert [r.update_id for r in spark.table("ops.award_updates_quarantine").where("update_id = 6").collect()] == [6]


def test_updates_that_come_again_change_nothing(spark, built):
    incremental.update_warehouse(spark, feed_of(spark, FEED))
    late = [(0, *award("1", "A", "late", "2020-01-01"))]
    again = incremental.update_warehouse(spark, feed_of(spark, FEED[::-1] + FEED + late))
    assert {(r.removed, r.added) for r in again.collect()} == {(0, 0)}
    assert_up_to_date(spark, updates.apply_updates(built, updates.latest_valid(feed_of(spark, FEED))))


def test_batches_add_up(spark, built):
    for row in FEED:
        incremental.update_warehouse(spark, feed_of(spark, [row]))
    assert_up_to_date(spark, updates.apply_updates(built, updates.latest_valid(feed_of(spark, FEED))))


def test_an_interrupted_swap_is_finished(spark, built, monkeypatch):
    publish, done = tables.publish_version, []

    def fail_later(session, version):
        if len(done) == 3 and version.layer != "ops":
            raise RuntimeError("the job dies here")
        done.append(version)
        return publish(session, version)

    monkeypatch.setattr(tables, "publish_version", fail_later)
    with pytest.raises(RuntimeError, match="dies here"):
        incremental.update_warehouse(spark, feed_of(spark, FEED))
    monkeypatch.setattr(tables, "publish_version", publish)
    again = incremental.update_warehouse(spark, feed_of(spark, FEED))
    assert {(r.removed, r.added) for r in again.collect()} == {(0, 0)}
    assert_up_to_date(spark, updates.apply_updates(built, updates.latest_valid(feed_of(spark, FEED))))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_tables(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    report = {r.table_name: r for r in jobs.incremental_warehouse_run(spark, tables_dir).collect()}
    before = models.silver_awards(spark.read.parquet(f"{tables_dir}/award_bronze.parquet"))
    merged = updates.apply_updates(before, updates.latest_valid(spark.read.parquet(f"{tables_dir}/award_updates.parquet")))
    assert_up_to_date(spark, merged)
    for name, model in {"silver_bolsas_concedidas": lambda s: s, **GOLD}.items():
        old, new, r = model(before), model(merged), report[name]
        assert (r.rows, r.removed, r.added) == (new.count(), old.exceptAll(new).count(), new.exceptAll(old).count()), name
        assert old.count() - r.removed + r.added == r.rows
