"""Tables kept current by merges: what is rewritten, earlier versions and merges that die, on rows made up here."""

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from estrela.sinks.bucketed import BucketedTable

SCHEMA = StructType().add("id", StringType()).add("n", LongType())


def replace(before, changes):
    return before.join(changes.select("id"), "id", "left_anti").unionByName(changes)


@pytest.fixture
def table(spark, tmp_path):
    made = BucketedTable(spark, str(tmp_path / "t"), SCHEMA, ["id"], buckets=16)
    made.create(spark.createDataFrame([(str(i), i) for i in range(200)] + [(None, -1), (None, -1)], SCHEMA))
    return made


def contents(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_merge_rewrites_only_its_buckets(spark, table):
    before, folders = contents(table.read()), table._current()
    assert len(before) == table.rows() == 202
    changes = spark.createDataFrame([("7", 700), ("new", 1)], SCHEMA)
    assert table.merge(changes, replace) <= 2
    changed = [b for b, now in table._current().items() if folders.get(b) != now]
    assert 1 <= len(changed) <= 2
    after = sorted([r for r in before if r[0] != "7"] + [("7", 700), ("new", 1)], key=repr)
    assert contents(table.read()) == after
    assert contents(table.read(version=0)) == before


def test_rows_can_leave_and_the_table_can_be_empty(spark, tmp_path):
    small = BucketedTable(spark, str(tmp_path / "s"), SCHEMA, ["id"], buckets=4)
    assert small.version() is None and small.read().count() == 0
    small.create(spark.createDataFrame([("a", 1)], SCHEMA))
    small.create(spark.createDataFrame([("ignored", 1)], SCHEMA))
    small.merge(spark.createDataFrame([("a", 0)], SCHEMA), lambda before, changes: before.join(changes, "id", "left_anti"))
    assert small.rows() == 0 and contents(small.read()) == []
    assert small.merge(spark.createDataFrame([], SCHEMA), replace) == 0
    assert contents(small.read(version=0)) == [("a", 1)]


def test_a_merge_that_dies_leaves_the_table_as_it_was(spark, table, monkeypatch):
    before = contents(table.read())
    changes = spark.createDataFrame([("7", 700)], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr("estrela.sinks.bucketed.MANIFEST", "no such type")
        with pytest.raises(Exception):
            table._write(changes, 1, [1])
    assert contents(table.read()) == before
    table.merge(changes, replace)
    assert ("7", 700) in contents(table.read())


def test_a_view_shows_the_current_rows(spark, table):
    spark.sql("CREATE SCHEMA IF NOT EXISTS ops")
    table.publish_view("ops", "made_up_view")
    assert contents(spark.table("ops.made_up_view")) == contents(table.read())
    table.merge(spark.createDataFrame([("7", 700)], SCHEMA), replace)
    table.publish_view("ops", "made_up_view")
    assert ("7", 700) in contents(spark.table("ops.made_up_view"))
    spark.sql("DROP VIEW ops.made_up_view")
