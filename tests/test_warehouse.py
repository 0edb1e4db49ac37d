"""The gold refresh publishes its tables in fixed order and stops at the first failed write."""

import pytest
from pyspark.sql import functions as F

from estrela.plans import models, warehouse
from estrela.session import read_table


def _version(spark, name):
    files = spark.table(".".join(name)).inputFiles()
    return {f.split("/v_")[1].split("/")[0] for f in files}


def test_a_failed_gold_write_keeps_it_and_later_tables(spark, sf001, monkeypatch):
    warehouse.build_warehouse(spark, read_table(spark, sf001, "award_bronze"))
    gold = [warehouse.GOLD_HOLDERS, warehouse.GOLD_CALENDAR, warehouse.GOLD_FACT, warehouse.GOLD_INSTITUTIONS]
    before = {name: _version(spark, name) for name in gold}

    def failing_calendar(silver):
        return silver.select(F.raise_error(F.lit("calendar step failed")).alias("data"))

    monkeypatch.setattr(models, "dim_calendar", failing_calendar)
    with pytest.raises(Exception, match="calendar step failed"):
        warehouse.refresh_gold(spark, spark.table(".".join(warehouse.SILVER)))
    after = {name: _version(spark, name) for name in gold}
    assert after[warehouse.GOLD_HOLDERS] != before[warehouse.GOLD_HOLDERS]
    for name in gold[1:]:
        assert after[name] == before[name]
    assert spark.table(".".join(warehouse.GOLD_FACT)).count() == spark.table(".".join(warehouse.SILVER)).count()


def test_gold_refresh_reports_tables_in_fixed_order(spark, sf001):
    warehouse.build_warehouse(spark, read_table(spark, sf001, "award_bronze"))
    written = warehouse.refresh_gold(spark, spark.table(".".join(warehouse.SILVER)))
    assert [(w.layer, w.table_name) for w in written] == [
        warehouse.GOLD_HOLDERS, warehouse.GOLD_CALENDAR, warehouse.GOLD_FACT, warehouse.GOLD_INSTITUTIONS
    ]
