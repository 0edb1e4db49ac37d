"""Table fingerprints against the same sum worked out row by row."""

import datetime as dt
import struct
from hashlib import md5

from pyspark.sql import functions as F

from estrela import jobs
from estrela.operators.fingerprint import fingerprint
from estrela.plans import warehouse


def by_hand(rows):
    total = 0
    for row in rows:
        text = ""
        for v in row:
            value = struct.pack(">d", v + 0.0).hex() if isinstance(v, float) else str(v)
            text += "-" if v is None else f"{len(value.encode())}:{value}"
        total += int(md5(text.encode()).hexdigest()[:15], 16)
    return len(rows), total % 2**60


def test_fingerprints_follow_the_content_only(spark):
    rows = [("a", None, 7, 1.5), ("é:", 0.0, -7, -2.25), ("é:", -0.0, -7, None), (None, None, None, None), ("", 1e300, 2**40, 0.1)] * 3
    df = spark.createDataFrame(rows, "s string, x double, n long, y double").withColumn("d", F.lit(dt.date(2024, 2, 29)))
    found = tuple(fingerprint(df).first())
    assert found == by_hand([(*r, dt.date(2024, 2, 29)) for r in rows])
    assert found == tuple(fingerprint(df.orderBy("n").repartition(5)).first())
    assert found != tuple(fingerprint(df.limit(14)).first())
    assert tuple(fingerprint(df.limit(0)).first()) == (0, 0)


def test_published_tables_are_as_made(spark, sf001):
    found = {(r.layer, r.table_name): (r.rows, r.fingerprint) for r in jobs.warehouse_fingerprints(spark, sf001).collect()}
    assert found[warehouse.BRONZE] == found[warehouse.RAW] and len(found) == 7
    for (layer, table), expected in found.items():
        assert expected == by_hand([tuple(r) for r in spark.table(f"{layer}.{table}").collect()]), table
    assert spark.table(".".join(warehouse.FINGERPRINTS)).where("not as_made").count() == 0


def test_a_changed_table_is_noticed(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/award_bronze.parquet")
    warehouse.build_warehouse(spark, landed)
    lacking = spark.table("gold.fato_bolsa").where("id != '5'")
    warehouse.refresh_table(lacking, *warehouse.GOLD_FACT)
    wrong = warehouse.fingerprint_warehouse(spark, landed).where("not as_made").collect()
    assert [r.table_name for r in wrong] == ["fato_bolsa"]
