"""Approximate queries checked against exact answers within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from estrela import jobs
from estrela.plans import models


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_heavy_hitters_bounds(spark, tables):
    awards = spark.read.parquet(f"{tables}/award_bronze.parquet")
    n = awards.count()
    exact = {r.idbolsa: r["count"] for r in awards.where(F.col("idbolsa").isNotNull()).groupBy("idbolsa").count().collect()}
    got = {r.idbolsa: r.rows_estimate for r in jobs.heavy_hitter_award_ids(spark, tables).collect()}
    for key, c in exact.items():
        if c >= 0.02 * n:
            assert key in got
        if c < 0.01 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_quantiles_within_rank_error(spark, tables):
    silver = models.silver_awards(spark.read.parquet(f"{tables}/award_bronze.parquet"))
    values = sorted(r[0] for r in silver.select("valortotalprevisto").collect() if r[0] is not None)
    n = len(values)
    got = {r.q: r.value for r in jobs.approx_amount_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for q, v in got.items():
        target = math.ceil(q * n)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, "value must be present in the data"
        assert min(abs(p - target) for p in positions) <= 0.005 * n


def test_distinct_holders_within_five_percent(spark, tables):
    star = models.fact_with_institution(models.silver_awards(spark.read.parquet(f"{tables}/award_bronze.parquet")),
                                        ("bolsista",))
    exact = {
        r.sigla_instituicao: r.n
        for r in star.groupBy("sigla_instituicao").agg(
            F.countDistinct(F.when(F.col("raw_bolsista") != "", F.col("raw_bolsista"))).alias("n")
        ).collect()
    }
    got = {r.sigla_instituicao: r.holders_estimate for r in jobs.approx_distinct_holders_by_institution(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= math.ceil(0.05 * n), key
