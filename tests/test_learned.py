"""Learned queries judged on held-out data."""

import bisect

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from estrela.plans import anomalies, matching, models


def test_unusual_amounts_rank_first(spark, sf01):
    silver = models.silver_awards(spark.read.parquet(f"{sf01}/award_bronze.parquet"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    profile = anomalies.fit_amount_profile(silver.where(~held_out))
    # Made-up anomalies for the test: one held-out row in twenty gets a planned amount 80 times too large.
    planted = F.pmod(F.xxhash64("id", F.lit("plant")), F.lit(20)) == 0
    test = silver.where(held_out & F.col("valortotalprevisto").isNotNull()).withColumn("planted", planted).withColumn(
        "valortotalprevisto", F.when(F.col("planted"), F.col("valortotalprevisto") * 80).otherwise(
            F.col("valortotalprevisto")))
    scored = anomalies.score_amounts(test, profile).join(test.select("id", "planted"), "id")
    rows = scored.select("robust_z", "planted", "is_unusual").collect()
    planted_z = [r.robust_z for r in rows if r.planted]
    normal_z = [r.robust_z for r in rows if not r.planted]
    assert planted_z and normal_z
    # Area under ROC by pairwise comparison of planted and normal rows. Planned amounts spread over about
    # two orders of magnitude within a programme, so an 80-fold jump is about three spreads away.
    normal_sorted = sorted(normal_z)
    wins = sum(bisect.bisect_left(normal_sorted, z) for z in planted_z)
    auc = wins / (len(planted_z) * len(normal_z))
    assert auc > 0.9
    caught = sum(1 for r in rows if r.planted and r.is_unusual) / len(planted_z)
    assert caught > 0.5


def test_match_model_on_held_out_ids(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/award_bronze.parquet")
    fitted = matching.fit_match_model(landed)
    assert fitted.holdout_auc > 0.95
    scored = matching.score_spellings(landed, fitted)
    folded_equal = scored.where(F.col("edit_similarity") == 1.0)
    assert folded_equal.where(~F.col("same_person")).count() == 0


def test_match_model_decides_near_misses(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/award_bronze.parquet")
    fitted = matching.fit_match_model(landed)
    # Made-up pairs for the test: typing slips of one name, and two unrelated names.
    pairs = spark.createDataFrame([
        ("x", "s1", "c1", "maria da silva santos", "maria silva santos"),
        ("x", "s2", "c1", "joao pereira lima", "joao pereira lmia"),
        ("x", "s3", "c1", "ana beatriz souza", "ana b souza"),
        ("x", "s4", "c1", "carlos alberto nunes", "fernanda rocha pinto"),
    ], "id_bolsa string, spelling string, canonical string, a string, b string")
    probability = vector_to_array(F.col("probability"))[1]
    scored = fitted.model.transform(matching.with_features(pairs)).select("spelling", probability.alias("p"))
    got = {r.spelling: r.p for r in scored.collect()}
    assert got["s1"] > 0.5 and got["s2"] > 0.5 and got["s3"] > 0.5
    assert got["s4"] < 0.5


def _within_rank(values, got, target_rank, slack):
    """``got`` is one of ``values`` at a 1-based rank within ``slack`` of ``target_rank``."""
    lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
    return lo <= hi and lo - slack <= target_rank <= hi + slack


def test_profile_levels_are_medians_and_mads_within_sketch_error(spark, sf01):
    silver = models.silver_awards(spark.read.parquet(f"{sf01}/award_bronze.parquet"))
    profile = anomalies.fit_amount_profile(silver)
    rows = anomalies._keyed(silver).where(F.col("x").isNotNull()).collect()
    for name, key, _ in anomalies.LEVELS:
        groups = {}
        for r in rows:
            groups.setdefault(r[key], []).append(r.x)
        got = {r[key]: r for r in profile[name].collect()}
        assert set(got) == set(groups)
        for k, xs in groups.items():
            xs.sort()
            n = len(xs)
            slack = n / anomalies.ACCURACY + 1
            p = got[k]
            assert p.n == n
            assert _within_rank(xs, p.median, (n + 1) // 2, slack), (name, k)
            deviations = sorted(abs(x - p.median) for x in xs)
            assert _within_rank(deviations, p.mad, (n + 1) // 2, slack), (name, k)


def test_one_more_row_hardly_changes_a_profile(spark):
    """Made-up amounts: a small group that differs from its programme, with more and more rows."""
    fields = "id string, id_bolsa string, programa string, instituicaoexecutora_sigla string, valortotalprevisto double"
    wide = [(f"w{i}", "a", "p", "x", 1000.0 + i) for i in range(400)]
    typical = []
    for n in (0, 28, 29, 30, 31, 3000):
        silver = spark.createDataFrame(wide + [(f"g{i}", "a", "p", "y", 9000.0 + i % 7) for i in range(n)], fields)
        asked = spark.createDataFrame([("q", "a", "p", "y", 9000.0)], fields)
        typical.append(anomalies.score_amounts(asked, anomalies.fit_amount_profile(silver)).first().typical_amount)
    assert typical == sorted(typical) and typical[0] < 1400 and typical[-1] > 8000
    assert max(b / a for a, b in zip(typical[1:4], typical[2:5])) < 1.05


def test_match_model_reads_the_awards_once(spark):
    # Made-up awards for the test: half of the rows share one placeholder id.
    names = ["Ana Souza", "ANA SOUZA", "Rui Lima Melo", "Eva da Costa", " ", None]
    rows = [("0" if i % 2 else str(i // 12), names[i % 6] and f"{names[i % 6]} {'abcdefgh'[i % 8]}".rstrip()) for i in range(600)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    landed = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(counted), "idbolsa string, bolsista string")
    compared = matching.compared_spellings(landed)
    scored = matching.score_compared(compared, matching.fit_on_spellings(compared)).collect()
    assert read.value == len(rows)
    assert {(r.id_bolsa, r.spelling) for r in scored} == {(i, n) for i, n in rows if n and n.strip()}
    assert len({(r.id_bolsa, r.canonical) for r in scored}) == len({r.id_bolsa for r in scored})
