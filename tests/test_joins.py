"""The skew-safe left join gives the plain left join's rows, with hot and null keys split off."""

from pyspark.sql import functions as F

from estrela.operators.joins import hot_keys, hot_keys_by_column, skew_safe_join, skew_safe_left_join


def test_matches_plain_left_join_with_hot_and_null_keys(spark):
    # Made-up rows for the test: key 'hot' holds 40% of rows, 10% have no key, the rest spread.
    rows = [(i, "hot" if i % 10 < 4 else (None if i % 10 == 4 else f"k{i % 97}")) for i in range(5000)]
    big = spark.createDataFrame(rows, "n long, k string")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 97, 2)], "k string, v string")
    assert "hot" in hot_keys(big.where(F.col("k").isNotNull()), "k")
    got = sorted(tuple(r) for r in skew_safe_left_join(big, dim, "k").collect())
    expected = sorted(tuple(r) for r in big.join(dim, "k", "left").select("n", "k", "v").collect())
    assert got == expected
    assert len(got) == 5000


def test_no_hot_keys(spark):
    big = spark.createDataFrame([(i, f"k{i}") for i in range(300)], "n long, k string")
    dim = spark.createDataFrame([(f"k{i}", i * 2) for i in range(0, 300, 3)], "k string, v long")
    got = sorted(tuple(r) for r in skew_safe_left_join(big, dim, "k").collect())
    expected = sorted(tuple(r) for r in big.join(dim, "k", "left").select("n", "k", "v").collect())
    assert got == expected


def test_hot_keys_of_several_columns_in_one_pass(spark):
    # Made-up rows for the test: 'a' is hot in k1, 7 is hot in k2, and k2 is often null.
    rows = [("a" if i % 2 else f"x{i}", 7 if i % 3 == 0 else (None if i % 3 == 1 else i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k1 string, k2 long")
    hot = hot_keys_by_column(df, ["k1", "k2"], support=0.2)
    assert "a" in hot["k1"] and 7 in hot["k2"]
    assert None not in hot["k2"]


def test_salts_do_not_depend_on_row_order(spark):
    rows = spark.range(2_000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    keyed = spark.createDataFrame([(1, "x")], "k int, name string")
    joined = skew_safe_join(rows, keyed, "k", hot=[1], salts=8)
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "monotonically_increasing_id" not in plan and joined.count() == 2_000
