"""Ordered work over range partitions equals a per-group window or a plain-Python running sum."""

from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela.operators.running import in_order, later_minimum, running_sum


def _brute_force(rows):
    weights = defaultdict(int)
    for g, v, w in rows:
        weights[(g, v)] += w
    totals = defaultdict(int)
    for (g, _), w in weights.items():
        totals[g] += w
    out = []
    for g in totals:
        values = sorted((v for (gg, v) in weights if gg == g), key=lambda v: (v is not None, v))
        cum = 0
        for v in values:
            cum += weights[(g, v)]
            out.append((g, v, weights[(g, v)], cum, totals[g]))
    return sorted(out, key=repr)


def test_hot_group_with_ties_and_null_values(spark):
    # Made-up rows for the test: group 'hot' holds half the rows, amounts repeat, some are null.
    rows = [("hot" if i % 2 == 0 else f"g{i % 7}", None if i % 31 == 0 else float(i % 53), 1 + i % 3)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    for ranges in (1, 3, 40):
        got = sorted((tuple(r) for r in running_sum(df, "g", "v", "w", ranges=ranges).collect()), key=repr)
        assert got == _brute_force(rows)


def test_one_group_one_value(spark):
    df = spark.createDataFrame([("a", 2.5, 4), ("a", 2.5, 1)], "g string, v double, w long")
    got = [tuple(r) for r in running_sum(df, "g", "v", "w", out="cum", total="n", ranges=8).collect()]
    assert got == [("a", 2.5, 5, 5, 5)]


def _windowed(df):
    w = Window.partitionBy("g").orderBy("v")
    return df.select(
        "g", "v", "n", F.row_number().over(w).alias("position"), F.lag("v").over(w).alias("prev_v"),
        F.lag("n").over(w).alias("prev_n"), F.lead("v").over(w).isNotNull().alias("has_next"),
    )


def test_in_order_matches_a_window_with_a_hot_and_a_null_group(spark):
    # Made-up rows for the test: group 'hot' holds most rows, some rows have no group, counts can be null.
    rows = [("hot" if i % 3 else (None if i % 2 else f"g{i % 5}"), i * 10, None if i % 17 == 0 else i % 4)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v long, n long")
    expected = sorted((tuple(r) for r in _windowed(df).collect()), key=repr)
    for ranges in (1, 7, 50):
        got = in_order(df, "g", "v", carry=["v", "n"], ranges=ranges).select(
            "g", "v", "n", "position", "prev_v", "prev_n", "has_next"
        )
        assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


def test_in_order_without_carried_columns(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "g string, v long")
    got = sorted(tuple(r) for r in in_order(df, "g", "v", ranges=4).collect())
    assert got == [("a", 1, 1, True), ("a", 3, 2, False), ("b", 2, 1, False)]


def test_later_minimum_matches_a_scan_from_the_end(spark):
    # Made-up rows for the test: ids are dense in one burst and sparse elsewhere; some values are null.
    ids = list(range(0, 40)) + list(range(1000, 1003)) + [10**9 + i for i in range(0, 5000, 7)]
    rows = [(i, None if i % 13 == 0 else (i * 7919) % 1000) for i in ids]
    df = spark.createDataFrame(rows, "k long, v long")
    expected, best = {}, None
    for k, v in sorted(rows, reverse=True):
        expected[k] = best
        if v is not None:
            best = v if best is None else min(best, v)
    for ranges in (1, 5, 64):
        got = {r.k: r.m for r in later_minimum(df, "k", "v", out="m", ranges=ranges).collect()}
        assert got == expected
