"""Holder identity clusters against a plain-Python union-find, and name folding against unicodedata."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from estrela import jobs
from estrela.functions.text import fold_name
from estrela.operators.components import connected_components
from estrela.plans import models


def python_fold(name):
    if name is None:
        return None
    s = " ".join(name.split())
    s = unicodedata.normalize("NFD", s)
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M")).lower()
    return s or None


def union_find_clusters(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_name = {}
    for node, name in pairs:
        if name in first_by_name:
            a, b = find(node), find(first_by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_name[name] = node
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    silver = models.silver_awards(spark.read.parquet(f"{tables}/award_bronze.parquet"))
    rows = silver.select("id_bolsa", "bolsista").collect()
    nodes = {r.id_bolsa for r in rows if r.id_bolsa is not None}
    pairs = [(r.id_bolsa, python_fold(r.bolsista)) for r in rows if r.id_bolsa is not None]
    expected = union_find_clusters([p for p in pairs if p[1]], nodes)
    got = {r.id_bolsa: r.cluster for r in jobs.holder_identity_clusters(spark, tables).collect()}
    assert got == expected


def test_chain_and_isolated_nodes(spark):
    # A long chain a1 - a2 - ... - a30 linked through consecutive shared values, plus an isolated node.
    edges = [(f"a{i:02d}", f"v{i}") for i in range(1, 31)] + [(f"a{i:02d}", f"v{i - 1}") for i in range(2, 31)]
    nodes = spark.createDataFrame([(f"a{i:02d}",) for i in range(1, 31)] + [("z",)], "node string")
    got = {r.node: r.cluster for r in connected_components(
        nodes, spark.createDataFrame(edges, "node string, via string")).collect()}
    assert all(got[f"a{i:02d}"] == "a01" for i in range(1, 31))
    assert got["z"] == "z"


def test_fold_name_matches_unicodedata(spark, sf01):
    names = [r[0] for r in spark.read.parquet(f"{sf01}/award_bronze.parquet").select("bolsista").distinct().collect()]
    # Made-up names for the test: decomposed accents, tabs, odd spacing and a ligature.
    names += ["  ÁLVARO\tde  São ", "Ǆemal", "ÅNGSTRÖM", " x y ", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.f for r in df.select("n", fold_name("n").alias("f")).collect()}
    for n in names:
        assert got[n] == python_fold(n), repr(n)
