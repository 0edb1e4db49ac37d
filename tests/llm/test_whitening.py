"""Whitening against the same statistics computed directly."""

import math

import numpy as np
import pytest

from estrela.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def directly(vectors):
    """Grid points of the usable vectors, and number, sums and covariance of the distinct ones."""
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in vectors}
    distinct = sorted({tuple(v) for v in x.values()})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    return x, n, sums, covariance


def check(rows, vectors, components=4):
    x, n, sums, covariance = directly(vectors)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    assert len(rows) == len(vectors) * min(components, len(sums))
    for r in rows:
        c = r.component - 1
        assert r.n == n
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[c] / values.sum())
        assert r.identity_error < 1e-9
        expected = (np.array(x[r.vec_id]) - np.array(sums) / n) @ axes[:, c] / math.sqrt(values[c])
        sign = signs.setdefault(c, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)


def test_whitening_equals_the_direct_way(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.normal(size=6) * [1, 2, 3, 0.1, 5, 0.5]).tolist()) for i in range(200)]
    vectors += [(900, vectors[0][1]), (901, vectors[0][1])]  # copies count once
    odd = [(1000, None), (1001, [None] * 6), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1004, [1.0]), (1005, [])]
    docs = spark.createDataFrame([(i, v, "clash") for i, v in vectors + odd], SCHEMA).repartition(5)
    check(whitening.whiten(docs).collect(), vectors)


@pytest.mark.parametrize("reach", [1, 300, 2**35, 2**62])
def test_cross_products_are_exact(reach):
    x = np.random.default_rng(reach % 97).integers(-reach, reach, (131, 5))
    x[:, 2] = 7  # a dimension that never varies
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_vectors_without_spread(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in one] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]


def test_embeddings_are_whitened(spark, sf001):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    check(jobs.whiten_embeddings(spark, sf001).collect(), vectors)
