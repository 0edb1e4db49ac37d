"""Whitening of embeddings from exact integer statistics.

Entries become integers first, so sums and cross-products can be exact whatever the order of the rows.
Cross-products come from bit slices: every dimension is shifted to start at 0, its bit planes are packed
across rows into 64-bit words, and the product of two dimensions is the sum over their planes of
2^(p + q) times the number of rows that have both bits. The covariance is centred as integers and
rounded once, just before its eigenvectors are taken.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estrela.session import checkpoint_root

# Steps of the integer grid in a unit of an embedding's entries.
STEPS = 256
# Rows whose bit planes are multiplied at once.
BLOCK_ROWS = 4096
# Exact sums travel as digits of this many bits, so that Spark can add them up as longs.
DIGIT_BITS = 40
LARGEST_DECIMAL = 10**38

GRID = "__grid"


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is whole (not null, no null or non-finite entry), with its entries as integers."""
    def broken(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    whole = vectors.where(F.col(column).isNotNull() & ~F.exists(column, broken))
    return whole.withColumn(GRID, F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact product x'x of an integer matrix, as Python integers."""
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)  # also right where the difference needs the 64th bit
    bits = [int(v).bit_length() for v in shifted.max(0)]
    dimension = np.repeat(np.arange(len(bits)), bits)
    power = np.concatenate([np.arange(b) for b in bits]).astype(np.uint64)
    rows = np.zeros((len(power), -(-len(x) // 64) * 64), np.uint8)
    rows[:, :len(x)] = (shifted.T[dimension] >> power[:, None]) & np.uint64(1)
    planes = np.packbits(rows, axis=1).view(np.uint64)

    both = np.zeros((len(bits), len(bits)), object)
    weight = [1 << int(p) for p in power]
    for k in range(len(planes)):
        counts = np.bitwise_count(planes[k] & planes[k:]).sum(1, dtype=np.int64)
        # Planes of one dimension stand together, so a weighted bin count adds each dimension's up.
        if max(bits) * 2 + BLOCK_ROWS.bit_length() < 53:
            sums = np.bincount(dimension[k:], counts * 2.0 ** (power[k:].astype(int) + int(power[k])), len(bits)).astype(np.int64)
        else:
            sums = np.zeros(len(bits), object)
            np.add.at(sums, dimension[k:], np.array([int(c) * w * weight[k] for c, w in zip(counts, weight[k:])], object))
        # Planes before k were multiplied with it already: all but the pair (k, k) count from both sides.
        square = int(counts[0]) * weight[k] ** 2
        both[dimension[k]] += sums
        both[:, dimension[k]] += sums
        both[dimension[k], dimension[k]] -= square
    shift, total = low.astype(object), shifted.astype(object).sum(0) if max(bits, default=0) > 40 else shifted.sum(0).astype(object)
    return both + np.outer(shift, total) + np.outer(total, shift) + len(x) * np.outer(shift, shift)


@dataclass(frozen=True)
class Spread:
    """Exact statistics of the distinct integer vectors: their number, sums and cross-products."""

    n: int
    sums: list[int]
    products: np.ndarray

    def covariance(self) -> np.ndarray:
        """Centred as integers, each entry rounded once."""
        sums = np.array(self.sums, object)
        centred = self.n * self.products - np.outer(sums, sums)
        return np.array([[v / self.n**2 for v in row] for row in centred], float)


def measure_spread(points: DataFrame, dimensions: int) -> Spread:
    """``Spread`` of the distinct integer vectors in the column ``GRID``."""
    def digits(place: tuple[int, int], value: int) -> Iterator[tuple[int, int, int, int]]:
        sign, value, digit = (-1 if value < 0 else 1), abs(value), 0
        while value:
            yield *place, digit, sign * (value & (1 << DIGIT_BITS) - 1)
            value, digit = value >> DIGIT_BITS, digit + 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            x = _matrix(batch.column(0), dimensions)
            for at in range(0, len(x), BLOCK_ROWS):
                block = x[at:at + BLOCK_ROWS]
                n += len(block)
                sums += block.astype(object).sum(0) if np.abs(block.astype(float)).max() > 1 << 40 else block.sum(0).astype(object)
                products += cross_products(block)
        found = [*digits((-1, -1), n)]
        for i in range(dimensions):
            found += digits((-1, i), sums[i])
            for j in range(i, dimensions):
                found += digits((i, j), products[i, j])
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["i", "j", "digit", "value"])

    parts = points.select(GRID).mapInArrow(measure, "i long, j long, digit long, value long")
    values = {}
    for r in parts.groupBy("i", "j", "digit").agg(F.sum("value").alias("value")).collect():
        values[r.i, r.j] = values.get((r.i, r.j), 0) + (r.value << DIGIT_BITS * r.digit)
    products = np.array([[values.get((min(i, j), max(i, j)), 0) for j in range(dimensions)] for i in range(dimensions)], object)
    return Spread(values.get((-1, -1), 0), [values.get((-1, i), 0) for i in range(dimensions)], products)


@dataclass(frozen=True)
class Whitener:
    """The leading components of a ``Spread``. A component without variance has a scale of nan."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    scales: np.ndarray  # standard deviations along them
    explained: np.ndarray

    @classmethod
    def fit(cls, spread: Spread, components: int) -> Whitener:
        covariance = spread.covariance()
        values, vectors = np.linalg.eigh(covariance)
        first = np.argsort(-values, kind="stable")[:components]
        values, rounding = values[first], len(covariance) * np.finfo(float).eps * max(values.max(), 0)
        values = np.where(values > rounding, values, np.nan)
        return cls(spread.n, spread.sums, vectors[:, first], np.sqrt(values), np.nan_to_num(values / np.trace(covariance)))

    def whiten(self, x: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (x - centre) @ self.directions / self.scales

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean, times n squared, exactly."""
        sums = np.array(self.sums, object)
        reach = self.n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, self.sums))
        if reach**2 * len(sums) < 1 << 63:
            return ((self.n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
        return ((self.n * x.astype(object) - sums) ** 2).sum(1).tolist()


def identity_error(points: DataFrame, whitener: Whitener) -> float:
    """How far the covariance of the whitened ``points`` is from the identity, at most, in any entry."""
    usable = ~np.isnan(whitener.scales)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((usable.sum(), usable.sum()))
        for batch in batches:
            z = whitener.whiten(_matrix(batch.column(0), len(whitener.sums)))[:, usable]
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], ["place", "value"])

    sums = points.select(GRID).mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    covariance = np.array([r.value for r in sums.orderBy("place").collect()]) / whitener.n
    return float(np.abs(covariance - np.eye(usable.sum()).ravel()).max(initial=0))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, dimensions: int | None = None) -> DataFrame:
    """Each whole vector of ``vectors`` on the leading components of the distinct ones, one row for each component.

    Returned are the other columns of ``vectors`` with ``component`` (from 1, by falling variance), ``n`` (the
    number of distinct vectors), ``deviation`` (the squared distance from their mean, times n squared, exact;
    null beyond 38 digits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see there). Along a component without variance ``whitened`` is null.

    Left out are null vectors, those with null, infinite or NaN entries, and those that do not have
    ``dimensions`` entries; by default that is the commonest length, the greater one among equals.
    """
    spark = vectors.sparkSession
    points = on_grid(vectors, column)
    path = f"{checkpoint_root(spark)}/distinct-vectors-{uuid.uuid4()}"
    points.select(GRID).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    if dimensions is None:
        lengths = distinct.where(F.size(GRID) > 0).groupBy(F.size(GRID).alias("length")).count()
        commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
        dimensions = commonest["length"] if commonest else 0
    distinct = distinct.where(F.size(GRID) == dimensions)
    new = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    added = StructType.fromDDL(new)
    names = [c for c in vectors.columns if c != column and c not in added.names]
    schema = StructType([vectors.schema[c] for c in names] + added.fields)
    spread = measure_spread(distinct, dimensions)
    if not spread.n:
        return spark.createDataFrame([], schema)
    whitener = Whitener.fit(spread, components)
    error = identity_error(distinct, whitener)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(whitener.scales)
        for batch in batches:
            x = _matrix(batch.column(GRID), dimensions)
            rows = np.repeat(np.arange(len(x)), k)
            deviation = [Decimal(d) if d < LARGEST_DECIMAL else None for d in whitener.deviations(x)]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(rows)) for c in names),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), whitener.n)),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(whitener.whiten(x).ravel(), from_pandas=True),
                pa.array(np.tile(whitener.explained, len(x))),
                pa.array(np.full(len(rows), error))], schema.names)

    return points.where(F.size(GRID) == dimensions).select(*names, GRID).mapInArrow(project, schema)
