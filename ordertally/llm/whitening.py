"""Whitening of embedding vectors from an exact integer covariance.

Entries become integers. Their products are summed by bits: each dimension's
values, less the smallest, are split into bit planes, and a plane's bits of 64
rows are packed into one word. The ones that two planes share, counted word by
word and weighted by the planes' powers of two, add up to the exact sum of
products. Every task sends one matrix, whose size depends on the dimensions
only. The covariance is centred as integers too; only its eigenvectors are
rounded to doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 16
_LARGEST = float(1 << 61)


@dataclass
class Whitening:
    """Fitted on ``n`` integer vectors with sums ``total``: components by column, their variances and shares."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x less the sums, exactly: the distance from the mean, n times enlarged."""
        near = np.array([t // self.n for t in self.total], np.int64)  # keeps the products small
        rest, moved = np.array([t - self.n * int(m) for t, m in zip(self.total, near)], object), x - near
        reach = (int(np.abs(moved).max(initial=0)) + 1) * self.n
        if reach < 1 << 62:
            return moved * self.n - rest.astype(np.int64)
        return moved.astype(object) * self.n - rest

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """The components' whitened coordinates of rows given by ``deviations``."""
        return (deviations / self.n).astype(np.float64) @ self.components / np.sqrt(self.variances)


def integer_vectors(column: pa.Array, size: int, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold ``size`` finite entries, and those as floor(scale * entry) + offset."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    rows = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = entries.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(np.clip(values[finite] * scale, -_LARGEST, _LARGEST)).astype(np.int64) + offset


def sums_of_products(x: np.ndarray) -> np.ndarray:
    """The exact matrix of sums over rows of x[i] * x[j], as Python integers, from bit planes."""
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    widths = [max(int(top).bit_length(), 1) for top in shifted.max(axis=0)]
    bits = np.concatenate([np.arange(w) for w in widths]).astype(np.uint64)
    planes = np.zeros((len(bits), -(-len(x) // 64) * 8), np.uint8)
    dimension = np.repeat(np.arange(len(widths)), widths)
    packed = np.packbits(((shifted[:, dimension] >> bits) & np.uint64(1)).astype(bool), axis=0).T
    planes[:, :packed.shape[1]] = packed
    words = planes.view(np.uint64)
    shared = np.zeros((len(bits), len(bits)), np.int64)
    for k, plane in enumerate(words):
        shared[k, k:] = shared[k:, k] = np.bitwise_count(words[k:] & plane).sum(axis=1, dtype=np.int64)
    # Weighted counts fit into 64 bits unless values spread over more than 2 ** 23.
    kind = np.int64 if max(widths) <= 23 else object
    weights, first = np.array([1 << int(b) for b in bits], kind), np.cumsum([0, *widths[:-1]])
    products = np.add.reduceat(np.add.reduceat(shared.astype(kind) * weights * weights[:, None], first, 0), first, 1).astype(object)
    ones = np.add.reduceat(np.diag(shared).astype(kind) * weights, first).astype(object)
    least = least.astype(object)
    return products + np.outer(ones, least) + np.outer(least, ones) + len(x) * np.outer(least, least)


def fit(vectors: DataFrame, column: str, size: int, components: int, scale: int, offset: int) -> Whitening | None:
    """Fit the whitening on all usable vectors; None if there are none."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, count = np.zeros((size + 1, size + 1), object), [], 0
        for batch in batches:
            x = integer_vectors(batch.column(0), size, scale, offset)[1]
            held.append(np.column_stack([x, np.ones(len(x), np.int64)]))  # products with 1 give the sums and the count
            count += len(x)
            if count >= _BLOCK:
                total, held, count = total + sums_of_products(np.concatenate(held)), [], 0
        if count:
            total = total + sums_of_products(np.concatenate(held))
        rows = [[Decimal(int(v)) for v in row] for row in total]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size + 1), pa.int32()), pa.array(rows, pa.list_(pa.decimal128(38, 0)))], ["i", "products"])

    parts = vectors.select(column).mapInArrow(partial, "i int, products array<decimal(38,0)>")
    entries = parts.select("i", F.posexplode("products").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    products = np.zeros((size + 1, size + 1), object)
    for i, j, value in entries.collect():  # as many as the dimensions squared
        products[i, j] = int(value)
    n, total = products[size, size], products[:size, size]
    if not n:
        return None
    covariance = ((n * products[:size, :size] - np.outer(total, total)) / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    kept = [k for k in reversed(range(size)) if variances[k] > size * np.finfo(float).eps * variances[-1]][:components]
    return Whitening(n, total, axes[:, kept], variances[kept], variances[kept] / np.trace(covariance))


def identity_error(vectors: DataFrame, column: str, model: Whitening, scale: int, offset: int) -> float:
    """How far the covariance of the whitened vectors, measured on all of them, is from the identity at most."""
    size, width = len(model.total), len(model.variances) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = integer_vectors(batch.column(0), size, scale, offset)[1]
            y = np.column_stack([model.project(model.deviations(x)), np.ones(len(x))])
            total += y.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    parts = vectors.select(column).mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for place, value in parts.collect():  # a small matrix
        total[place] = value
    total = total.reshape(width, width) / model.n
    means = total[:-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(means, means) - np.eye(width - 1)).max(initial=0.0))


def whitened(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 32, scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and component, by falling variance from 1.

    An entry c counts as the integer floor(scale * c) + offset. Vectors that are
    null or hold null or non-finite entries are left out, and so are those of
    another length than most. Repeated rows count each. Components without
    variance have no coordinates, so a table of equal vectors, like an empty
    one, gives no rows. Returns the key, component, n (vectors fitted on),
    deviation (the exact squared distance from the mean, n * n times enlarged),
    whitened, explained (the component's share of all variance) and
    identity_error.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    model = common and fit(vectors, column, common["size"], components, scale, offset)
    if not model or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, width = identity_error(vectors, column, model, scale, offset), len(model.variances)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = integer_vectors(batch.column(1), len(model.total), scale, offset)
            away = model.deviations(x)
            exact = away if (float(np.abs(away).max(initial=0)) ** 2) * len(model.total) < 2.0 ** 62 else away.astype(object)
            squared = [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]
            each, many = np.repeat(np.arange(len(rows)), width), len(rows) * width
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(rows, width))),
                pa.array(np.tile(np.arange(1, width + 1), len(rows)), pa.int32()),
                pa.array(np.full(many, model.n), pa.int64()),
                pa.array(squared, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(model.project(away).ravel()),
                pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(many, error)),
            ], names)

    names = [part.split()[0] for part in schema.split(", ")]
    return vectors.select(key, column).mapInArrow(coordinates, schema)
