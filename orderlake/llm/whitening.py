"""Whiten embedding vectors with an exactly computed covariance.

Entries become integers. Each dimension's bits are packed across rows into 64-bit words, one
plane per bit; the number of common ones of two planes, weighted by their bits, sums to the
dimensions' cross-products. These are exact at any size and in any order, so the covariance is
centred in integers, and no digits are lost when the means are far larger than the spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize

PRODUCTS = "a int, b int, product decimal(38,0)"
ROWS_AT_ONCE = 8192  # rows whose planes are held at a time


@dataclass(frozen=True)
class Grid:
    """Entries as integers: floor(scale * entry) + offset, where the first part ends at +-2^50."""

    scale: int = 1024
    offset: int = 100_000

    def integers(self, vectors: pa.Array, dims: int) -> np.ndarray:
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, dims)
        return np.clip(np.floor(self.scale * values), -2.0 ** 50, 2.0 ** 50).astype("i8") + self.offset


def cross_products(rows: np.ndarray) -> list[list[int]]:
    """Sums over the rows of the product of every two columns, from bit planes.

    Columns are shifted by their least value first, so they need few planes; the shifts are put
    back exactly. Counts of planes are added by the weight of their bits.
    """
    n, dims = rows.shape
    low = rows.min(axis=0)
    shifted = (rows - low).astype("u8")
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((dims, bits, -(-n // 64) * 8), "u1")
    for bit in range(bits):
        ones = (shifted >> np.uint64(bit) & np.uint64(1)).astype("u1")
        planes[:, bit, :-(-n // 8)] = np.packbits(ones.T, axis=1)
    planes = planes.view("u8")
    by_weight = np.zeros((2 * bits - 1, dims, dims), "i8")
    for a in range(dims):
        for bit in range(bits):
            common = np.bitwise_count(planes[a:] & planes[a, bit]).sum(axis=2, dtype="i8")
            by_weight[bit:bit + bits, a, a:] += common.T
    sums = [int(s) for s in shifted.sum(axis=0, dtype="u8")]
    low = [int(v) for v in low]
    weighted = by_weight.tolist()
    out = []
    for a in range(dims):
        products = [sum(w[a][b] << k for k, w in enumerate(weighted)) for b in range(a, dims)]
        out.append([p + low[a] * sums[b] + low[b] * sums[a] + n * low[a] * low[b]
                    for b, p in enumerate(products, a)])
    return out


def _scatter(grid: Grid, dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = grid.integers(batch.column(0).slice(at, ROWS_AT_ONCE), dims)
                # A column of ones gives the sums and the number of rows as products.
                found = cross_products(np.column_stack([part, np.ones(len(part), "i8")]))
                total = found if total is None else [[x + y for x, y in zip(r, s)] for r, s in zip(total, found)]
        if total is not None:
            cells = [(a, b, Decimal(p)) for a, row in enumerate(total) for b, p in enumerate(row, a)]
            a, b, products = zip(*cells)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(products, pa.decimal128(38, 0))], ["a", "b", "product"])
    return scatter


@dataclass(frozen=True)
class Whitening:
    """Number of rows and sums of the fit, and the components: directions, variances and shares."""

    grid: Grid
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def complete_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has a finite entry in every dimension, and the number of dimensions.

    A vector shorter than the longest one lacks entries and is left out like one with nulls.
    """
    dims = rows.agg(F.max(F.size(column))).first()[0] or 0
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where((F.size(column) == dims) & finite), max(dims, 0)


def fit_whitening(vectors: DataFrame, dims: int, components: int, grid: Grid = Grid()) -> Whitening | None:
    """Leading components of the vectors' covariance. ``vectors`` has one column, without gaps.

    Tasks send one number per pair of dimensions. Without entries there is no fit. Components
    without variance cannot be scaled to one and are left out.
    """
    if not dims:
        return None
    rows = vectors.mapInArrow(_scatter(grid, dims), PRODUCTS).groupBy("a", "b").agg(F.sum("product")).collect()
    if not rows:
        return None
    product = {(a, b): int(p) for a, b, p in rows}
    n, sums = product[dims, dims], [product[a, dims] for a in range(dims)]
    covariance = np.empty((dims, dims))
    for a in range(dims):
        for b in range(a, dims):
            covariance[a, b] = covariance[b, a] = (n * product[a, b] - sums[a] * sums[b]) / n ** 2
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > dims * np.finfo("f8").eps * variances.max()]
    return Whitening(grid, n, np.array(sums, object), directions[:, order], variances[order],
                     variances[order] / np.trace(covariance))


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row the exact sum of (n * x - sums)^2 over the dimensions, null beyond 64 bits."""
    largest = max((abs(n * int(v) - int(s)) for v, s in (*zip(x.max(axis=0), sums), *zip(x.min(axis=0), sums))), default=0)
    if largest ** 2 * len(sums) < 2 ** 63:
        return ((n * x - sums.astype("i8")) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    return [v if v < 2 ** 63 else None for v in exact]


def _whiten(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    mean = np.array([s / model.n for s in model.sums])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = model.grid.integers(batch.column(1), len(mean))
                white = (x - mean) @ model.directions / np.sqrt(model.variances)
                width = white.shape[1]
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="i4") * width, white.ravel())
                deviation = pa.array(squared_deviations(x, model.n, model.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists],
                                                 ["vec_id", "deviation", "whitened"])
    return whiten


def identity_error(white: DataFrame, components: int) -> float:
    """How far the whitened vectors' covariance is from the identity, at most over its entries."""
    entry = [F.col("whitened")[k] for k in range(components)]
    means = white.agg(*[F.avg(e) for e in entry]).first()
    centred = [e - F.lit(m) for e, m in zip(entry, means)]
    errors = [F.abs(F.avg(centred[a] * centred[b]) - F.lit(float(a == b)))
              for a in range(components) for b in range(a, components)]
    return max(white.agg(*errors).first())


def whiten_vectors(table: DataFrame, components: int = 8, grid: Grid = Grid()) -> DataFrame:
    """Vectors projected on the leading components of their covariance, each scaled to variance 1.

    ``table`` has vec_id and embedding. Per row and component (from 1, by falling variance):
    vec_id, component, n (vectors fitted), deviation (sum over dimensions of (n * x - sums)^2,
    exact, null beyond 64 bits), whitened, explained (share of all variance) and identity_error
    (how far the whitened covariance is from the identity).

    Null vectors and vectors with null or non-finite entries are left out, in the fit as well.
    Repeated rows each count; a null vec_id stays null. Without vectors, or where all are equal,
    the result is empty.
    """
    spark = table.sparkSession
    id_type = table.schema["vec_id"].dataType.simpleString()
    whole, dims = complete_vectors(table.select("vec_id", "embedding"), "embedding")
    model = fit_whitening(whole.select("embedding"), dims, components, grid)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {id_type}, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    white = materialize(whole.mapInArrow(
        _whiten(model), f"vec_id {id_type}, deviation bigint, whitened array<double>"), "whitened")
    error = identity_error(white, len(model.variances))
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return each.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                       "deviation", "whitened", shares[F.col("k")].alias("explained"),
                       F.lit(error).alias("identity_error"))
