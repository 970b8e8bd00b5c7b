"""Whitening of embeddings with exact statistics.

Entries become integers, so sums over the corpus do not depend on the order of rows.
The cross-products of all pairs of dimensions come from bit planes: the values of a
dimension, shifted to start at zero, are cut into their binary digits, and the digits of
64 rows at one place are packed into a word.  The bits that two words have in common,
weighted by their places, add up to the cross-product.  The driver gets only these sums,
whose number depends on the dimensions alone; it centres them as integers and finds the
principal components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from reelflow.llm.texts import read_table
from reelflow.storage import run_dir

#: Steps between one and the next whole number of an entry.
SCALE = 256
COMPONENTS = 4
#: Deviations are squared in two parts of this many bits, so that no sum overflows.
PART_BITS = 24


class Whitening(NamedTuple):
    """What the fit list says: its vectors, their sums, and per component a direction
    (a column, scaled to unit variance) and the part of the variance that it explains."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows (vec_id, x) whose vector is finite throughout, with its entries as whole numbers.

    Vectors of another length than the most frequent one (of two, the longer) are left out.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.filter(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size(vector) == F.lit(usual.size if usual else 0))
    return rows.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(vector)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sum over rows of x[i] * x[j] for every two columns, as Python integers."""
    low = x.min(axis=0)
    shifted = x - low
    bits = max(1, int(shifted.max()).bit_length())
    rows, columns = x.shape
    digits = (shifted.T[None] >> np.arange(bits)[:, None, None] & 1).astype(np.uint8)
    packed = np.packbits(digits.reshape(bits * columns, rows), axis=1)
    planes = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)
    common = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = common[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    place = np.array([1 << b for b in range(bits)], object if 2 * bits + rows.bit_length() > 62 else np.int64)
    common = common.astype(place.dtype)
    by_place = common.reshape(bits, columns, bits, columns)
    products = sum(place[b] * place[c] * by_place[b, :, c, :] for b in range(bits) for c in range(bits))
    sums = sum(place[b] * common.diagonal().reshape(bits, columns)[b] for b in range(bits)).astype(object)
    low = low.astype(object)
    return products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _sum_up(vectors: DataFrame, products, value: str) -> dict[tuple[int, int], int | float]:
    """Add up a matrix that ``products`` makes of each batch of rows; its upper half reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = total[i, j]
            exact = pa.array([Decimal(v) for v in values], pa.decimal128(38, 0)) if value != "double" else pa.array(values)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), exact], names=["i", "j", "value"])

    sums = vectors.select("x").mapInArrow(run, f"i long, j long, value {value}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r.i, r.j): r.value for r in sums.collect()}


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the principal components of distinct vectors in column x.

    Directions without variance, which cannot be scaled, are no components.  None
    without vectors.
    """

    def with_ones(x: np.ndarray) -> np.ndarray:  # the products with a column of ones are sums and row count
        return cross_products(np.hstack([x, np.ones((len(x), 1), np.int64)]))

    total = {key: int(value) for key, value in _sum_up(distinct, with_ones, "decimal(38,0)").items()}
    if not total:
        return None
    size = max(i for i, _ in total)
    n, sums = total[size, size], [total[i, size] for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / (n * n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(0.0, variances.max()) * size * np.finfo(float).eps]
    return Whitening(
        n, np.array(sums, np.int64), directions[:, order] / np.sqrt(variances[order]), variances[order] / np.trace(covariance)
    )


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry, without sign, of the whitened vectors' covariance minus the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        white = (model.n * x - model.sums) / model.n @ model.directions
        return white.T @ white

    total = _sum_up(distinct, products, "double")
    return max((abs(value / model.n - (i == j)) for (i, j), value in total.items()), default=0.0)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project rows (vec_id, x) on the components: vec_id, component (from 1), deviation, whitened.

    ``deviation`` is the squared distance from the mean, times the square of the number of
    fitted vectors: an exact whole number, as a decimal.
    """
    k = model.directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = model.n * _matrix(batch) - model.sums
            high, low = np.abs(centred) >> PART_BITS, np.abs(centred) & ((1 << PART_BITS) - 1)
            parts = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                 *[pa.array(np.repeat(part, k)) for part in parts],
                 pa.array((centred / model.n @ model.directions).ravel())],
                names=["vec_id", "component", "high", "middle", "low", "whitened"],
            )

    schema = T.StructType([T.StructField("vec_id", vectors.schema["vec_id"].dataType), T.StructField("component", T.IntegerType())])
    for part in ("high", "middle", "low"):
        schema.add(part, T.LongType())
    rows = vectors.mapInArrow(run, schema.add("whitened", T.DoubleType()))
    deviation = f"""cast(high * {1 << 2 * PART_BITS}BD + middle * {2 << PART_BITS}BD + low AS decimal(38,0)) AS deviation"""
    return rows.select("vec_id", "component", F.expr(deviation), "whitened")


def whiten_embeddings(
    embeddings: DataFrame, path: str, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Whiten embeddings along their first principal components.

    The components are fitted on each distinct vector once, so copies don't bend them.
    Returns vec_id, component, n (distinct vectors), deviation, whitened, explained (the
    component's part of the variance) and identity_error (how far the whitened vectors'
    covariance is from the identity), one row for each row and component.  Rows whose
    vector is null, empty, of unusual length or not finite are left out, other columns
    are ignored, and repeated rows stay.  Where all vectors are equal there is no
    component, so there are no rows.  ``path`` is a new folder on shared storage.
    """
    rows = usable_vectors(embeddings, vec_id, vector)
    rows.select("x").distinct().write.parquet(path)
    distinct = rows.sparkSession.read.schema("x array<long>").parquet(path)
    model = fit(distinct, components)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0))
    explained = F.element_at(F.array(*map(F.lit, map(float, model.explained))), F.col("component")) if len(model.explained) else F.lit(None)
    return whiten(rows, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.cast("double").alias("explained"), F.lit(identity_error(distinct, model)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first four whitened components."""
    white = whiten_embeddings(read_table(spark, folder, "embeddings"), run_dir(spark, "distinct_vectors"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
