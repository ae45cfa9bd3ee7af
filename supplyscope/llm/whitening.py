"""Whiten vectors by a shifted Cholesky QR factorisation.

The centred rows A stay where they are. Each pass sums the d x d Gram matrix of the
rows as orthogonalised so far, and its Cholesky factor gives the next triangular
solve. The first factors are taken from a slightly shifted matrix where it is close
to singular; later passes repair what the shift and rounding left. The product R of
all factors then holds the whole covariance, as A = Q R with orthonormal Q, and its
singular vectors are the components. Squared condition numbers never enter the result.

Only d x d matrices leave the tasks; they are summed by Spark.

Defined cases: rows whose vector is null, of another length than most, or holds a
null or non-finite entry take no part; repeated ids and null ids are rows like any
other; directions without variance are no components; no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .inner_product import matrix

#: Passes at most; three are enough unless directions lack variance.
PASSES = 8
ROWS_TOGETHER = 4_096


@dataclass
class Whitening:
    """``n`` rows with the per-dimension ``sums``; unit ``directions`` (one a column) by
    falling variance, ``total`` variance of all directions."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - mean; whole numbers are subtracted exactly before the division."""
        return (self.n * x - self.sums) / self.n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by forward substitution."""
    out = np.empty_like(rows)
    for k in range(len(upper)):
        out[:, k] = (rows[:, k] - out[:, :k] @ upper[:k, k]) / upper[k, k]
    return out


def cholesky_factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram, shifted as little as rounding demands."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 11 * len(gram) * np.finfo(float).eps * np.trace(gram))


def gram(vectors: DataFrame, prepared: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of q q' over all rows q = prepared(vector): one triangle from each task."""
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_TOGETHER):
                q = prepared(matrix(batch.column("vector").slice(k, ROWS_TOGETHER)))
                total += q.T @ q
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total[upper]], pa.list_(pa.float64()))], names=["cells"])

    cells = (vectors.select("vector").mapInArrow(partial, "cells array<double>").select(F.posexplode("cells").alias("cell", "x"))
             .groupBy("cell").agg(F.sum("x").alias("x")).collect())
    out = np.zeros((width, width))
    for cell in cells:
        out[upper[0][cell.cell], upper[1][cell.cell]] = out[upper[1][cell.cell], upper[0][cell.cell]] = cell.x
    return out


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit to all rows of (vector array<double>), which have one length and no nulls."""
    sums = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"), F.count("*").alias("n"))
            .orderBy("at").collect())  # one row for each dimension
    model = Whitening(sums[0].n if sums else 0, np.array([s.x for s in sums]), np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = model.centred(x)
        for factor in factors:
            rows = solved(rows, factor)
        return rows

    composed = np.eye(len(sums))
    for _ in range(PASSES if sums else 0):
        products = gram(vectors, orthogonalised, len(sums))
        if not products.any():
            return model
        if factors and np.abs(products @ products - products).max() < 1e-13 * len(sums):  # orthonormal, but for directions without variance
            composed = products @ composed
            break
        factors.append(cholesky_factor(products))
        composed = factors[-1] @ composed
    _, sizes, directions = np.linalg.svd(composed)
    total = float((sizes ** 2).sum()) / max(model.n, 1)
    real = np.flatnonzero(sizes > sizes[:1].max(initial=0) * len(sizes) * np.finfo(float).eps * 8)[:components]
    return Whitening(model.n, model.sums, directions[real].T, sizes[real] ** 2 / max(model.n, 1), total)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The columns vec_id and vector, and ``whitened``: one value for each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, ROWS_TOGETHER) for k in range(0, batch.num_rows, ROWS_TOGETHER)):
                values = model(matrix(part.column("vector")))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("vector"), lists], names=["vec_id", "vector", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<double>, whitened array<double>")


def distance_from_identity(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of (covariance of the whitened rows - identity)."""
    k = len(model.variances)
    return float(np.abs(gram(vectors, model, k) / model.n - np.eye(k)).max()) if k else 0.0


def whole_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with a usable ``embedding``, as doubles."""
    x = F.col("embedding").cast("array<double>")
    rows = table.where((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (width.n if width else 0))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all vectors, in steps of 1/64: one row for each
    vector and component, with the vector's squared distance from the mean (times n squared;
    null beyond the range of a long) and how far the whitened covariance is from the identity."""
    steps = whole_vectors(read(spark, data_dir, "embeddings")).withColumn("vector", F.transform("vector", lambda c: F.floor(64 * c).cast("double") + 1_000_000))
    model = fit_whitening(steps, components=32)
    error, n = distance_from_identity(steps, model), F.lit(model.n).cast("long")
    apart = F.zip_with("vector", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(n, x.cast("long")), s))
    deviation = F.aggregate(F.transform(apart, lambda d: F.try_multiply(d, d)), F.lit(0).cast("long"), F.try_add)
    shares = F.lit((model.variances / model.total).tolist()).cast("array<double>") if model.total else F.array().cast("array<double>")
    return (whiten(steps, model).withColumn("deviation", deviation).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
