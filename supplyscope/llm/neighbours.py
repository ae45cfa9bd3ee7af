"""Approximate nearest neighbours by an inverted multi-index.

Each vector is cut into halves and each half is quantised to the nearest of a few
centroids, so a pair of centroids names a cell. A query walks the pairs in the
order of their summed distances, with a heap that always knows the next one,
until the cells it has passed hold enough vectors. It is then sent, once for each
left centroid, to the vectors of these cells; they are ranked exactly, and the best
of all cells win. How many vectors are enough depends on the data: vectors without
clusters, spread evenly over a sphere of many dimensions, need about half of all.

The centroids are fitted to a sample of ``sample_rows`` vectors; every vector is
indexed. A left centroid with many vectors is split into parts, each ranked by its
own task. Only the centroids and the sizes of the cells, bounded by their number,
reach the driver.

Defined cases: vectors that are null, zero, of another dimension than most, or
hold a null or non-finite component take no part; repeated ids are results of
their own, but a query never finds its own id; ties go to the smaller id; with
fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written
from .inner_product import best, matrix, once_each, top_k, usable_vectors

#: Vectors of a left centroid that one task ranks.
PART = 20_000


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows."""
    centroids = np.unique(rows, axis=0)
    centroids = centroids[np.linspace(0, len(centroids) - 1, min(count, len(centroids))).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(rows, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def cells_in_order(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Non-empty pairs of centroids by summed distance until they hold enough vectors."""
    by_left, by_right = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, passed, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        a, b = int(by_left[i]), int(by_right[j])
        if sizes[a, b]:
            passed.append((a, b))
            held += sizes[a, b]
        if j + 1 < len(by_right):
            heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_left):
            heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
    return passed


def _rank(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found = []
    if queries.num_rows and vectors.num_rows:
        v, v_id, right = matrix(vectors.column("vector")), vectors.column("vec_id").to_numpy(), vectors.column("right").to_numpy()
        for at in range(0, queries.num_rows, 128):
            part = queries.slice(at, 128)
            q, q_id = matrix(part.column("vector")), part.column("query_id").to_numpy()
            passed = np.frombuffer(b"".join(part.column("passed").to_pylist()), dtype=bool).reshape(len(q), -1)
            near = squared_distances(q, v)
            near[~passed[:, right] | (q_id[:, None] == v_id[None, :])] = np.inf
            kth = np.partition(near, min(k, near.shape[1]) - 1, axis=1)[:, min(k, near.shape[1]) - 1]
            i, j = np.nonzero((near <= kth[:, None] + 1e-9 * (1 + kth[:, None])) & np.isfinite(near))
            score = np.sqrt(((q[i] - v[j]) ** 2).sum(axis=1))
            top = best(q_id[i], v_id[j], -score, k)
            found.append((q_id[i][top], v_id[j][top], score[top]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.5, least: int = 4_000,
            centroids: int = 32, sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query.

    A query looks at ``share`` of all vectors, and at ``least`` of them at any rate.
    """
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return vectors.selectExpr("vec_id query_id", "0 rank", "vec_id", "0d score").limit(0)
    rows = matrix(sample.column("vector"))
    half = rows.shape[1] // 2
    books = fit_centroids(rows[:, :half], centroids), fit_centroids(rows[:, half:], centroids)

    def assign(batches):
        for batch in batches:
            v = matrix(batch.column("vector"))
            a, b = (squared_distances(x, book).argmin(axis=1) for x, book in zip((v[:, :half], v[:, half:]), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))], names=["vec_id", "vector", "left", "right"])

    indexed = written(vectors.select("vec_id", "vector").mapInArrow(assign, "vec_id long, vector array<double>, left int, right int"), "cells")
    sizes = np.zeros((centroids, centroids), dtype=np.int64)
    for r in indexed.groupBy("left", "right").count().collect():  # centroids squared at most
        sizes[r.left, r.right] = r["count"]
    parts = -(-sizes.sum(axis=1) // PART)
    enough = max(least, int(share * total)) + 1

    def walk(batches):
        for batch in batches:
            q = matrix(batch.column("vector"))
            left, right = squared_distances(q[:, :half], books[0]), squared_distances(q[:, half:], books[1])
            rows = []
            for i in range(len(q)):
                passed = np.zeros((centroids, centroids), dtype=bool)
                passed[tuple(zip(*cells_in_order(left[i], right[i], sizes, enough)))] = True
                rows += [(i, a, p, passed[a].tobytes()) for a in np.flatnonzero(passed.any(axis=1)).tolist() for p in range(parts[a])]
            at, a, p, passed = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at, pa.int32())) for c in ("query_id", "vector")), pa.array(a, pa.int32()),
                                              pa.array(p, pa.int32()), pa.array(passed, pa.binary())], names=["query_id", "vector", "left", "part", "passed"])

    asked = once_each(queries).mapInArrow(walk, "query_id long, vector array<double>, left int, part int, passed binary")
    parts_of = F.get(F.array(*map(F.lit, parts.tolist())), F.col("left"))
    dealt = indexed.withColumn("part", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), parts_of).cast("int"))
    found = asked.groupBy("left", "part").cogroup(dealt.groupBy("left", "part")).applyInArrow(lambda a, b: _rank(a, b, k), "query_id long, vec_id long, score double")
    return top_k(found, k, higher_first=False)


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = written(usable_vectors(read(spark, data_dir, "embeddings")).where(F.exists("vector", lambda x: x != 0)), "usable")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
