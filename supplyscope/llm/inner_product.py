"""Exact top-k by inner product.

Vectors are turned by the singular vectors of the whole table's second moments,
so that their first coordinates carry most of every inner product, and cut into
blocks by descending length. A first pass scores each query against the longest
vectors and so learns a score that its k-th result reaches at least. Then a block
of queries meets a block of vectors only if the Cauchy-Schwarz bound on their
lengths can still reach that score; there, partial sums over the first
coordinates plus the product of the remaining lengths rule out most vectors, and
the rest are scored exactly in integers.

Defined cases: vectors that are null, of another dimension than most, or hold a
null or non-finite component take no part; repeated ids are results of their own,
but a query never finds a row with its own id; ties go to the smaller id; fewer
than k candidates are all returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

#: Vectors and queries in a block; coordinates of the partial sum.
BLOCK, QUERY_BLOCK, HEAD = 16_384, 2_048, 32
RESULT = "query_id long, vec_id long, score long"


def usable_vectors(table: DataFrame, scale: int | None = None) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is whole and finite, as doubles or
    as the integers floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    fine = F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = table.where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (width.n if width else 0))
    return rows if scale is None else rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double")))


def once_each(queries: DataFrame) -> DataFrame:
    """(query_id, vector): a repeated query is asked once."""
    return queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def second_moments(vectors: DataFrame) -> np.ndarray:
    """The sum of v v' over all rows: one small matrix from each task."""
    def partial(batches):
        total = 0
        for batch in batches:
            v = matrix(batch.column("vector"))
            total = total + v.T @ v
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "sums"])

    cells = (vectors.mapInArrow(partial, "row int, sums array<double>").select("row", F.posexplode("sums").alias("col", "x"))
             .groupBy("row", "col").agg(F.sum("x").alias("x")).orderBy("row", "col").collect())  # dimension x dimension
    n = int(np.sqrt(len(cells)))
    return np.array([c.x for c in cells]).reshape(n, n)


def best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    start = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < k]


def _scored(queries: pa.Table, vectors: pa.Table, turn: np.ndarray, k: int) -> pa.Table:
    """The k best of these vectors for each query that may still reach its floor."""
    found = []
    if queries.num_rows and vectors.num_rows:
        v, v_id = matrix(vectors.column("vector")), vectors.column("vec_id").to_numpy()
        length = np.sqrt((v * v).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        v, v_id, length = v[order], v_id[order], length[order]
        turned = v @ turn
        rest = np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1))
        for at in range(0, queries.num_rows, 256):
            part = queries.slice(at, 256)
            q, q_id, floor = matrix(part.column("vector")), part.column("query_id").to_numpy(), part.column("floor").to_numpy().copy()
            q_turned, q_length = q @ turn, np.sqrt((q * q).sum(axis=1))
            q_rest = np.sqrt((q_turned[:, HEAD:] ** 2).sum(axis=1))
            top = np.full((len(q), k), -np.inf)
            for a in range(0, len(v), 2_048):
                least = floor - 1e-6 * (1 + np.abs(floor))
                open_ = np.flatnonzero(q_length * length[a] >= least)
                if not len(open_):
                    break
                bound = q_turned[open_, :HEAD] @ turned[a : a + 2_048, :HEAD].T + q_rest[open_, None] * rest[None, a : a + 2_048]
                j = a + np.flatnonzero((bound >= least[open_, None]).any(axis=0))
                score = q[open_] @ v[j].T
                score[q_id[open_, None] == v_id[None, j]] = -np.inf
                top[open_] = np.partition(np.concatenate([top[open_], score], axis=1), -k, axis=1)[:, -k:]
                floor = np.maximum(floor, top.min(axis=1))
                x, y = np.nonzero((score >= floor[open_, None]) & np.isfinite(score))
                found.append((q_id[open_[x]], v_id[j[y]], score[x, y].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
    kept = best(*columns, k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c[kept]) for c in columns))))


def top_k(results: DataFrame, k: int, higher_first: bool = True) -> DataFrame:
    """Each query's k first results with their rank; partial lists of each task are merged."""
    key = F.struct((-F.col("score") if higher_first else F.col("score")).alias("s"), "vec_id", "score")
    lists = results.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(key)), 1, k).alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "b.vec_id", "b.score")


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) over integer vectors (vec_id, vector); both
    tables hold whole numbers that double precision represents exactly."""
    moments = second_moments(vectors)
    if not len(moments):
        return vectors.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score").limit(0)
    turn = np.linalg.svd(moments)[0]
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total = max(1, vectors.count())
    blocks = -(-total // BLOCK)
    rows = written(vectors.withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()), "vectors")
    asked = written(once_each(queries).withColumn("q_length", length), "queries")
    q_blocks = -(-max(1, asked.count()) // QUERY_BLOCK)
    asked = asked.withColumn("q_block", F.pmod(F.xxhash64("query_id"), F.lit(q_blocks)).cast("int"))
    longest = rows.groupBy("block").agg(F.max("length").alias("most"))

    def meet(pairs: DataFrame, q: DataFrame) -> DataFrame:
        """pairs: the (block, q_block) that meet."""
        anew = lambda *names: [F.col(n).alias(n) for n in names]  # both sides stem from the same tables
        left = q.join(pairs.select(*anew("block", "q_block")), "q_block").select("query_id", "vector", "floor", *anew("block", "q_block"))
        right = rows.join(pairs.select(*anew("block", "q_block")), "block").select("vec_id", "vector", *anew("block", "q_block"))
        return left.groupBy("block", "q_block").cogroup(right.groupBy("block", "q_block")).applyInArrow(lambda a, b: _scored(a, b, turn, k), RESULT)

    every = asked.select("q_block").distinct()
    start = written(meet(every.withColumn("block", F.lit(0)), asked.withColumn("floor", F.lit(float("-inf")))), "first_scores")
    reached = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(None)).cast("double").alias("floor"))
    asked = asked.join(reached, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    need = asked.groupBy("q_block").agg(F.min(F.when(F.col("q_length") > 0, F.col("floor") / F.col("q_length")).otherwise(F.lit(float("-inf")))).alias("need"))
    pairs = need.join(longest.where("block > 0"), F.col("most") >= F.col("need") - 1e-6 * (1 + F.abs("need"))).select("q_block", "block")
    return top_k(start.unionByName(meet(written(pairs, "pairs"), asked)), k)


def inner_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = written(usable_vectors(read(spark, data_dir, "embeddings"), scale=256), "usable")
    return highest_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
