"""Order-dependent results (positions, running totals, ranks) without a
single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
The helpers here sort with range partitioning (balanced, spill-capable), then
add per-partition offsets computed from a table with one row per partition,
whose size is bounded by the partition count. That is the only table they
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id << 33 | row index


def global_position(df: DataFrame, order_cols: list, pos_col: str = "_pos",
                    sums: dict | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_cols``.

    ``order_cols`` must make the order total (a unique key), so recomputation
    after a lost executor reproduces the same positions. ``sums`` maps an output
    column to a numeric column; each output is the running sum of that column up
    to and including the row, in the same order.
    """
    sums = sums or {}
    # The sorted rows and their ids are written once (checkpoint in the shared
    # folder) so that the partition counts and the rows they are joined back to
    # come from the same sort, even if range bounds would be sampled differently
    # on a recomputation.
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True)
               .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    part_aggs = [F.count(F.lit(1)).alias("_pn")] + [
        F.sum(F.col(src)).alias(f"_ps_{out}") for out, src in sums.items()]
    parts = ordered.groupBy("_part").agg(*part_aggs)
    w_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_pn").over(w_parts), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_ps_{out}").over(w_parts), F.lit(0)).alias(f"_po_{out}")
          for out in sums])
    out = ordered.join(F.broadcast(offsets), "_part")
    out = out.withColumn(pos_col, F.col("_off") + F.col("_local"))
    if sums:
        w_in = (Window.partitionBy("_part").orderBy("_local")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for o, src in sums.items():
            out = out.withColumn(o, F.col(f"_po_{o}") + F.sum(F.col(src)).over(w_in))
    return out.drop("_mid", "_part", "_local", "_off", *[f"_po_{o}" for o in sums])


def dense_rank_within(df: DataFrame, partition_cols: list, order_cols: list,
                      rank_col: str) -> DataFrame:
    """Dense rank inside each partition group, computed over distinct sort values.

    Equal sort values share a rank, so the rank only depends on the distinct
    (partition, sort values) combinations. Those are ranked in a small table and
    joined back; no task ever holds all rows of a group.
    """
    keys = partition_cols + [c for c, _ in order_cols]
    distinct_vals = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    w = Window.partitionBy(*[f"_k{i}" for i in range(len(partition_cols))]).orderBy(
        *[F.col(f"_k{len(partition_cols) + j}").desc_nulls_last() if desc
          else F.col(f"_k{len(partition_cols) + j}").asc_nulls_last()
          for j, (_, desc) in enumerate(order_cols)])
    ranked = distinct_vals.withColumn(rank_col, F.dense_rank().over(w))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(ranked, cond, "inner").select(*df.columns, rank_col)
