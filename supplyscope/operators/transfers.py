"""How many orders to move along each supplier pair for the most money.

Pairs form a network: orders moved to a supplier may push some of its own orders on
to a third one. A plan is improved in rounds. Each round cuts the network into blocks
of neighbouring pairs, deals every supplier's free room out to the blocks that touch
it, and finds in each block the best plan within that room. So every round keeps all
limits and never loses money, no task sees more than about one block, and a supplier
with very many pairs is shared by several blocks. A network of one block is solved exactly.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Pairs in a block, and parts of a money unit that the search tells apart.
BLOCK, CENTS = 2_000, 1_000
PLAN = "src_id string, tgt_id string, available long, gain double, moved long"


def _gaining_cycle(start: np.ndarray, end: np.ndarray, gain: np.ndarray, nodes: int) -> list[int] | None:
    """Arcs of a cycle whose gains sum to more than zero, or None."""
    best, into = np.zeros(nodes, dtype=np.int64), np.full(nodes, -1)
    while True:
        reach = best[start] + gain
        better = np.flatnonzero(reach > best[end])
        if not len(better):
            return None
        np.maximum.at(best, end[better], reach[better])
        last = better[reach[better] == best[end[better]]]
        into[end[last]] = last
        before = np.where(into >= 0, start[into], nodes)
        before = np.append(before, nodes)  # where a path begins
        for _ in range(int(nodes).bit_length()):
            before = before[before]
        looping = before[:-1][before[:-1] < nodes]
        if len(looping):
            cycle, at = [], looping[0]
            while not cycle or at != looping[0]:
                cycle.append(into[at])
                at = start[into[at]]
            return cycle


def best_block_plan(src: np.ndarray, tgt: np.ndarray, available: np.ndarray, gain: np.ndarray, moved: np.ndarray,
                    room: np.ndarray) -> np.ndarray:
    """The best numbers to move, starting from ``moved``. ``src`` and ``tgt`` number the
    suppliers; ``room`` is what each may still take in beyond what it has now.

    Orders are shifted around gaining cycles, large amounts first, until none is left.
    One extra node stands for room: taking an order in uses it, giving one away frees it.
    """
    n, pairs = len(room), len(src)
    each, hub = np.arange(n), np.full(n, n)
    start, end = np.concatenate([src, tgt, each, hub]), np.concatenate([tgt, src, hub, each])
    worth = np.concatenate([gain, -gain, np.zeros(2 * n, dtype=np.int64)])
    endless = int(available.sum()) + int(room.sum()) + 1
    left = np.concatenate([available - moved, moved, room, np.full(n, endless)])
    back = np.concatenate([np.arange(pairs) + pairs, np.arange(pairs), np.arange(n) + 2 * pairs + n, np.arange(n) + 2 * pairs])
    step = 1 << int(max(1, available.max(initial=1))).bit_length()
    while step:
        open_ = np.flatnonzero(left >= step)
        cycle = _gaining_cycle(start[open_], end[open_], worth[open_], n + 1)
        if cycle is None:
            step >>= 1
            continue
        arcs = open_[cycle]
        amount = left[arcs].min()
        left[arcs] -= amount
        left[back[arcs]] += amount
        left[2 * pairs + n :] = endless
    return left[pairs : 2 * pairs]


def _improved(block: pd.DataFrame) -> pd.DataFrame:
    ids, place = np.unique(np.concatenate([block.src_id, block.tgt_id]).astype(str), return_inverse=True)
    src, tgt = place[: len(block)], place[len(block) :]
    room = np.zeros(len(ids), dtype=np.int64)
    room[src], room[tgt] = block.src_room, block.tgt_room
    gain = np.rint(block.gain.to_numpy() * CENTS).astype(np.int64)
    moved = best_block_plan(src, tgt, block.available.to_numpy(), gain, block.moved.to_numpy(), room)
    return block.assign(moved=moved)[["src_id", "tgt_id", "available", "gain", "moved"]]


def _ends(plan: DataFrame, *columns: str) -> DataFrame:
    """Each pair once for either of its suppliers; ``sign`` is 1 where it takes orders in."""
    ends = F.explode(F.array(F.struct(F.col("src_id").alias("supplier_id"), F.lit(-1).alias("sign")),
                             F.struct(F.col("tgt_id").alias("supplier_id"), F.lit(1).alias("sign"))))
    return plan.select(*columns, ends.alias("end")).select(*columns, "end.*")


def _in_blocks(plan: DataFrame, blocks: int, size: int, turn: int) -> DataFrame:
    """Add ``block``: pairs near the same supplier go together, other ones in every turn."""
    if blocks == 1:
        return plan.withColumn("block", F.lit(0))
    centre = _ends(plan).select("supplier_id").distinct().withColumn("centre", F.xxhash64("supplier_id", F.lit(turn)))
    for _ in range(2):  # suppliers up to two pairs away share a centre
        near = (plan.join(centre.withColumnRenamed("supplier_id", "src_id").withColumnRenamed("centre", "a"), "src_id")
                .join(centre.withColumnRenamed("supplier_id", "tgt_id").withColumnRenamed("centre", "b"), "tgt_id")
                .withColumn("centre", F.least("a", "b")))
        centre = _ends(near, "centre").groupBy("supplier_id").agg(F.min("centre").alias("centre"))
    near = plan.join(centre.withColumnRenamed("supplier_id", "src_id"), "src_id")
    parts = near.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    part = F.pmod(F.xxhash64("src_id", "tgt_id", F.lit(turn)), F.col("parts"))
    return (near.join(parts, "centre").withColumn("block", F.pmod(F.xxhash64("centre", part), F.lit(blocks)).cast("int"))
            .select(*plan.columns, "block"))


def best_transfers(pairs: DataFrame, limits: DataFrame, block: int = BLOCK, tolerance: float = 0.001) -> DataFrame:
    """Add ``moved`` to ``pairs`` (src_id, tgt_id, available, gain for each order moved).

    For every supplier of ``limits`` (supplier_id, room; at least 0), orders moved in less orders
    moved out stay within ``room``. Networks of several blocks are improved until three rounds
    in a row add less than ``tolerance`` of the plan's worth. Pairs are distinct and connect two
    different suppliers of ``limits``.
    """
    spark = pairs.sparkSession
    folder = f"{checkpoint_dir(spark)}/transfers-{uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    plan = stored(pairs.select("src_id", "tgt_id", F.col("available").cast("long").alias("available"), "gain",
                               F.lit(0).cast("long").alias("moved")), "plan")
    limits = stored(limits.select("supplier_id", "room"), "limits")
    blocks = -(-max(1, plan.count()) // block)
    worth, turn, idle = 0.0, 0, 0
    while idle < 3:
        dealt = _in_blocks(plan, blocks, block, turn)
        dealt = dealt if blocks == 1 else stored(dealt, f"blocks_{turn}")
        touched = _ends(dealt, "block", "moved").groupBy("supplier_id", "block").agg(F.sum(F.col("sign") * F.col("moved")).alias("taken"))
        free = (touched.groupBy("supplier_id").agg(F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("n"), F.min("block").alias("first"))
                .join(limits, "supplier_id").withColumn("free", F.col("room") - F.col("taken")))
        share = F.floor(F.col("free") / F.col("n")) + F.when(F.col("block") == F.col("first"), F.col("free") % F.col("n")).otherwise(0)
        rooms = touched.select("supplier_id", "block").join(free.select("supplier_id", "free", "n", "first"), "supplier_id").select(
            "supplier_id", "block", share.alias("room"))
        of = lambda end: rooms.select(F.col("supplier_id").alias(f"{end}_id"), "block", F.col("room").alias(f"{end}_room"))
        ready = dealt.join(of("src"), ["src_id", "block"]).join(of("tgt"), ["tgt_id", "block"])
        # Blocks are few bytes but long work: without a number they would all be put into one task.
        plan = stored(ready.repartition(blocks, "block").groupBy("block").applyInPandas(_improved, PLAN), f"plan_{turn}")
        if blocks == 1:
            break
        now = plan.agg(F.sum(F.col("gain") * F.col("moved"))).first()[0] or 0.0
        idle = idle + 1 if now - worth <= tolerance * now else 0
        worth, turn = now, turn + 1
    return plan
