from collections import Counter
from itertools import product

import numpy as np
import pytest

from supplyscope.operators.transfers import best_block_plan, best_transfers
from supplyscope.plans import scenario_jobs as sc

from .compare import assert_matches_sql, duck

PAIRS, LIMITS = "src_id string, tgt_id string, available long, gain double", "supplier_id string, room long"


def _worth(plan, rooms):
    """The plan's worth, after a check that it keeps to all limits."""
    taken = Counter()
    for p in plan:
        assert 0 <= p.moved <= p.available
        taken[p.tgt_id] += p.moved
        taken[p.src_id] -= p.moved
    assert all(n <= rooms[s] for s, n in taken.items())
    return sum(p.gain * p.moved for p in plan)


def test_block_plan_equals_the_best_of_all_plans():
    rng = np.random.default_rng(5)
    every = np.array([(a, b) for a, b in product(range(4), repeat=2) if a != b])
    for _ in range(150):
        src, tgt = every[rng.choice(len(every), rng.integers(1, 5), replace=False)].T
        available, gain, room = rng.integers(0, 5, len(src)), rng.integers(-50, 100, len(src)), rng.integers(0, 4, 4)
        plans = np.array(list(product(*[range(a + 1) for a in available])))
        taken = np.stack([plans @ ((tgt == s).astype(int) - (src == s)) for s in range(4)], axis=1)
        best = (plans @ gain)[(taken <= room).all(axis=1)].max()
        moved = best_block_plan(src, tgt, available, gain, np.zeros(len(src), dtype=np.int64), room)
        assert moved.tolist() in plans[(taken <= room).all(axis=1)].tolist() and moved @ gain == best


def test_orders_are_passed_on_to_make_room(spark):
    pairs = spark.createDataFrame([("A", "B", 100, 3000.0), ("B", "C", 50, 1000.0)], PAIRS)
    limits = spark.createDataFrame([("A", 30), ("B", 30), ("C", 300)], LIMITS)
    assert {(r.src_id, r.moved) for r in best_transfers(pairs, limits).collect()} == {("A", 80), ("B", 50)}


def test_no_pairs(spark):
    assert best_transfers(spark.createDataFrame([], PAIRS), spark.createDataFrame([], LIMITS)).collect() == []


def test_many_blocks_come_near_the_best_plan(spark):
    """Blocks of 60 pairs against one block of all; a sixth of the pairs lead to one supplier."""
    rng = np.random.default_rng(8)
    links = {(int(a), int(b) if rng.random() > 1 / 6 else 0) for a, b in rng.integers(0, 150, (400, 2))}
    pairs = spark.createDataFrame([(f"S{a}", f"S{b}", int(rng.integers(0, 300)), float(rng.normal(500, 2000)))
                                   for a, b in sorted(links) if a != b], PAIRS)
    rooms = {f"S{s}": int(rng.integers(0, 200)) for s in range(150)}
    limits = spark.createDataFrame(list(rooms.items()), LIMITS)
    best = _worth(best_transfers(pairs, limits).collect(), rooms)
    assert _worth(best_transfers(pairs, limits, block=60).collect(), rooms) >= 0.99 * best


def test_blocks_are_solved_in_several_tasks(spark):
    pairs = spark.createDataFrame([(f"A{i}", f"B{i}", 10, 100.0) for i in range(40)], PAIRS)
    limits = spark.createDataFrame([(f"{side}{i}", 5) for side in "AB" for i in range(40)], LIMITS)
    plan = best_transfers(pairs, limits, block=5)
    assert len(plan.inputFiles()) > 1  # each task writes a file
    assert [r.moved for r in plan.collect()] == [5] * 40


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_plan_over_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plan = sc.reallocation_plan(spark, data_dir).cache()
    assert_matches_sql(plan.drop("moved_orders"), sc.REALLOCATION_PAIRS_SQL, data_dir)
    orders = dict(duck(data_dir).execute("SELECT supplier_id, count(*) FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1").fetchall())
    taken = Counter()
    for p in plan.collect():
        assert 0 <= p.moved_orders <= p.available_orders
        taken[p.tgt_id] += p.moved_orders
        taken[p.src_id] -= p.moved_orders
    assert all(n <= 0.3 * orders.get(s, 0) for s, n in taken.items()) and any(taken.values())
