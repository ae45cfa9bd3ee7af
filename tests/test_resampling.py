"""Areas under the curve of all resamples against one weighted pair count for each."""

import numpy as np
import pytest
from supplyscope.plans import scenario_jobs


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(6)
    rows = [(f"o{i % 350}", int(i % 7), int(y), float(round(p, 1)), 0.5, float(p) if i % 50 else None) for i, (y, p) in enumerate(zip(rng.integers(0, 2, 400), rng.random(400)))]
    return spark.createDataFrame(rows, "po_id string, quantity int, is_late int, tied double, same double, fine double").repartition(5)


def test_no_sketch_is_kept_for_each_order(spark, sf0001):
    plan = scenario_jobs.approx_supplier_breadth(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("po_id" in line for line in sketches)
