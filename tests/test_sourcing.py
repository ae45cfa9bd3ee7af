import numpy as np
import pytest

from supplyscope.operators.quantiles import exact_medians
from supplyscope.plans import sourcing_jobs as so

from .compare import assert_matches_sql

CASES = [
    (so.sourcing_savings, so.SOURCING_SAVINGS_SQL, None),
    (so.proven_substitutes, so.PROVEN_SUBSTITUTES_SQL, 1e-3),
    (so.spend_change_drivers, so.SPEND_CHANGE_DRIVERS_SQL, 0.011),  # sums in another order may round to the next cent
]


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
@pytest.mark.parametrize("job,sql,abs_tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql, abs_tol):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, abs_tol=abs_tol)


def test_medians_equal_those_of_sorted_groups(spark):
    """Groups of one to 60,000 rows: spread values, few values, one value in most rows, nulls."""
    rng = np.random.default_rng(3)
    groups = {"large": rng.normal(size=60_000), "ties": rng.integers(0, 3, 20_001).astype(float), "even": np.array([1.0, 2.0, 5.0, 9.0]),
              "one": np.array([7.0]), "hot": np.where(rng.random(30_000) < 0.7, 4.0, rng.random(30_000)), None: np.array([3.0, 1.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("even", None), ("empty", None)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(7)
    found = {r.k: r.median for r in exact_medians(table, ["k"], "v").collect()}
    assert found == {k: float(np.median(v)) for k, v in groups.items()} | {"empty": None}
