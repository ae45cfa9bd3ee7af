import pytest

from supplyscope.plans import portfolio as pf

from .compare import assert_matches_sql

CASES = [
    (pf.category_running_spend, pf.CATEGORY_RUNNING_SPEND_SQL, False),
    (pf.regional_sla_rank, pf.REGIONAL_SLA_RANK_SQL, False),
    (pf.yoy_price_drift, pf.YOY_PRICE_DRIFT_SQL, False),
    (pf.lead_time_variance, pf.LEAD_TIME_VARIANCE_SQL, False),
    (pf.stockout_matrix, pf.STOCKOUT_MATRIX_SQL, True),
    (pf.defect_exposure, pf.DEFECT_EXPOSURE_SQL, False),
    (pf.ml_extract, pf.ML_EXTRACT_SQL, False),
    (pf.spend_pareto, pf.SPEND_PARETO_SQL, False),
    (pf.mom_growth, pf.MOM_GROWTH_SQL, False),
    (pf.delay_severity, pf.DELAY_SEVERITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_portfolio_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)
