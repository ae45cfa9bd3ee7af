import os

import numpy as np
import pandas as pd
import pytest

from supplyscope.plans import outlook_jobs as oj
from supplyscope.plans import sourcing_jobs as sj

from .compare import assert_matches_sql

CASES = [
    (oj.open_commitments, oj.OPEN_COMMITMENTS_SQL),
    (oj.stockout_calendar, oj.STOCKOUT_CALENDAR_SQL),
    (oj.late_rate_shift, oj.LATE_RATE_SHIFT_SQL),
    (sj.sourcing_savings, sj.SOURCING_SAVINGS_SQL),
    (sj.supplier_outage_impact, sj.SUPPLIER_OUTAGE_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_demand_forecast_beats_the_recent_mean(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = oj.demand_forecast(spark, data_dir).toPandas()
    products = pd.read_parquet(os.path.join(data_dir, "products.parquet"))
    orders = pd.read_parquet(os.path.join(data_dir, "purchase_orders.parquet")).drop_duplicates()
    month = pd.to_datetime(orders.order_date).dt.strftime("%Y-%m")
    demand = orders.groupby(["product_id", month]).quantity.sum()
    months = ["2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"]
    assert len(got) == 6 * len(products) == len(got.drop_duplicates(["product_id", "month"]))
    assert sorted(got.month.unique()) == months
    assert got.forecast_qty.notna().all() and (got.forecast_qty >= 0).all()
    past = got[got.month <= "2025-12"]
    actual = [demand.get((p, m), 0) for p, m in zip(past.product_id, past.month)]
    assert np.array_equal(past.actual_qty, actual)
    assert got[got.month > "2025-12"].actual_qty.isna().all()
    recent = [np.mean([demand.get((p, m), 0) for m in ("2025-07", "2025-08", "2025-09")]) for p in past.product_id]
    assert abs(past.forecast_qty - actual).sum() <= np.abs(np.array(recent) - actual).sum()
