import pytest

from supplyscope.plans import core, dashboard as db

from .compare import assert_matches_sql

CASES = [
    (core.supplier_performance, core.SUPPLIER_PERFORMANCE_SQL, False),
    (core.monthly_trend, core.MONTHLY_TREND_SQL, False),
    (core.price_trend, core.PRICE_TREND_SQL, False),
    (core.supplier_month, core.SUPPLIER_MONTH_SQL, False),
    (core.category_spend, core.CATEGORY_SPEND_SQL, False),
    (core.order_view, core.ORDER_VIEW_SQL, False),
    (core.filter_orders, core.FILTER_ORDERS_SQL, False),
    (core.filter_options, core.FILTER_OPTIONS_SQL, False),
    (core.order_history, core.ORDER_HISTORY_SQL, False),
    (core.supplier_order_stats, core.SUPPLIER_ORDER_STATS_SQL, False),
    (core.inventory_view, core.INVENTORY_VIEW_SQL, False),
    (db.selection_summary, db.SELECTION_SUMMARY_SQL, False),
    (db.monthly_spend_late, db.MONTHLY_SPEND_LATE_SQL, False),
    (db.points_risk_tier, db.POINTS_RISK_TIER_SQL, False),
    (db.latest_yoy_price, db.LATEST_YOY_PRICE_SQL, True),
    (db.supplier_sla_ranking, db.SUPPLIER_SLA_RANKING_SQL, False),
    (db.sla_heatmap, db.SLA_HEATMAP_SQL, False),
    (db.region_tier_spend, db.REGION_TIER_SPEND_SQL, False),
    (db.supplier_monthly, db.SUPPLIER_MONTHLY_SQL, False),
    (db.defect_spend_top8, db.DEFECT_SPEND_TOP8_SQL, True),
    (db.delay_distribution, db.DELAY_DISTRIBUTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)
