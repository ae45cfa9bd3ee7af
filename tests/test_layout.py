"""Orders and deliveries stored in buckets: the same rows, joined without an exchange."""

import re
import tempfile

from supplyscope.operators.views import order_delivery
from supplyscope.plans import core, ingest
from supplyscope.sources import layout
from supplyscope.sources.tables import load

from .compare import assert_matches_sql


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_view_matches_sql(spark, odd_dir):
    assert_matches_sql(ingest.stored_order_view(spark, odd_dir), core.ORDER_VIEW_SQL, odd_dir)


def test_stored_orders_meet_their_deliveries_without_an_exchange(spark, sf0001):
    store_dir = tempfile.mkdtemp(prefix="store-")
    layout.store_for_joins(spark, sf0001, store_dir)
    raw, threshold = load(spark, sf0001), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        t = layout.stored_tables(spark, sf0001, store_dir)
        plan = plan_of(order_delivery(t.orders, t.delivered))
        assert "SortMergeJoin" in plan and "Exchange" not in plan and "Aggregate" not in plan
        assert len(re.findall("Exchange", plan_of(order_delivery(raw.orders, raw.delivered)))) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_jobs_use_the_latest_complete_build(spark, sf0001):
    store_dir = tempfile.mkdtemp(prefix="store-")
    first, second = (layout.store_for_joins(spark, sf0001, store_dir, buckets=n) for n in (3, 4))
    layout.use_stored(spark, sf0001, store_dir)
    try:
        files = load(spark, sf0001).orders.inputFiles()
        assert files and all(second in f and first not in f for f in files)
        assert_matches_sql(core.supplier_performance(spark, sf0001), core.SUPPLIER_PERFORMANCE_SQL, sf0001)
    finally:
        layout.use_raw(spark, sf0001)
    assert not any(store_dir in f for f in load(spark, sf0001).orders.inputFiles())
