import os
import tempfile
from unittest.mock import patch

import pandas as pd
import pytest

from supplyscope.operators.views import filter_orders
from supplyscope.plans import ingest as ig
from supplyscope.sources import store

from .compare import assert_matches_sql, duck, rows_equal

CASES = [
    (ig.key_check, ig.KEY_CHECK_SQL),
    (ig.unique_check, ig.UNIQUE_CHECK_SQL),
    (ig.foreign_key_check, ig.FOREIGN_KEY_CHECK_SQL),
    (ig.demand_rollup, ig.DEMAND_ROLLUP_SQL),
    (ig.calendar_enrich, ig.CALENDAR_ENRICH_SQL),
    (ig.delivery_derive, ig.DELIVERY_DERIVE_SQL),
    (ig.row_manifest, ig.ROW_MANIFEST_SQL),
    (ig.order_incremental_append, ig.ORDER_INCREMENTAL_APPEND_SQL),
    (ig.filtered_export, ig.FILTERED_EXPORT_SQL),
    (ig.adhoc_sql, ig.ADHOC_SQL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _email(name, sid):
    word = name.split()[0] if name.split() else ""
    return "procurement@" + "".join(c for c in word if c.isalnum()).lower() + "-" + sid.lower() + ".com"


def test_supplier_reference_derive_against_python(spark, odd_dir):
    got = {r.supplier_id: (r.country_derived, r.contact_email_derived)
           for r in ig.supplier_reference_derive(spark, odd_dir).collect()}
    sup = pd.read_parquet(os.path.join(odd_dir, "suppliers.parquet"))
    for r in sup.itertuples():
        assert got[r.supplier_id] == (ig.REGION_COUNTRY.get(r.region), _email(r.supplier_name, r.supplier_id))


def test_store_build_is_repeatable(spark, sf0001):
    target = tempfile.mkdtemp(prefix="store-")
    first = sorted(map(tuple, ig.store_build(spark, sf0001, target).collect()))
    second = sorted(map(tuple, ig.store_build(spark, sf0001, target).collect()))
    assert first == second
    con = duck(sf0001)
    for name, n in first:
        assert n == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    assert store.stored_table(spark, target, "purchase_orders").count() == dict(first)["purchase_orders"]


def test_store_build_skips_missing_tables(spark):
    raw = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([("H1", "2024-01-01")], "holiday_date string, holiday_name string")
    got = ig.store_build(spark, raw, tempfile.mkdtemp(prefix="store-")).collect()
    assert got == []


def test_incremental_append_second_run_appends_nothing(spark, sf0001):
    store_dir = tempfile.mkdtemp(prefix="orders-")
    first = ig.order_incremental_append(spark, sf0001, store_dir).count()
    assert first > 0
    assert ig.order_incremental_append(spark, sf0001, store_dir).count() == 0


def test_append_keeps_in_batch_repeats(spark):
    existing = spark.createDataFrame([("1",), ("2",)], "po_id string")
    batch = spark.createDataFrame([("2", 1), ("3", 2), ("3", 3)], "po_id string, v int")
    got = sorted(map(tuple, store.append_new_rows(existing, batch, "po_id").collect()))
    assert got == [("3", 2), ("3", 3)]


def test_filtered_export_files_hold_the_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="exp-")
    rows = ig.filtered_export(spark, sf0001, root)
    folders = os.listdir(os.path.join(root, "filtered_orders"))
    assert len(folders) == 1
    base = os.path.join(root, "filtered_orders", folders[0])
    csv = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).schema(rows.schema).csv(os.path.join(base, "csv"))
    js = spark.read.schema(rows.schema).json(os.path.join(base, "json"))
    ok, msg = rows_equal(rows.collect(), csv.collect())
    assert ok, msg
    ok, msg = rows_equal(rows.collect(), js.collect())
    assert ok, msg
    ig.filtered_export(spark, sf0001, root)
    assert len(os.listdir(os.path.join(root, "filtered_orders"))) == 2


def test_a_load_that_stops_halfway_leaves_the_earlier_tables(spark, odd_dir, tmp_path):
    """The second load breaks off at its manifest, after it has written its tables."""
    store.build_store(spark, odd_dir, str(tmp_path))
    before = store.stored_table(spark, str(tmp_path), "suppliers").count()
    with patch.object(store, "write_manifest", side_effect=OSError), pytest.raises(OSError):
        store.build_store(spark, odd_dir, str(tmp_path), tables=("suppliers",))
    assert store.stored_table(spark, str(tmp_path), "suppliers").count() == before > 0
    assert len(list((tmp_path / "suppliers").iterdir())) == 2
    store.build_store(spark, odd_dir, str(tmp_path), tables=("products",))
    assert store.stored_table(spark, str(tmp_path), "suppliers").count() == before


def test_adhoc_sql_leaves_the_callers_views(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("suppliers")
    assert ig.adhoc_sql(spark, odd_dir, "SELECT supplier_id FROM suppliers").columns == ["supplier_id"]
    assert spark.table("suppliers").columns == ["id"]
    spark.catalog.dropTempView("suppliers")


def test_urgent_preset(spark):
    rows = spark.createDataFrame([("Urgent",), ("Standard",), (None,), ("High",)], "priority string")
    assert {r.priority for r in filter_orders(rows, mode_preset="urgent").collect()} == {"Urgent", "High"}
