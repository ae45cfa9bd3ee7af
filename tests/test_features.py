import math
import time

import pytest

from pyspark.sql import functions as F

from supplyscope.operators import encoding as enc
from supplyscope.operators import features
from supplyscope.plans import features_jobs as fj
from supplyscope.sources.store import SHUFFLE_CLEANUP, kept_rows

from . import brute
from .compare import assert_matches_sql


def _close(a, b, tol=1e-9):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=tol,
                                                                                         abs_tol=tol))


def test_supplier_history_matches_brute_force(spark, odd_dir):
    df = brute.base_frame(odd_dir)
    sizes = df.groupby("supplier_id").size().sort_values()
    chosen = set(sizes.index[:3]) | {sizes.index[-1]}  # smallest suppliers and the largest
    expected = brute.history(df, suppliers=chosen)
    got = {}
    for r in fj.supplier_history_features(spark, odd_dir).collect():
        got.setdefault((r.po_id, r.quantity), []).append(r)
    checked = 0
    for idx, rec in expected.items():
        key = (df.at[idx, "po_id"], int(df.at[idx, "quantity"]))
        rows = got[key]
        if len(rows) != 1:
            continue  # repeated (po_id, quantity): rows cannot be told apart by key
        r = rows[0]
        assert _close(r.sup_rolling_ontime, rec["ontime"]), (key, r, rec)
        assert _close(r.sup_rolling_defect, rec["defect"])
        assert _close(r.sup_rolling_delay, rec["delay"])
        assert _close(r.sup_expanding_qty, rec["qty"])
        assert _close(r.sup_ewm_ontime, rec["ewm_on_time"]), (key, r.sup_ewm_ontime, rec["ewm_on_time"])
        assert _close(r.sup_ewm_delay, rec["ewm_delay_days"]), (key, r.sup_ewm_delay, rec["ewm_delay_days"])
        assert r.sup_concurrent_po_30d == rec["conc"]
        checked += 1
    assert checked > 0.9 * len(expected)


def test_weighted_mean_outlasts_nulls_and_blocks(spark):
    values = [0.0] + [10.0] * 59 + [None] * 600 + [float(i % 7) for i in range(1200)]
    rows, seen, mean, expected = [], 0, None, []
    for n, x in enumerate(values):
        rows.append(("S", n, seen, x))
        expected.append(-1.0 if mean is None else mean)
        if x is not None:
            mean = x if mean is None else mean * 9 / 11 + x * 2 / 11
            seen += 1
    df = spark.createDataFrame(rows, "supplier_id string, n int, prior long, x double")
    got = features.exponential_mean(df, "x", F.col("prior"), F.lit(-1.0), "e").orderBy("n").collect()
    assert abs(got[519].e - 10) < 1e-3
    assert all(_close(r.e, e, 1e-9) for r, e in zip(got, expected))


def test_busy_days_are_read_in_parts(spark, sf0001, monkeypatch):
    def history():
        return sorted(fj.supplier_history_features(spark, sf0001).collect(), key=lambda r: r[:2])
    expected = history()
    monkeypatch.setattr(features, "PART", 1)
    monkeypatch.setattr(features, "EWM_BLOCK", 150)
    got = history()
    assert len(got) == len(expected)
    assert all(a[:2] == b[:2] and all(_close(x, y) for x, y in zip(a[2:], b[2:])) for a, b in zip(got, expected))


def test_encodings_are_joined_without_moving_the_orders(spark, sf0001):
    plan = fj.delay_feature_matrix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for key in ("product_id", "sup_category_key", "sup_month_key", "ship_region_key"):
        assert f"hashpartitioning({key}" not in plan


def test_oof_encoding_matches_brute_force(spark, sf0001):
    df = brute.base_frame(sf0001)
    expected = brute.oof(df, "supplier_id")
    got = {(r.po_id, r.quantity): r.supplier_id_te for r in fj.oof_target_encoding(spark, sf0001).collect()}
    for idx, v in expected.items():
        assert _close(got[(df.at[idx, "po_id"], int(df.at[idx, "quantity"]))], v)


def test_counts_of_several_keys_come_from_one_reading(spark):
    rows = spark.createDataFrame([("a", "x", 0, 1, "train"), ("a", None, 1, 0, "train"), ("b", "x", 1, 1, "train"), ("a", "x", 0, 1, "train"), ("b", "x", None, 1, "test")],
                                 "k string, other string, fold int, is_late int, split string")
    counts = enc.fold_counts(rows, ["k", "other"])
    got = {(r._kind, r._key): (r._kc, r._ks, {f: tuple(v) for f, v in r._folds.items()}) for r in counts.collect()}
    assert got == {("k", "a"): (3, 2, {0: (2, 2), 1: (1, 0)}), ("k", "b"): (1, 1, {1: (1, 1)}),
                   ("other", "x"): (3, 3, {0: (2, 2), 1: (1, 1)}), ("other", None): (1, 0, {1: (1, 0)})}


def test_kept_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    kept = kept_rows(spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # they are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert kept.agg(F.sum("count")).first()[0] == 1000


def test_oof_values_in_unit_interval(spark, odd_dir):
    rows = fj.oof_target_encoding(spark, odd_dir).collect()
    assert rows and all(0.0 <= r.supplier_id_te <= 1.0 for r in rows)


def test_rolling_60d_matches_sql(spark, odd_dir):
    assert_matches_sql(fj.rolling_60d_reliability(spark, odd_dir), fj.ROLLING_60D_RELIABILITY_SQL, odd_dir)


SCORES = [(0.1, 0), (0.2, 0), (0.15, 0), (0.3, 0), (0.8, 0), (0.7, 1), (0.9, 1), (0.85, 1), (0.6, 1), (0.95, 1)]


def test_heuristic_jobs_run(spark, sf0001):
    assert fj.threshold_sweep(spark, sf0001).count() == 81
    r = fj.binary_report(spark, sf0001).collect()[0]
    assert 0 <= r.roc_auc <= 1
    b = fj.brier_score(spark, sf0001).collect()[0]
    assert b.n > 0 and 0 <= b.brier <= 1
