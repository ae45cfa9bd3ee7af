"""Late-delivery features, target encodings, baseline scores and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding as enc
from ..operators import evaluation as ev
from ..operators import features as ft
from ..operators.kpi import materialise
from ..operators.ordered import dense_rank_within
from ..operators.views import order_delivery
from ..sources.store import kept_rows
from ..sources.tables import load

CATEGORICAL = ["priority", "shipping_mode", "category", "sub_category", "region", "tier"]

# The 33 model features, in matrix order.
FEATURES = [
    "quantity", "unit_price", "order_cost", "unit_cost_base", "lead_time_days_base",
    "order_month", "order_quarter", "order_day_of_week", "is_peak_season",
    "order_qty_vs_sup_mean", "sup_concurrent_po_30d",
    "sup_rolling_ontime", "sup_rolling_defect", "sup_rolling_delay",
    "sup_ewm_ontime", "sup_ewm_delay", "supplier_age_years",
    "crude_oil_index", "is_holiday_order", "container_shortage_flag",
    "supplier_id_te", "product_id_te", "sup_category_te", "sup_month_te", "ship_region_te",
    "logistics_stress_index", "supplier_health_index",
    "priority_code", "shipping_mode_code", "category_code",
    "sub_category_code", "region_code", "tier_code",
]


def base_of(t, train_to: int = 2024, test_year: int = 2025) -> DataFrame:
    return ft.base_rows(t.orders, t.products, t.suppliers, t.delivered, train_to, test_year)


def supplier_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the supplier's prior history means, 30-day load and weighted means."""
    hist = ft.supplier_history(base_of(load(spark, data_dir)))
    return hist.select("po_id", "quantity", "sup_rolling_ontime", "sup_rolling_defect", "sup_rolling_delay",
                       "sup_expanding_qty", "order_qty_vs_sup_mean", "sup_concurrent_po_30d",
                       "sup_ewm_ontime", "sup_ewm_delay")


def encoded_base(t) -> DataFrame:
    return enc.with_folds(kept_rows(enc.with_encoding_keys(base_of(t))))


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed late-rate encoding of the supplier for every order."""
    bf = encoded_base(load(spark, data_dir))
    return enc.oof_encode(bf, "supplier_id").select("po_id", "quantity", "supplier_id_te")


def target_encoding_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain late rate per key for five order keys plus the global rate."""
    return enc.target_encoding_maps(base_of(load(spark, data_dir)))


def heuristic_scores(t) -> DataFrame:
    """Test rows with the two baseline scores: train late rate and supplier encoding."""
    bf = encoded_base(t)
    scored = enc.oof_encode(bf, "supplier_id")
    prior = bf.where(F.col("split") == "train").agg(F.avg("is_late").alias("p_prior"))
    return (scored.where(F.col("split") == "test").crossJoin(F.broadcast(prior))
            .select("po_id", "quantity", "p_prior", F.col("supplier_id_te").alias("p_supplier"),
                    F.col("is_late").alias("actual_late")))


def heuristic_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders scored by the train late rate and by the supplier's encoded late rate."""
    return heuristic_scores(load(spark, data_dir))


def _heuristic_py(spark, data_dir):
    return heuristic_scores(load(spark, data_dir)).select(F.col("p_supplier").alias("p"),
                                                          F.col("actual_late").alias("y"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and cost at 81 thresholds for the supplier-heuristic scores."""
    return ev.threshold_sweep(ev.score_counts(_heuristic_py(spark, data_dir)))


def binary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality, confusion matrix, rates and cost of the supplier heuristic at 0.5."""
    return ev.binary_report(ev.score_counts(_heuristic_py(spark, data_dir)), 0.5)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the supplier-heuristic probabilities on test orders."""
    return ev.brier(_heuristic_py(spark, data_dir))


def rolling_60d_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the supplier's order count and on-time rate over the preceding 60 days."""
    t = load(spark, data_dir)
    return ft.rolling_reliability(order_delivery(t.orders, t.delivered), 60)


ROLLING_60D_RELIABILITY_SQL = """WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM deliveries),
od AS (SELECT o.po_id, o.quantity, o.supplier_id, o.order_date, d.is_late, row_number() OVER () AS rid
       FROM o JOIN d ON o.po_id = d.po_id)
SELECT a.po_id, a.quantity, a.supplier_id, count(b.po_id) AS prior_orders, avg(1 - b.is_late) AS on_time_rate_60d
FROM od a LEFT JOIN od b ON a.supplier_id = b.supplier_id
     AND b.order_date BETWEEN a.order_date - INTERVAL 60 DAY AND a.order_date - INTERVAL 1 DAY
GROUP BY a.rid, a.po_id, a.quantity, a.supplier_id"""


def with_label_code(rows: DataFrame, base: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_code``: the alphabetical place of the value among those of ``base``, null if it isn't there."""
    value = F.coalesce(F.col(column), F.lit("None"))
    values = base.select(value.alias("_v")).distinct().withColumn("_one", F.lit(1))
    coded = dense_rank_within(values, ["_one"], [("_v", False)], "_rank").select("_v", (F.col("_rank") - 1).alias(f"{column}_code"))
    return rows.join(F.broadcast(coded), value == F.col("_v"), "left").drop("_v")  # one row for each value of a small vocabulary


def feature_matrix_of(t, train_to: int = 2024, test_year: int = 2025) -> DataFrame:
    """The 33-column feature matrix with po_id, quantity key, split and label."""
    # Written once: the history, five encodings and the label codes all read this table.
    rows = enc.with_folds(kept_rows(ft.history_within_days(base_of(t, train_to, test_year))))
    base = enc.with_encoding_keys(rows)
    g = F.broadcast(materialise(base.agg(F.avg("is_late").alias("g"))))
    bf = enc.with_encoding_keys(ft.history_across_days(rows))
    encoded = {"supplier_id": "supplier_id_te", "product_id": "product_id_te", "sup_category_key": "sup_category_te",
               "sup_month_key": "sup_month_te", "ship_region_key": "ship_region_te"}
    counts = enc.fold_counts(base, list(encoded))
    for key, out in encoded.items():
        bf = enc.oof_encode(bf, key, out=out, global_mean=g, counts=counts)
    m = bf.withColumn("order_quarter", F.quarter("order_date")) \
        .withColumn("order_day_of_week", F.weekday("order_date")) \
        .withColumn("is_peak_season", F.when(F.col("order_month").isin(10, 11, 12, 1), 1).otherwise(0)) \
        .withColumn("supplier_age_years", F.year("order_date") - F.col("onboarded_year")) \
        .withColumn("crude_oil_index", F.coalesce("crude_oil_index", F.lit(1.0))) \
        .withColumn("is_holiday_order", F.coalesce("is_holiday_order", F.lit(0))) \
        .withColumn("container_shortage_flag", F.coalesce("container_shortage_flag", F.lit(0))) \
        .withColumn("logistics_stress_index", F.col("lead_time_days_base") / (F.col("sup_rolling_delay") + 1.0)) \
        .withColumn("supplier_health_index", F.col("sup_rolling_ontime") * (1.0 - F.col("sup_rolling_defect")))
    for c in CATEGORICAL:
        m = with_label_code(m, base, c)
    cols = ["po_id", "order_date", "supplier_id", "split"] + FEATURES + ["is_late", "delay_days"]
    return m.select(*[F.col(c).cast("double") if c in FEATURES else F.col(c) for c in cols])


def delay_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33-column late-delivery feature matrix per order with the train/test split."""
    return feature_matrix_of(load(spark, data_dir))
