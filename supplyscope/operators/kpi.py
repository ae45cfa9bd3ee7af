"""Supplier risk and spend KPIs.

Per-supplier results are small tables (one row per supplier); statistics over
suppliers (min, max, medians, percentiles, sums) are one-row aggregates joined
back as a broadcast one-row frame, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import clip, count_if, pct
from ..session import checkpoint_dir
from .aggregates import supplier_month, supplier_performance

# Weights of the composite risk index and of the procurement health score.
RISK_WEIGHTS = {"late": 0.35, "defect": 0.25, "price_vol": 0.20, "delay_slope": 0.20}
HEALTH_WEIGHTS = {"reliability": 0.25, "inventory": 0.20, "cost": 0.20, "delivery": 0.20, "risk": 0.15}

TRAJECTORY_UP = "Deteriorating (Delay Escalating)"
TRAJECTORY_DOWN = "Improving (Delay Declining)"
TRAJECTORY_FLAT = "Stable Fulfillment"
AXIS_LABELS = ("Reliability Risk (Late Delivery)", "Quality Risk (High Defect)",
               "Trajectory Risk (Deteriorating Trend)", "Price Volatility Risk")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from the
    written copy (cuts the lineage; survives the loss of an executor)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def one_row(df: DataFrame) -> DataFrame:
    """Mark a one-row aggregate for broadcast (its size is one row by construction)."""
    return F.broadcast(df)


def min_max_scale(df: DataFrame, column: str, min_val: float | None = None,
                  max_val: float | None = None, out: str | None = None) -> DataFrame:
    """(x - min)/(max - min) clipped to [0, 1]; 0 for every row when max == min.

    Bounds default to the column's min and max over ``df``.
    """
    out = out or f"{column}_scaled"
    bounds = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    if min_val is not None:
        bounds = bounds.withColumn("_lo", F.lit(float(min_val)))
    if max_val is not None:
        bounds = bounds.withColumn("_hi", F.lit(float(max_val)))
    x = F.col(column)
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        clip((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")), 0.0, 1.0))
    return df.crossJoin(one_row(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


def trajectory(slope) -> F.Column:
    s = F.col(slope) if isinstance(slope, str) else slope
    return (F.when(s > 0.03, TRAJECTORY_UP).when(s < -0.03, TRAJECTORY_DOWN)
            .otherwise(TRAJECTORY_FLAT))


def delay_price_trend(sup_month: DataFrame, min_months: int = 6) -> DataFrame:
    """Per supplier: slope of monthly mean delay over month index 0..n-1 (months
    present, gaps collapsed) and coefficient of variation of monthly mean price.
    Only suppliers with at least ``min_months`` months qualify; returns
    (supplier_id, delay_trend_slope, price_volatility_cv) unrounded."""
    # At most one row per supplier and calendar month: a small window group.
    w = Window.partitionBy("supplier_id").orderBy("order_month")
    indexed = sup_month.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    return (indexed.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.regr_slope("monthly_avg_delay", "x").alias("delay_trend_slope"),
        F.stddev_samp("monthly_avg_price").alias("_sd"), F.avg("monthly_avg_price").alias("_mu"))
        .where(F.col("n_months") >= min_months)
        .select("supplier_id", "delay_trend_slope",
                F.when(F.col("_mu") <= 0, F.lit(0.0)).otherwise(F.col("_sd") / F.col("_mu"))
                .alias("price_volatility_cv")))


def supplier_scores(suppliers: DataFrame, orders: DataFrame, delivered: DataFrame,
                    min_months: int = 6, bounds: dict | None = None) -> DataFrame:
    """Supplier performance joined with delay trend, price volatility, composite
    risk index, risk tier, trajectory and primary risk axis (one row per active
    supplier)."""
    perf = supplier_performance(suppliers, orders, delivered)
    trend = delay_price_trend(supplier_month(suppliers, orders, delivered), min_months)
    medians = trend.agg(F.median("delay_trend_slope").alias("_ms"),
                        F.median("price_volatility_cv").alias("_mc"))
    scored = (perf.join(trend, "supplier_id", "left").crossJoin(one_row(medians))
              .withColumn("delay_trend_slope",
                          F.round(F.coalesce("delay_trend_slope", "_ms", F.lit(0.0)), 4))
              .withColumn("price_volatility_cv",
                          F.round(F.coalesce("price_volatility_cv", "_mc", F.lit(0.0)), 4))
              .drop("_ms", "_mc"))
    # One row per supplier, read by several aggregates below: materialise it once
    # in the shared checkpoint folder instead of recomputing the order joins.
    scored = materialise(scored)
    bounds = bounds or {}
    scored = min_max_scale(scored, "price_volatility_cv", *bounds.get("price_vol", (None, None)),
                           out="_s_cv")
    scored = min_max_scale(scored, "delay_trend_slope", *bounds.get("delay_slope", (None, None)),
                           out="_s_slope")
    late = 1 - F.col("on_time_pct") / 100.0
    quality = F.col("defect_rate_pct") / 100.0
    rw = RISK_WEIGHTS
    index = F.round(100.0 * (rw["late"] * late + rw["defect"] * quality
                             + rw["price_vol"] * F.col("_s_cv") + rw["delay_slope"] * F.col("_s_slope")), 1)
    scored = scored.withColumn("composite_risk_index", index).drop("_s_cv", "_s_slope")
    cuts = scored.agg(F.percentile("composite_risk_index", 0.70).alias("_q70"),
                      F.percentile("composite_risk_index", 0.25).alias("_q25"))
    ci = F.col("composite_risk_index")
    a_late = rw["late"] * late
    a_quality = rw["defect"] * quality
    a_trend = rw["delay_slope"] * F.greatest(F.col("delay_trend_slope"), F.lit(0.0))
    a_vol = rw["price_vol"] * F.col("price_volatility_cv")
    top = F.greatest(a_late, a_quality, a_trend, a_vol)
    axis = (F.when(a_late == top, AXIS_LABELS[0]).when(a_quality == top, AXIS_LABELS[1])
            .when(a_trend == top, AXIS_LABELS[2]).otherwise(AXIS_LABELS[3]))
    return materialise(scored.crossJoin(one_row(cuts))
                       .withColumn("risk_tier", F.when(ci >= F.col("_q70"), "High Risk")
                                   .when(ci >= F.col("_q25"), "Medium Risk").otherwise("Low Risk"))
                       .withColumn("trajectory_direction", trajectory("delay_trend_slope"))
                       .withColumn("primary_risk_axis", axis)
                       .drop("_q70", "_q25"))


SCORECARD_COLUMNS = ["supplier_id", "total_orders", "on_time_pct", "defect_rate_pct",
                     "delay_trend_slope", "price_volatility_cv", "composite_risk_index",
                     "risk_tier", "trajectory_direction", "primary_risk_axis"]


def spend_hhi(perf: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of supplier spend shares (in %), its class and
    the top-5 and top-10 shares (one row). The top-k uses a distributed top-k
    (take-ordered), not a sort of all suppliers into one task."""
    total = perf.agg(F.sum("total_spend").alias("_tot"))
    shares = perf.crossJoin(one_row(total)).select(
        "supplier_id", F.coalesce(pct("total_spend", "_tot"), F.lit(0.0)).alias("share"))
    hhi = shares.agg(F.coalesce(F.sum(F.col("share") * F.col("share")), F.lit(0.0)).alias("_hhi"))
    order = [F.col("share").desc(), F.col("supplier_id").asc()]
    top5 = shares.orderBy(*order).limit(5).agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("_t5"))
    top10 = shares.orderBy(*order).limit(10).agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("_t10"))
    return (hhi.crossJoin(top5).crossJoin(top10)
            .select(F.round("_hhi", 1).alias("hhi_score"),
                    F.when(F.col("_hhi") >= 1000, "Moderate Market Concentration")
                    .otherwise("Unconcentrated (Healthy Competition)").alias("hhi_classification"),
                    F.round("_t5", 1).alias("top_5_spend_share_pct"),
                    F.round("_t10", 1).alias("top_10_spend_share_pct")))


def price_ols_inflation(price_trend_df: DataFrame) -> DataFrame:
    """Per supplier: least-squares slope of the yearly mean price over the years
    present (x = 0..k-1) and slope/mean in %; 0 with fewer than two years."""
    w = Window.partitionBy("supplier_id").orderBy("year")  # one row per supplier-year
    per = (price_trend_df.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
           .groupBy("supplier_id", "supplier_name").agg(
               F.count(F.lit(1)).alias("k"), F.regr_slope("avg_unit_price", "x").alias("_slope"),
               F.avg("avg_unit_price").alias("_m")))
    slope = F.when(F.col("k") >= 2, F.coalesce("_slope", F.lit(0.0))).otherwise(F.lit(0.0))
    pct_ = F.when((F.col("k") >= 2) & (F.col("_m") > 0), 100.0 * slope / F.col("_m")).otherwise(0.0)
    return per.select("supplier_id", "supplier_name",
                      F.round(slope, 2).alias("ols_price_slope_inr_per_yr"),
                      F.round(pct_, 1).alias("annualized_inflation_trend_pct"))


def health_components(scores: DataFrame, inv_status: DataFrame, inflation: DataFrame,
                      delivered: DataFrame) -> DataFrame:
    """The five health components (each rounded to 1 dp), one row."""
    rel = scores.agg(F.round(F.avg("on_time_pct"), 1).alias("supplier_reliability"))
    n = F.count(F.lit(1))
    st = F.col("stock_status")
    inv = inv_status.agg(F.round(
        100.0 - pct(count_if(st == "Overstocked"), n) - pct(count_if(st == "Dead Stock"), n)
        - 0.75 * pct(count_if(st == "Understocked"), n), 1).alias("inventory_efficiency"))
    cost = inflation.agg(F.round(clip(
        100.0 - 2.0 * F.greatest(F.coalesce(F.avg("annualized_inflation_trend_pct"), F.lit(0.0)),
                                 F.lit(0.0)), 0.0, 100.0), 1).alias("cost_optimisation"))
    dlv = delivered.agg(F.round(100.0 * (1 - F.avg("is_late")), 1).alias("delivery_performance"))
    tier = F.col("risk_tier")
    risk = scores.agg(F.round(clip(100.0 - 2.0 * pct(count_if(tier == "High Risk"), n)
                                   - 0.75 * pct(count_if(tier == "Medium Risk"), n), 0.0, 100.0), 1)
                      .alias("risk_score"))
    return rel.crossJoin(inv).crossJoin(cost).crossJoin(dlv).crossJoin(risk)


def health_score(components: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted procurement health score (1 dp); a missing component counts 0."""
    w = dict(HEALTH_WEIGHTS)
    w.update(weights or {})
    parts = {"reliability": "supplier_reliability", "inventory": "inventory_efficiency",
             "cost": "cost_optimisation", "delivery": "delivery_performance", "risk": "risk_score"}
    total = F.lit(0.0)
    for key, column in parts.items():
        value = F.coalesce(F.col(column), F.lit(0.0)) if column in components.columns else F.lit(0.0)
        total = total + w[key] * value
    return components.withColumn("overall_health_score", F.round(total, 1))
