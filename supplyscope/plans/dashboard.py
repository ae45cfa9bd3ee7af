"""Roll-ups over an order selection (the order view, optionally filtered):
headline figures, monthly spend and lateness, points-based supplier risk tiers,
latest price change, SLA ranking lists, region x tier heatmap and spend, one
supplier's months, defect spend and the delay distribution.

Each operator takes the selection DataFrame; the jobs of (spark, data_dir) run
them over the unfiltered view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expr import count_if, month_str
from ..operators.views import view_of
from ..sources.tables import load
from .core import VIEW_CTE


# ---------------------------------------------------------------- operators

def selection_summary_of(view: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return view.agg(
        n.alias("total_orders"), F.sum("order_cost").alias("total_spend"),
        F.coalesce(F.try_divide(100.0 * F.sum("is_late"), n), F.lit(0.0)).alias("late_pct"),
        F.coalesce(F.try_divide(100.0 * F.sum("has_defect"), n), F.lit(0.0)).alias("defect_pct"))


def monthly_spend_late_of(view: DataFrame) -> DataFrame:
    return view.groupBy(month_str("order_date").alias("order_month")).agg(
        F.sum("order_cost").alias("spend"), (100.0 * F.avg("is_late")).alias("late_pct"))


def points_risk_tier_of(view: DataFrame) -> DataFrame:
    """Points rule: on-time < 50 adds 2 (< 65 adds 1); delay > 5 adds 1;
    defects > 4.5 % add 1.5 (> 2.5 % add 0.75). 3+ High, 1+ Medium, else Low."""
    per = view.groupBy("supplier_name").agg(
        (100.0 * (1 - F.avg("is_late"))).alias("on_time_pct"),
        (100.0 * F.avg("has_defect")).alias("defect_rate_pct"),
        F.avg("delay_days").alias("avg_delay_days"))
    pts = (F.when(F.col("on_time_pct") < 50, 2.0).when(F.col("on_time_pct") < 65, 1.0).otherwise(0.0)
           + F.when(F.col("avg_delay_days") > 5, 1.0).otherwise(0.0)
           + F.when(F.col("defect_rate_pct") > 4.5, 1.5).when(F.col("defect_rate_pct") > 2.5, 0.75)
           .otherwise(0.0))
    return per.select("supplier_name", "on_time_pct", "defect_rate_pct", "avg_delay_days",
                      F.when(pts >= 3, "High Risk").when(pts >= 1, "Medium Risk")
                      .otherwise("Low Risk").alias("risk_tier"))


def latest_yoy_price_of(view: DataFrame, top: int = 6) -> DataFrame:
    """Largest unit-price change per supplier name between the last two years present."""
    y = view.select(F.year("order_date").alias("y"))
    y2 = y.agg(F.max("y").alias("y2"))
    y1 = y.join(F.broadcast(y2), F.col("y") < F.col("y2")).agg(F.max("y").alias("y1"))
    years = y2.crossJoin(y1).where(F.col("y1").isNotNull())
    per = (view.withColumn("y", F.year("order_date")).join(F.broadcast(years), F.lit(True))
           .groupBy("supplier_name").agg(
               F.avg(F.when(F.col("y") == F.col("y1"), F.col("unit_price"))).alias("p1"),
               F.avg(F.when(F.col("y") == F.col("y2"), F.col("unit_price"))).alias("p2"))
           .where(F.col("p1").isNotNull() & F.col("p2").isNotNull()))
    return (per.select("supplier_name",
                       F.round(F.try_divide(100.0 * (F.col("p2") - F.col("p1")), F.col("p1")), 1)
                       .alias("latest_pct_change"))
            .orderBy(F.col("latest_pct_change").desc_nulls_last(), "supplier_name").limit(top))


def supplier_sla_ranking_of(view: DataFrame, k: int = 10) -> DataFrame:
    n = F.count(F.lit(1))
    perf = view.groupBy("supplier_id", "supplier_name", "region", "tier").agg(
        n.alias("total_orders"), F.sum("order_cost").alias("total_spend"),
        F.round(100.0 * (1 - F.sum("is_late") / n), 1).alias("on_time_pct"),
        F.round(100.0 * F.sum("has_defect") / n, 1).alias("defect_rate_pct"),
        F.round(F.avg("delay_days"), 1).alias("avg_delay_days"))
    cols = ["supplier_id", "total_orders", "total_spend", "on_time_pct", "defect_rate_pct",
            "avg_delay_days"]

    def listed(name, order):
        top = perf.orderBy(order, F.col("supplier_id").asc()).limit(k)
        w = Window.orderBy(order, F.col("supplier_id").asc())  # over at most k rows
        return top.select(F.lit(name).alias("list_name"),
                          F.row_number().over(w).alias("position"), *cols)

    return listed("top", F.col("on_time_pct").desc_nulls_last()).unionByName(
        listed("bottom", F.col("on_time_pct").asc_nulls_last()))


def sla_heatmap_of(view: DataFrame) -> DataFrame:
    """On-time % per (region, tier); every tier present is listed for every region
    present, 0.0 where the pair has no orders."""
    cells = view.groupBy("region", "tier").agg(
        F.round(100.0 * (1 - F.avg("is_late")), 1).alias("on_time_pct"))
    tiers = view.agg(F.collect_set(F.struct("tier")).alias("ts"))  # bounded tier vocabulary
    grid = (view.select("region").distinct().join(F.broadcast(tiers), F.lit(True))
            .select("region", F.explode("ts").alias("t")).select("region", F.col("t.tier").alias("tier")))
    return (grid.join(cells, [grid["region"].eqNullSafe(cells["region"]),
                              grid["tier"].eqNullSafe(cells["tier"])], "left")
            .select(grid["region"], grid["tier"], F.coalesce(cells["on_time_pct"], F.lit(0.0))
                    .alias("on_time_pct")))


def region_tier_spend_of(view: DataFrame) -> DataFrame:
    return view.groupBy("region", "tier").agg(F.sum("order_cost").alias("spend"))


def supplier_monthly_of(view: DataFrame, supplier_id: str) -> DataFrame:
    return (view.where(F.col("supplier_id") == supplier_id)
            .groupBy(month_str("order_date").alias("order_month"))
            .agg(F.avg("delay_days").alias("avg_delay"), (100.0 * F.avg("is_late")).alias("late_rate")))


def defect_spend_top_of(view: DataFrame, k: int = 8) -> DataFrame:
    return (view.where(F.col("has_defect") == 1).groupBy("sub_category")
            .agg(F.sum("order_cost").alias("defect_spend"))
            .orderBy(F.col("defect_spend").desc(), F.col("sub_category").asc_nulls_first()).limit(k))


def delay_distribution_of(view: DataFrame) -> DataFrame:
    """Five-number summary of delay days of late orders per shipping mode.

    ``percentile`` is exact (linear interpolation) and merges partial value
    counts, so integer delays keep its state small even for a dominant mode.
    """
    q = F.percentile(F.col("delay_days"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (view.where((F.col("is_late") == 1) & F.col("delay_days").isNotNull())
            .groupBy("shipping_mode")
            .agg(F.min("delay_days").cast("double").alias("min_delay"), q.alias("_q"),
                 F.max("delay_days").cast("double").alias("max_delay"))
            .select("shipping_mode", "min_delay", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_delay"))


# ---------------------------------------------------------------- jobs

def _view(spark, data_dir):
    return view_of(load(spark, data_dir))


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the order selection: orders, spend, late %, defect %."""
    return selection_summary_of(_view(spark, data_dir))


SELECTION_SUMMARY_SQL = VIEW_CTE + """
SELECT count(*) AS total_orders, sum(order_cost) AS total_spend,
       coalesce(100.0 * sum(is_late) / nullif(count(*), 0), 0.0) AS late_pct,
       coalesce(100.0 * sum(has_defect) / nullif(count(*), 0), 0.0) AS defect_pct
FROM v"""


def monthly_spend_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and late % per order month of the selection."""
    return monthly_spend_late_of(_view(spark, data_dir))


MONTHLY_SPEND_LATE_SQL = VIEW_CTE + """
SELECT strftime(order_date, '%Y-%m') AS order_month, sum(order_cost) AS spend,
       100.0 * avg(is_late) AS late_pct FROM v GROUP BY 1"""


def points_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier risk tiers by the points rule over the selection."""
    return points_risk_tier_of(_view(spark, data_dir))


POINTS_RISK_TIER_SQL = VIEW_CTE + """,
p AS (SELECT supplier_name, 100.0 * (1 - avg(is_late)) AS on_time_pct,
             100.0 * avg(has_defect) AS defect_rate_pct, avg(delay_days) AS avg_delay_days
      FROM v GROUP BY 1),
q AS (SELECT *, (CASE WHEN on_time_pct < 50 THEN 2.0 WHEN on_time_pct < 65 THEN 1.0 ELSE 0.0 END)
              + (CASE WHEN avg_delay_days > 5 THEN 1.0 ELSE 0.0 END)
              + (CASE WHEN defect_rate_pct > 4.5 THEN 1.5 WHEN defect_rate_pct > 2.5 THEN 0.75
                      ELSE 0.0 END) AS pts FROM p)
SELECT supplier_name, on_time_pct, defect_rate_pct, avg_delay_days,
       CASE WHEN pts >= 3 THEN 'High Risk' WHEN pts >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END
           AS risk_tier
FROM q"""


def latest_yoy_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six suppliers with the largest price change between the last two years present."""
    return latest_yoy_price_of(_view(spark, data_dir))


LATEST_YOY_PRICE_SQL = VIEW_CTE + """,
y2 AS (SELECT max(year(order_date)) AS y2 FROM v),
y1 AS (SELECT max(year(order_date)) AS y1 FROM v, y2 WHERE year(order_date) < y2),
p AS (SELECT supplier_name, avg(unit_price) FILTER (WHERE year(order_date) = y1) AS p1,
             avg(unit_price) FILTER (WHERE year(order_date) = y2) AS p2
      FROM v, y1, y2 WHERE y1 IS NOT NULL GROUP BY 1)
SELECT supplier_name, round(100.0 * (p2 - p1) / nullif(p1, 0), 1) AS latest_pct_change
FROM p WHERE p1 IS NOT NULL AND p2 IS NOT NULL
ORDER BY latest_pct_change DESC NULLS LAST, supplier_name LIMIT 6"""


def supplier_sla_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten and bottom ten suppliers of the selection by on-time %."""
    return supplier_sla_ranking_of(_view(spark, data_dir))


SUPPLIER_SLA_RANKING_SQL = VIEW_CTE + """,
p AS (SELECT supplier_id, count(*) AS total_orders, sum(order_cost) AS total_spend,
             round(100.0 * (1 - sum(is_late) / count(*)), 1) AS on_time_pct,
             round(100.0 * sum(has_defect) / count(*), 1) AS defect_rate_pct,
             round(avg(delay_days), 1) AS avg_delay_days
      FROM v GROUP BY supplier_id, supplier_name, region, tier)
SELECT * FROM (
  SELECT 'top' AS list_name, CAST(row_number() OVER (ORDER BY on_time_pct DESC NULLS LAST,
         supplier_id) AS INTEGER) AS position, * FROM p)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS list_name, CAST(row_number() OVER (ORDER BY on_time_pct ASC NULLS LAST,
         supplier_id) AS INTEGER) AS position, * FROM p)
WHERE position <= 10"""


def sla_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time % for each region and tier of the selection, 0.0 for empty pairs."""
    return sla_heatmap_of(_view(spark, data_dir))


SLA_HEATMAP_SQL = VIEW_CTE + """,
c AS (SELECT region, tier, round(100.0 * (1 - avg(is_late)), 1) AS on_time_pct FROM v GROUP BY 1, 2),
g AS (SELECT r.region, t.tier FROM (SELECT DISTINCT region FROM v) r, (SELECT DISTINCT tier FROM v) t)
SELECT g.region, g.tier, coalesce(c.on_time_pct, 0.0) AS on_time_pct
FROM g LEFT JOIN c ON g.region IS NOT DISTINCT FROM c.region AND g.tier IS NOT DISTINCT FROM c.tier"""


def region_tier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order spend per supplier region and tier."""
    return region_tier_spend_of(_view(spark, data_dir))


REGION_TIER_SPEND_SQL = VIEW_CTE + "\nSELECT region, tier, sum(order_cost) AS spend FROM v GROUP BY 1, 2"


def supplier_monthly(spark: SparkSession, data_dir: str, supplier_id: str = "SUP0001000") -> DataFrame:
    """One supplier's mean delay and late % per order month."""
    return supplier_monthly_of(_view(spark, data_dir), supplier_id)


SUPPLIER_MONTHLY_SQL = VIEW_CTE + """
SELECT strftime(order_date, '%Y-%m') AS order_month, avg(delay_days) AS avg_delay,
       100.0 * avg(is_late) AS late_rate
FROM v WHERE supplier_id = 'SUP0001000' GROUP BY 1"""


def defect_spend_top8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight sub-categories with the largest spend on defective orders."""
    return defect_spend_top_of(_view(spark, data_dir), 8)


DEFECT_SPEND_TOP8_SQL = VIEW_CTE + """
SELECT sub_category, sum(order_cost) AS defect_spend FROM v WHERE has_defect = 1
GROUP BY 1 ORDER BY defect_spend DESC, sub_category NULLS FIRST LIMIT 8"""


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of delay days of late orders per shipping mode."""
    return delay_distribution_of(_view(spark, data_dir))


DELAY_DISTRIBUTION_SQL = VIEW_CTE + """
SELECT shipping_mode, CAST(min(delay_days) AS DOUBLE) AS min_delay,
       quantile_cont(delay_days, 0.25) AS q1, quantile_cont(delay_days, 0.5) AS median,
       quantile_cont(delay_days, 0.75) AS q3, CAST(max(delay_days) AS DOUBLE) AS max_delay
FROM v WHERE is_late = 1 AND delay_days IS NOT NULL GROUP BY 1"""
