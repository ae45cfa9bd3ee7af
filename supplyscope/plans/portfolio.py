"""The ten portfolio queries: spend, service level, price drift, lead time,
stock-out, defects, training extract, Pareto, month-over-month growth and delay
severity. Each job reads a data folder and returns a DataFrame; each has a SQL
statement stating the same result over the raw tables (used by the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expr import count_if, month_str, pct, ratio
from ..operators.inventory import static_status
from ..operators.ordered import dense_rank_within, global_position
from ..operators.views import order_delivery
from ..sources.tables import load

DISTINCT_CTE = """WITH o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT DISTINCT * FROM deliveries)"""


def category_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per product category with the category's running total.

    The running total is a window over the (category, month) roll-up, whose
    size is bounded by categories x calendar months, not by the order count.
    """
    t = load(spark, data_dir)
    monthly = (t.orders.join(t.products.select("product_id", "category"), "product_id")
               .groupBy("category", month_str("order_date").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.round(F.sum("order_cost"), 2).alias("monthly_spend")))
    w = (Window.partitionBy("category").orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_category_spend",
                              F.round(F.sum("monthly_spend").over(w), 2))


CATEGORY_RUNNING_SPEND_SQL = DISTINCT_CTE + """,
m AS (SELECT p.category, strftime(o.order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
             round(sum(o.order_cost), 2) AS monthly_spend
      FROM o JOIN products p ON o.product_id = p.product_id GROUP BY 1, 2)
SELECT category, order_month, total_orders, monthly_spend,
       round(sum(monthly_spend) OVER (PARTITION BY category ORDER BY order_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_category_spend
FROM m"""


def regional_sla_rank(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    """Suppliers with at least ``min_orders`` delivered orders, dense-ranked within
    their region by on-time rate (desc), then mean delay (asc)."""
    t = load(spark, data_dir)
    perf = (order_delivery(t.orders, t.delivered)
            .join(t.suppliers.select("supplier_id", "supplier_name", "region", "tier"), "supplier_id")
            .groupBy("supplier_id", "supplier_name", "region", "tier")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.round(pct(count_if(F.col("is_late") == 0), F.count(F.lit(1))), 1).alias("on_time_pct"),
                 F.round(F.avg("delay_days"), 2).alias("avg_delay_days"))
            .where(F.col("total_orders") >= min_orders))
    return dense_rank_within(perf, ["region"], [("on_time_pct", True), ("avg_delay_days", False)],
                             "regional_rank")


REGIONAL_SLA_RANK_SQL = DISTINCT_CTE + """,
perf AS (SELECT s.supplier_id, s.supplier_name, s.region, s.tier, count(*) AS total_orders,
                round(100.0 * count(*) FILTER (WHERE d.is_late = 0) / count(*), 1) AS on_time_pct,
                round(avg(d.delay_days), 2) AS avg_delay_days
         FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
         GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10)
SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY on_time_pct DESC NULLS LAST,
                                  avg_delay_days ASC NULLS LAST) AS INTEGER) AS regional_rank
FROM perf"""


def yoy_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each supplier's mean unit price with an inflation flag."""
    t = load(spark, data_dir)
    yearly = (t.orders.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
              .groupBy("supplier_id", "supplier_name", F.year("order_date").alias("order_year"))
              .agg(F.round(F.avg("unit_price"), 2).alias("current_year_price"),
                   F.count(F.lit(1)).alias("order_volume")))
    # At most one row per supplier and calendar year: the window groups stay tiny.
    w = Window.partitionBy("supplier_id").orderBy("order_year")
    r = ratio(F.col("current_year_price") - F.col("prior_year_price"), "prior_year_price")
    return (yearly.withColumn("prior_year_price", F.lag("current_year_price").over(w))
            .where(F.col("prior_year_price").isNotNull())
            .select("supplier_id", "supplier_name", "order_year", "prior_year_price",
                    "current_year_price", "order_volume",
                    F.round(r * 100.0, 2).alias("yoy_price_change_pct"),
                    F.when(r > 0.15, "High Inflation Warning").when(r > 0.05, "Moderate Inflation")
                    .when(r < 0, "Cost Savings").otherwise("Stable").alias("inflation_flag")))


YOY_PRICE_DRIFT_SQL = DISTINCT_CTE + """,
y AS (SELECT s.supplier_id, s.supplier_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
             round(avg(o.unit_price), 2) AS current_year_price, count(*) AS order_volume
      FROM o JOIN suppliers s ON o.supplier_id = s.supplier_id GROUP BY 1, 2, 3),
l AS (SELECT *, lag(current_year_price) OVER (PARTITION BY supplier_id ORDER BY order_year)
                AS prior_year_price FROM y),
r AS (SELECT *, (current_year_price - prior_year_price) / nullif(prior_year_price, 0) AS r
      FROM l WHERE prior_year_price IS NOT NULL)
SELECT supplier_id, supplier_name, order_year, prior_year_price, current_year_price, order_volume,
       round(r * 100.0, 2) AS yoy_price_change_pct,
       CASE WHEN r > 0.15 THEN 'High Inflation Warning' WHEN r > 0.05 THEN 'Moderate Inflation'
            WHEN r < 0 THEN 'Cost Savings' ELSE 'Stable' END AS inflation_flag
FROM r"""


def lead_time_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus contracted lead time, delay and defect rate per mode and tier."""
    t = load(spark, data_dir)
    j = (order_delivery(t.orders, t.delivered)
         .join(t.suppliers.select("supplier_id", F.col("tier").alias("supplier_tier")), "supplier_id"))
    n = F.count(F.lit(1))
    return (j.groupBy("shipping_mode", "supplier_tier").agg(
        n.alias("total_shipments"),
        F.round(F.avg(F.datediff("delivery_date", "order_date")), 2).alias("avg_actual_lead_time_days"),
        F.round(F.avg(F.datediff("expected_delivery_date", "order_date")), 2)
        .alias("avg_contracted_lead_time_days"),
        F.round(F.avg("delay_days"), 2).alias("mean_delay_days"),
        F.round(pct(count_if(F.col("has_defect") == 1), n), 2).alias("defect_rate_pct")))


LEAD_TIME_VARIANCE_SQL = DISTINCT_CTE + """
SELECT o.shipping_mode, s.tier AS supplier_tier, count(*) AS total_shipments,
       round(avg(date_diff('day', o.order_date, d.delivery_date)), 2) AS avg_actual_lead_time_days,
       round(avg(date_diff('day', o.order_date, o.expected_delivery_date)), 2)
           AS avg_contracted_lead_time_days,
       round(avg(d.delay_days), 2) AS mean_delay_days,
       round(100.0 * count(*) FILTER (WHERE d.has_defect = 1) / count(*), 2) AS defect_rate_pct
FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
GROUP BY 1, 2"""


def stockout_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock coverage per stocked product, labelled 'Reorder Required' below the stored
    reorder level; lowest cover first."""
    t = load(spark, data_dir)
    return (t.inventory.join(t.products.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", "current_stock",
                    t.inventory["reorder_level"], "avg_monthly_demand", "months_of_cover",
                    static_status(short="Reorder Required").alias("stock_status"))
            .orderBy(F.col("months_of_cover").asc_nulls_first(), "product_id"))


STOCKOUT_MATRIX_SQL = """
SELECT i.product_id, p.product_name, p.category, i.current_stock, i.reorder_level,
       i.avg_monthly_demand, i.months_of_cover,
       CASE WHEN i.avg_monthly_demand = 0 THEN 'Dead Stock'
            WHEN i.current_stock < i.reorder_level THEN 'Reorder Required'
            WHEN i.months_of_cover > 6 THEN 'Overstocked' ELSE 'Healthy' END AS stock_status
FROM inventory i JOIN products p ON i.product_id = p.product_id
ORDER BY i.months_of_cover NULLS FIRST, i.product_id"""


def defect_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect count, rate and spend on defective orders per category and sub-category."""
    t = load(spark, data_dir)
    j = order_delivery(t.orders, t.delivered).join(
        t.products.select("product_id", "category", "sub_category"), "product_id")
    defective = F.col("has_defect") == 1
    return (j.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("order_cost"), 2).alias("total_spend"),
        count_if(defective).alias("defective_orders"),
        F.round(pct(count_if(defective), F.count(F.lit(1))), 2).alias("defect_rate_pct"),
        F.round(F.sum(F.when(defective, F.col("order_cost"))), 2).alias("defective_spend_exposure"))
        .where(F.col("defective_orders") > 0))


DEFECT_EXPOSURE_SQL = DISTINCT_CTE + """
SELECT p.category, p.sub_category, count(*) AS total_orders, round(sum(o.order_cost), 2) AS total_spend,
       count(*) FILTER (WHERE d.has_defect = 1) AS defective_orders,
       round(100.0 * count(*) FILTER (WHERE d.has_defect = 1) / count(*), 2) AS defect_rate_pct,
       round(sum(o.order_cost) FILTER (WHERE d.has_defect = 1), 2) AS defective_spend_exposure
FROM o JOIN d ON o.po_id = d.po_id JOIN products p ON o.product_id = p.product_id
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE d.has_defect = 1) > 0"""


def ml_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled order rows with supplier attributes and month string, in date order."""
    t = load(spark, data_dir)
    return (order_delivery(t.orders, t.delivered)
            .join(t.suppliers.select("supplier_id", "supplier_name",
                                     F.col("region").alias("supplier_region"),
                                     F.col("tier").alias("supplier_tier")), "supplier_id")
            .select("po_id", "supplier_id", "supplier_name", "supplier_region", "supplier_tier",
                    "order_date", F.date_format("order_date", "MM").alias("order_month"),
                    "shipping_mode", "quantity", "unit_price", "order_cost",
                    F.col("is_late").alias("target_is_late"))
            .orderBy("order_date", "po_id"))


ML_EXTRACT_SQL = DISTINCT_CTE + """
SELECT o.po_id, o.supplier_id, s.supplier_name, s.region AS supplier_region, s.tier AS supplier_tier,
       o.order_date, strftime(o.order_date, '%m') AS order_month, o.shipping_mode, o.quantity,
       o.unit_price, o.order_cost, d.is_late AS target_is_late
FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
ORDER BY o.order_date, o.po_id"""


def spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto classes of suppliers by cumulative share of spend.

    The running total comes from a range-partitioned sort plus per-partition
    offsets, so it scales with the supplier count instead of needing one task.
    """
    t = load(spark, data_dir)
    spend = (t.orders.join(t.suppliers.select("supplier_id", "supplier_name", "tier"), "supplier_id")
             .groupBy("supplier_id", "supplier_name", "tier")
             .agg(F.round(F.sum("order_cost"), 2).alias("total_spend")))
    grand = spend.agg(F.sum("total_spend").alias("grand"))
    ranked = global_position(spend, [F.col("total_spend").desc(), F.col("supplier_id").asc()],
                             sums={"running": "total_spend"})
    c = pct("running", "grand")
    return (ranked.crossJoin(F.broadcast(grand))
            .select("supplier_id", "supplier_name", "tier", "total_spend",
                    F.round(pct("total_spend", "grand"), 2).alias("spend_share_pct"),
                    F.round(c, 2).alias("cumulative_spend_pct"),
                    F.when(c <= 80, "Class A (Top 80% Spend)").when(c <= 95, "Class B (Next 15% Spend)")
                    .otherwise("Class C (Tail Spend)").alias("pareto_class")))


SPEND_PARETO_SQL = DISTINCT_CTE + """,
s AS (SELECT s.supplier_id, s.supplier_name, s.tier, round(sum(o.order_cost), 2) AS total_spend
      FROM o JOIN suppliers s ON o.supplier_id = s.supplier_id GROUP BY 1, 2, 3),
c AS (SELECT *, sum(total_spend) OVER (ORDER BY total_spend DESC, supplier_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(total_spend) OVER () AS grand FROM s)
SELECT supplier_id, supplier_name, tier, total_spend,
       round(100.0 * total_spend / grand, 2) AS spend_share_pct,
       round(100.0 * running / grand, 2) AS cumulative_spend_pct,
       CASE WHEN 100.0 * running / grand <= 80 THEN 'Class A (Top 80% Spend)'
            WHEN 100.0 * running / grand <= 95 THEN 'Class B (Next 15% Spend)'
            ELSE 'Class C (Tail Spend)' END AS pareto_class
FROM c"""


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order volume with month-over-month growth and late-rate change.

    The lag runs over the month roll-up (one row per calendar month present).
    """
    t = load(spark, data_dir)
    monthly = (order_delivery(t.orders, t.delivered)
               .groupBy(month_str("order_date").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("current_month_orders"),
                    F.round(F.sum("order_cost"), 2).alias("current_month_spend"),
                    F.round(pct(count_if(F.col("is_late") == 1), F.count(F.lit(1))), 1)
                    .alias("late_rate_pct")))
    w = Window.orderBy("order_month")
    prior = F.lag("current_month_orders").over(w)
    return (monthly.select("*", prior.alias("prior_month_orders"),
                           F.lag("late_rate_pct").over(w).alias("_prior_late"))
            .select("order_month", "current_month_orders", "current_month_spend",
                    "prior_month_orders",
                    F.round(pct(F.col("current_month_orders") - F.col("prior_month_orders"),
                                "prior_month_orders"), 1).alias("order_volume_mom_growth_pct"),
                    "late_rate_pct",
                    F.round(F.col("late_rate_pct") - F.col("_prior_late"), 1).alias("late_rate_change_pts")))


MOM_GROWTH_SQL = DISTINCT_CTE + """,
m AS (SELECT strftime(o.order_date, '%Y-%m') AS order_month, count(*) AS current_month_orders,
             round(sum(o.order_cost), 2) AS current_month_spend,
             round(100.0 * count(*) FILTER (WHERE d.is_late = 1) / count(*), 1) AS late_rate_pct
      FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1),
l AS (SELECT *, lag(current_month_orders) OVER (ORDER BY order_month) AS prior_month_orders,
             lag(late_rate_pct) OVER (ORDER BY order_month) AS prior_late FROM m)
SELECT order_month, current_month_orders, current_month_spend, prior_month_orders,
       round(100.0 * (current_month_orders - prior_month_orders) / nullif(prior_month_orders, 0), 1)
           AS order_volume_mom_growth_pct,
       late_rate_pct, round(late_rate_pct - prior_late, 1) AS late_rate_change_pts
FROM l"""


def delay_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per delay-severity bucket for each shipping mode and supplier region."""
    t = load(spark, data_dir)
    j = (order_delivery(t.orders, t.delivered)
         .join(t.suppliers.select("supplier_id", F.col("region").alias("supplier_region")), "supplier_id"))
    dd = F.col("delay_days")
    return (j.groupBy("shipping_mode", "supplier_region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(dd == 0).alias("on_time_orders"),
        count_if(dd.between(1, 3)).alias("minor_delays_1to3d"),
        count_if(dd.between(4, 7)).alias("moderate_delays_4to7d"),
        count_if(dd > 7).alias("severe_delays_gt7d"),
        F.round(F.avg(dd), 2).alias("avg_delay_days")))


DELAY_SEVERITY_SQL = DISTINCT_CTE + """
SELECT o.shipping_mode, s.region AS supplier_region, count(*) AS total_orders,
       count(*) FILTER (WHERE d.delay_days = 0) AS on_time_orders,
       count(*) FILTER (WHERE d.delay_days BETWEEN 1 AND 3) AS minor_delays_1to3d,
       count(*) FILTER (WHERE d.delay_days BETWEEN 4 AND 7) AS moderate_delays_4to7d,
       count(*) FILTER (WHERE d.delay_days > 7) AS severe_delays_gt7d,
       round(avg(d.delay_days), 2) AS avg_delay_days
FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
GROUP BY 1, 2"""
