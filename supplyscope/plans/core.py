"""Base roll-ups and views: supplier performance, monthly trend, price trend,
supplier-month statistics, category spend, the joined order view and its
filter, filter options, one supplier's order history and the supplier and
inventory statistics tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators.views import (filter_orders as _filter, inventory_view as _inventory_view,
                               order_view as _order_view, supplier_order_stats as _sos)
from ..sources.tables import load
from .portfolio import DISTINCT_CTE

VIEW_CTE = DISTINCT_CTE + """,
v AS (SELECT o.po_id, o.order_date, o.unit_price, o.quantity, o.order_cost, o.shipping_mode,
             o.priority, o.supplier_id, s.supplier_name, s.region, s.tier, p.product_name,
             p.category, p.sub_category, d.delivery_date, d.is_late, d.delay_days, d.has_defect
      FROM o JOIN suppliers s ON o.supplier_id = s.supplier_id
             JOIN products p ON o.product_id = p.product_id
             JOIN d ON o.po_id = d.po_id)"""


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: orders, spend, average order value, on-time %, mean delay, defect %."""
    t = load(spark, data_dir)
    return agg.supplier_performance(t.suppliers, t.orders, t.delivered)


SUPPLIER_PERFORMANCE_SQL = DISTINCT_CTE + """
SELECT s.supplier_id, s.supplier_name, s.region, s.tier, count(*) AS total_orders,
       round(sum(o.order_cost), 2) AS total_spend, round(avg(o.order_cost), 2) AS avg_order_value,
       round(100.0 * count(*) FILTER (WHERE d.is_late = 0) / count(*), 1) AS on_time_pct,
       round(avg(d.delay_days), 2) AS avg_delay_days,
       round(100.0 * count(*) FILTER (WHERE d.has_defect = 1) / count(*), 2) AS defect_rate_pct
FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
GROUP BY 1, 2, 3, 4"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: order count, spend and late percentage."""
    t = load(spark, data_dir)
    return agg.monthly_trend(t.orders, t.delivered)


MONTHLY_TREND_SQL = DISTINCT_CTE + """
SELECT strftime(o.order_date, '%Y-%m') AS month, count(*) AS order_count,
       round(sum(o.order_cost), 2) AS total_spend,
       round(100.0 * count(*) FILTER (WHERE d.is_late = 1) / count(*), 1) AS late_pct
FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1"""


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and year: mean unit price and order count."""
    t = load(spark, data_dir)
    return agg.price_trend(t.suppliers, t.orders)


PRICE_TREND_SQL = DISTINCT_CTE + """
SELECT s.supplier_id, s.supplier_name, CAST(year(o.order_date) AS INTEGER) AS year,
       round(avg(o.unit_price), 2) AS avg_unit_price, count(*) AS n_orders
FROM o JOIN suppliers s ON o.supplier_id = s.supplier_id GROUP BY 1, 2, 3"""


def supplier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and order month: orders, late rate, mean delay, mean unit price."""
    t = load(spark, data_dir)
    return agg.supplier_month(t.suppliers, t.orders, t.delivered)


SUPPLIER_MONTH_SQL = DISTINCT_CTE + """
SELECT s.supplier_id, s.supplier_name, strftime(o.order_date, '%Y-%m') AS order_month,
       count(*) AS total_pos, avg(d.is_late) AS monthly_late_rate,
       avg(d.delay_days) AS monthly_avg_delay, avg(o.unit_price) AS monthly_avg_price
FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id
GROUP BY 1, 2, 3"""


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and order count per product category."""
    t = load(spark, data_dir)
    return agg.category_spend(t.orders, t.products)


CATEGORY_SPEND_SQL = DISTINCT_CTE + """
SELECT p.category, sum(o.order_cost) AS total_spend, count(*) AS po_count
FROM o JOIN products p ON o.product_id = p.product_id GROUP BY 1"""


def order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its supplier, product and delivery attributes (18 columns)."""
    t = load(spark, data_dir)
    return _order_view(t.orders, t.suppliers, t.products, t.delivered)


ORDER_VIEW_SQL = VIEW_CTE + "\nSELECT * FROM v"


def filter_orders(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-12-31",
                  tiers=("Tier 1", "Tier 3"), regions=(), categories=(), shipping_modes=(),
                  priorities=(), supplier_text="metal", defects_only=False,
                  mode_preset="air/express") -> DataFrame:
    """The order view filtered by the dashboard's widgets (whole view if nothing is kept)."""
    t = load(spark, data_dir)
    view = _order_view(t.orders, t.suppliers, t.products, t.delivered)
    return _filter(view, start, end, tiers, regions, categories, shipping_modes, priorities,
                   supplier_text, defects_only, mode_preset).select(
        "po_id", "supplier_name", "tier", "shipping_mode", "order_date")


FILTER_ORDERS_SQL = VIEW_CTE + """,
k AS (SELECT * FROM v WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
        AND tier IN ('Tier 1', 'Tier 3')
        AND (shipping_mode LIKE '%Air%' OR shipping_mode LIKE '%Express%')
        AND lower(supplier_name) LIKE '%metal%')
SELECT po_id, supplier_name, tier, shipping_mode, order_date FROM k
UNION ALL
SELECT po_id, supplier_name, tier, shipping_mode, order_date FROM v
WHERE NOT EXISTS (SELECT 1 FROM k)"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values offered as filters, exactly as stored."""
    t = load(spark, data_dir)
    parts = [t.suppliers.select(F.lit("tier").alias("field"), F.col("tier").alias("value")),
             t.suppliers.select(F.lit("region"), F.col("region")),
             t.products.select(F.lit("category"), F.col("category")),
             t.purchase_orders.select(F.lit("shipping_mode"), F.col("shipping_mode")),
             t.purchase_orders.select(F.lit("priority"), F.col("priority"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.where(F.col("value").isNotNull()).distinct()


FILTER_OPTIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'tier' AS field, tier AS value FROM suppliers
  UNION ALL SELECT 'region', region FROM suppliers
  UNION ALL SELECT 'category', category FROM products
  UNION ALL SELECT 'shipping_mode', shipping_mode FROM purchase_orders
  UNION ALL SELECT 'priority', priority FROM purchase_orders) WHERE value IS NOT NULL"""


def order_history(spark: SparkSession, data_dir: str, supplier_id: str = "SUP0001000") -> DataFrame:
    """One supplier's whole order history, newest first, with delivery outcome."""
    t = load(spark, data_dir)
    return (t.orders.where(F.col("supplier_id") == supplier_id)
            .join(t.delivered.select("po_id", "is_late", "delay_days", "has_defect"), "po_id")
            .join(t.products.select("product_id", "product_name"), "product_id")
            .select("po_id", "order_date", "product_name", "quantity", "order_cost", "shipping_mode",
                    "is_late", "delay_days", "has_defect")
            .orderBy(F.col("order_date").desc(), "po_id", "quantity", "order_cost"))


ORDER_HISTORY_SQL = DISTINCT_CTE + """
SELECT o.po_id, o.order_date, p.product_name, o.quantity, o.order_cost, o.shipping_mode,
       d.is_late, d.delay_days, d.has_defect
FROM o JOIN d ON o.po_id = d.po_id JOIN products p ON o.product_id = p.product_id
WHERE o.supplier_id = 'SUP0001000'
ORDER BY o.order_date DESC, o.po_id"""


def supplier_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue supplier: order count, late and defect rate, mean delay and order
    value, with fixed defaults for suppliers without orders."""
    t = load(spark, data_dir)
    return _sos(t.suppliers, t.orders, t.delivered)


SUPPLIER_ORDER_STATS_SQL = DISTINCT_CTE + """,
st AS (SELECT o.supplier_id, count(*) AS n, avg(d.is_late) AS lr, avg(d.has_defect) AS dr,
              avg(d.delay_days) AS ad, avg(o.order_cost) AS aov
       FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1)
SELECT s.supplier_id, s.supplier_name, coalesce(st.n, 0) AS total_orders,
       CASE WHEN st.n IS NULL THEN 0.20 ELSE st.lr END AS late_rate,
       CASE WHEN st.n IS NULL THEN 0.03 ELSE st.dr END AS defect_rate,
       CASE WHEN st.n IS NULL THEN 2.5 ELSE st.ad END AS avg_delay,
       CASE WHEN st.n IS NULL THEN 150000.0 ELSE st.aov END AS avg_order_value
FROM suppliers s LEFT JOIN st ON s.supplier_id = st.supplier_id"""


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stocked product: product, primary supplier and its delivery statistics."""
    t = load(spark, data_dir)
    return _inventory_view(t.inventory, t.products, t.suppliers, t.orders, t.delivered)


INVENTORY_VIEW_SQL = DISTINCT_CTE + """,
st AS (SELECT o.supplier_id, avg(d.is_late) AS lr, avg(d.has_defect) AS dr, avg(d.delay_days) AS ad
       FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1),
g AS (SELECT avg(is_late) AS lr, avg(has_defect) AS dr, avg(delay_days) AS ad FROM d)
SELECT i.product_id, p.sku, p.product_name, p.category, p.unit_cost_base, p.lead_time_days_base,
       i.current_stock, i.reorder_level, i.avg_monthly_demand, i.months_of_cover,
       s.supplier_id, s.supplier_name, s.tier AS supplier_tier,
       CASE WHEN st.supplier_id IS NULL THEN g.lr ELSE st.lr END AS sup_late_rate,
       CASE WHEN st.supplier_id IS NULL THEN g.dr ELSE st.dr END AS sup_defect_rate,
       CASE WHEN st.supplier_id IS NULL THEN g.ad ELSE st.ad END AS sup_avg_delay
FROM inventory i JOIN products p ON i.product_id = p.product_id
     JOIN suppliers s ON p.primary_supplier_id = s.supplier_id
     LEFT JOIN st ON s.supplier_id = st.supplier_id CROSS JOIN g"""
