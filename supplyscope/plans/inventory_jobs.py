"""Inventory jobs over the inventory view (stocked products with their primary
supplier's delivery statistics): ABC classes, reorder plan, risk badges,
headline cards, status counts, lead time versus delay, and the two stored-level
status reports.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory as inv
from ..operators.views import inventory_view, view_of
from ..session import checkpoint_dir
from .ingest import work_dir
from ..sources.tables import load
from .core import VIEW_CTE

IA_CTE = VIEW_CTE + """,
st AS (SELECT o.supplier_id, avg(d.is_late) AS lr, avg(d.has_defect) AS dr, avg(d.delay_days) AS ad
       FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1),
g AS (SELECT avg(is_late) AS lr, avg(has_defect) AS dr, avg(delay_days) AS ad FROM d),
iv AS (SELECT i.product_id, p.sku, p.product_name, p.category, p.unit_cost_base, p.lead_time_days_base,
              i.current_stock, i.reorder_level, i.avg_monthly_demand, i.months_of_cover,
              s.supplier_id, s.supplier_name, s.tier AS supplier_tier,
              CASE WHEN st.supplier_id IS NULL THEN g.lr ELSE st.lr END AS sup_late_rate,
              CASE WHEN st.supplier_id IS NULL THEN g.dr ELSE st.dr END AS sup_defect_rate,
              CASE WHEN st.supplier_id IS NULL THEN g.ad ELSE st.ad END AS sup_avg_delay
       FROM inventory i JOIN products p ON i.product_id = p.product_id
            JOIN suppliers s ON p.primary_supplier_id = s.supplier_id
            LEFT JOIN st ON s.supplier_id = st.supplier_id CROSS JOIN g),
hit AS (SELECT * FROM iv WHERE product_name IN (SELECT product_name FROM v)),
ia0 AS (SELECT * FROM hit UNION ALL SELECT * FROM iv WHERE NOT EXISTS (SELECT 1 FROM hit)),
ia1 AS (SELECT *, round((lead_time_days_base + coalesce(sup_avg_delay, 0.0)) * avg_monthly_demand / 30.0
                        + round(0.35 * reorder_level, 1), 1) AS dynamic_reorder_point FROM ia0),
ia AS (SELECT *, CASE WHEN avg_monthly_demand = 0 THEN 'Dead Stock'
                      WHEN current_stock < dynamic_reorder_point THEN 'Understocked'
                      WHEN months_of_cover > 6 THEN 'Overstocked' ELSE 'Healthy' END AS stock_status FROM ia1)"""


def ia_of(t) -> DataFrame:
    """Inventory-view rows restricted to products named in the order view, with
    reorder point and dynamic status."""
    iv = inventory_view(t.inventory, t.products, t.suppliers, t.orders, t.delivered)
    return inv.with_dynamic_status(inv.restrict_to_names(iv, view_of(t)))


def abc_by_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B/C class of each stocked product by cumulative share of stock value."""
    return inv.abc_by_stock_value(ia_of(load(spark, data_dir)))


ABC_BY_STOCK_VALUE_SQL = IA_CTE + """,
val AS (SELECT product_id, current_stock * unit_cost_base AS stock_val FROM ia),
cum AS (SELECT *, sum(stock_val) OVER (ORDER BY stock_val DESC, product_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
               sum(stock_val) OVER () AS tot FROM val),
c2 AS (SELECT product_id, stock_val, CASE WHEN tot = 0 THEN NULL ELSE 100.0 * run / tot END AS cum_val_pct FROM cum)
SELECT *, CASE WHEN cum_val_pct IS NULL THEN 'Class C (Tail 10%)' WHEN cum_val_pct <= 70 THEN 'Class A (Top 70%)'
               WHEN cum_val_pct <= 90 THEN 'Class B (Next 20%)' ELSE 'Class C (Tail 10%)' END AS abc_class
FROM c2"""


def reorder_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommended reorder quantity and cost for every understocked product.

    The plan is written to ``out_dir`` (a fresh folder by default) as CSV with a
    header; the rows returned are those written.
    """
    plan = inv.reorder_plan(ia_of(load(spark, data_dir)))
    out_dir = out_dir or work_dir(spark, "reorder_plan")
    as_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    plan.write.mode("errorifexists").options(**as_is).csv(out_dir)
    return spark.read.schema(plan.schema).options(**as_is).csv(out_dir)


REORDER_PLAN_SQL = IA_CTE + """,
q AS (SELECT *, CAST(round_even(greatest(dynamic_reorder_point - current_stock, avg_monthly_demand), 0) AS BIGINT)
             AS qty FROM ia WHERE stock_status = 'Understocked')
SELECT sku, product_name, category, supplier_name, current_stock, dynamic_reorder_point,
       qty AS recommended_reorder_qty, unit_cost_base, round(qty * unit_cost_base, 2) AS estimated_order_cost_inr
FROM q"""


def stock_risk_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until stock-out, high-risk-supplier flag and risk badge per stocked product."""
    return inv.stock_risk_badge(ia_of(load(spark, data_dir)))


STOCK_RISK_BADGE_SQL = IA_CTE + """,
b AS (SELECT *, coalesce(sup_late_rate > 0.40 OR supplier_tier = 'Tier 3', false) AS hr FROM ia)
SELECT product_id, stock_status,
       CASE WHEN avg_monthly_demand = 0 THEN 999.0 ELSE round(current_stock / (avg_monthly_demand / 30.0), 1) END
           AS days_until_stockout,
       hr AS is_high_risk_sup,
       CASE WHEN stock_status = 'Understocked' AND hr THEN 'Critical (High Risk Supplier)'
            WHEN stock_status = 'Understocked' THEN 'Understocked (Below Dynamic ROP)'
            WHEN stock_status = 'Dead Stock' THEN 'Dead Stock' ELSE 'Healthy' END AS risk_badge
FROM b"""


def inventory_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock value, understocked count and share, critical count, defect spend."""
    t = load(spark, data_dir)
    return inv.inventory_cards(ia_of(t), view_of(t))


INVENTORY_CARDS_SQL = IA_CTE + """
SELECT (SELECT sum(current_stock * unit_cost_base) FROM ia) AS total_inventory_value,
       (SELECT count(*) FILTER (WHERE stock_status = 'Understocked') FROM ia) AS understocked_skus,
       (SELECT coalesce(100.0 * count(*) FILTER (WHERE stock_status = 'Understocked') / nullif(count(*), 0), 0.0)
        FROM ia) AS understocked_pct,
       (SELECT count(*) FILTER (WHERE stock_status = 'Understocked'
                                AND coalesce(sup_late_rate > 0.40 OR supplier_tier = 'Tier 3', false)) FROM ia)
           AS critical_skus,
       (SELECT sum(order_cost) FILTER (WHERE has_defect = 1) FROM v) AS defect_spend"""


def category_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocked products per category and dynamic stock status."""
    return inv.category_status_counts(ia_of(load(spark, data_dir)))


CATEGORY_STATUS_COUNTS_SQL = IA_CTE + "\nSELECT category, stock_status, count(*) AS n FROM ia GROUP BY 1, 2"


def lead_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary supplier of stocked products: mean base lead, delay, late rate, SKU count."""
    return inv.lead_vs_delay(ia_of(load(spark, data_dir)))


LEAD_VS_DELAY_SQL = IA_CTE + """
SELECT supplier_name, supplier_tier, avg(lead_time_days_base) AS base_lead_time, avg(sup_avg_delay) AS avg_delay,
       avg(sup_late_rate) AS late_rate, count(*) AS sku_count FROM ia GROUP BY 1, 2"""


def static_stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead / understocked / healthy counts against the stored reorder level."""
    t = load(spark, data_dir)
    rows = t.inventory.join(t.products.select("product_id", "product_name"), "product_id")
    names = view_of(t).select("product_name").distinct()
    empty = names.agg((F.count(F.lit(1)) == 0).alias("_empty"))
    listed = rows.join(names.withColumn("_listed", F.lit(True)), "product_name", "left").crossJoin(F.broadcast(empty))
    rows = listed.where("_listed or _empty")
    return (rows.select(inv.static_status(with_overstock=False).alias("stock_status"))
            .groupBy("stock_status").agg(F.count(F.lit(1)).alias("n")))


STATIC_STOCK_OVERVIEW_SQL = VIEW_CTE + """,
r AS (SELECT i.*, p.product_name FROM inventory i JOIN products p ON i.product_id = p.product_id),
hit AS (SELECT * FROM r WHERE product_name IN (SELECT product_name FROM v)),
rr AS (SELECT * FROM hit UNION ALL SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM v))
SELECT CASE WHEN avg_monthly_demand = 0 THEN 'Dead Stock' WHEN current_stock < reorder_level THEN 'Understocked'
            ELSE 'Healthy' END AS stock_status, count(*) AS n
FROM rr GROUP BY 1"""


def inventory_risk_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-reorder-level stock status per stocked product with product attributes."""
    t = load(spark, data_dir)
    return (t.inventory.join(t.products.select("product_id", "product_name", "category", "sub_category"),
                             "product_id")
            .select("product_id", "product_name", "category", "sub_category", "current_stock",
                    "reorder_level", "avg_monthly_demand", "months_of_cover",
                    inv.static_status().alias("stock_status")))


INVENTORY_RISK_STATIC_SQL = """
SELECT i.product_id, p.product_name, p.category, p.sub_category, i.current_stock, i.reorder_level,
       i.avg_monthly_demand, i.months_of_cover,
       CASE WHEN i.avg_monthly_demand = 0 THEN 'Dead Stock' WHEN i.current_stock < i.reorder_level THEN 'Understocked'
            WHEN i.months_of_cover > 6 THEN 'Overstocked' ELSE 'Healthy' END AS stock_status
FROM inventory i JOIN products p ON i.product_id = p.product_id"""


def sku_search(spark: SparkSession, data_dir: str, text: str = "seal", status: str = "Understocked",
               limit: int = 25) -> DataFrame:
    """Stocked SKUs with the text in product name or SKU (literal, case-insensitive),
    in one dynamic status, lowest current stock first."""
    t = load(spark, data_dir)
    iv = inv.with_dynamic_status(
        inventory_view(t.inventory, t.products, t.suppliers, t.orders, t.delivered))
    needle = text.lower()
    hit = (F.coalesce(F.lower("product_name").contains(F.lit(needle)), F.lit(False))
           | F.coalesce(F.lower("sku").contains(F.lit(needle)), F.lit(False)))
    return (iv.where((F.col("stock_status") == status) & hit)
            .select("sku", "product_name", "current_stock", "dynamic_reorder_point")
            .orderBy(F.col("current_stock").asc_nulls_last(), "sku").limit(limit))


SKU_SEARCH_SQL = IA_CTE.replace("hit AS (SELECT * FROM iv WHERE product_name IN (SELECT product_name FROM v)),",
                                "hit AS (SELECT * FROM iv),") + """
SELECT sku, product_name, current_stock, dynamic_reorder_point FROM ia
WHERE stock_status = 'Understocked'
  AND (coalesce(contains(lower(product_name), 'seal'), false) OR coalesce(contains(lower(sku), 'seal'), false))
ORDER BY current_stock NULLS LAST, sku LIMIT 25"""
