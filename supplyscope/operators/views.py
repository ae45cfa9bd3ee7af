"""Joined views over the procurement tables and the supplier statistics built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_VIEW_COLUMNS = [
    "po_id", "order_date", "unit_price", "quantity", "order_cost", "shipping_mode",
    "priority", "supplier_id", "supplier_name", "region", "tier", "product_name",
    "category", "sub_category", "delivery_date", "is_late", "delay_days", "has_defect",
]


def order_delivery(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct orders inner-joined to their (distinct) delivery on po_id."""
    return orders.join(delivered.select("po_id", "delivery_date", "is_late", "delay_days",
                                        "has_defect"), "po_id")


def order_view(orders: DataFrame, suppliers: DataFrame, products: DataFrame,
               delivered: DataFrame) -> DataFrame:
    """Each order with its supplier, product and delivery attributes (18 columns).

    Orders without a known supplier, product or delivery are absent (inner joins).
    """
    sup = suppliers.select("supplier_id", "supplier_name", "region", "tier")
    prod = products.select("product_id", "product_name", "category", "sub_category")
    return (order_delivery(orders, delivered)
            .join(sup, "supplier_id")
            .join(prod, "product_id")
            .select(*ORDER_VIEW_COLUMNS))


def view_of(t) -> DataFrame:
    """Order view of a :class:`~supplyscope.sources.tables.Tables`."""
    return order_view(t.orders, t.suppliers, t.products, t.delivered)


def filter_orders(view: DataFrame, start=None, end=None, tiers=(), regions=(), categories=(),
                  shipping_modes=(), priorities=(), supplier_text: str = "",
                  defects_only: bool = False, mode_preset: str | None = None,
                  fall_back_to_all: bool = True) -> DataFrame:
    """Filter the order view; an empty list filters nothing.

    ``mode_preset='air/express'`` keeps modes containing 'Air' or 'Express', ``'import'``
    regions containing 'Import', ``'urgent'`` the priorities High and Urgent.
    Supplier text matches ``supplier_name`` containing it, ASCII case ignored.
    When nothing is kept and ``fall_back_to_all`` is set, the whole view is
    returned instead (an empty selection would leave every chart blank).
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end).cast("date"))
    for column, values in (("tier", tiers), ("region", regions), ("category", categories),
                           ("shipping_mode", shipping_modes), ("priority", priorities)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    if mode_preset == "air/express":
        cond = cond & (F.col("shipping_mode").contains("Air")
                       | F.col("shipping_mode").contains("Express"))
    elif mode_preset == "import":
        cond = cond & F.col("region").contains("Import")
    elif mode_preset == "urgent":
        cond = cond & F.col("priority").isin("High", "Urgent")
    if supplier_text:
        cond = cond & F.lower(F.col("supplier_name")).contains(supplier_text.lower())
    if defects_only:
        cond = cond & (F.col("has_defect") == 1)
    kept = view.where(F.coalesce(cond, F.lit(False)))
    if not fall_back_to_all:
        return kept
    # One extra cheap job (stops at the first kept row) decides the fallback.
    return kept if not kept.isEmpty() else view


def supplier_delivery_stats(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per supplier_id over its delivered orders: late rate, defect rate, mean delay."""
    return (order_delivery(orders, delivered).groupBy("supplier_id").agg(
        F.avg("is_late").alias("late_rate"),
        F.avg("has_defect").alias("defect_rate"),
        F.avg("delay_days").alias("avg_delay")))


def inventory_view(inventory: DataFrame, products: DataFrame, suppliers: DataFrame,
                   orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per stocked product: product, primary supplier and that supplier's delivery
    statistics, falling back to the means over all deliveries for a supplier
    without orders."""
    stats = supplier_delivery_stats(orders, delivered)
    glob = delivered.agg(F.avg("is_late").alias("g_late"), F.avg("has_defect").alias("g_defect"),
                         F.avg("delay_days").alias("g_delay"))
    iv = (inventory.select("product_id", "current_stock", "reorder_level", "avg_monthly_demand",
                           "months_of_cover")
          .join(products.select("product_id", "sku", "product_name", "category", "unit_cost_base",
                                "lead_time_days_base", "primary_supplier_id"), "product_id")
          .join(suppliers.select(F.col("supplier_id").alias("primary_supplier_id"),
                                 "supplier_id", "supplier_name",
                                 F.col("tier").alias("supplier_tier")), "primary_supplier_id"))
    has = F.col("s.supplier_id").isNotNull()
    return (iv.join(stats.alias("s"), iv["supplier_id"] == F.col("s.supplier_id"), "left")
            .crossJoin(F.broadcast(glob))
            .select("product_id", "sku", "product_name", "category", "unit_cost_base",
                    "lead_time_days_base", "current_stock", "reorder_level", "avg_monthly_demand",
                    "months_of_cover", iv["supplier_id"], "supplier_name", "supplier_tier",
                    F.when(has, F.col("s.late_rate")).otherwise(F.col("g_late")).alias("sup_late_rate"),
                    F.when(has, F.col("s.defect_rate")).otherwise(F.col("g_defect")).alias("sup_defect_rate"),
                    F.when(has, F.col("s.avg_delay")).otherwise(F.col("g_delay")).alias("sup_avg_delay")))


def supplier_order_stats(suppliers: DataFrame, orders: DataFrame, delivered: DataFrame,
                         default_late: float = 0.20, default_defect: float = 0.03,
                         default_delay: float = 2.5,
                         default_order_value: float = 150000.0) -> DataFrame:
    """Per catalogue supplier: orders, late/defect rates, mean delay and order value;
    fixed defaults for a supplier with no delivered orders."""
    stats = (order_delivery(orders, delivered).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_late").alias("lr"), F.avg("has_defect").alias("dr"),
        F.avg("delay_days").alias("ad"), F.avg("order_cost").alias("aov")))
    has = F.col("n").isNotNull()
    return (suppliers.select("supplier_id", "supplier_name").join(stats, "supplier_id", "left")
            .select("supplier_id", "supplier_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.when(has, F.col("lr")).otherwise(F.lit(default_late)).alias("late_rate"),
                    F.when(has, F.col("dr")).otherwise(F.lit(default_defect)).alias("defect_rate"),
                    F.when(has, F.col("ad")).otherwise(F.lit(default_delay)).alias("avg_delay"),
                    F.when(has, F.col("aov")).otherwise(F.lit(default_order_value))
                    .alias("avg_order_value")))
