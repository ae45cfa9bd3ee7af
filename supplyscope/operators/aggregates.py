"""Grouped roll-ups of orders and deliveries.

All of them aggregate with partial (map-side) aggregation, so a supplier that
holds a large share of the orders only adds one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import count_if, month_str, pct
from .views import order_delivery


def supplier_performance(suppliers: DataFrame, orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per supplier: orders, spend, average order value, on-time %, mean delay, defect %."""
    joined = order_delivery(orders, delivered).join(
        suppliers.select("supplier_id", "supplier_name", "region", "tier"), "supplier_id")
    return (joined.groupBy("supplier_id", "supplier_name", "region", "tier").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("order_cost"), 2).alias("total_spend"),
        F.round(F.avg("order_cost"), 2).alias("avg_order_value"),
        F.round(pct(count_if(F.col("is_late") == 0), F.count(F.lit(1))), 1).alias("on_time_pct"),
        F.round(F.avg("delay_days"), 2).alias("avg_delay_days"),
        F.round(pct(count_if(F.col("has_defect") == 1), F.count(F.lit(1))), 2).alias("defect_rate_pct")))


def monthly_trend(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per order month: order count, spend and late percentage."""
    return (order_delivery(orders, delivered).groupBy(month_str("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.round(F.sum("order_cost"), 2).alias("total_spend"),
        F.round(pct(count_if(F.col("is_late") == 1), F.count(F.lit(1))), 1).alias("late_pct")))


def price_trend(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier and order year: mean unit price and order count."""
    return (orders.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .groupBy("supplier_id", "supplier_name", F.year("order_date").alias("year"))
            .agg(F.round(F.avg("unit_price"), 2).alias("avg_unit_price"),
                 F.count(F.lit(1)).alias("n_orders")))


def supplier_month(suppliers: DataFrame, orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per supplier and order month: orders, late rate, mean delay and mean unit price (unrounded)."""
    return (order_delivery(orders, delivered)
            .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .groupBy("supplier_id", "supplier_name", month_str("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_pos"),
                 F.avg("is_late").alias("monthly_late_rate"),
                 F.avg("delay_days").alias("monthly_avg_delay"),
                 F.avg("unit_price").alias("monthly_avg_price")))


def category_spend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Total spend and order count per product category."""
    return (orders.join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(F.sum("order_cost").alias("total_spend"),
                                     F.count(F.lit(1)).alias("po_count")))
