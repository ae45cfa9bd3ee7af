"""Inventory operators: delay-inflated reorder points, stock statuses, ABC
classes, reorder plan, risk badges and exposure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import count_if, pct
from .ordered import global_position


def reorder_point(lead_days, avg_delay, demand, reorder_level) -> F.Column:
    """round((lead + delay (null as 0)) * monthly demand / 30 + round(0.35 * reorder level, 1), 1)."""
    safety = F.round(0.35 * F.col(reorder_level), 1)
    inflated = F.col(lead_days) + F.coalesce(F.col(avg_delay), F.lit(0.0))
    return F.round(inflated * F.col(demand) / 30.0 + safety, 1)


def dynamic_status(demand="avg_monthly_demand", stock="current_stock", rop="dynamic_reorder_point",
                   cover="months_of_cover") -> F.Column:
    return (F.when(F.col(demand) == 0, "Dead Stock").when(F.col(stock) < F.col(rop), "Understocked")
            .when(F.col(cover) > 6, "Overstocked").otherwise("Healthy"))


def with_dynamic_status(iv: DataFrame) -> DataFrame:
    """Add the reorder point and dynamic status to inventory-view rows."""
    return (iv.withColumn("dynamic_reorder_point",
                          reorder_point("lead_time_days_base", "sup_avg_delay", "avg_monthly_demand",
                                        "reorder_level"))
            .withColumn("stock_status", dynamic_status()))


def restrict_to_names(rows: DataFrame, view: DataFrame) -> DataFrame:
    """Rows whose product_name occurs in the order view; all rows if none does.

    Decided inside the plan (a one-row flag joined back), not on the driver.
    """
    names = view.select(F.col("product_name").alias("_name")).distinct().withColumn("_hit", F.lit(1))
    flagged = rows.join(names, rows["product_name"] == names["_name"], "left").drop("_name")
    any_hit = flagged.agg(F.max("_hit").alias("_any"))
    return (flagged.crossJoin(F.broadcast(any_hit))
            .where(F.col("_hit").isNotNull() | F.col("_any").isNull()).drop("_hit", "_any"))


def abc_by_stock_value(ia: DataFrame, a: float = 70.0, b: float = 90.0) -> DataFrame:
    """A/B/C class by cumulative share of stock value (descending, ties by product_id).

    The cumulative sum is a distributed prefix sum (range-partitioned sort plus
    per-partition offsets), so it holds at any SKU count.
    """
    valued = ia.select("product_id", (F.col("current_stock") * F.col("unit_cost_base")).alias("stock_val"))
    total = valued.agg(F.sum("stock_val").alias("_tot"))
    ranked = global_position(valued, [F.col("stock_val").desc(), F.col("product_id").asc()],
                             sums={"_run": "stock_val"})
    cum = F.when(F.col("_tot") == 0, F.lit(None).cast("double")).otherwise(pct("_run", "_tot"))
    return (ranked.crossJoin(F.broadcast(total)).select(
        "product_id", "stock_val", cum.alias("cum_val_pct"))
        .withColumn("abc_class", F.when(F.col("cum_val_pct").isNull(), "Class C (Tail 10%)")
                    .when(F.col("cum_val_pct") <= a, "Class A (Top 70%)")
                    .when(F.col("cum_val_pct") <= b, "Class B (Next 20%)")
                    .otherwise("Class C (Tail 10%)")))


def reorder_plan(ia: DataFrame) -> DataFrame:
    """Recommended quantity (max(ROP - stock, monthly demand), half-even to an
    integer) and cost for every understocked product."""
    qty = F.bround(F.greatest(F.col("dynamic_reorder_point") - F.col("current_stock"),
                              F.col("avg_monthly_demand")), 0).cast("bigint")
    return (ia.where(F.col("stock_status") == "Understocked")
            .select("sku", "product_name", "category", "supplier_name", "current_stock",
                    "dynamic_reorder_point", qty.alias("recommended_reorder_qty"), "unit_cost_base")
            .withColumn("estimated_order_cost_inr",
                        F.round(F.col("recommended_reorder_qty") * F.col("unit_cost_base"), 2)))


def high_risk_supplier(late_rate="sup_late_rate", tier="supplier_tier") -> F.Column:
    return (F.col(late_rate) > 0.40) | (F.col(tier) == "Tier 3")


def stock_risk_badge(ia: DataFrame) -> DataFrame:
    high = F.coalesce(high_risk_supplier(), F.lit(False))
    st = F.col("stock_status")
    days = F.when(F.col("avg_monthly_demand") == 0, F.lit(999.0)).otherwise(
        F.round(F.try_divide(F.col("current_stock").cast("double"), F.col("avg_monthly_demand") / 30.0), 1))
    badge = (F.when((st == "Understocked") & high, "Critical (High Risk Supplier)")
             .when(st == "Understocked", "Understocked (Below Dynamic ROP)")
             .when(st == "Dead Stock", "Dead Stock").otherwise("Healthy"))
    return ia.select("product_id", "stock_status", days.alias("days_until_stockout"),
                     high.alias("is_high_risk_sup"), badge.alias("risk_badge"))


def inventory_cards(ia: DataFrame, view: DataFrame) -> DataFrame:
    under = F.col("stock_status") == "Understocked"
    n = F.count(F.lit(1))
    cards = ia.agg(
        F.sum(F.col("current_stock") * F.col("unit_cost_base")).alias("total_inventory_value"),
        count_if(under).alias("understocked_skus"),
        F.coalesce(pct(count_if(under), n), F.lit(0.0)).alias("understocked_pct"),
        count_if(under & F.coalesce(high_risk_supplier(), F.lit(False))).alias("critical_skus"))
    defect = view.agg(F.sum(F.when(F.col("has_defect") == 1, F.col("order_cost"))).alias("defect_spend"))
    return cards.crossJoin(defect)


def category_status_counts(ia: DataFrame) -> DataFrame:
    return ia.groupBy("category", "stock_status").agg(F.count(F.lit(1)).alias("n"))


def lead_vs_delay(ia: DataFrame) -> DataFrame:
    return ia.groupBy("supplier_name", "supplier_tier").agg(
        F.avg("lead_time_days_base").alias("base_lead_time"), F.avg("sup_avg_delay").alias("avg_delay"),
        F.avg("sup_late_rate").alias("late_rate"), F.count(F.lit(1)).alias("sku_count"))


def static_status(demand="avg_monthly_demand", stock="current_stock", reorder="reorder_level",
                  cover="months_of_cover", with_overstock: bool = True, short: str = "Understocked") -> F.Column:
    """Stock status against the stored reorder level; ``short`` labels stock below it."""
    s = F.when(F.col(demand) == 0, "Dead Stock").when(F.col(stock) < F.col(reorder), short)
    if with_overstock:
        s = s.when(F.col(cover) > 6, "Overstocked")
    return s.otherwise("Healthy")


def dynamic_reorder_inventory(inventory: DataFrame, products: DataFrame, suppliers: DataFrame,
                              scores: DataFrame, max_suppliers: int = 3) -> DataFrame:
    """Per stocked product: inflated lead time, reorder point, dynamic status,
    distinct primary suppliers of its category and the single-source flag
    (count <= ``max_suppliers`` or a High Risk supplier)."""
    rows = (inventory.select("product_id", "current_stock", "reorder_level", "avg_monthly_demand",
                             "months_of_cover")
            .join(products.select("product_id", "product_name", "category", "lead_time_days_base",
                                  F.col("primary_supplier_id").alias("supplier_id")), "product_id")
            .join(suppliers.select("supplier_id", "supplier_name", "tier"), "supplier_id")
            .join(scores.select("supplier_id", "avg_delay_days", "risk_tier", "total_spend"),
                  "supplier_id", "left"))
    # Distinct suppliers per category: Spark turns this into a two-level
    # aggregation (category, supplier) -> category, so no group is held whole.
    per_cat = rows.groupBy("category").agg(F.countDistinct("supplier_id").alias("category_supplier_count"))
    inflated = F.col("lead_time_days_base") + F.coalesce(F.col("avg_delay_days"), F.lit(0.0))
    out = (rows.join(per_cat, "category")
           .withColumn("inflated_lead_time_days", inflated.cast("double"))
           .withColumn("dynamic_reorder_point",
                       reorder_point("lead_time_days_base", "avg_delay_days", "avg_monthly_demand",
                                     "reorder_level"))
           .withColumn("stock_status", dynamic_status())
           .withColumn("is_single_source_dependent",
                       F.when((F.col("category_supplier_count") <= max_suppliers)
                              | (F.coalesce(F.col("risk_tier"), F.lit("")) == "High Risk"), 1)
                       .otherwise(0)))
    return out


def inventory_exposure(dyn: DataFrame, scores: DataFrame) -> DataFrame:
    st = F.col("stock_status")
    high = F.coalesce(F.col("risk_tier") == "High Risk", F.lit(False))
    single = F.col("is_single_source_dependent") == 1
    under = st == "Understocked"
    counts = dyn.agg(
        F.count(F.lit(1)).alias("total_products"), count_if(st == "Healthy").alias("healthy_skus"),
        count_if(under).alias("understocked_skus"),
        count_if(under & high).alias("understocked_high_risk_skus"),
        count_if(single).alias("single_source_dependent_skus"),
        count_if(single & high).alias("single_source_high_risk_skus"))
    spend = scores.agg(F.sum(F.when(F.col("risk_tier") == "High Risk", F.col("total_spend")))
                       .alias("_hs"), F.sum("total_spend").alias("_ts"))
    return counts.crossJoin(spend).select(
        "total_products", "healthy_skus", "understocked_skus", "understocked_high_risk_skus",
        F.coalesce(F.round(pct("understocked_high_risk_skus", "understocked_skus"), 1), F.lit(0.0))
        .alias("understocked_high_risk_pct"),
        "single_source_dependent_skus", "single_source_high_risk_skus",
        F.round(F.coalesce("_hs", F.lit(0.0)), 2).alias("high_risk_supplier_spend"),
        F.coalesce(F.round(pct(F.round(F.coalesce("_hs", F.lit(0.0)), 2), "_ts"), 1), F.lit(0.0))
        .alias("high_risk_spend_share_pct"))
