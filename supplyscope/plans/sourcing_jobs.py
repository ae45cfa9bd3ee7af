"""Sourcing decisions: what cheaper suppliers would have saved, what the loss of a
supplier would hit and who could take over, and why spend has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quantiles import exact_medians
from ..sources.tables import load
from .portfolio import DISTINCT_CTE


def sourcing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and year, what buying every unit at the cheapest supplier's typical price would have saved.

    The typical price is the median, which a mistyped price hardly moves.
    """
    t = load(spark, data_dir)
    known = (t.orders.join(t.products.select("product_id"), "product_id", "left_semi")
             .join(t.suppliers.select("supplier_id"), "supplier_id", "left_semi").withColumn("order_year", F.year("order_date")))
    prices = exact_medians(known, ["product_id", "order_year", "supplier_id"], "unit_price",
                           F.sum("quantity").alias("units")).withColumnRenamed("median", "price")
    lowest = F.min("price").over(Window.partitionBy("product_id", "order_year"))  # one row per supplier
    cheapest = F.when(F.col("price") <= F.col("_lowest") + 1e-9, F.struct("supplier_id", "price"))
    return (prices.withColumn("_lowest", lowest).groupBy("product_id", "order_year")
            .agg(F.count(F.lit(1)).alias("supplier_count"), F.min(cheapest).alias("best"),
                 F.sum(F.col("price") * F.col("units")).alias("spend"),
                 F.sum((F.col("price") - F.col("_lowest")) * F.col("units")).alias("saving"))
            .select("product_id", "order_year", "supplier_count", F.col("best.supplier_id").alias("best_supplier_id"),
                    F.col("best.price").alias("best_price"), "spend", "saving"))


SOURCING_SAVINGS_SQL = DISTINCT_CTE + """,
g AS (SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year, supplier_id, median(unit_price) AS price,
             sum(quantity) AS units
      FROM o WHERE product_id IN (SELECT product_id FROM products) AND supplier_id IN (SELECT supplier_id FROM suppliers)
      GROUP BY 1, 2, 3),
b AS (SELECT *, first_value(supplier_id) OVER w AS best, first_value(price) OVER w AS low
      FROM g WINDOW w AS (PARTITION BY product_id, order_year ORDER BY round(price, 9), supplier_id))
SELECT product_id, order_year, count(*) AS supplier_count, any_value(best) AS best_supplier_id, any_value(low) AS best_price,
       sum(price * units) AS spend, sum((price - low) * units) AS saving
FROM b GROUP BY 1, 2"""


def supplier_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: products it serves, those without another source, their spend with it, and the first stockout."""
    t = load(spark, data_dir)
    sources = (t.products.select("product_id", F.explode(F.array("primary_supplier_id", "secondary_supplier_id")).alias("supplier_id"))
               .distinct().join(t.suppliers.select("supplier_id"), "supplier_id"))
    only = sources.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.min("supplier_id").alias("supplier_id")).where("n = 1").drop("n")
    spend = (t.orders.select("product_id", "supplier_id", "order_cost").join(only, ["product_id", "supplier_id"], "left_semi")
             .groupBy("supplier_id").agg(F.sum("order_cost").alias("exposed_spend")))
    stock = t.inventory.where("avg_monthly_demand > 0").select(
        "product_id", (F.col("current_stock") / (F.col("avg_monthly_demand") / 30.0)).alias("days"))
    exposed = only.join(stock, "product_id", "left").groupBy("supplier_id").agg(
        F.countDistinct("product_id").alias("products_exposed"), F.min("days").alias("first_stockout_days"))
    served = sources.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("products_served"))
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return (t.suppliers.select("supplier_id").join(served, "supplier_id", "left").join(exposed, "supplier_id", "left")
            .join(spend, "supplier_id", "left")
            .select("supplier_id", zero("products_served", "bigint"), zero("products_exposed", "bigint"),
                    zero("exposed_spend", "double"), "first_stockout_days"))


SUPPLIER_OUTAGE_IMPACT_SQL = DISTINCT_CTE + """,
src AS (SELECT product_id, primary_supplier_id AS supplier_id FROM products
        UNION SELECT product_id, secondary_supplier_id FROM products),
known AS (SELECT src.* FROM src JOIN suppliers s ON src.supplier_id = s.supplier_id),
alone AS (SELECT product_id, any_value(supplier_id) AS supplier_id FROM known GROUP BY 1 HAVING count(*) = 1)
SELECT s.supplier_id, (SELECT count(*) FROM known k WHERE k.supplier_id = s.supplier_id) AS products_served,
       (SELECT count(*) FROM alone a WHERE a.supplier_id = s.supplier_id) AS products_exposed,
       coalesce((SELECT sum(order_cost) FROM o JOIN alone a ON o.product_id = a.product_id AND o.supplier_id = a.supplier_id
                 WHERE a.supplier_id = s.supplier_id), 0.0) AS exposed_spend,
       (SELECT min(current_stock / (avg_monthly_demand / 30.0)) FROM alone a JOIN inventory i ON a.product_id = i.product_id
        WHERE a.supplier_id = s.supplier_id AND avg_monthly_demand > 0) AS first_stockout_days
FROM suppliers s"""


def proven_substitutes(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """For each supplier, others that delivered the same products in the last ``months`` calendar months.

    Tells the share of the supplier's spend that the other one covers, and what its units would
    have cost more (or less) there, at typical prices.
    """
    t = load(spark, data_dir)
    latest = t.purchase_orders.agg(F.max("order_date")).first()[0]
    since = F.add_months(F.trunc(F.lit(latest).cast("date"), "month"), 1 - months)
    lately = (t.orders.where(F.col("order_date") >= since).join(t.delivered.select("po_id"), "po_id", "left_semi")
              .join(t.suppliers.select("supplier_id"), "supplier_id", "left_semi"))
    sold = exact_medians(lately, ["product_id", "supplier_id"], "unit_price", F.sum("quantity").alias("units"))
    other = sold.select("product_id", F.col("supplier_id").alias("substitute_id"), F.col("median").alias("other_price"))
    spend = F.col("median") * F.col("units")
    total = sold.groupBy("supplier_id").agg(F.sum(spend).alias("total"))
    shared = (sold.join(other, "product_id").where("supplier_id <> substitute_id").groupBy("supplier_id", "substitute_id")
              .agg(F.count(F.lit(1)).alias("shared_products"), F.sum(spend).alias("covered"),
                   F.sum((F.col("other_price") - F.col("median")) * F.col("units")).alias("cost_change")))
    return shared.join(total, "supplier_id").select(
        "supplier_id", "substitute_id", "shared_products",
        F.when(F.col("total") != 0, 100.0 * F.col("covered") / F.col("total")).alias("covered_spend_pct"), "cost_change")


PROVEN_SUBSTITUTES_SQL = DISTINCT_CTE + """,
g AS (SELECT product_id, supplier_id, median(unit_price) AS price, sum(quantity) AS units FROM o
      WHERE order_date >= (SELECT date_trunc('month', max(order_date)) - INTERVAL 11 MONTH FROM o)
        AND supplier_id IN (SELECT supplier_id FROM suppliers) AND po_id IN (SELECT po_id FROM deliveries) GROUP BY 1, 2),
s AS (SELECT supplier_id, sum(price * units) AS total FROM g GROUP BY 1)
SELECT a.supplier_id, b.supplier_id AS substitute_id, count(*) AS shared_products,
       100.0 * sum(a.price * a.units) / nullif(any_value(total), 0) AS covered_spend_pct, sum((b.price - a.price) * a.units) AS cost_change
FROM g a JOIN g b ON a.product_id = b.product_id AND a.supplier_id <> b.supplier_id JOIN s ON a.supplier_id = s.supplier_id
GROUP BY 1, 2"""


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's change in yearly spend, split into more units, higher prices and other suppliers.

    Every year of a supplier counts twice: as the present of that year and as the past of the next.
    """
    t = load(spark, data_dir)
    first, last = t.purchase_orders.agg(F.min(F.year("order_date")), F.max(F.year("order_date"))).first()
    bought = t.orders.where("quantity > 0").withColumn("year", F.year("order_date"))
    sold = exact_medians(bought, ["product_id", "supplier_id", "year"], "unit_price", F.sum("quantity").alias("units"))
    seen = F.explode(F.array(F.struct(F.col("year").alias("order_year"), F.lit(True).alias("now")),
                             F.struct((F.col("year") + 1).alias("order_year"), F.lit(False).alias("now"))))
    of = lambda now, name: F.max(F.when(F.col("now") == now, F.col(name)))
    years = (sold.select("product_id", "supplier_id", "median", "units", seen.alias("seen")).select("*", "seen.*")
             .where(F.col("order_year").between((first or 0) + 1, last or 0)).groupBy("product_id", "order_year", "supplier_id")
             .agg(of(True, "median").alias("price"), of(True, "units").alias("units"),
                  of(False, "median").alias("old_price"), of(False, "units").alias("old_units")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = years.groupBy("product_id", "order_year").agg(
        total(F.col("price") * F.col("units")).alias("spend"), total(F.col("old_price") * F.col("old_units")).alias("old_spend"),
        F.sum("units").alias("units"), F.sum("old_units").alias("old_units"),
        total((F.col("price") - F.col("old_price")) * F.col("units")).alias("dearer"))
    change, both = F.col("spend") - F.col("old_spend"), F.col("units").isNotNull() & F.col("old_units").isNotNull()
    more = F.when(both, (F.col("units") - F.col("old_units")) * F.col("old_spend") / F.col("old_units")).otherwise(change)
    dearer = F.when(both, F.col("dearer")).otherwise(0.0)
    rest = F.when(both, change - more - dearer).otherwise(0.0)
    return sums.select("product_id", "order_year", F.round(change, 2).alias("spend_change"), F.round(more, 2).alias("quantity_effect"),
                       F.round(dearer, 2).alias("price_effect"), F.round(rest, 2).alias("supplier_effect"))


SPEND_CHANGE_DRIVERS_SQL = DISTINCT_CTE + """,
g AS (SELECT product_id, supplier_id, CAST(year(order_date) AS INTEGER) AS y, median(unit_price) AS price, sum(quantity) AS units
      FROM o WHERE quantity > 0 GROUP BY 1, 2, 3),
s AS (SELECT product_id, y, sum(price * units) AS spend, sum(units) AS units FROM g GROUP BY 1, 2),
k AS (SELECT product_id, y FROM s UNION SELECT product_id, y + 1 FROM s),
e AS (SELECT a.product_id, a.y, sum((a.price - b.price) * a.units) AS dearer
      FROM g a JOIN g b ON a.product_id = b.product_id AND a.supplier_id = b.supplier_id AND a.y = b.y + 1 GROUP BY 1, 2),
j AS (SELECT k.product_id, k.y, coalesce(n.spend, 0) - coalesce(p.spend, 0) AS change, n.units IS NOT NULL AND p.units IS NOT NULL AS both_years,
             (n.units - p.units) * p.spend / p.units AS more, coalesce(e.dearer, 0) AS dearer
      FROM k LEFT JOIN s n ON n.product_id = k.product_id AND n.y = k.y LEFT JOIN s p ON p.product_id = k.product_id AND p.y = k.y - 1
      LEFT JOIN e ON e.product_id = k.product_id AND e.y = k.y
      WHERE k.y > (SELECT min(year(order_date)) FROM o) AND k.y <= (SELECT max(year(order_date)) FROM o))
SELECT product_id, y AS order_year, round(change, 2) AS spend_change, round(CASE WHEN both_years THEN more ELSE change END, 2) AS quantity_effect,
       round(CASE WHEN both_years THEN dearer ELSE 0.0 END, 2) AS price_effect,
       round(CASE WHEN both_years THEN change - more - dearer ELSE 0.0 END, 2) AS supplier_effect FROM j"""
