"""What-if jobs: supplier reallocation benefit and its volume sensitivity,
scoring of hypothetical orders, two-supplier comparison, plus approximate
per-supplier statistics and spend quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expr import null_safe_key
from ..operators import encoding as enc
from ..operators import features as ft
from ..operators.ordered import global_position
from ..operators.transfers import best_transfers
from ..sources.store import kept_rows
from ..sources.tables import load
from .features_jobs import CATEGORICAL, FEATURES

COST_FN, COST_FP = 50000.0, 5000.0


# ---------------------------------------------------------------- reallocation

def reallocation_stats(t) -> DataFrame:
    """Per catalogue supplier: order rows, late rate, mean unit price and order value
    (left joins; fixed defaults when a supplier has none)."""
    od = t.orders.join(t.delivered.select("po_id", "is_late"), "po_id", "left")
    per = od.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), F.avg("is_late").alias("lr"),
                                        F.avg("unit_price").alias("up"), F.avg("order_cost").alias("oc"))
    return (t.suppliers.select("supplier_id").join(per, "supplier_id", "left")
            .select("supplier_id", F.coalesce("n", F.lit(0)).alias("total_pos"),
                    F.coalesce("lr", F.lit(0.20)).alias("late_rate"),
                    F.coalesce("up", F.lit(500.0)).alias("avg_unit_price"),
                    F.coalesce("oc", F.lit(150000.0)).alias("avg_po_value")))


def supplier_pairs(t) -> DataFrame:
    sup = t.suppliers.select("supplier_id")
    return (t.products.select(F.col("primary_supplier_id").alias("src_id"),
                              F.col("secondary_supplier_id").alias("tgt_id")).distinct()
            .join(sup.withColumnRenamed("supplier_id", "src_id"), "src_id", "left_semi")
            .join(sup.withColumnRenamed("supplier_id", "tgt_id"), "tgt_id", "left_semi")
            .where(F.col("src_id") != F.col("tgt_id")))


def _with_pair_stats(t) -> DataFrame:
    st = reallocation_stats(t)
    s = st.select(*[F.col(c).alias(f"s_{c}") for c in st.columns])
    g = st.select(*[F.col(c).alias(f"t_{c}") for c in st.columns])
    return (supplier_pairs(t).join(s, F.col("src_id") == F.col("s_supplier_id"))
            .join(g, F.col("tgt_id") == F.col("t_supplier_id")))


def _benefit(v: F.Column, cap: float, crit: float) -> dict:
    expansion = 100.0 * v / F.greatest(F.col("t_total_pos"), F.lit(1)).cast("double")
    penalty = F.when(expansion > cap, 0.003 * (expansion - cap)).otherwise(0.0)
    eff = F.least(F.lit(0.95), F.col("t_late_rate") + penalty)
    prevented = F.bround(v * F.col("s_late_rate") - v * eff, 0).cast("bigint")
    price_pct = F.when(F.col("s_avg_unit_price") <= 0, F.lit(0.0)).otherwise(
        100.0 * (F.col("t_avg_unit_price") - F.col("s_avg_unit_price")) / F.col("s_avg_unit_price"))
    cost_delta = v * ((F.col("s_avg_po_value") + F.col("t_avg_po_value")) / 2.0) * price_pct / 100.0
    net = prevented * COST_FN * crit - cost_delta
    return {"capacity_expansion_pct": expansion, "effective_tgt_late_rate": eff,
            "net_late_pos_prevented": prevented, "price_pct_delta": price_pct,
            "net_price_cost_delta": cost_delta, "net_financial_tradeoff": net}


def reallocation_benefit(spark: SparkSession, data_dir: str, volume: float = 250.0, cap: float = 30.0,
                         criticality: float = 1.0) -> DataFrame:
    """Late orders prevented and net money effect of shifting ``volume`` orders from each
    primary supplier to the product's secondary supplier."""
    t = load(spark, data_dir)
    cols = _benefit(F.lit(float(volume)), cap, criticality)
    return _with_pair_stats(t).select("src_id", "tgt_id", *[c.alias(n) for n, c in cols.items()])


REALLOCATION_SQL_CTE = """WITH o AS (SELECT DISTINCT * FROM purchase_orders), d AS (SELECT DISTINCT * FROM deliveries),
st AS (SELECT s.supplier_id, count(o.po_id) AS total_pos, coalesce(avg(d.is_late), 0.20) AS late_rate,
              coalesce(avg(o.unit_price), 500.0) AS up, coalesce(avg(o.order_cost), 150000.0) AS oc
       FROM suppliers s LEFT JOIN o ON s.supplier_id = o.supplier_id LEFT JOIN d ON o.po_id = d.po_id GROUP BY 1),
pr AS (SELECT DISTINCT primary_supplier_id AS src_id, secondary_supplier_id AS tgt_id FROM products
       WHERE primary_supplier_id IN (SELECT supplier_id FROM suppliers)
         AND secondary_supplier_id IN (SELECT supplier_id FROM suppliers) AND primary_supplier_id <> secondary_supplier_id),
j AS (SELECT pr.*, s.late_rate AS sl, s.up AS sp, s.oc AS so, t.total_pos AS tn, t.late_rate AS tl, t.up AS tp, t.oc AS tc
      FROM pr JOIN st s ON pr.src_id = s.supplier_id JOIN st t ON pr.tgt_id = t.supplier_id)"""

REALLOCATION_BENEFIT_SQL = REALLOCATION_SQL_CTE + """,
k AS (SELECT *, 100.0 * 250.0 / greatest(tn, 1) AS ex FROM j),
k2 AS (SELECT *, least(0.95, tl + CASE WHEN ex > 30 THEN 0.003 * (ex - 30) ELSE 0.0 END) AS eff,
              CASE WHEN sp <= 0 THEN 0.0 ELSE 100.0 * (tp - sp) / sp END AS pp FROM k),
k3 AS (SELECT *, CAST(round_even(250.0 * sl - 250.0 * eff, 0) AS BIGINT) AS prev,
              250.0 * ((so + tc) / 2.0) * pp / 100.0 AS cd FROM k2)
SELECT src_id, tgt_id, ex AS capacity_expansion_pct, eff AS effective_tgt_late_rate, prev AS net_late_pos_prevented,
       pp AS price_pct_delta, cd AS net_price_cost_delta, prev * 50000.0 - cd AS net_financial_tradeoff FROM k3"""


def reallocation_sensitivity(spark: SparkSession, data_dir: str, cap: float = 30.0,
                             criticality: float = 1.0, steps: int = 50) -> DataFrame:
    """Net benefit per pair at volumes v_i = 10 + i*1990/49, i = 0..49."""
    t = load(spark, data_dir)
    base = _with_pair_stats(t).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    v = F.lit(10.0) + F.col("i").cast("double") * F.lit(1990.0) / F.lit(float(steps - 1))
    cols = _benefit(v, cap, criticality)
    return base.select("src_id", "tgt_id", F.col("i").cast("int").alias("i"), v.alias("volume"),
                       cols["net_financial_tradeoff"].alias("net_benefit"))


REALLOCATION_SENSITIVITY_SQL = REALLOCATION_SQL_CTE + """,
v AS (SELECT CAST(i AS INTEGER) AS i, 10.0 + i * 1990.0 / 49.0 AS vol FROM range(50) r(i)),
k AS (SELECT j.*, v.i, v.vol, 100.0 * v.vol / greatest(tn, 1) AS ex FROM j, v),
k2 AS (SELECT *, least(0.95, tl + CASE WHEN ex > 30 THEN 0.003 * (ex - 30) ELSE 0.0 END) AS eff,
              CASE WHEN sp <= 0 THEN 0.0 ELSE 100.0 * (tp - sp) / sp END AS pp FROM k)
SELECT src_id, tgt_id, i, vol AS volume,
       CAST(round_even(vol * sl - vol * eff, 0) AS BIGINT) * 50000.0 - vol * ((so + tc) / 2.0) * pp / 100.0 AS net_benefit
FROM k2"""


def reallocation_plan(spark: SparkSession, data_dir: str, growth: float = 0.3) -> DataFrame:
    """One plan for all suppliers: how many orders to move from each primary to its secondary supplier.

    The plan earns the most money while no supplier ends with more than ``growth`` of its
    orders on top; a supplier may pass orders of its own on to make room.
    """
    t = load(spark, data_dir)
    own = t.products.select("product_id", F.col("primary_supplier_id").alias("src_id"), F.col("secondary_supplier_id").alias("tgt_id"))
    placed = (t.orders.select("product_id", F.col("supplier_id").alias("src_id")).groupBy("product_id", "src_id").count()
              .join(own, ["product_id", "src_id"]).groupBy("src_id", "tgt_id").agg(F.sum("count").alias("available")))
    dearer = F.when(F.col("s_avg_unit_price") <= 0, 0.0).otherwise(
        (F.col("t_avg_unit_price") - F.col("s_avg_unit_price")) / F.col("s_avg_unit_price"))
    gain = COST_FN * (F.col("s_late_rate") - F.col("t_late_rate")) - (F.col("s_avg_po_value") + F.col("t_avg_po_value")) / 2.0 * dearer
    # Written once with the suppliers' order counts, so that the limits don't read all orders again.
    pairs = kept_rows(_with_pair_stats(t).select("src_id", "tgt_id", gain.alias("gain"), "s_total_pos", "t_total_pos")
                      .join(placed, ["src_id", "tgt_id"], "left").withColumn("available", F.coalesce("available", F.lit(0))))
    ends = pairs.select(F.col("src_id").alias("supplier_id"), F.col("s_total_pos").alias("total_pos")).union(pairs.select("tgt_id", "t_total_pos"))
    limits = ends.distinct().select("supplier_id", F.floor(growth * F.col("total_pos")).alias("room"))
    return best_transfers(pairs, limits).select("src_id", "tgt_id", F.col("available").alias("available_orders"),
                                                F.col("gain").alias("benefit_per_order"), F.col("moved").alias("moved_orders"))


REALLOCATION_PAIRS_SQL = REALLOCATION_SQL_CTE + """,
a AS (SELECT p.primary_supplier_id AS src_id, p.secondary_supplier_id AS tgt_id, count(*) AS n
      FROM o JOIN products p ON o.product_id = p.product_id AND o.supplier_id = p.primary_supplier_id GROUP BY 1, 2)
SELECT j.src_id, j.tgt_id, coalesce(a.n, 0) AS available_orders,
       50000.0 * (sl - tl) - (so + tc) / 2.0 * CASE WHEN sp <= 0 THEN 0.0 ELSE (tp - sp) / sp END AS benefit_per_order
FROM j LEFT JOIN a ON j.src_id = a.src_id AND j.tgt_id = a.tgt_id"""


# ---------------------------------------------------------------- approximate statistics, quartiles

def approx_lead_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of lead days per supplier (rank error
    at most n/accuracy)."""
    t = load(spark, data_dir)
    lead = F.datediff("delivery_date", "order_date")
    q = F.percentile_approx(lead, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (t.orders.join(t.delivered.select("po_id", "delivery_date"), "po_id")
            .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("supplier_id", "n", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(["q25", "q50", "q75", "q90"])]))


def approx_supplier_breadth(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact distinct orders and approximate distinct products and buyers per supplier."""
    orders = load(spark, data_dir).purchase_orders
    # Counted apart: an exact distinct count beside sketches would keep two sketches for every order.
    exact = orders.select("supplier_id", "po_id").distinct().groupBy("supplier_id").agg(F.count("po_id").alias("n_orders"))
    sketched = orders.groupBy(F.col("supplier_id").alias("_supplier")).agg(
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
        F.approx_count_distinct("buyer_name", rsd).alias("approx_buyers"))
    return (exact.join(sketched, F.col("supplier_id").eqNullSafe(F.col("_supplier")))
            .select("supplier_id", "n_orders", "approx_products", "approx_buyers"))


def supplier_spend_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rank, spend quartile (sizes differ by at most one, larger first) and the
    next-higher spender of each supplier."""
    t = load(spark, data_dir)
    spend = (t.orders.join(t.suppliers.select("supplier_id"), "supplier_id")
             .groupBy("supplier_id").agg(F.sum("order_cost").alias("total_spend")))
    ranked = global_position(spend, [F.col("total_spend").desc(), F.col("supplier_id").asc()], "_pos")
    n = spend.agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / 4)
    rem = F.col("_n") - 4 * q
    big = rem * (q + 1)
    quart = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1)) + 1).otherwise(
        rem + F.floor((F.col("_pos") - big) / q) + 1)
    prev = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col("supplier_id").alias("prev_supplier_id"))
    return (ranked.crossJoin(F.broadcast(n)).join(prev, "_pos", "left")
            .select("supplier_id", "total_spend", (F.col("_pos") + 1).cast("int").alias("rank"),
                    quart.cast("int").alias("spend_quartile"), "prev_supplier_id"))


SUPPLIER_SPEND_QUARTILE_SQL = """WITH o AS (SELECT DISTINCT * FROM purchase_orders),
s AS (SELECT o.supplier_id, sum(o.order_cost) AS total_spend FROM o JOIN suppliers x ON o.supplier_id = x.supplier_id
      GROUP BY 1)
SELECT supplier_id, total_spend, CAST(row_number() OVER w AS INTEGER) AS rank,
       CAST(ntile(4) OVER w AS INTEGER) AS spend_quartile, lag(supplier_id) OVER w AS prev_supplier_id
FROM s WINDOW w AS (ORDER BY total_spend DESC, supplier_id)"""
