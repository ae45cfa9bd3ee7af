"""Late-delivery features per order.

Per-supplier history (prior means, 30-day order load, exponentially weighted
means) is computed without a window over all rows of a supplier: a supplier may hold
a third of all orders. Work is split by (supplier, order day), and busy days into parts
of ``PART`` rows:

1. inside one part, running values come from a window over its rows;
2. one summary row per part carries totals forward; windows over that table hold
   at most one row per calendar day of a supplier (about 1,100 for three years),
   and one more for every ``PART`` rows;
3. the carried values are joined back.

The exponentially weighted mean e <- (1-a)e + a*x counts a supplier's non-null
values, however many nulls lie between them. Its terms are sums of x * (1-a)^-i over
blocks of ``EWM_BLOCK`` values, so that no factor leaves the range of a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import kept_rows

EWM_ALPHA = 2.0 / 11.0
EWM_BLOCK = 500
PART = 500

# Total order of B rows: date, then po_id, quantity and order cost, then the
# remaining columns so that distinct rows never tie.
ROW_ORDER = ["order_date", "po_id", "quantity", "order_cost", "unit_price", "product_id", "supplier_id",
             "shipping_mode", "priority", "buyer_name", "incoterms", "po_number", "expected_delivery_date",
             "crude_oil_index", "is_holiday_order", "container_shortage_flag"]

HISTORY_VALUES = {"on_time": "ontime", "has_defect": "defect", "delay_days": "delay", "quantity": "qty"}
WEIGHTED_VALUES = {"on_time": "ontime", "delay_days": "delay"}


def base_rows(orders: DataFrame, products: DataFrame, suppliers: DataFrame, delivered: DataFrame,
              train_to: int = 2024, test_year: int = 2025) -> DataFrame:
    """B: distinct orders with product, supplier and delivery attributes, plus the
    train / test split by order year."""
    year = F.year("order_date")
    return (orders.join(delivered.select("po_id", "is_late", "has_defect", "delay_days"), "po_id")
            .join(products.select("product_id", "category", "sub_category", "unit_cost_base",
                                  "lead_time_days_base"), "product_id")
            .join(suppliers.select("supplier_id", "region", "tier", "onboarded_year"), "supplier_id")
            .withColumn("on_time", (1 - F.col("is_late")).cast("int"))
            .withColumn("order_year", year)
            .withColumn("split", F.when(year <= train_to, "train").when(year == test_year, "test")
                        .otherwise("none")))


def history_within_days(b: DataFrame) -> DataFrame:
    """B rows with the sums and counts of the supplier's earlier rows in the same part of a day."""
    tie = [c for c in ROW_ORDER if c != "order_date"]
    place = F.row_number().over(Window.partitionBy("supplier_id", "order_date").orderBy(*tie))
    rows = b.withColumn("_rn", place).withColumn("_part", F.floor((F.col("_rn") - 1) / PART).cast("int"))
    before = Window.partitionBy("supplier_id", "order_date", "_part").orderBy("_rn").rowsBetween(Window.unboundedPreceding, -1)
    for src, tag in HISTORY_VALUES.items():
        x = F.col(src).cast("double")
        rows = (rows.withColumn(f"_ds_{tag}", F.coalesce(F.sum(x).over(before), F.lit(0.0)))
                .withColumn(f"_dc_{tag}", F.count(x).over(before).cast("int")))
    for src, tag in WEIGHTED_VALUES.items():
        i = F.col(f"_dc_{tag}")
        terms = F.sum(F.col(src).cast("double") * F.pow(F.lit(1 / (1 - EWM_ALPHA)), i)).over(before)
        rows = rows.withColumn(f"_de_{tag}", F.coalesce(terms, F.lit(0.0)) * F.pow(F.lit(1 - EWM_ALPHA), i - 1))
    return rows


def history_across_days(rows: DataFrame) -> DataFrame:
    """Prior means, 30-day order load and weighted means for rows of ``history_within_days``,
    which are read three times."""
    # One row per part of a supplier-day.
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for src, tag in HISTORY_VALUES.items():
        x = F.col(src).cast("double")
        aggs += [F.sum(x).alias(f"_bs_{tag}"), F.count(x).alias(f"_bc_{tag}")]
    for src, tag in WEIGHTED_VALUES.items():
        x = F.col(src).cast("double")
        terms = F.sum(x * F.pow(F.lit(1 / (1 - EWM_ALPHA)), F.col(f"_dc_{tag}")))
        aggs += [(terms * F.pow(F.lit(1 - EWM_ALPHA), F.count(x) - 1)).alias(f"_be_{tag}"),
                 F.min_by(x, F.when(x.isNotNull(), F.col("_rn"))).alias(f"_first_{tag}")]
    carried = rows.groupBy("supplier_id", "order_date", "_part").agg(*aggs).withColumn(
        "_day", F.datediff("order_date", F.lit("1970-01-01")))

    earlier = Window.partitionBy("supplier_id").orderBy("_day", "_part").rowsBetween(Window.unboundedPreceding, -1)
    for tag in HISTORY_VALUES.values():
        carried = (carried.withColumn(f"_ps_{tag}", F.coalesce(F.sum(f"_bs_{tag}").over(earlier), F.lit(0.0)))
                   .withColumn(f"_pc_{tag}", F.coalesce(F.sum(f"_bc_{tag}").over(earlier), F.lit(0))))
    carried = carried.withColumn("_conc30", F.sum("_n_rows").over(
        Window.partitionBy("supplier_id").orderBy("_day").rangeBetween(-30, 0)))
    for tag in WEIGHTED_VALUES.values():
        carried = exponential_mean(carried, f"_be_{tag}", F.col(f"_pc_{tag}"), F.col(f"_first_{tag}"), f"_pe_{tag}", f"_first_{tag}")
    keep = ["supplier_id", "order_date", "_part", "_conc30", *[f"_{k}_{t}" for t in HISTORY_VALUES.values() for k in ("ps", "pc")],
            *[f"_pe_{t}" for t in WEIGHTED_VALUES.values()]]
    joined = rows.join(carried.select(*keep), ["supplier_id", "order_date", "_part"])

    means = rows.agg(*[F.avg(F.col(src).cast("double")).alias(f"_g_{tag}") for src, tag in HISTORY_VALUES.items()])
    out = joined.crossJoin(F.broadcast(means))
    names = {"ontime": "sup_rolling_ontime", "defect": "sup_rolling_defect", "delay": "sup_rolling_delay",
             "qty": "sup_expanding_qty"}
    prior = {tag: F.col(f"_pc_{tag}") + F.col(f"_dc_{tag}") for tag in names}
    for tag, name in names.items():
        s = F.col(f"_ps_{tag}") + F.col(f"_ds_{tag}")
        out = out.withColumn(name, F.when(prior[tag] > 0, s / prior[tag]).otherwise(F.col(f"_g_{tag}")))
    for tag, name in (("ontime", "sup_ewm_ontime"), ("delay", "sup_ewm_delay")):
        mean = F.col(f"_pe_{tag}") * F.pow(F.lit(1 - EWM_ALPHA), F.col(f"_dc_{tag}")) + EWM_ALPHA * F.col(f"_de_{tag}")
        out = out.withColumn(name, F.when(prior[tag] > 0, mean).otherwise(F.col(f"_g_{tag}")))
    out = (out.withColumn("order_qty_vs_sup_mean", F.round(F.col("quantity") / (F.col("sup_expanding_qty") + 1.0), 3))
           .withColumn("sup_concurrent_po_30d", F.col("_conc30").cast("bigint")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def supplier_history(b: DataFrame) -> DataFrame:
    """Per B row: prior means of on-time, defect, delay and quantity, 30-day order
    load and exponentially weighted on-time and delay (see module notes)."""
    return history_across_days(kept_rows(history_within_days(b)))


def exponential_mean(rows: DataFrame, value: str, prior: F.Column, unknown: F.Column, out: str, first: str | None = None) -> DataFrame:
    """Add the supplier's weighted mean of ``value`` before each row; ``prior`` is the
    number of its earlier non-null values, and ``unknown`` stands in where that is 0.

    A row may stand for several values: ``value`` is then their sum, each weighted by
    (1-a) for every later one among them, and ``first`` names the column of their first
    value. A supplier's rows are sorted in one task, so they should be summaries."""
    keep = 1.0 - EWM_ALPHA
    x, k, i = F.col(value).cast("double"), F.col("_k"), F.col("_k") % EWM_BLOCK
    supplier = Window.partitionBy("supplier_id")
    in_order = supplier.orderBy("_k", "_filled")  # of rows with as many earlier values, only the last has one
    rows = rows.withColumn("_k", prior).withColumn("_filled", x.isNotNull()).withColumn("_block", F.floor(k / EWM_BLOCK))
    rows = (rows.withColumn("_start", F.first(F.col(first or value).cast("double"), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_term", F.coalesce(F.lag(EWM_ALPHA * x).over(in_order), F.lit(0.0)) * F.pow(F.lit(1 / keep), i)))
    same = F.sum("_term").over(Window.partitionBy("supplier_id", "_block").orderBy("_k", "_filled").rowsBetween(Window.unboundedPreceding, 0))
    last = F.sum("_term").over(supplier.orderBy("_block").rangeBetween(-1, -1))  # what lies further back is below double precision
    mean = (same + F.coalesce(last, F.lit(0.0)) * keep ** EWM_BLOCK) * F.pow(F.lit(keep), i) + F.col("_start") * F.pow(F.lit(keep), k)
    return rows.withColumn(out, F.when(k > 0, mean).otherwise(unknown)).drop("_k", "_filled", "_block", "_start", "_term")


def rolling_reliability(od: DataFrame, days: int = 60) -> DataFrame:
    """Per order row: count and on-time rate of the same supplier's orders dated in
    [order_date - days, order_date - 1], from a supplier-day summary table."""
    per_day = (od.groupBy("supplier_id", "order_date")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(1 - F.col("is_late")).alias("_ok"))
               .withColumn("_day", F.datediff("order_date", F.lit("1970-01-01"))))
    w = Window.partitionBy("supplier_id").orderBy("_day").rangeBetween(-days, -1)
    per_day = per_day.select("supplier_id", "order_date",
                             F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("prior_orders"),
                             F.sum("_ok").over(w).alias("_okw"))
    return (od.join(per_day, ["supplier_id", "order_date"])
            .select("po_id", "quantity", "supplier_id", "prior_orders",
                    F.when(F.col("prior_orders") > 0, F.col("_okw") / F.col("prior_orders"))
                    .alias("on_time_rate_60d")))
