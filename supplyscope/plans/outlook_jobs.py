"""What lies ahead: open orders per day, the day each product runs out of stock,
suppliers whose reliability has changed, and a demand forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expr import month_str
from ..operators.kpi import materialise
from ..sources.tables import load
from .kpi_job import DYNAMIC_CTE, SCORECARD_CTE, dynamic_inventory_of
from .portfolio import DISTINCT_CTE


# ---------------------------------------------------------------- open orders

def open_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed but not yet received on each calendar day, their value, and how many are overdue.

    An order adds itself on the day it is placed (or becomes overdue) and takes
    itself off on the day it arrives. Summed by day, these changes are a table as
    long as the calendar, whatever the number of orders; its running sums are the result.
    """
    t = load(spark, data_dir)
    o = (t.orders.join(t.delivered.select("po_id", "delivery_date"), "po_id", "left")
         .select("order_date", "delivery_date", F.col("order_cost").cast("decimal(28,6)").alias("cost"),
                 F.greatest("order_date", F.date_add("expected_delivery_date", 1)).alias("late_from"),
                 F.col("expected_delivery_date").isNotNull().alias("_dated")))
    received = F.col("delivery_date")
    placed = received.isNull() | (received > F.col("order_date"))
    overdue = F.col("_dated") & (received.isNull() | (received > F.col("late_from")))
    change = lambda day, n, cost, late: F.struct(day.alias("day"), F.lit(n).alias("n"), cost.alias("cost"), F.lit(late).alias("late"))
    none = F.lit(0).cast("decimal(28,6)")
    changes = F.array(
        F.when(placed, change(F.col("order_date"), 1, F.col("cost"), 0)),
        F.when(placed, change(received, -1, -F.col("cost"), 0)),
        F.when(overdue, change(F.col("late_from"), 0, none, 1)),
        F.when(overdue, change(received, 0, none, -1)))
    by_day = (o.select(F.explode(changes).alias("c")).where("c.day is not null").groupBy("c.day")
              .agg(F.sum("c.n").alias("n"), F.sum("c.cost").alias("cost"), F.sum("c.late").alias("late")))
    days = t.purchase_orders.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return days.join(by_day, "day", "left").select(
        "day", running("n").cast("bigint").alias("open_orders"), running("cost").cast("double").alias("open_value"),
        running("late").cast("bigint").alias("overdue_orders"))


OPEN_COMMITMENTS_SQL = DISTINCT_CTE + """,
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM purchase_orders),
r AS (SELECT po_id, any_value(delivery_date) AS delivery_date FROM d GROUP BY 1)
SELECT day, count(o.po_id) AS open_orders, coalesce(sum(order_cost), 0.0) AS open_value,
       count(*) FILTER (WHERE expected_delivery_date < day) AS overdue_orders
FROM days LEFT JOIN (o LEFT JOIN r ON o.po_id = r.po_id)
     ON order_date <= day AND (delivery_date IS NULL OR day < delivery_date)
GROUP BY 1"""


# ---------------------------------------------------------------- stock

def stockout_calendar(spark: SparkSession, data_dir: str, today: str = "2025-12-31", horizon: int = 365) -> DataFrame:
    """Per stocked product: quantity on its way, the day stock runs out within ``horizon`` days, and the
    latest day to reorder in time.

    Between two arrivals stock falls evenly, so each stretch has one candidate
    day. A product has at most one stretch per day of the horizon.
    """
    t = load(spark, data_dir)
    now = F.lit(today).cast("date")
    stocked = dynamic_inventory_of(t).select("product_id", "current_stock", "avg_monthly_demand", "inflated_lead_time_days")
    coming = (t.orders.select("po_id", "product_id", "quantity", "expected_delivery_date")
              .join(t.delivered.select("po_id", "delivery_date"), "po_id", "left")
              .withColumn("n", F.datediff(F.coalesce("delivery_date", "expected_delivery_date"), now)).where("n > 0")
              .groupBy("product_id", F.least("n", F.lit(horizon + 1)).alias("n")).agg(F.sum("quantity").alias("arriving")))
    starts = stocked.select("product_id", F.lit(1).alias("n"), F.lit(0).cast("bigint").alias("arriving")).unionByName(coming) \
        .groupBy("product_id", "n").agg(F.sum("arriving").alias("arriving"))
    in_order = Window.partitionBy("product_id").orderBy("n")
    stretches = (starts.withColumn("arrived", F.sum("arriving").over(in_order))
                 .withColumn("until", F.coalesce(F.lead("n").over(in_order), F.lit(horizon + 1))))
    # Below -0.001, so that rounding never turns an empty shelf into a missing item.
    stock = F.col("current_stock") + F.col("arrived") + 0.001
    runs_out = F.when(stock < 0, F.col("n")).when(
        F.col("avg_monthly_demand") > 0, F.greatest(F.col("n"), F.floor(stock * 30.0 / F.col("avg_monthly_demand")) + 1))
    out = (stretches.join(stocked, "product_id").withColumn("day", runs_out)
           .groupBy("product_id", "inflated_lead_time_days")
           .agg(F.sum("arriving").alias("on_order_qty"),
                F.min(F.when((F.col("day") < F.col("until")) & (F.col("day") <= horizon), F.col("day"))).alias("day"))
           .withColumn("stockout_date", F.date_add(now, F.col("day").cast("int"))))
    return out.select("product_id", "on_order_qty", "stockout_date",
                      F.date_sub("stockout_date", F.ceil("inflated_lead_time_days").cast("int")).alias("order_by_date"))


STOCKOUT_CALENDAR_SQL = SCORECARD_CTE + DYNAMIC_CTE + """,
way AS (SELECT o.product_id, o.quantity, coalesce(r.delivery_date, o.expected_delivery_date) AS arrival
        FROM (SELECT DISTINCT * FROM purchase_orders) o
             LEFT JOIN (SELECT po_id, any_value(delivery_date) AS delivery_date FROM deliveries GROUP BY 1) r
             ON o.po_id = r.po_id
        WHERE coalesce(r.delivery_date, o.expected_delivery_date) > DATE '2025-12-31'),
days AS (SELECT dyn.product_id, n, current_stock - n * avg_monthly_demand / 30.0
                + coalesce((SELECT sum(quantity) FROM way WHERE way.product_id = dyn.product_id
                            AND arrival <= DATE '2025-12-31' + CAST(n AS INTEGER)), 0) AS balance
         FROM dyn, range(1, 366) g(n)),
gone AS (SELECT product_id, min(n) AS n FROM days WHERE balance < -0.001 GROUP BY 1)
SELECT dyn.product_id, coalesce((SELECT sum(quantity) FROM way WHERE way.product_id = dyn.product_id), 0) AS on_order_qty,
       DATE '2025-12-31' + CAST(n AS INTEGER) AS stockout_date,
       DATE '2025-12-31' + CAST(n AS INTEGER) - CAST(ceil(inflated_lead_time_days) AS INTEGER) AS order_by_date
FROM dyn LEFT JOIN gone ON dyn.product_id = gone.product_id"""


# ---------------------------------------------------------------- suppliers

def late_rate_shift(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Per supplier, the month that best splits its history into two late rates.

    Splits leave at least ``months`` months on either side and are compared by the
    two-sample z score. Orders are summed by month first, so that a window sees one
    row per supplier and month.
    """
    t = load(spark, data_dir)
    monthly = (t.orders.select("po_id", "supplier_id", "order_date").join(t.delivered.select("po_id", "is_late"), "po_id")
               .groupBy("supplier_id", month_str("order_date").alias("shift_month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"))
               .join(t.suppliers.select("supplier_id"), "supplier_id"))
    whole = Window.partitionBy("supplier_id")
    earlier = whole.orderBy("shift_month").rowsBetween(Window.unboundedPreceding, -1)
    sums = monthly.select(
        "supplier_id", "shift_month", F.count(F.lit(1)).over(earlier).alias("m1"), F.count(F.lit(1)).over(whole).alias("m"),
        F.sum("n").over(earlier).alias("n1"), F.sum("late").over(earlier).alias("l1"),
        F.sum("n").over(whole).alias("n"), F.sum("late").over(whole).alias("l"))
    p = F.col("l") / F.col("n")
    n2 = F.col("n") - F.col("n1")
    splits = (sums.where((F.col("m1") >= months) & (F.col("m") - F.col("m1") >= months) & (F.col("l") > 0) & (F.col("l") < F.col("n")))
              .withColumn("late_rate_before", F.col("l1") / F.col("n1"))
              .withColumn("late_rate_after", (F.col("l") - F.col("l1")) / n2)
              .withColumn("z_score", (F.col("late_rate_after") - F.col("late_rate_before")) / F.sqrt(p * (1 - p) * (1 / F.col("n1") + 1 / n2))))
    best = splits.withColumn("_top", F.max(F.abs("z_score")).over(whole)).where(F.abs("z_score") >= F.col("_top") * (1 - 1e-9))
    first = F.min_by(F.struct("shift_month", "late_rate_before", "late_rate_after", "z_score"), "shift_month")
    return best.groupBy("supplier_id").agg(first.alias("s")).select("supplier_id", "s.*")


LATE_RATE_SHIFT_SQL = DISTINCT_CTE + """,
j AS (SELECT o.supplier_id, strftime(order_date, '%Y-%m') AS month, is_late
      FROM o JOIN d ON o.po_id = d.po_id JOIN suppliers s ON o.supplier_id = s.supplier_id),
m AS (SELECT DISTINCT supplier_id, month FROM j),
sp AS (SELECT m.supplier_id, m.month, count(*) FILTER (WHERE j.month < m.month) AS n1,
              count(*) FILTER (WHERE j.month >= m.month) AS n2, avg(is_late) FILTER (WHERE j.month < m.month) AS before,
              avg(is_late) FILTER (WHERE j.month >= m.month) AS after, avg(is_late) AS p
       FROM m JOIN j ON m.supplier_id = j.supplier_id GROUP BY 1, 2
       HAVING count(DISTINCT j.month) FILTER (WHERE j.month < m.month) >= 6
          AND count(DISTINCT j.month) FILTER (WHERE j.month >= m.month) >= 6 AND avg(is_late) > 0 AND avg(is_late) < 1),
z AS (SELECT *, (after - before) / sqrt(p * (1 - p) * (1.0 / n1 + 1.0 / n2)) AS z FROM sp),
b AS (SELECT *, max(abs(z)) OVER (PARTITION BY supplier_id) AS top FROM z)
SELECT supplier_id, month AS shift_month, before AS late_rate_before, after AS late_rate_after, z AS z_score
FROM b WHERE abs(z) >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY month) = 1"""


# ---------------------------------------------------------------- demand

#: Months that a forecast looks back on; the mean and the median of each are tried.
LOOK_BACK = (3, 6, 12, 24)


def _forecasts(known: Column) -> Column:
    """Monthly demand as each method sees it, from an array of past months."""
    def recent(n):
        return F.slice(known, -F.least(F.lit(n), F.size(known)), n)

    def mean(a):
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x) / F.size(a)

    def median(a):
        s = F.sort_array(a)
        return (F.get(s, F.floor((F.size(s) - 1) / 2).cast("int")) + F.get(s, F.floor(F.size(s) / 2).cast("int"))) / 2

    values = [f(recent(n)) for n in LOOK_BACK for f in (mean, median)]
    return F.when(F.size(known) > 0, F.array(*values)).otherwise(F.array(*[F.lit(0.0) for _ in values]))


def demand_series(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, first_month, demand): an array of ordered quantities for each
    calendar month of the data, zeros included; also for products never ordered."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    span = orders.agg(F.min(number).alias("first_month"), F.max(number).alias("last_month")).where("first_month is not null")
    monthly = orders.groupBy("product_id", number.alias("m")).agg(F.sum("quantity").cast("double").alias("q"))
    known = monthly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("m", "q"))).alias("by_month"))
    every_month = F.transform(F.sequence("first_month", "last_month"), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)))
    return (products.select("product_id").join(known, "product_id", "left").crossJoin(F.broadcast(span))
            .select("product_id", "first_month", every_month.alias("demand")))


def demand_forecast(spark: SparkSession, data_dir: str, months: int = 3, trials: int = 4) -> DataFrame:
    """Each product's demand in the coming ``months``, and a test of the same method on the last known ones.

    The method is the look-back with the least total error in ``trials`` earlier
    forecasts, which end before the month that the forecast starts from.
    """
    t = load(spark, data_dir)
    series = materialise(demand_series(t.orders, t.products))
    starts = F.explode(F.array(F.size("demand") - months, F.size("demand"))).alias("start")
    cuts = series.select("*", starts).where("start >= 0")
    upto = lambda n: F.slice("demand", 1, F.greatest(n, F.lit(0)))

    tried = (cuts.withColumn("origin", F.explode(F.transform(F.sequence(F.lit(1), F.lit(trials)), lambda k: F.col("start") - k * months)))
             .where("origin > 0").select("start", F.slice("demand", F.col("origin") + 1, months).alias("actual"),
                                         F.posexplode(_forecasts(upto(F.col("origin")))).alias("method", "forecast")))
    error = F.aggregate("actual", F.lit(0.0), lambda s, x: s + F.abs(x - F.col("forecast")))
    chosen = (tried.groupBy("start", "method").agg(F.sum(error).alias("error"))
              .groupBy("start").agg(F.min(F.struct("error", "method")).getField("method").alias("method")))  # two rows

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("h")
    rows = cuts.join(F.broadcast(chosen), "start", "left").select(
        "product_id", "first_month", "demand", "start", F.get(_forecasts(upto(F.col("start"))), F.coalesce("method", F.lit(0))).alias("forecast_qty"), ahead)
    at = F.col("start") + F.col("h")
    month = F.col("first_month") + at
    return rows.select("product_id", F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int")).alias("month"),
                       F.get("demand", at).cast("bigint").alias("actual_qty"), "forecast_qty")
