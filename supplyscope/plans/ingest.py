"""Loading and checking the data: store build, key / unique / foreign-key
checks, incremental order append, recomputed derived fields (demand, calendar
flags, delivery lead times, supplier reference data), row manifest, versioned
export, external SKU file load and ad-hoc SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.views import order_view, view_of
from ..session import checkpoint_dir
from ..sources import layout, store
from ..sources.tables import (CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS,
                              load)
from .portfolio import DISTINCT_CTE

# Country of each supplier region.
REGION_COUNTRY = {
    "North India": "India",
    "South India": "India",
    "East India": "India",
    "West India": "India",
    "Import - SE Asia": "Vietnam",
    "Import - China": "China",
    "Import - Europe": "Germany",
    "Import - North America": "USA",
}


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "supplyscope", job, store.run_stamp())


# ---------------------------------------------------------------- checks

def repeated_or_null(df: DataFrame, column: str, label_col: str, label: str, value_col: str) -> DataFrame:
    """Values of ``column`` that are null or occur in more than one row, with counts."""
    return (df.groupBy(F.col(column).alias(value_col)).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col(value_col).isNull() | (F.col("n") > 1))
            .select(F.lit(label).alias(label_col), value_col, "n"))


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations (repeated or null keys) in the five tables."""
    t = load(spark, data_dir)
    parts = [repeated_or_null(getattr(t, name), PRIMARY_KEYS[name], "table_name", name, "key_value")
             for name in CORE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS n FROM {name} GROUP BY {key} "
    f"HAVING {key} IS NULL OR count(*) > 1"
    for name, key in PRIMARY_KEYS.items())


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null values of the declared unique columns (sku, po_number)."""
    t = load(spark, data_dir)
    parts = [repeated_or_null(getattr(t, table), column, "column_name", f"{table}.{column}", "value")
             for table, column in UNIQUE_COLUMNS]
    return parts[0].unionAll(parts[1])


UNIQUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS column_name, {column} AS value, count(*) AS n FROM {table} "
    f"GROUP BY {column} HAVING {column} IS NULL OR count(*) > 1"
    for table, column in UNIQUE_COLUMNS)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign-key values (matching no parent key) with the child row count."""
    t = load(spark, data_dir)
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        c = getattr(t, child).where(F.col(fk).isNotNull()).select(F.col(fk).alias("value"))
        keys = getattr(t, parent).select(F.col(pk).alias("value")).distinct()
        parts.append(c.join(keys, "value", "left_anti").groupBy("value")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(f"{child}.{fk}").alias("relation"), "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{fk}' AS relation, {fk} AS value, count(*) AS n FROM {child} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY {fk}"
    for child, fk, parent, pk in FOREIGN_KEYS)


# ---------------------------------------------------------------- derived fields

def demand_rollup(spark: SparkSession, data_dir: str, months: int = 36) -> DataFrame:
    """Average monthly demand from order history and months of stock cover per product."""
    t = load(spark, data_dir)
    qty = t.orders.groupBy("product_id").agg(F.sum("quantity").alias("_q"))
    demand = F.coalesce(F.round(F.col("_q") / float(months), 1), F.lit(0.0))
    return (t.products.select("product_id").join(qty, "product_id", "left")
            .join(t.inventory.select("product_id", "current_stock"), "product_id", "left")
            .select("product_id", demand.alias("avg_monthly_demand"), "current_stock")
            .withColumn("months_of_cover",
                        F.when(F.col("current_stock").isNull(), F.lit(None).cast("double"))
                        .when(F.col("avg_monthly_demand") > 0,
                              F.round(F.col("current_stock") / F.col("avg_monthly_demand"), 1))
                        .otherwise(F.lit(999.0))))


DEMAND_ROLLUP_SQL = DISTINCT_CTE + """,
q AS (SELECT product_id, sum(quantity) AS q FROM o GROUP BY 1),
dm AS (SELECT p.product_id, coalesce(round(q.q / 36.0, 1), 0.0) AS avg_monthly_demand, i.current_stock
       FROM products p LEFT JOIN q ON p.product_id = q.product_id
            LEFT JOIN inventory i ON p.product_id = i.product_id)
SELECT *, CASE WHEN current_stock IS NULL THEN NULL WHEN avg_monthly_demand > 0
               THEN round(current_stock / avg_monthly_demand, 1) ELSE 999.0 END AS months_of_cover
FROM dm"""


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag (calendar date or Sunday) and container-shortage flag (Oct-Dec)
    recomputed per distinct (po_id, order_date)."""
    t = load(spark, data_dir)
    # The holiday calendar has a fixed size (a few dozen dates per span): broadcast.
    hol = t.holidays.select(F.col("holiday_date").alias("order_date")).distinct().withColumn("_h", F.lit(1))
    rows = t.purchase_orders.select("po_id", "order_date").distinct()
    return (rows.join(F.broadcast(hol), "order_date", "left")
            .select("po_id", "order_date",
                    F.when(F.col("_h").isNotNull() | (F.dayofweek("order_date") == 1), 1).otherwise(0)
                    .alias("is_holiday_order"),
                    F.when(F.month("order_date").isin(10, 11, 12), 1).otherwise(0)
                    .alias("container_shortage_flag")))


CALENDAR_ENRICH_SQL = """
SELECT po_id, order_date,
       CAST(CASE WHEN order_date IN (SELECT holiday_date FROM holidays) OR dayofweek(order_date) = 0
                 THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_order,
       CAST(CASE WHEN month(order_date) IN (10, 11, 12) THEN 1 ELSE 0 END AS INTEGER) AS container_shortage_flag
FROM (SELECT DISTINCT po_id, order_date FROM purchase_orders)"""


def delivery_derive(spark: SparkSession, data_dir: str, cutoff: str = "2025-12-31") -> DataFrame:
    """Planned and actual lead days, delay days and status of each delivered order."""
    t = load(spark, data_dir)
    days = F.datediff("delivery_date", "order_date")
    planned = (F.col("lead_time_days_base")
               + F.when(F.col("region").contains("Import"), F.lit(5)).otherwise(F.lit(0)))
    return (t.orders.select("po_id", "order_date", "product_id", "supplier_id")
            .join(t.products.select("product_id", "lead_time_days_base"), "product_id")
            .join(t.suppliers.select("supplier_id", "region"), "supplier_id")
            .join(t.delivered.select("po_id", "delivery_date"), "po_id")
            .select("po_id", "order_date", "product_id", "supplier_id", "delivery_date",
                    planned.alias("planned_lead_days"), days.alias("_days"))
            .distinct()
            .select("po_id", "order_date", "product_id", "supplier_id", "delivery_date",
                    "planned_lead_days", F.greatest("_days", F.lit(1)).alias("actual_lead_days"),
                    F.greatest(F.col("_days") - F.col("planned_lead_days"), F.lit(0)).alias("delay_days"),
                    F.when(F.col("delivery_date") > F.lit(cutoff).cast("date"), "In Transit")
                    .otherwise("Delivered").alias("status")))


DELIVERY_DERIVE_SQL = DISTINCT_CTE + """,
j AS (SELECT DISTINCT o.po_id, o.order_date, o.product_id, o.supplier_id, d.delivery_date,
             p.lead_time_days_base + CASE WHEN contains(s.region, 'Import') THEN 5 ELSE 0 END AS planned_lead_days,
             date_diff('day', o.order_date, d.delivery_date) AS days
      FROM o JOIN products p ON o.product_id = p.product_id JOIN suppliers s ON o.supplier_id = s.supplier_id
           JOIN d ON o.po_id = d.po_id)
SELECT po_id, order_date, product_id, supplier_id, delivery_date, CAST(planned_lead_days AS INTEGER) AS planned_lead_days,
       CAST(greatest(days, 1) AS INTEGER) AS actual_lead_days,
       CAST(greatest(days - planned_lead_days, 0) AS INTEGER) AS delay_days,
       CASE WHEN delivery_date > DATE '2025-12-31' THEN 'In Transit' ELSE 'Delivered' END AS status
FROM j"""


def supplier_reference_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country from region and a standard contact email from name and id."""
    t = load(spark, data_dir)
    mapping = F.create_map(*[F.lit(x) for kv in REGION_COUNTRY.items() for x in kv])
    word = F.regexp_extract(F.col("supplier_name"), r"^\s*(\S*)", 1)
    clean = F.lower(F.regexp_replace(word, r"[^\p{L}\p{N}]", ""))
    return t.suppliers.select(
        "supplier_id", mapping[F.col("region")].alias("country_derived"),
        F.concat(F.lit("procurement@"), clean, F.lit("-"), F.lower("supplier_id"), F.lit(".com"))
        .alias("contact_email_derived"))


# ---------------------------------------------------------------- store, manifest, export

def store_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the five tables with declared schemas into the store, replacing earlier
    contents, and report rows loaded per table."""
    store_dir = store_dir or os.path.join(work_dir(spark, "store"), "tables")
    return store.build_store(spark, data_dir, store_dir)


def stored_order_view(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store orders and deliveries in buckets by order, and join the order view from there:
    each order with its supplier, product and delivery, without another shuffle of the two."""
    store_dir = store_dir or work_dir(spark, "joined_store")
    layout.store_for_joins(spark, data_dir, store_dir)
    return view_of(layout.stored_tables(spark, data_dir, store_dir))


def row_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts per table (repeats included), also written as a JSON manifest."""
    t = load(spark, data_dir)
    counts = [getattr(t, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in CORE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    out_dir = out_dir or os.path.join(work_dir(spark, "release"), "manifest")
    store.write_manifest(out, out_dir)
    return spark.read.json(out_dir).select("table_name", F.col("row_count").cast("bigint"))


ROW_MANIFEST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in CORE_TABLES)


def order_incremental_append(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the feed rows whose po_id is not stored yet to the stored orders and
    return them; the numbers of new and skipped rows are written to ``append_report``."""
    t = load(spark, data_dir)
    store_dir = store_dir or work_dir(spark, "orders_store")
    orders_path = store.stored_path(store_dir, "purchase_orders")
    if not store.exists(spark, orders_path):
        t.purchase_orders.write.parquet(orders_path)
    run = store.run_stamp()
    appended = append_feed(spark, orders_path, t.po_feed, os.path.join(store_dir, "appended", run))
    append_report(t.po_feed.count(), appended, spark).write.json(os.path.join(store_dir, "append_report", run))
    return appended.select("po_id", "po_number", "order_date", "product_id", "supplier_id", "quantity",
                           "unit_price", "order_cost")


def append_feed(spark: SparkSession, orders_path: str, feed: DataFrame, staging: str) -> DataFrame:
    """Stage the new rows, append them to the stored table and return the staged rows."""
    stored = spark.read.schema(SCHEMAS["purchase_orders"]).parquet(orders_path)
    batch = feed.select(*SCHEMAS["purchase_orders"].fieldNames())
    new_rows = store.append_new_rows(stored, batch, "po_id")
    new_rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(SCHEMAS["purchase_orders"]).parquet(staging)
    staged.write.mode("append").parquet(orders_path)
    return staged


def append_report(batch_rows: int, appended: DataFrame, spark: SparkSession) -> DataFrame:
    """One row: how many rows of a batch were new, and how many were skipped."""
    new = appended.count()
    return spark.createDataFrame([(new, batch_rows - new)], "new bigint, skipped bigint")


ORDER_INCREMENTAL_APPEND_SQL = """
SELECT po_id, po_number, order_date, product_id, supplier_id, quantity, unit_price, order_cost
FROM po_feed f WHERE NOT EXISTS (SELECT 1 FROM purchase_orders p WHERE p.po_id = f.po_id)"""


def filtered_export(spark: SparkSession, data_dir: str, export_root: str | None = None,
                    start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Export the order view of a date range as CSV and JSON records to a new
    time-stamped folder; returns the exported rows."""
    t = load(spark, data_dir)
    view = order_view(t.orders, t.suppliers, t.products, t.delivered)
    rows = (view.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("po_id", "order_date", "supplier_name", "category", "order_cost", "is_late"))
    export_root = export_root or work_dir(spark, "exports")
    _, written = store.export_versioned(rows, export_root, "filtered_orders")
    return written


FILTERED_EXPORT_SQL = DISTINCT_CTE + """
SELECT o.po_id, o.order_date, s.supplier_name, p.category, o.order_cost, d.is_late
FROM o JOIN suppliers s ON o.supplier_id = s.supplier_id JOIN products p ON o.product_id = p.product_id
     JOIN d ON o.po_id = d.po_id
WHERE o.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"""


# ---------------------------------------------------------------- external file, ad-hoc SQL

def load_external_csv(spark: SparkSession, path: str, key: str, store_table: str,
                      encoding: str = "utf-8", schema=None) -> DataFrame:
    """Append an external CSV file (utf-8 or latin-1) to a stored table,
    de-duplicated by ``key`` within the file and against rows already stored.

    Returns the appended rows (read back from the store's new part)."""
    reader = (spark.read.option("header", True).option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    batch = reader.csv(path).where(F.col(f"`{key}`").isNotNull()).dropDuplicates([key])
    staging = os.path.join(store_table + "_staging", store.run_stamp())
    if store.exists(spark, store_table):
        batch = store.append_new_rows(spark.read.parquet(store_table), batch, key)
    batch.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("append").parquet(store_table)
    return staged


DEFAULT_ADHOC_SQL = """
SELECT s.supplier_id, s.supplier_name, count(*) AS orders, round(sum(o.order_cost), 2) AS spend
FROM purchase_orders o JOIN suppliers s ON o.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_ADHOC_SQL,
              export_root: str | None = None) -> DataFrame:
    """Run an analyst's SQL text over the five tables (as temporary views named like
    the tables); with ``export_root`` the result is also exported as CSV and JSON.

    The views live in a session of their own, with the caller's settings: the caller's views stay."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    t = load(own, data_dir)
    for name in CORE_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    result = own.sql(sql)
    if export_root:
        _, result = store.export_versioned(result, export_root, "adhoc")
    return result


ADHOC_SQL_SQL = DEFAULT_ADHOC_SQL
