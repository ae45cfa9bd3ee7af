"""Declared schemas of the procurement tables and the readers built on them.

Every table is read with a fixed schema (no inference): dates as ``DateType``,
0/1 flags as ``IntegerType``, money and rates as ``DoubleType``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


ORDER_COLUMNS = [
    ("po_id", S), ("po_number", S), ("buyer_name", S), ("incoterms", S),
    ("order_date", DT), ("product_id", S), ("supplier_id", S), ("quantity", I),
    ("unit_price", D), ("order_cost", D), ("expected_delivery_date", DT),
    ("priority", S), ("shipping_mode", S), ("crude_oil_index", D),
    ("is_holiday_order", I), ("container_shortage_flag", I),
]

SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", S), ("supplier_name", S), ("contact_email", S), ("country", S),
        ("region", S), ("tier", S), ("onboarded_year", I), ("rating", D),
        ("payment_terms", S), ("certifications", S)),
    "products": _schema(
        ("product_id", S), ("sku", S), ("product_name", S), ("category", S),
        ("sub_category", S), ("unit_of_measure", S), ("unit_cost_base", D),
        ("primary_supplier_id", S), ("secondary_supplier_id", S), ("reorder_level", I),
        ("lead_time_days_base", I)),
    "purchase_orders": _schema(*ORDER_COLUMNS),
    "deliveries": _schema(
        ("po_id", S), ("tracking_number", S), ("carrier", S), ("delivery_date", DT),
        ("planned_lead_days", I), ("actual_lead_days", I), ("is_late", I),
        ("delay_days", I), ("has_defect", I), ("inspection_status", S), ("status", S)),
    "inventory": _schema(
        ("product_id", S), ("warehouse", S), ("current_stock", I), ("reorder_level", I),
        ("avg_monthly_demand", D), ("months_of_cover", D)),
    "holidays": _schema(("holiday_date", DT), ("holiday_name", S)),
    "po_feed": _schema(("batch_id", L), ("received_at", TS), *ORDER_COLUMNS),
    "order_scenarios": _schema(
        ("scenario_id", L), ("supplier_id", S), ("category", S), ("shipping_mode", S),
        ("order_month", I), ("quantity", I), ("unit_price", D), ("priority", S)),
}

CORE_TABLES = ("suppliers", "products", "purchase_orders", "deliveries", "inventory")

# Primary keys, declared unique columns and foreign keys of the five core tables.
PRIMARY_KEYS = {
    "suppliers": "supplier_id",
    "products": "product_id",
    "purchase_orders": "po_id",
    "deliveries": "po_id",
    "inventory": "product_id",
}
UNIQUE_COLUMNS = [("products", "sku"), ("purchase_orders", "po_number")]
FOREIGN_KEYS = [
    ("products", "primary_supplier_id", "suppliers", "supplier_id"),
    ("products", "secondary_supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "product_id", "products", "product_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("deliveries", "po_id", "purchase_orders", "po_id"),
    ("inventory", "product_id", "products", "product_id"),
]


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    return reader.format(fmt).load(path)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Order rows with exact repeats removed (a re-export with other values stays).

    The rows are hash-partitioned by ``po_id`` first. That partitioning already
    groups equal rows together, so the de-duplication needs no second exchange,
    and a following join to deliveries on ``po_id`` reuses it as well: one
    shuffle of the fact table serves both.
    """
    return orders.repartition("po_id").dropDuplicates()


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One delivery row per ``po_id`` (repeated rows of a po_id are copies)."""
    return deliveries.dropDuplicates(["po_id"])


@dataclass
class Tables:
    """The procurement tables of one data folder, read lazily with their schemas."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        """Distinct purchase-order rows."""
        if "_orders" not in self._cache:
            self._cache["_orders"] = distinct_orders(self.purchase_orders)
        return self._cache["_orders"]

    @property
    def delivered(self) -> DataFrame:
        """Distinct deliveries, one per po_id."""
        if "_delivered" not in self._cache:
            self._cache["_delivered"] = distinct_deliveries(self.deliveries)
        return self._cache["_delivered"]


#: By application and data folder: distinct orders and deliveries that are stored ready for their joins.
LAID_OUT: dict[tuple[str, str], dict[str, DataFrame]] = {}


def load(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, data_dir, fmt, dict(LAID_OUT.get((spark.sparkContext.applicationId, data_dir), {})))
