"""Orders and deliveries laid out for their joins.

Both are stored without repeats, in the same number of buckets by ``po_id``. A join of the
two then reads matching buckets side by side: no job shuffles or de-duplicates the fact
tables again. Every build goes to a new folder, and a small pointer file names the latest
one, so readers see the earlier tables until a build is complete.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import run_stamp, version_of
from .tables import LAID_OUT, SCHEMAS, Tables, load, table_path

KEY = "po_id"
#: Bytes of stored orders that one bucket should hold at most.
BUCKET_BYTES = 256 << 20


def _table(folder: str, name: str) -> str:
    return f"{name}_{sha256(folder.encode()).hexdigest()[:16]}"


def _bucketed(spark: SparkSession, folder: str, name: str, buckets: int) -> DataFrame:
    """A stored bucketed table. Only a catalog knows the buckets of a table, so it is
    entered in the session's, under a name made from its folder, when first used."""
    table = _table(folder, name)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
        location = os.path.join(folder, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def bucket_count(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> int:
    """Enough buckets for the size of the orders, and one for each shuffle partition at least."""
    _, size = version_of(spark, table_path(data_dir, "purchase_orders", fmt))
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def store_for_joins(spark: SparkSession, data_dir: str, store_dir: str, buckets: int | None = None, fmt: str = "parquet") -> str:
    """Store the distinct orders and deliveries of a data folder in buckets; returns their new folder."""
    tables, buckets = load(spark, data_dir, fmt), buckets or bucket_count(spark, data_dir, fmt)
    folder = os.path.join(store_dir, run_stamp())
    for name, keys in (("purchase_orders", None), ("deliveries", [KEY])):
        _bucketed(spark, folder, name, buckets)
        # One exchange by the key serves the removal of repeats and the buckets.
        getattr(tables, name).repartition(buckets, KEY).dropDuplicates(keys).write.insertInto(_table(folder, name))
    spark.createDataFrame([(folder, buckets)], "folder string, buckets int").coalesce(1).write.mode("append").json(os.path.join(store_dir, "versions"))
    return folder


def stored_tables(spark: SparkSession, data_dir: str, store_dir: str) -> Tables:
    """The tables of a data folder, with distinct orders and deliveries from the latest complete build."""
    latest = spark.read.schema("folder string, buckets int").json(os.path.join(store_dir, "versions")).orderBy(F.desc("folder")).first()
    orders, deliveries = (_bucketed(spark, latest.folder, name, latest.buckets) for name in ("purchase_orders", "deliveries"))
    return Tables(spark, data_dir, _cache={"_orders": orders, "_delivered": deliveries})


def use_stored(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """From now on, all jobs of this session over ``data_dir`` read the latest build. Changes of
    the raw tables show after another build and call."""
    tables = stored_tables(spark, data_dir, store_dir)
    LAID_OUT[spark.sparkContext.applicationId, data_dir] = {"_orders": tables.orders, "_delivered": tables.delivered}


def use_raw(spark: SparkSession, data_dir: str) -> None:
    """Jobs read the raw tables of ``data_dir`` again."""
    LAID_OUT.pop((spark.sparkContext.applicationId, data_dir), None)
