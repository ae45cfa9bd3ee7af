"""The analytics store: tables written as Parquet folders under a store root.

Writers never delete anything they did not create in the same run; exports
go to new time-stamped folders and refuse to overwrite.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .tables import CORE_TABLES, SCHEMAS, read_table, table_path

# Spark's setting for removing a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_stamp() -> str:
    """A time stamp plus a short random suffix: unique per run, sortable by time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local or distributed)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def version_of(spark: SparkSession, path: str) -> tuple[int, int]:
    """When a file or folder was last changed, and its bytes: other data has another version."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime(), fs.getContentSummary(p).getLength()


def stored_path(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, name)


def kept_rows(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared checkpoint folder and continue from
    there. Unlike a checkpoint it is compressed, only the needed columns are read, and joins
    are planned by its real size. ``by`` names a column of few values that are read one at a time.

    What was shuffled for it is removed from the executors' disks once it is written."""
    spark, folder = df.sparkSession, os.path.join(checkpoint_dir(df.sparkSession), "rows", run_stamp())
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.partitionBy(*[by] if by else []).parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def build_store(spark: SparkSession, raw_dir: str, store_dir: str, fmt: str = "parquet",
                tables=CORE_TABLES) -> DataFrame:
    """Load each raw table with its declared schema and store it whole, replacing
    earlier contents; a missing raw file is skipped. Returns (table_name, rows_loaded)
    counted from the stored copy.

    Each run writes new folders and lists them, with their row counts, in a manifest at
    the end. ``stored_table`` reads what the newest manifest names, so a run that stops
    halfway leaves the earlier tables in place."""
    counts, run = [], run_stamp()
    for name in tables:
        if not exists(spark, table_path(raw_dir, name, fmt)):
            continue
        df = read_table(spark, raw_dir, name, fmt)
        target = os.path.join(stored_path(store_dir, name), run)
        df.write.parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    result = spark.createDataFrame(counts, "table_name string, rows_loaded bigint")
    write_manifest(result.withColumnRenamed("rows_loaded", "row_count").withColumn("folder", F.lit(run)),
                   os.path.join(store_dir, "_manifest", run))
    return result


def stored_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The table as the last finished ``build_store`` that loaded it left it."""
    runs = spark.read.schema("table_name string, folder string").json(os.path.join(store_dir, "_manifest", "*"))
    folder = runs.where(F.col("table_name") == name).agg(F.max("folder")).first()[0]
    if folder is None:
        raise LookupError(f"{name} was never loaded into {store_dir}")
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(stored_path(store_dir, name), folder))


def write_manifest(counts: DataFrame, path: str) -> None:
    """Write a small row-count manifest as one JSON document (one record per table)."""
    (counts.withColumn("written_at", F.current_timestamp()).coalesce(1)
     .write.mode("overwrite").json(path))


def append_new_rows(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key matches no stored key (exact match); rows inside the
    batch are not de-duplicated against each other."""
    return batch.join(stored.select(key), key, "left_anti")


def export_versioned(df: DataFrame, export_root: str, name: str) -> tuple[str, DataFrame]:
    """Write ``df`` as CSV (with header) and JSON records under a new folder
    ``export_root/name/<time stamp>``; the rows are materialised once as Parquet
    first so that both files and the returned DataFrame hold the same rows."""
    folder = os.path.join(export_root, name, run_stamp())
    df.write.mode("errorifexists").parquet(os.path.join(folder, "rows.parquet"))
    rows = df.sparkSession.read.parquet(os.path.join(folder, "rows.parquet"))
    (rows.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(folder, "csv")))
    rows.write.mode("errorifexists").json(os.path.join(folder, "json"))
    return folder, rows
