"""What the corpus operators share: reading tables, writing intermediate tables
to the shared folder, and the number of shards that grows with the session's
shuffle partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ingest import work_dir

#: Stands for a null id: after every real id.
NO_ID = (1 << 63) - 1


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_count(spark: SparkSession) -> int:
    """Shards of a distributed index. Sessions size their shuffle partitions to
    the data, so a shard stays small enough for one task at every size."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there: later
    jobs don't compute them again, nor does the loss of an executor lose them."""
    path = f"{work_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_written_order(documents: DataFrame) -> DataFrame:
    """The rows of a table just read from files, sorted as they were when Spark wrote
    them: readers take large files first, whatever their number."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
    return documents.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."), "_metadata.file_name", "_metadata.row_index")


def id_or_last(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))
