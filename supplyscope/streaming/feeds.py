"""Incremental jobs over arriving files, built on Structured Streaming.

Each stream reads new files with a declared schema, a bounded number of files or of
bytes (``BATCH_BYTES``) per micro-batch. What must be known of earlier rows is Spark's keyed state: one
entry for each ``po_id``, kept in the state store under the checkpoint location. It lies on
disk, so that a micro-batch touches only the entries of its own keys. Keys
that were stored before the stream began enter the state with its first micro-batch, so
no micro-batch reads stored tables or earlier keys again.

``foreachBatch`` writes to folders named by the micro-batch's number. Re-running a
micro-batch after a failure overwrites only its own folders, and the checkpoint location
records the state and which files are done, so a stop and restart neither loses nor
doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import exists
from ..sources.tables import SCHEMAS

ORDER_FIELDS = SCHEMAS["purchase_orders"].fieldNames()
#: Bytes of new files in a micro-batch that isn't bounded by their number.
BATCH_BYTES = 256 << 20
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _folder(base: str, epoch: int) -> str:
    return os.path.join(base, f"epoch={epoch}")


def _with_epoch(like: DataFrame) -> T.StructType:
    return T.StructType([*like.schema.fields, T.StructField("epoch", T.LongType())])


def _written(spark: SparkSession, base: str, like: DataFrame) -> DataFrame:
    """Rows that micro-batches have written."""
    if not exists(spark, base):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(_with_epoch(like)).parquet(base).drop("epoch")


def _stored_stream(stored: DataFrame, folder: str) -> DataFrame:
    """Stored rows as a stream that delivers all of them in its first micro-batch. They are written
    to ``folder`` when the stream first starts; repeated rows do no harm."""
    spark = stored.sparkSession
    if not exists(spark, os.path.join(folder, "_SUCCESS")):
        stored.write.mode("append").parquet(folder)
    return spark.readStream.schema(stored.schema).parquet(folder)


def first_rows(arriving: DataFrame, order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """The first row of each ``po_id`` on a stream, in the micro-batch in which it arrives.

    Of the rows of one micro-batch the lowest by ``order`` counts. The columns of ``stored``,
    a stream of what is known of the keys, are added; they are null for an unknown key. The
    result is in update mode: a key's state changes whenever it arrives, but only when all its
    rows came with one micro-batch is it new."""
    columns, known = arriving.columns, []
    rows = arriving.select("po_id", F.struct(*columns).alias("row"), F.struct(*order).alias("place"), F.current_timestamp().alias("arrived"))
    if stored is not None:
        known = [c for c in stored.columns if c != "po_id"]
        rows = rows.unionByName(stored, allowMissingColumns=True)
    state = rows.groupBy("po_id").agg(F.min_by("row", "place").alias("row"), F.min("arrived").alias("first"), F.max("arrived").alias("last"),
                                      *[F.min(c).alias(f"known_{c}") for c in known])
    return state.where("first = last").select("row.*", *[f"known_{c}" for c in known])


def run_order_feed(spark: SparkSession, feed_path: str, stored_orders: DataFrame, out_dir: str,
                   checkpoint: str, files_per_trigger: int | None = 1, stop_after: int | None = None) -> DataFrame:
    """Append feed rows whose po_id is in no stored order and no earlier appended
    row; inside one micro-batch only the earliest row per po_id.

    The appended orders, whole, lie under ``out_dir/appended``: ``orders_with_feed``
    reads them together with the stored ones. Returns the appended rows so far.
    """
    appended_dir = os.path.join(out_dir, "appended")
    known = _stored_stream(stored_orders.select("po_id", F.lit(True).alias("stored")), os.path.join(out_dir, "stored_keys"))
    new = first_rows(_arriving(spark, feed_path, SCHEMAS["po_feed"], files_per_trigger), ["received_at", "batch_id"], known)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.where("known_stored IS NULL").drop("known_stored").write.mode("overwrite").parquet(_folder(appended_dir, epoch))

    _run(new, handle, checkpoint, stop_after)
    return _written(spark, appended_dir, spark.createDataFrame([], SCHEMAS["po_feed"]))


def orders_with_feed(stored_orders: DataFrame, out_dir: str) -> DataFrame:
    """The stored orders and those that the feed has appended to them."""
    spark = stored_orders.sparkSession
    appended = _written(spark, os.path.join(out_dir, "appended"), spark.createDataFrame([], SCHEMAS["po_feed"]))
    return stored_orders.select(*ORDER_FIELDS).unionByName(appended.select(*ORDER_FIELDS))


def run_feed_spend(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                   files_per_trigger: int | None = 1, stop_after: int | None = None) -> DataFrame:
    """Running spend and order count per (supplier_id, order month) over new po_ids of
    the feed: each po_id counts once with its earliest row (then lowest batch_id,
    then lowest order cost). Each micro-batch adds its orders to the totals of the
    one before, a row for each supplier and month, and writes the new totals."""
    totals_dir = os.path.join(out_dir, "totals")
    totals = spark.createDataFrame([], "supplier_id string, order_month string, orders bigint, spend double")
    feed = _arriving(spark, feed_path, SCHEMAS["po_feed"], files_per_trigger)
    new = first_rows(feed.select("po_id", "supplier_id", "order_date", "received_at", "batch_id", "order_cost"), ["received_at", "batch_id", "order_cost"])

    def handle(batch: DataFrame, epoch: int) -> None:
        added = batch.select("supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month"),
                             F.lit(1).cast("bigint").alias("orders"), F.col("order_cost").alias("spend"))
        if epoch > 0:
            added = added.unionByName(spark.read.schema(totals.schema).parquet(_folder(totals_dir, epoch - 1)))
        added.groupBy("supplier_id", "order_month").agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend")) \
            .write.mode("overwrite").parquet(_folder(totals_dir, epoch))

    _run(new, handle, checkpoint, stop_after)
    if not exists(spark, totals_dir):
        return totals
    last = spark.read.schema(_with_epoch(totals)).parquet(totals_dir)
    return last.join(F.broadcast(last.agg(F.max("epoch").alias("epoch"))), "epoch").drop("epoch")


def run_delivery_sla(spark: SparkSession, deliveries_path: str, orders: DataFrame, out_dir: str,
                     checkpoint: str, files_per_trigger: int | None = 1, stop_after: int | None = None) -> DataFrame:
    """On-time and defect percentages per supplier over arriving deliveries; each
    po_id counts once, matched to its order's supplier, unmatched deliveries dropped.
    Each micro-batch writes its own counts per supplier."""
    counts_dir = os.path.join(out_dir, "counts")
    counts = spark.createDataFrame([], "supplier_id string, deliveries bigint, on_time bigint, defects bigint")
    known = _stored_stream(orders.select("po_id", "supplier_id"), os.path.join(out_dir, "suppliers"))
    arriving = _arriving(spark, deliveries_path, SCHEMAS["deliveries"], files_per_trigger)
    new = first_rows(arriving.select("po_id", "delivery_date", "is_late", "has_defect"), ["delivery_date", "is_late", "has_defect"], known)

    def handle(batch: DataFrame, epoch: int) -> None:
        (batch.where("known_supplier_id IS NOT NULL").groupBy(F.col("known_supplier_id").alias("supplier_id"))
         .agg(F.count(F.lit(1)).alias("deliveries"), F.count(F.when(F.col("is_late") == 0, 1)).alias("on_time"),
              F.count(F.when(F.col("has_defect") == 1, 1)).alias("defects")).write.mode("overwrite").parquet(_folder(counts_dir, epoch)))

    _run(new, handle, checkpoint, stop_after)
    n = F.sum("deliveries")
    return _written(spark, counts_dir, counts).groupBy("supplier_id").agg(
        n.alias("deliveries"), (100.0 * F.sum("on_time") / n).alias("on_time_pct"), (100.0 * F.sum("defects") / n).alias("defect_rate_pct"))


def with_reasons(feed: DataFrame, products: DataFrame, suppliers: DataFrame, factor: float = 10.0) -> DataFrame:
    """Feed rows with ``reasons``: why a row can't be trusted, joined by commas, or null for a good row."""
    cost, price = F.col("_cost"), F.col("unit_price")
    reasons = F.concat_ws(
        ",", F.when(F.col("_product").isNull(), "unknown_product"), F.when(F.col("_supplier").isNull(), "unknown_supplier"),
        F.when((price > factor * cost) | (price < cost / factor), "price_outlier"))
    master = products.select(F.col("product_id").alias("_product"), F.col("unit_cost_base").alias("_cost"))
    return (feed.join(master, F.col("product_id") == F.col("_product"), "left")
            .join(suppliers.select(F.col("supplier_id").alias("_supplier")), F.col("supplier_id") == F.col("_supplier"), "left")
            .withColumn("reasons", F.nullif(reasons, F.lit(""))).drop("_product", "_cost", "_supplier"))


def run_quality_gate(spark: SparkSession, feed_path: str, products: DataFrame, suppliers: DataFrame, out_dir: str,
                     checkpoint: str, files_per_trigger: int | None = 1, stop_after: int | None = None) -> DataFrame:
    """Judge every arriving order against the master data. Good rows go to ``out_dir/good``, bad ones with
    their reasons to ``out_dir/quarantine``, and the counts of both per batch_id to ``out_dir/counts``
    (a batch that spans several files has one row for each micro-batch). Returns the quarantined rows."""
    good_dir, bad_dir, counts_dir = (os.path.join(out_dir, d) for d in ("good", "quarantine", "counts"))

    def handle(batch: DataFrame, epoch: int) -> None:
        judged = with_reasons(batch, products, suppliers).persist(StorageLevel.MEMORY_AND_DISK)
        judged.where("reasons IS NULL").drop("reasons").write.mode("overwrite").parquet(_folder(good_dir, epoch))
        judged.where("reasons IS NOT NULL").write.mode("overwrite").parquet(_folder(bad_dir, epoch))
        judged.groupBy("batch_id").agg(F.count(F.when(F.col("reasons").isNull(), 1)).alias("good_rows"), F.count("reasons").alias("bad_rows")) \
            .write.mode("overwrite").parquet(_folder(counts_dir, epoch))
        judged.unpersist()

    _run(_arriving(spark, feed_path, SCHEMAS["po_feed"], files_per_trigger), handle, checkpoint, stop_after)
    return _written(spark, bad_dir, spark.createDataFrame([], SCHEMAS["po_feed"]).withColumn("reasons", F.lit("")))


def _arriving(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file is streamed through a glob that matches only itself.
        path = path[:-1] + "[" + path[-1] + "]"
    bound = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*bound).parquet(path)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run(stream: DataFrame, handle, checkpoint: str, stop_after: int | None) -> None:
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    with _state_on_disk(stream.sparkSession):
        query = (writer.trigger(availableNow=True) if stop_after is None else writer.trigger(processingTime="0 seconds")).start()
    if stop_after is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < stop_after - 1):
            query.awaitTermination(0.5)
        query.stop()
    if query.exception():
        raise query.exception()
