import os
import tempfile

import pytest
from pyspark.sql import functions as F
from supplyscope.streaming import feeds

from .compare import duck, rows_equal


@pytest.fixture(scope="module")
def feed_files(spark, sf001):
    """The feed in four files, in the order of arrival, so that a stream sees several micro-batches."""
    src = tempfile.mkdtemp(prefix="feed-")
    feed = spark.read.parquet(os.path.join(sf001, "po_feed.parquet"))
    cuts = feed.approxQuantile("batch_id", [0.25, 0.5, 0.75], 0.0)
    part = sum((F.col("batch_id") > c).cast("int") for c in cuts)
    for i in range(4):
        feed.where(part == i).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    return os.path.join(src, "*")


def stopped_and_resumed(run, *args):
    out = tempfile.mkdtemp(prefix="out-")
    run(*args, out, os.path.join(out, "_progress"), stop_after=2)
    return out, run(*args, out, os.path.join(out, "_progress"))


def assert_same(df, sql, data_dir):
    ok, msg = rows_equal(df.collect(), duck(data_dir).execute(sql).fetchall())
    assert ok, msg


def test_first_rows_come_with_their_first_micro_batch(spark):
    """Rows made up for the test: 'a' was stored, 'b' comes twice in one file and again later."""
    src, out = tempfile.mkdtemp(prefix="rows-"), tempfile.mkdtemp(prefix="out-")
    schema = "po_id string, at int"
    for n, rows in enumerate([[("a", 1), ("b", 3), ("b", 2)], [("b", 1), ("c", 5), (None, 7)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{n}"))
    stored = feeds._stored_stream(spark.createDataFrame([("a", "mine"), ("a", "mine")], "po_id string, mark string"), os.path.join(out, "stored"))
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    seen = []
    feeds._run(feeds.first_rows(arriving, ["at"], stored), lambda batch, epoch: seen.extend((epoch, *r) for r in batch.collect()), os.path.join(out, "progress"), None)
    assert sorted(seen, key=str) == [(0, "a", 1, "mine"), (0, "b", 2, None), (1, "c", 5, None), (1, None, 7, None)]
