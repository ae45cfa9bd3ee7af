"""Mix sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training, linear in
between. The area under its line is its share of all words; a source gives at
most ``most_repeats`` times its words, and what it can't give goes to the others
by weight. Within a source, documents follow in the order of a hash, again from
the front after the last, until the target is met. The word at which a document
begins is a point of the source's cumulative demand; inverting that demand gives
the document its training position, and a range sort by position puts all
sources' documents in the order of training.

Running sums over a source are split by buckets of that hash, so a source with a
third of all rows is summed by many tasks. Only the table of sources, one row for
each, reaches the driver.

Defined cases: a null text has size 0 and is never taken; a null source is a
source of its own, after all others; rows that repeat an id are mixed one by one;
no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, shard_count, written

BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII blanks."""
    parts = F.split(text, BLANKS)
    edges = (F.element_at(parts, 1) == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.coalesce(F.greatest(F.size(parts) - edges, F.lit(0)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Words for each source: all words by weight, none above its limit."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= most_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def default_schedule(rank: int) -> tuple[float, float]:
    """Weights 1, 2, 3 in turn by the source's rank: light sources fade, heavy ones grow."""
    weight = rank % 3 + 1
    return weight + (2 - weight) / 2, weight - (2 - weight) / 2


def mixed(rows: DataFrame, schedule=default_schedule, most_repeats: int = 3) -> DataFrame:
    """Rows (doc_id, source, size, ...) with ``source_size``, ``target``, ``taken`` and
    ``positions``, a training position from 0 to 1 for each time the row is taken."""
    spark = rows.sparkSession
    buckets = shard_count(spark)
    rows = rows.withColumn("__turn", F.xxhash64("doc_id", "size")).withColumn("__bucket", F.pmod("__turn", F.lit(buckets)))
    sums = written(rows.groupBy("source", "__bucket").agg(F.sum("size").alias("__sum")), "source_sizes")
    sources = sums.groupBy("source").agg(F.sum("__sum").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    lines = [schedule(rank) for rank in range(len(sources))]
    targets = share_out([s["size"] for s in sources], [(a + b) / 2 for a, b in lines], most_repeats)
    plan = spark.createDataFrame([(s["source"], s["size"], t, a, b) for s, t, (a, b) in zip(sources, targets, lines)],
                                 "source string, source_size long, target double, __first double, __last double")
    earlier = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.select("source", "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
              .join(F.broadcast(plan), sums["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .withColumnsRenamed({"source": "__source", "__bucket": "__of"}))
    within = Window.partitionBy("source", "__bucket").orderBy("__turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__bucket") == F.col("__of"))))
    first, last = F.col("__first"), F.col("__last")
    begins = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: k * F.col("source_size") + F.col("__start") + F.col("__before"))
    begins = F.when(F.col("size") > 0, F.filter(begins, lambda at: at + F.col("size") / 2 < F.col("target"))).otherwise(F.array().cast("array<bigint>"))

    def position(at: Column) -> Column:
        done = at / F.col("target")
        return done * (first + last) / (first + F.sqrt(first * first + (last * last - first * first) * done))

    return (placed.withColumn("positions", F.transform(begins, position)).withColumn("taken", F.size("positions") * F.col("size"))
            .drop("__turn", "__bucket", "__before", "__start", "__source", "__of", "__first", "__last"))


def in_training_order(documents: DataFrame, schedule=default_schedule, most_repeats: int = 3) -> DataFrame:
    """The documents as the mix takes them, repeats included, sorted by position."""
    rows = documents.select(F.col("doc_id"), F.col("source"), word_count().alias("size"), F.struct(*documents.columns).alias("__row"))
    taken = mixed(rows, schedule, most_repeats).select(F.explode("positions").alias("__at"), "doc_id", "__row")
    return taken.orderBy("__at", "doc_id").select("__row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's target and the words that the mix takes of it, in training order."""
    sizes = written(read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size")), "sizes")
    return (mixed(sizes).select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
