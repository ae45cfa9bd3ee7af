"""Target encodings of order keys by late rate.

Out-of-fold encoding: train rows, in B order, are cut into k contiguous folds;
a train row is encoded from the train rows of the other folds, a test row from
all train rows. Folds are told by their first rows: counts per day say on which days
these lie, and only rows of those days are sorted. The other-fold statistics are
key totals minus the key's own-fold totals: one small table per key, joined
once, and no loop over folds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expr import null_safe_key
from ..sources.store import kept_rows
from .features import ROW_ORDER
from .ordered import global_position

ENCODED_KEYS = {
    "supplier": ("supplier_id",),
    "product": ("product_id",),
    "supplier_category": ("supplier_id", "category"),
    "supplier_month": ("supplier_id", "order_month"),
    "ship_region": ("shipping_mode", "region"),
}


def with_folds(b: DataFrame, n_splits: int = 5) -> DataFrame:
    """Add ``fold`` (0..k-1) to train rows (null elsewhere) by position in B order. ``b`` is read
    twice for it."""
    train = b.where(F.col("split") == "train")
    days = train.groupBy("order_date").count().orderBy("order_date").collect()  # one row per calendar day
    size, rest = divmod(sum(day["count"] for day in days), n_splits)
    starts = [f * size + min(f, rest) for f in range(1, n_splits)]
    cut_days, places, passed, sorted_rows = [], [], 0, 0
    for day, count in days:
        inside = [sorted_rows + start - passed for start in starts if passed <= start < passed + count]
        if inside:
            cut_days, places, sorted_rows = [*cut_days, day], places + inside, sorted_rows + count
        passed += count
    fold = F.lit(0)
    if places:
        on_cut_day = reduce(Column.__or__, [F.col("order_date").eqNullSafe(F.lit(day)) for day in cut_days])
        first_rows = global_position(train.where(on_cut_day).select(*ROW_ORDER), ROW_ORDER, "_pos").where(F.col("_pos").isin(places))
        b = b.crossJoin(F.broadcast(first_rows.agg(F.collect_list(F.struct(*ROW_ORDER)).alias("_firsts"))))  # one row for each fold
        fold = F.size(F.filter("_firsts", lambda first: first <= F.struct(*ROW_ORDER)))
    return b.withColumn("fold", F.when(F.col("split") == "train", fold).cast("int")).drop("_firsts")


def fold_counts(bf: DataFrame, keys: list, target: str = "is_late") -> DataFrame:
    """Train rows and their late orders by key value, in all and for each fold, for several key
    columns of ``bf`` (named in ``_kind``). The rows are read once, whatever the number of keys."""
    values = F.explode(F.array(*[F.struct(F.lit(key).alias("_kind"), F.col(key).alias("_key")) for key in keys]))
    folds = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "s"))))  # one entry per fold
    train = bf.where(F.col("split") == "train").select("fold", F.col(target).alias("_y"), values.alias("_v"))
    per_key = (train.groupBy("_v._kind", "_v._key", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"))
               .groupBy("_kind", "_key").agg(F.sum("n").alias("_kc"), F.sum("s").alias("_ks"), folds.alias("_folds")))
    return kept_rows(per_key, by="_kind")  # the size of a key's part decides how it is joined


def oof_encode(bf: DataFrame, key: str, target: str = "is_late", smoothing: float = 10.0,
               out: str | None = None, global_mean: DataFrame | None = None,
               counts: DataFrame | None = None) -> DataFrame:
    """Out-of-fold smoothed target mean of ``key`` for every row of ``bf`` (rows
    carrying ``split`` and ``fold``). ``counts`` are the ``fold_counts`` to encode from
    (default: those of ``bf``), so several encodings can be chained onto one table
    without repeating its plan. ``global_mean`` is a one-row frame with column
    ``g``; it defaults to the mean over all rows of ``bf``."""
    out = out or f"{key}_te"
    g = global_mean if global_mean is not None else bf.agg(F.avg(target).alias("g"))
    counts = counts if counts is not None else fold_counts(bf, [key], target)
    per_key = counts.where(F.col("_kind") == key).select(F.col("_key").alias(key), "_kc", "_ks", "_folds")
    j = bf.join(per_key, key, "left").crossJoin(F.broadcast(g)).withColumn("_own", F.try_element_at("_folds", F.col("fold")))
    c = F.coalesce(F.col("_kc"), F.lit(0)) - F.coalesce(F.col("_own.n"), F.lit(0))
    s = F.coalesce(F.col("_ks"), F.lit(0)) - F.coalesce(F.col("_own.s"), F.lit(0))
    m = float(smoothing)
    te = F.when(F.col("split") == "none", F.col("g")).when(c > 0, (s + F.col("g") * m) / (c + m)).otherwise(
        F.col("g"))
    return j.withColumn(out, te).drop("_kc", "_ks", "_folds", "_own", "g")


def with_encoding_keys(b: DataFrame) -> DataFrame:
    """String keys of the five encodings ('None' for a null part)."""
    return (b.withColumn("order_month", F.month("order_date"))
            .withColumn("sup_category_key", null_safe_key("supplier_id", "category"))
            .withColumn("sup_month_key", null_safe_key("supplier_id", "order_month"))
            .withColumn("ship_region_key", null_safe_key("shipping_mode", "region")))


def target_encoding_maps(b: DataFrame, target: str = "is_late") -> DataFrame:
    """Plain late rate and row count per key for the five keys, plus the global rate."""
    b = with_encoding_keys(b)
    keys = {"supplier": F.col("supplier_id"), "product": F.col("product_id"),
            "supplier_category": F.col("sup_category_key"), "supplier_month": F.col("sup_month_key"),
            "ship_region": F.col("ship_region_key")}
    parts = [b.groupBy(expr.alias("key")).agg(F.avg(target).alias("late_rate"), F.count(F.lit(1)).alias("n"))
             .select(F.lit(kind).alias("kind"), "key", "late_rate", "n") for kind, expr in keys.items()]
    parts.append(b.agg(F.avg(target).alias("late_rate"), F.count(F.lit(1)).alias("n"))
                 .select(F.lit("global").alias("kind"), F.lit(None).cast("string").alias("key"), "late_rate", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
