"""Exact medians of groups of any size, in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of a group's rows on each side of the middle that the second pass sorts, and the
#: sketch's accuracy: its ranks are off by 1/ACCURACY of the group, a tenth of that share.
SPREAD, ACCURACY = 0.01, 1_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, *others: Column) -> DataFrame:
    """(keys, median, other aggregates) for each group; nulls in ``value`` don't count.

    A sketch first brackets the middle of each group. Then rows below the bracket are
    only counted, rows above are dropped, and the distinct values within are sorted.
    Groups that hold only nulls have no median.
    """
    bracket = F.percentile_approx(value, [0.5 - SPREAD, 0.5 + SPREAD], ACCURACY)
    groups = rows.groupBy(*keys).agg(F.count(value).alias("_n"), bracket.alias("_bracket"), *others)
    near = groups.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_n", "_bracket")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    inside = F.when(F.col(value) >= F.col("_bracket")[0], F.col(value))
    counted = (rows.select(*keys, value).join(near, same).where(F.col(value) <= F.col("_bracket")[1])
               .groupBy(*keys, "_n", inside.alias("_value")).agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first())
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_value")))
    middle = (counted.withColumn("_upto", upto).groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys])
              .agg(((at(F.ceil(F.col("_n") / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2).alias("median")))
    return groups.join(middle, same, "left").drop("_n", "_bracket", *[f"_of_{k}" for k in keys])
