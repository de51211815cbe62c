"""Exact nearest-rank percentiles per group, without gathering a group in one task.

The value for percent p in a group of n values is the smallest value v with
at least p% of the values at most v, i.e. the value at position ceil(p*n/100)
in ascending order.

Values are first counted per (group, value) with a map-side combine.  Those
counts are range-partitioned by (group, value) and checkpointed, so every
partition holds a contiguous, fixed slice of the order.  The totals per
(group, partition) -- at most one row per partition and group -- give each
slice the number of values before it; running counts inside a slice then
give exact ranks.  A group with a huge number of distinct values is spread
over many partitions instead of one ordered window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.session import shared_dir


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, float | Fraction | str],
    count_name: str | None = "n",
    slices: int | None = None,
) -> DataFrame:
    """Per group of ``keys``: the count of non-null ``value`` and one column per percent.

    ``percents`` maps output names to percents in 0..100 (e.g. ``{"p90": 90}``).
    Ranks use exact rational arithmetic, so 90% of 10 values is position 9.
    ``slices`` is the number of range partitions (default: the default
    parallelism).
    """
    spark = df.sparkSession
    shared_dir(spark)
    slices = slices or max(1, spark.sparkContext.defaultParallelism)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    # checkpointed so that the slice of every row stays fixed for both uses below
    ranged = (counted.repartitionByRange(slices, *keys, value)
              .withColumn("__slice", F.spark_partition_id()).checkpoint())
    per_slice = ranged.groupBy(*keys, "__slice").agg(F.sum("__c").alias("__s"))
    slice_order = Window.partitionBy(*keys).orderBy("__slice")
    offsets = per_slice.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__slice").alias("__o"),
        (F.sum("__s").over(slice_order) - F.col("__s")).alias("__before"),
        F.sum("__s").over(Window.partitionBy(*keys)).alias("__n"))
    # null-safe on the group keys: a null group is a group of its own
    on = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    joined = ranged.join(offsets, on + [F.col("__slice") == F.col("__o")])
    within = Window.partitionBy(*keys, "__slice").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = joined.withColumn("__cum", F.col("__before") + F.sum("__c").over(within))
    aggs = []
    for name, pct in percents.items():
        frac = Fraction(str(pct)) / 100
        num, den = frac.numerator, frac.denominator
        # ceil(num * n / den) in integer arithmetic
        position = F.expr(f"(__n * {num} + {den - 1}) div {den}")
        aggs.append(F.min(F.when(F.col("__cum") >= position, F.col(value))).alias(name))
    if count_name:
        aggs.insert(0, F.max("__n").alias(count_name))
    return ranked.groupBy(*keys).agg(*aggs)
