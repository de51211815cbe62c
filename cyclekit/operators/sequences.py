"""Consecutive rows per key, without putting a hot key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key
to one task; one busy bike (or any key holding a large share of the rows)
then becomes a straggler or runs out of memory.  Here each key is split
into ordered buckets (for example days): the window runs per (key, bucket),
and the first row of each bucket takes the last row of the key's previous
non-empty bucket from a summary table with one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(df: DataFrame, key: str, order_cols: Sequence[str], bucket: Column,
                  payload: Sequence[str], prev_name: str = "prev") -> DataFrame:
    """Add ``prev_name``: a struct of ``payload`` from the row just before, per ``key``.

    Rows are ordered by ``order_cols`` (which must order rows uniquely within
    a key); ``bucket`` must be non-decreasing in that order (e.g. the day of
    the first order column).  The first row of a key gets a null struct.
    """
    b = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(key, "__bucket").orderBy(*order_cols)
    b = b.withColumn("__prev", F.lag(F.struct(*payload)).over(within))
    last = b.groupBy(key, "__bucket").agg(
        F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)],
                       F.struct(*payload).alias("p"))).alias("__last"))
    across = Window.partitionBy(key).orderBy("__bucket")
    carry = last.select(key, "__bucket", F.lag("__last.p").over(across).alias("__carry"))
    joined = b.join(carry, [key, "__bucket"], "left")
    prev = F.when(F.col("__prev").isNull(), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.withColumn(prev_name, prev).drop("__bucket", "__prev", "__carry")
