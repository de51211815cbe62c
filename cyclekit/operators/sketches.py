"""Frequent items from one pass with bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_TRACKED = 10_000  # per group and task; estimates exceed the truth by far less than 0.1 % of the rows


def heavy_hitters(df: DataFrame, group: str, item: str, support: float) -> DataFrame:
    """Items holding at least ``support`` of their group's rows, with an estimated count ``est_n``.

    No item above the support is missed, and an estimate is never below the
    exact count.  Rows without an item do not count.
    """
    top = F.expr(f"approx_top_k(`{item}`, {ceil(1 / support) + 1}, {ITEMS_TRACKED})")
    found = df.where(F.col(item).isNotNull()).groupBy(group).agg(top.alias("top"), F.count(item).alias("rows"))
    return (found.select(group, "rows", F.inline("top")).where(F.col("count") >= support * F.col("rows"))
            .select(group, F.col("item").alias(item), F.col("count").alias("est_n")))
