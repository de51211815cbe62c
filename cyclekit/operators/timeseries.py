"""Calendar helpers: dense day ranges per group and month arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fill_days(daily: DataFrame, keys: Sequence[str], day_col: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per key and every day from the key's first to last day in ``daily``.

    ``daily`` holds at most one row per key and day.  Days missing from it get
    0 in ``value_cols``: each row also covers the days up to the key's next
    one, so ``daily`` is computed once.
    """
    following = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    covered = F.sequence(day_col, F.coalesce(F.date_sub(following, 1), F.col(day_col)))
    spread = (daily.where(F.col(day_col).isNotNull()).withColumn("__covered", covered)
              .select(*keys, *value_cols, F.posexplode("__covered").alias("__gap", "__day")))
    return spread.select(*keys, F.col("__day").alias(day_col),
                         *[F.when(F.col("__gap") == 0, F.coalesce(v, F.lit(0))).otherwise(0).alias(v) for v in value_cols])
