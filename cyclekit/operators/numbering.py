"""Number all rows of a table in order, however many they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclekit.sources.sinks import write_new_table

ROW_BITS = 33  # row ids hold the task's number above so many bits for the row within it


def numbered_rows(df: DataFrame, name: str, *order: Column, column: str = "row") -> DataFrame:
    """Write ``df`` sorted by ``order`` and add each row's place in it, from 0, as ``column``.

    Every task sorts one range of the rows; only the number of rows per task
    is summed up in one place.  ``name`` names the written table.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    table = write_new_table(df.sparkSession, ranges, name).withColumn("__task", F.shiftright("__id", ROW_BITS))
    before = F.coalesce(F.sum("n").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = table.groupBy("__task").agg(F.count("*").alias("n")).select("__task", before.alias("__before"))
    row = F.col("__before") + F.col("__id").bitwiseAND((1 << ROW_BITS) - 1)
    return table.join(F.broadcast(starts), "__task").withColumn(column, row).drop("__task", "__before", "__id")
