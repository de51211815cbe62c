"""Row-preserving table operators: renaming, row filters, surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; a different column count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"expected {len(names)} columns to rename, table has {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*names)


def drop_incomplete(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop rows with a null (or a NaN in a float column) in any column."""
    return df.na.drop(how=how)


def add_surrogate_id(df: DataFrame, name: str) -> DataFrame:
    """Append a unique 64-bit id without moving data.

    Ids are unique but not consecutive and depend on the partitioning, so
    they are stable only once the table is written.  A consecutive id would
    need a global sort through a single task.
    """
    return df.withColumn(name, F.monotonically_increasing_id())

