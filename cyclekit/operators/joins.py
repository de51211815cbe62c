"""Join helpers that broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast on request; station and calendar lookups sit far below it.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The check runs a count (cheap for the aggregated lookups it is meant
    for).  A larger side is returned unchanged, and Spark plans a shuffle
    join instead, with adaptive execution still free to broadcast it at
    run time if its real size turns out small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
