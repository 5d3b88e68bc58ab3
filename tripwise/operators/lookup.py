"""Joining a trip table to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are sent whole to every executor.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for a broadcast join only if its size is proven small.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the join falls back to a shuffle join chosen by Spark.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
