"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunk_count(rows: int) -> int:
    """How many chunks keep both levels of ``running_total`` equally small."""
    return max(1, int(rows ** 0.5))


def running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by ``chunk``, then by ``order``. Only the rows of one chunk
    of a group meet in one task: the totals of earlier chunks come from a table
    with one row per group and chunk. ``group`` and ``chunk`` must not be NULL.
    """
    before = (df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    inside = F.coalesce(F.sum(value).over(
        Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (df.withColumn("_inside", inside).join(before, [group, chunk])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))
