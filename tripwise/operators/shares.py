"""Shares of a total within groups of an already aggregated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import share


def with_share(df: DataFrame, value_col: str, group_cols: list[str], out_col: str,
               decimals: int | None = None) -> DataFrame:
    """Add ``100 x value / sum(value) over group`` as ``out_col``.

    Meant for aggregated rows (a few per group), where a window is cheaper
    than a second aggregate and a join. NULL when the group total is 0.
    """
    total = F.sum(value_col).over(Window.partitionBy(*group_cols))
    pct = share(F.col(value_col), total)
    if decimals is not None:
        pct = F.round(pct, decimals)
    return df.withColumn(out_col, pct)
