"""Top-k per group without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols``.

    ``row_number`` followed by a ``<= k`` filter is planned as a
    ``WindowGroupLimit`` before the exchange, so each task keeps at most ``k``
    rows per group before anything is shuffled. ``order_cols`` must make the
    order total for the result to be repeatable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
