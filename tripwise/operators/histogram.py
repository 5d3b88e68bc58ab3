"""Equal-width histograms computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.lookup import bounded_broadcast
from tripwise.session import ensure_checkpoint_dir


def histogram_bounds(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Least and greatest value per group; equal bounds widen by 0.5 each way."""
    agg = df.groupBy(*group_cols).agg(F.min(value_col).alias("_min"), F.max(value_col).alias("_max"))
    same = F.col("_min") == F.col("_max")
    return agg.select(
        *group_cols,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )


def equal_width_histogram(df: DataFrame, value_col: str, group_cols: list[str],
                          bins: int = 50) -> DataFrame:
    """Counts of ``value_col`` in ``bins`` equal-width bins per group.

    The span of each group runs from its least to its greatest value. Bin
    ``b`` holds ``lo + b*w <= v < lo + (b+1)*w`` and the last bin also holds
    the greatest value. Every bin of every group with values is present, empty
    ones with 0. Returns ``group_cols + [bin, low_km, high_km, trips]``.

    Two passes: one aggregate for the bounds (one row per group, written to
    the checkpoint folder and broadcast), then one grouped count of bin ids.
    """
    ensure_checkpoint_dir(df.sparkSession)
    bounds = histogram_bounds(df, value_col, group_cols).checkpoint(eager=True)
    bounds = bounded_broadcast(bounds)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bin_id = F.least(
        F.greatest(F.floor((F.col(value_col) - F.col("lo")) / width), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    counts = (df.where(F.col(value_col).isNotNull())
              .join(bounds, group_cols)
              .groupBy(*group_cols, bin_id.alias("bin"))
              .agg(F.count(F.lit(1)).alias("trips")))
    grid = bounds.select(*group_cols, "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [*group_cols, "bin"], "left")
            .select(*group_cols, "bin",
                    (F.col("lo") + F.col("bin") * width).alias("low_km"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("high_km"),
                    F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")))
