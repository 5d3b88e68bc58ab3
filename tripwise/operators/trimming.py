"""Iterative k-sigma trimming per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.session import new_output_dir


def _stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    v = F.col(value_col)
    return df.groupBy(group_col).agg(
        F.count(v).alias("kept"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.min(v).alias("low"), F.max(v).alias("high"))


def iterative_sigma_trim(df: DataFrame, group_col: str, value_col: str, k: float = 3.0,
                         work_dir: str | None = None) -> DataFrame:
    """Drop values more than ``k`` population standard deviations from the mean,
    recomputing mean and deviation on what is left, until a round drops nothing.

    The two columns are first written once as a Parquet work table in the
    shared folder (``work_dir``, default a new folder under
    ``spark.checkpoint.dir``); every round is one distributed aggregate over
    that compact table rather than over the source, and it survives the loss
    of executors. Only one row of statistics per group comes back to the
    driver, so the number of groups must be small (e.g. per service).
    Returns ``group_col, rounds, kept, mean, std, low, high`` where
    ``rounds`` counts rounds that dropped at least one value.
    """
    spark = df.sparkSession
    work_dir = work_dir or new_output_dir(spark, "trim-values")
    df.select(group_col, value_col).where(F.col(value_col).isNotNull()).write.parquet(work_dir)
    values = spark.read.parquet(work_dir)
    keep: dict[object, Column] = {}

    def condition() -> Column:
        cond = F.lit(True)
        for g, c in keep.items():
            cond = F.when(F.col(group_col) == F.lit(g), c).otherwise(cond)
        return cond

    prev = {r[group_col]: r for r in _stats(values, group_col, value_col).collect()}
    rounds = {g: 0 for g in prev}
    done = {g for g, r in prev.items() if r["kept"] == 0}
    while len(done) < len(prev):
        for g, r in prev.items():
            if g in done:
                continue
            if r["low"] == r["high"]:       # equal values; their rounded mean may differ from them
                done.add(g)
                continue
            within = F.abs(F.col(value_col) - F.lit(r["mean"])) <= F.lit(k * r["std"])
            keep[g] = within if g not in keep else (keep[g] & within)
        cur = {r[group_col]: r for r in _stats(values.where(condition()), group_col, value_col).collect()}
        for g in prev:
            if g in done:
                continue
            if cur[g]["kept"] == prev[g]["kept"]:
                done.add(g)
            else:
                rounds[g] += 1
                prev[g] = cur[g]
    final_cond = condition()
    rounds_col = F.lit(0)
    for g, n in rounds.items():
        rounds_col = F.when(F.col(group_col) == F.lit(g), F.lit(n)).otherwise(rounds_col)
    result = _stats(values.where(final_cond), group_col, value_col)
    return result.select(group_col, rounds_col.cast("int").alias("rounds"), "kept", "mean", "std", "low", "high")
