"""Repeatable Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1_000_000


def keep_with_probability(fraction: float, seed: int, key_cols: list[Column | str]) -> Column:
    """Predicate that keeps a row with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so every row is
    kept independently, and the same seed on the same input keeps the same
    rows however the input is split into tasks (``DataFrame.sample`` does not
    promise that). The key must identify a row, e.g. its file and row index.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), *key_cols)
    return F.pmod(h, F.lit(_SCALE)) < F.lit(int(round(fraction * _SCALE)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     key_cols: list[Column | str]) -> DataFrame:
    """Rows kept independently with probability ``fraction``, repeatably."""
    return df.where(keep_with_probability(fraction, seed, key_cols))
