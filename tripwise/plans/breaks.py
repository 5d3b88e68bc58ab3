"""Weeks in which demand moved to a new level."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_MONDAY = date(2019, 1, 7)
WEEKS = 251
LEAST_WEEKS = 4
CUT_COST = 3.0      # times half the mean squared weekly change and the logarithm of the number of weeks


def level_periods(series: list[int], least: int = LEAST_WEEKS, cut_cost: float = CUT_COST) -> list[int]:
    """Where the periods of ``series`` begin, at the least total cost.

    A period costs its squared deviations from its mean, and each cut a fixed amount
    that grows with the usual change from one value to the next. Of equally
    good divisions the one with fewer, then earlier cuts is taken.
    """
    n = len(series)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    changes = sum((b - a) ** 2 for a, b in zip(series, series[1:]))
    cut = cut_cost * changes / max(1, n - 1) / 2 * math.log(n)

    def cost(a: int, b: int) -> float:
        # Whole numbers up to the last division, so that constant stretches cost exactly nothing.
        return ((b - a) * (squares[b] - squares[a]) - (sums[b] - sums[a]) ** 2) / (b - a)

    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(1, n + 1):
        if end >= least or end == n:
            best[end] = (cost(0, end), [0])
        for start in range(least, end - least + 1):
            if best[start] is None:
                continue
            total, begins = best[start][0] + cost(start, end) + cut, [*best[start][1], start]
            now, held = best[end]
            # Sums that differ by rounding alone are equal.
            equal = math.isclose(total, now, rel_tol=1e-12)
            if (equal and (len(begins), begins) < (len(held), held)) or (not equal and total < now):
                best[end] = (total, begins)
    return best[n][1]


def demand_breaks(trips: DataFrame, first_monday: date = FIRST_MONDAY, weeks: int = WEEKS) -> DataFrame:
    """Periods of level demand per service: first day, weeks, mean trips a week, and change from the period before.

    Trips are counted by week of pick-up; what is divided is one number for each week.
    """
    week = F.floor(F.date_diff(F.to_date("pickup_ts"), F.lit(first_monday)) / 7)
    counts = (trips.withColumn("week", week).where(F.col("week").between(0, weeks - 1))
              .groupBy("service", "week").agg(F.count(F.lit(1)).alias("trips")))

    def periods(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(rows["week"].tolist(), rows["trips"].tolist(), strict=True))
        series = [found.get(w, 0) for w in range(weeks)]
        begins = level_periods(series)
        result, before = [], None
        for a, b in zip(begins, [*begins[1:], weeks], strict=True):
            mean = sum(series[a:b]) / (b - a)
            result.append((key[0], first_monday + timedelta(weeks=a), b - a, mean, 100 * (mean - before) / before if before else None))
            before = mean
        return pd.DataFrame(result, columns=["service", "first_day", "weeks", "mean_trips", "change_pct"])

    return counts.groupBy("service").applyInPandas(
        periods, "service string, first_day date, weeks int, mean_trips double, change_pct double")
