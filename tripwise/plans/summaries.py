"""Lasting summaries of monthly files, so that questions need no second pass over the trips.

A summary is a Parquet table partitioned by service, year and month. Supplying files
replaces what the summary holds for their months, and reads no other file's trips.
All files of one service and month must be supplied together.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import slot_label, weekend_flag
from tripwise.functions.columns import FILE_MONTH_PATTERN
from tripwise.plans.distance import with_distance
from tripwise.sinks.store import replace_months
from tripwise.sources.trips import TRIP_FACTS_SQL

USAGE_KEYS = ("service", "year", "month", "weekend", "slot", "segment")
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
WINDOW_MONTHS = 12


def months_of(files: list[str]) -> list[tuple[str, int, int]]:
    """(service, year, month) of monthly files, from their names."""
    months = set()
    for name in files:
        found = re.search(FILE_MONTH_PATTERN, name)
        if not found:
            raise ValueError(f"no month in the file name {name!r}")
        months.add(("green" if name.startswith("green") else "hvfhv", int(found[1]), int(found[2])))
    return sorted(months)


def usage_summary(trips: DataFrame) -> DataFrame:
    """Trips per service, file month, day type, hour slot and distance segment.

    The segment is NULL for distances that are not clean, the slot for a NULL time.
    """
    t = with_distance(trips)
    counts = t.groupBy("service", "year", "month", weekend_flag("pickup_ts").alias("weekend"), F.hour("slot_ts").alias("hour"),
                       F.when(F.col("clean"), F.col("segment")).alias("segment")).agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("service", "year", "month", "weekend", slot_label("hour").alias("slot"), "segment", "trips")


def supply_usage_files(trips: DataFrame, files: list[str], summary: str) -> None:
    """Count the trips of monthly ``files`` anew in the usage summary at path ``summary``.

    A file without trips empties its month. Supplying a file again changes nothing.
    """
    replace_months(usage_summary(trips.where(F.col("source_file").isin(files))), months_of(files), summary)


def read_usage_summary(spark: SparkSession, summary: str) -> DataFrame:
    """The usage summary as it stands."""
    # A month also has a marker row without trips, which keeps it even if it is empty.
    return spark.read.parquet(summary).where("trips is not null").select(*USAGE_KEYS, "trips")


USAGE_SUMMARY_SQL = TRIP_FACTS_SQL + """
SELECT service, year, month, weekend, slot, CASE WHEN clean THEN segment END AS segment, COUNT(*) AS trips
FROM trips GROUP BY ALL
"""


def distance_sketches(trips: DataFrame) -> DataFrame:
    """Clean trips per service and file month, with a quantile sketch of their km."""
    clean = with_distance(trips).where("clean")
    return clean.groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("km").alias("sketch"))


def supply_distance_files(trips: DataFrame, files: list[str], store: str) -> None:
    """Sketch the distances of monthly ``files`` anew in the store at path ``store``."""
    replace_months(distance_sketches(trips.where(F.col("source_file").isin(files))), months_of(files), store)


def stored_quantiles(spark: SparkSession, store: str, probabilities: tuple[float, ...] = QUANTILES,
                     months: int = WINDOW_MONTHS) -> DataFrame:
    """Quantiles of clean km over the ``months`` that end with each stored month.

    Only sketches are read: a few kilobytes for each month of a service. Merged
    sketches keep ranks within 5% of the number of trips.
    """
    held = (spark.read.parquet(store).where("n is not null")
            .withColumn("at", F.col("year") * 12 + F.col("month")))
    ends = held.select("service", F.col("year"), F.col("month"), F.col("at").alias("end"))
    # Every month is part of the windows that end with it or with one of the next months.
    parts = held.select("service", "n", "sketch", F.explode(F.sequence("at", F.col("at") + months - 1)).alias("end"))
    merged = parts.join(ends, ["service", "end"]).groupBy("service", "year", "month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    wanted = F.array(*[F.lit(float(p)) for p in probabilities])
    found = F.arrays_zip(wanted.alias("p"), F.kll_sketch_get_quantile_double("sketch", wanted).alias("km"))
    return merged.select("service", "year", "month", "n", F.inline(found)).select("service", "year", "month", "p", "n", "km")
