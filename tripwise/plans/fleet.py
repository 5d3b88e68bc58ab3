"""How many trips are under way at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.duplicates import row_key
from tripwise.sources.tables import TRIP_TABLES, TripSources, source_columns

TIMES = {"green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"), "hvfhv": ("pickup_datetime", "dropoff_datetime")}


def trip_intervals(sources: TripSources) -> DataFrame:
    """(service, start, end) of all trips that last up to 24 hours, repeated deliveries once."""
    frames = []
    for table, service in TRIP_TABLES.items():
        df = sources.trip_table(table)
        start, end = TIMES[service]
        trips = df.where((F.col(end) > F.col(start)) & (F.col(end) <= F.col(start) + F.expr("interval 24 hours")))
        frames.append(trips.select(F.lit(service).alias("service"), F.col(start).alias("start"), F.col(end).alias("end"),
                                   row_key(source_columns(df)).alias("key")).distinct().drop("key"))
    return reduce(DataFrame.unionByName, frames)


def peak_under_way(intervals: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first such moment.

    A trip counts from its start up to, but not including, its end, on both days if it
    passes midnight; it must not last more than 24 hours. Starts and ends are first
    summed for each moment, so a window holds no more rows than a day has seconds,
    however many trips there are.
    """
    start, end = F.col("start"), F.col("end")
    midnight = F.date_trunc("day", end).cast("timestamp_ntz")

    def change(moment, by: int):
        return F.struct(moment.alias("moment"), F.lit(by).alias("by"))

    changes = (F.when(start >= midnight, F.array(change(start, 1), change(end, -1)))
               .when(end == midnight, F.array(change(start, 1)))
               .otherwise(F.array(change(start, 1), change(midnight, 1), change(end, -1))))
    moments = (intervals.select("service", F.inline(changes)).groupBy("service", "moment").agg(F.sum("by").alias("by"))
               .withColumn("day", F.to_date("moment")))
    under_way = F.sum("by").over(Window.partitionBy("service", "day").orderBy("moment"))
    return moments.withColumn("n", under_way).groupBy("service", "day").agg(
        F.max("n").alias("peak"), F.min_by("moment", F.struct(-F.col("n"), "moment")).alias("peak_at"))


def peak_trips_under_way(sources: TripSources) -> DataFrame:
    """Peak of trips under way per service and day, as a measure of the fleet needed."""
    return peak_under_way(trip_intervals(sources))


# Every moment at which a trip starts, or a day begins, is compared with all trips of that day.
PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (
    SELECT 'green' AS service, lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_trips_legacy)
    UNION ALL
    SELECT 'hvfhv', pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM hvfhv_trips)
),
v AS (SELECT * FROM t WHERE e > s AND e <= s + INTERVAL 24 HOUR),
d AS (SELECT *, CAST(s AS DATE) AS day FROM v
      UNION ALL SELECT *, CAST(e AS DATE) FROM v WHERE e > date_trunc('day', e) AND date_trunc('day', e) > s),
m AS (SELECT DISTINCT service, day, greatest(s, CAST(day AS TIMESTAMP)) AS t FROM d),
n AS (SELECT m.service, m.day, m.t, COUNT(*) AS under_way FROM m
      JOIN d ON d.service = m.service AND d.day = m.day AND d.s <= m.t AND d.e > m.t GROUP BY ALL)
SELECT service, day, MAX(under_way) AS peak, arg_min(t, (-under_way, t)) AS peak_at
FROM n GROUP BY ALL
"""
