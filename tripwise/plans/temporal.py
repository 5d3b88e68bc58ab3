"""When trips happen: hour-of-day slots, day types, days and months.

The hour-of-day slot folds all dates onto 24 keys (it is not a per-day
window). It is read from the pick-up time for street-hail trips and from the
request time for ride-hail trips, as stored, without any time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import day_type, seconds_between, share, slot_label, weekend_flag
from tripwise.operators.shares import with_share
from tripwise.plans.distance import clean_trips
from tripwise.sources.trips import TRIP_FACTS_SQL, years

SERVICES = ("green", "hvfhv")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips per service, file year and hour-of-day slot (NULL slot for a
    NULL slot time), ordered by service, year and slot."""
    counts = trips.groupBy("service", "year", F.hour("slot_ts").alias("_h")).agg(F.count(F.lit(1)).alias("trips"))
    return (counts.select("service", "year", slot_label("_h").alias("slot"), "trips")
            .orderBy("service", "year", F.col("slot").asc_nulls_first()))


HOURLY_DEMAND_SQL = TRIP_FACTS_SQL + """
SELECT service, year, slot, COUNT(*) AS trips FROM trips GROUP BY service, year, slot
"""


def hourly_preference(trips: DataFrame) -> DataFrame:
    """Per slot: both services' trips, their share of the service's trips and
    the service with more trips in the slot ('tie' when equal)."""
    per = trips.groupBy(F.hour("slot_ts").alias("_h")).agg(
        _count_if(F.col("service") == "green").alias("green_trips"),
        _count_if(F.col("service") == "hvfhv").alias("hvfhv_trips")).withColumn("slot", slot_label("_h"))
    everything = Window.partitionBy()
    g, h = F.col("green_trips"), F.col("hvfhv_trips")
    return per.select(
        "slot", "green_trips", "hvfhv_trips",
        share(g, F.sum(g).over(everything)).alias("green_pct"),
        share(h, F.sum(h).over(everything)).alias("hvfhv_pct"),
        F.when(g > h, "green").when(h > g, "hvfhv").otherwise("tie").alias("preferred"))


HOURLY_PREFERENCE_SQL = TRIP_FACTS_SQL + """
, per AS (SELECT slot, COUNT(*) FILTER (WHERE service = 'green') AS green_trips,
                 COUNT(*) FILTER (WHERE service = 'hvfhv') AS hvfhv_trips
          FROM trips GROUP BY slot),
tot AS (SELECT SUM(green_trips) AS g, SUM(hvfhv_trips) AS h FROM per)
SELECT slot, green_trips, hvfhv_trips,
       CASE WHEN g = 0 THEN NULL ELSE 100.0::DOUBLE * green_trips / g END AS green_pct,
       CASE WHEN h = 0 THEN NULL ELSE 100.0::DOUBLE * hvfhv_trips / h END AS hvfhv_pct,
       CASE WHEN green_trips > hvfhv_trips THEN 'green'
            WHEN hvfhv_trips > green_trips THEN 'hvfhv' ELSE 'tie' END AS preferred
FROM per, tot
"""


def hourly_demand_by_day_type(trips: DataFrame) -> DataFrame:
    """Per service, day type of the slot time and hour: trips and their share
    of the service's trips on that day type."""
    t = trips.where(F.col("slot_ts").isNotNull())
    counts = t.groupBy("service", day_type("slot_ts").alias("day_type"),
                       F.hour("slot_ts").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    return with_share(counts, "trips", ["service", "day_type"], "percent")


HOURLY_DEMAND_BY_DAY_TYPE_SQL = TRIP_FACTS_SQL + """
, c AS (SELECT service, CASE WHEN isodow(slot_ts) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
               hour(slot_ts)::INTEGER AS hour, COUNT(*) AS trips
        FROM trips WHERE slot_ts IS NOT NULL GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY service, day_type) AS percent FROM c
"""


def day_type_usage(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Weekday against weekend use per service and file year, as trips and as
    a percentage (2 decimals) of the service-year's trips."""
    counts = (years(trips, first_year, last_year)
              .groupBy("service", "year", weekend_flag("pickup_ts").alias("weekend"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return with_share(counts, "trips", ["service", "year"], "percent", decimals=2)


DAY_TYPE_USAGE_SQL = TRIP_FACTS_SQL + """
, c AS (SELECT service, year, weekend, COUNT(*) AS trips FROM trips
        WHERE year BETWEEN 2019 AND 2022 GROUP BY ALL)
SELECT *, ROUND(100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY service, year), 2) AS percent FROM c
"""


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per service and calendar day of the stored pick-up time."""
    return (trips.where(F.col("pickup_ts").isNotNull())
            .groupBy("service", F.to_date("pickup_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips")))


DAILY_TRIP_COUNTS_SQL = TRIP_FACTS_SQL + """
SELECT service, CAST(pickup_ts AS DATE) AS day, COUNT(*) AS trips
FROM trips WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def rolling_7day_trips(trips: DataFrame, first_day: str = "2019-01-01",
                       last_day: str = "2023-10-31") -> DataFrame:
    """Daily trips per service over a date span, every date present, with the
    mean over that date and the six before it that lie inside the span."""
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    daily = (trips.select("service", F.to_date("pickup_ts").alias("day"))
             .where(F.col("day").between(start, end))
             .groupBy("service", "day").agg(F.count(F.lit(1)).alias("n")))
    spark = trips.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"),
        F.sequence(start, end).alias("days")).select("service", F.explode("days").alias("day"))
    w = Window.partitionBy("service").orderBy("day").rowsBetween(-6, 0)
    return (grid.join(daily, ["service", "day"], "left")
            .select("service", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("trips"))
            .withColumn("avg_7d", F.avg("trips").over(w)))


ROLLING_7DAY_TRIPS_SQL = TRIP_FACTS_SQL + """
, d AS (SELECT service, CAST(pickup_ts AS DATE) AS day, COUNT(*) AS n FROM trips
        WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2023-10-31' GROUP BY ALL),
g AS (SELECT s.service, CAST(r.day AS DATE) AS day
      FROM (VALUES ('green'), ('hvfhv')) s(service),
           (SELECT UNNEST(range(TIMESTAMP '2019-01-01', TIMESTAMP '2023-11-01', INTERVAL 1 DAY)) AS day) r),
x AS (SELECT g.service, g.day, COALESCE(n, 0) AS trips FROM g LEFT JOIN d USING (service, day))
SELECT service, day, trips,
       AVG(trips) OVER (PARTITION BY service ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM x
"""


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per service and reporting month."""
    return trips.groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("trips"))


def monthly_trend_yoy(trips: DataFrame) -> DataFrame:
    """Trips per service and reporting month with the change against the
    same month one year earlier.

    One aggregate; the previous year is read with ``lag`` over the few
    aggregated rows of each (service, month), so the trips are scanned once.
    """
    cur = monthly_counts(trips)
    w = Window.partitionBy("service", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("trips").over(w))
    return (cur.withColumn("prev_year_trips", prev)
            .withColumn("change_pct", F.try_divide(
                (F.col("trips") - F.col("prev_year_trips")) * F.lit(100.0), F.col("prev_year_trips"))))


MONTHLY_TREND_YOY_SQL = TRIP_FACTS_SQL + """
, m AS (SELECT service, year, month, COUNT(*) AS trips FROM trips GROUP BY ALL)
SELECT a.service, a.year, a.month, a.trips, b.trips AS prev_year_trips,
       100.0::DOUBLE * (a.trips - b.trips) / b.trips AS change_pct
FROM m a LEFT JOIN m b ON a.service = b.service AND a.month = b.month AND b.year = a.year - 1
"""


def service_share_monthly(trips: DataFrame) -> DataFrame:
    """Trips of both services per reporting month and the street-hail share."""
    g = _count_if(F.col("service") == "green")
    h = _count_if(F.col("service") == "hvfhv")
    per = trips.groupBy("year", "month").agg(g.alias("green_trips"), h.alias("hvfhv_trips"))
    return per.withColumn("green_share", share("green_trips", F.col("green_trips") + F.col("hvfhv_trips")))


SERVICE_SHARE_MONTHLY_SQL = TRIP_FACTS_SQL + """
SELECT year, month, COUNT(*) FILTER (WHERE service = 'green') AS green_trips,
       COUNT(*) FILTER (WHERE service = 'hvfhv') AS hvfhv_trips,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE service = 'green') / COUNT(*) AS green_share
FROM trips GROUP BY year, month
"""


def level_profile(values: DataFrame, group_cols: list[str], value_col: str, valid: Column,
                  scale: float = 1.0) -> DataFrame:
    """Per group: rows, rows whose value is not valid, and the mean, exact
    lower median and greatest valid value, each divided by ``scale``.

    Meant for values with few distinct levels (whole seconds inside a
    bounded window): one aggregate counts rows per (group, level), with
    invalid values on a NULL level and combined map-side, so every group
    holds at most one row per level however many trips it has. The lower
    median is the least level whose running count reaches half the valid
    rows.
    """
    level = F.when(F.coalesce(valid, F.lit(False)), F.col(value_col))
    levels = values.groupBy(*group_cols, level.alias("_lvl")).agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(*group_cols)
    w_cum = w_all.orderBy(F.col("_lvl").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    is_valid = F.col("_lvl").isNotNull()
    valid_n = F.sum(F.when(is_valid, F.col("_n"))).over(w_all)
    ranked = levels.select(
        *group_cols, "_lvl", "_n", F.sum(F.col("_n")).over(w_all).alias("_rows"), valid_n.alias("_valid"),
        F.sum(F.when(is_valid, F.col("_n"))).over(w_cum).alias("_cum"))
    return ranked.groupBy(*group_cols).agg(
        F.first("_rows").alias("rows"),
        (F.first("_rows") - F.coalesce(F.first("_valid"), F.lit(0))).alias("invalid"),
        (F.sum(F.col("_lvl") * F.col("_n")) / F.sum(F.when(is_valid, F.col("_n"))) / scale).alias("mean"),
        (F.min(F.when(is_valid & (F.col("_cum") * 2 >= F.col("_valid")), F.col("_lvl"))) / scale).alias("median"),
        (F.max("_lvl") / scale).alias("max"))


def request_wait_profile(hvfhv: DataFrame, max_wait_s: int = 7200) -> DataFrame:
    """Ride-hail wait from request to pick-up per request hour slot: trips,
    rows without a valid wait, and mean and median valid wait in minutes."""
    t = hvfhv.select(F.hour("request_datetime").alias("_h"),
                     seconds_between("request_datetime", "pickup_datetime").alias("wait_s"))
    p = level_profile(t, ["_h"], "wait_s", F.col("wait_s").between(0, max_wait_s), 60.0)
    return p.select(slot_label("_h").alias("slot"), F.col("rows").alias("trips"), "invalid", F.col("mean").alias("mean_wait_min"),
                    F.col("median").alias("median_wait_min"))


REQUEST_WAIT_PROFILE_SQL = """
WITH t AS (
    SELECT CASE WHEN request_datetime IS NOT NULL
                THEN lpad(CAST(hour(request_datetime) AS VARCHAR), 2, '0') || ':00:00 - '
                     || lpad(CAST(hour(request_datetime) AS VARCHAR), 2, '0') || ':59:59' END AS slot,
           date_diff('second', request_datetime, pickup_datetime) AS wait_s
    FROM hvfhv_trips)
SELECT slot, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE NOT COALESCE(wait_s BETWEEN 0 AND 7200, FALSE)) AS invalid,
       AVG(wait_s) FILTER (WHERE wait_s BETWEEN 0 AND 7200) / 60.0::DOUBLE AS mean_wait_min,
       quantile_disc(wait_s, 0.5) FILTER (WHERE wait_s BETWEEN 0 AND 7200) / 60.0::DOUBLE AS median_wait_min
FROM t GROUP BY slot
"""


def trip_duration_profile(trips: DataFrame, max_s: int = 86_400) -> DataFrame:
    """Per service and file year: trips, rows with an implausible duration,
    and mean, median and greatest valid duration in minutes."""
    t = trips.select("service", "year", seconds_between("pickup_ts", "dropoff_ts").alias("dur"))
    p = level_profile(t, ["service", "year"], "dur", (F.col("dur") > 0) & (F.col("dur") <= max_s), 60.0)
    return p.select("service", "year", F.col("rows").alias("trips"), "invalid",
                    F.col("mean").alias("mean_minutes"), F.col("median").alias("median_minutes"),
                    F.col("max").alias("max_minutes"))


TRIP_DURATION_PROFILE_SQL = TRIP_FACTS_SQL + """
, t AS (SELECT service, year, date_diff('second', pickup_ts, dropoff_ts) AS dur FROM trips)
SELECT service, year, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE NOT COALESCE(dur > 0 AND dur <= 86400, FALSE)) AS invalid,
       AVG(dur) FILTER (WHERE dur > 0 AND dur <= 86400) / 60.0::DOUBLE AS mean_minutes,
       quantile_disc(dur, 0.5) FILTER (WHERE dur > 0 AND dur <= 86400) / 60.0::DOUBLE AS median_minutes,
       MAX(dur) FILTER (WHERE dur > 0 AND dur <= 86400) / 60.0::DOUBLE AS max_minutes
FROM t GROUP BY service, year
"""


def fare_per_minute_by_hour(trips: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Fare per minute of trip time per service and pick-up hour, over trips with
    a positive fare and a plausible duration: the mean over trips, and the pooled
    rate, in which long trips weigh more."""
    minutes = seconds_between("pickup_ts", "dropoff_ts") / 60
    t = (trips.select("service", F.hour("pickup_ts").alias("hour"), "fare", minutes.alias("minutes"))
         .where((F.col("fare") > 0) & ~F.isnan("fare") & (F.col("minutes") > 0) & (F.col("minutes") <= max_minutes)))
    return t.groupBy("service", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("fare") / F.col("minutes")).alias("mean_fare_per_minute"),
        (F.sum("fare") / F.sum("minutes")).alias("pooled_fare_per_minute"))


FARE_PER_MINUTE_BY_HOUR_SQL = TRIP_FACTS_SQL + """
, t AS (SELECT service, hour(pickup_ts)::INTEGER AS hour, fare,
               date_diff('second', pickup_ts, dropoff_ts) / 60.0::DOUBLE AS minutes FROM trips)
SELECT service, hour, COUNT(*) AS trips, AVG(fare / minutes) AS mean_fare_per_minute,
       SUM(fare) / SUM(minutes) AS pooled_fare_per_minute
FROM t WHERE fare > 0 AND NOT isnan(fare) AND minutes > 0 AND minutes <= 1440 GROUP BY service, hour
"""


def segment_by_hour(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Mix of clean trip segments by pick-up hour per service."""
    c = clean_trips(years(trips, first_year, last_year)).where(F.col("pickup_ts").isNotNull())
    counts = c.groupBy("service", F.hour("pickup_ts").alias("hour"), "segment").agg(
        F.count(F.lit(1)).alias("trips"))
    return with_share(counts, "trips", ["service", "hour"], "percent")


SEGMENT_BY_HOUR_SQL = TRIP_FACTS_SQL + """
, c AS (SELECT service, hour(pickup_ts)::INTEGER AS hour, segment, COUNT(*) AS trips FROM trips
        WHERE year BETWEEN 2019 AND 2022 AND clean AND pickup_ts IS NOT NULL GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY service, hour) AS percent FROM c
"""


def hourly_preference_by_year(trips: DataFrame) -> DataFrame:
    """Per file year and hour-of-day slot: both services' trips, their share
    of the service's trips that year, and the service with more trips.

    The service mix shifts strongly between years, so the all-years
    preference can hide a change; one aggregate by year and hour, labelled
    afterwards, with shares from windows over the aggregated rows.
    """
    per = trips.groupBy("year", F.hour("slot_ts").alias("_h")).agg(
        _count_if(F.col("service") == "green").alias("green_trips"),
        _count_if(F.col("service") == "hvfhv").alias("hvfhv_trips"))
    w = Window.partitionBy("year")
    g, h = F.col("green_trips"), F.col("hvfhv_trips")
    return per.select(
        "year", slot_label("_h").alias("slot"), "green_trips", "hvfhv_trips",
        share(g, F.sum(g).over(w)).alias("green_pct"), share(h, F.sum(h).over(w)).alias("hvfhv_pct"),
        F.when(g > h, "green").when(h > g, "hvfhv").otherwise("tie").alias("preferred"))


HOURLY_PREFERENCE_BY_YEAR_SQL = TRIP_FACTS_SQL + """
, per AS (SELECT year, slot, COUNT(*) FILTER (WHERE service = 'green') AS green_trips,
                 COUNT(*) FILTER (WHERE service = 'hvfhv') AS hvfhv_trips
          FROM trips GROUP BY year, slot),
tot AS (SELECT year, SUM(green_trips) AS g, SUM(hvfhv_trips) AS h FROM per GROUP BY year)
SELECT per.year, slot, green_trips, hvfhv_trips,
       CASE WHEN g = 0 THEN NULL ELSE 100.0::DOUBLE * green_trips / g END AS green_pct,
       CASE WHEN h = 0 THEN NULL ELSE 100.0::DOUBLE * hvfhv_trips / h END AS hvfhv_pct,
       CASE WHEN green_trips > hvfhv_trips THEN 'green'
            WHEN hvfhv_trips > green_trips THEN 'hvfhv' ELSE 'tie' END AS preferred
FROM per JOIN tot ON per.year IS NOT DISTINCT FROM tot.year
"""
