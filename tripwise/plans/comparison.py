"""Why one service is preferred: the same routes, whole distance distributions, and how sure the leanings are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import file_year, share, slot_label, weekend_flag
from tripwise.plans.distance import with_distance
from tripwise.plans.quality import UNKNOWN_ZONE_IDS
from tripwise.sources.tables import TripSources
from tripwise.sources.trips import TRIP_FACTS_SQL, harmonize_green, years

HVFHV_PRICE = ("base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")
DRAWS = 4000
LIMITS = (0.025, 0.975)


def _amount(name: str) -> Column:
    """An amount of money; 0 if it is NULL or NaN."""
    return F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))


def same_route_comparison(sources: TripSources) -> DataFrame:
    """Mean price without tips and mean minutes of both services per file year and route.

    A route leads from one known zone to another. Only paid trips of up to a day
    count, and only routes that both services drove in that year.
    """
    green, hvfhv = harmonize_green(sources.green, sources.green_legacy), sources.hvfhv

    def trips(df: DataFrame, service: str, fare: str, price: Column, start: str, end: str) -> DataFrame:
        minutes = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60e6)
        known = [F.col(zone).isNotNull() & ~F.col(zone).isin(*UNKNOWN_ZONE_IDS) for zone in ("PULocationID", "DOLocationID")]
        return (df.where((F.col(fare) > 0) & ~F.isnan(fare) & known[0] & known[1])
                .select(F.lit(service).alias("service"), file_year("source_file").alias("year"),
                        F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"),
                        price.alias("price"), minutes.alias("minutes")).where("minutes > 0 and minutes <= 1440"))

    both = (trips(green, "green", "fare_amount", _amount("total_amount") - _amount("tip_amount"),
                  "lpep_pickup_datetime", "lpep_dropoff_datetime")
            .unionByName(trips(hvfhv, "hvfhv", "base_passenger_fare", sum((_amount(c) for c in HVFHV_PRICE), F.lit(0.0)),
                               "pickup_datetime", "dropoff_datetime")))

    def of(service: str, value: str) -> Column:
        return F.when(F.col("service") == service, F.col(value))

    services = ("green", "hvfhv")
    return both.groupBy("year", "pickup_zone", "dropoff_zone").agg(
        *[F.count(of(s, "minutes")).alias(f"{s}_trips") for s in services],
        *[F.avg(of(s, "price")).alias(f"{s}_price") for s in services],
        *[F.avg(of(s, "minutes")).alias(f"{s}_minutes") for s in services]).where("green_trips > 0 and hvfhv_trips > 0")


SAME_ROUTE_COMPARISON_SQL = r"""
WITH g AS (SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, total_amount, tip_amount,
                  source_file FROM green_trips UNION ALL BY NAME
           SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, total_amount, tip_amount,
                  source_file FROM green_trips_legacy),
a AS (
    SELECT 'green' AS service, source_file, PULocationID AS p, DOLocationID AS d, fare_amount AS fare,
           lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e, [total_amount, -tip_amount] AS amounts FROM g
    UNION ALL
    SELECT 'hvfhv', source_file, PULocationID, DOLocationID, base_passenger_fare, pickup_datetime, dropoff_datetime,
           [base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee] FROM hvfhv_trips
),
t AS (SELECT service, CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) AS year, p, d,
             COALESCE(list_sum(list_filter(amounts, lambda x: x IS NOT NULL AND NOT isnan(x))), 0) AS price,
             date_diff('microsecond', s, e) / 60e6 AS minutes
      FROM a WHERE fare > 0 AND NOT isnan(fare) AND p NOT IN (264, 265) AND d NOT IN (264, 265))
SELECT year, p AS pickup_zone, d AS dropoff_zone,
       COUNT(*) FILTER (service = 'green') AS green_trips, COUNT(*) FILTER (service = 'hvfhv') AS hvfhv_trips,
       AVG(price) FILTER (service = 'green') AS green_price, AVG(price) FILTER (service = 'hvfhv') AS hvfhv_price,
       AVG(minutes) FILTER (service = 'green') AS green_minutes, AVG(minutes) FILTER (service = 'hvfhv') AS hvfhv_minutes
FROM t WHERE minutes > 0 AND minutes <= 1440 GROUP BY ALL HAVING green_trips > 0 AND hvfhv_trips > 0
"""


def distance_distribution_gap(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """The greatest difference between both services' shares of clean trips up to a distance, per file year.

    Trips are first counted for each distance, which files give in hundredths of a
    mile, so the running sums cover some ten thousand rows a year. Differences are
    compared as whole numbers, so equal ones are equal.
    """
    clean = with_distance(years(trips, first_year, last_year)).where("clean")
    counts = clean.groupBy("year", "km").agg(*[F.count_if(F.col("service") == s).alias(s) for s in ("green", "hvfhv")])
    year = Window.partitionBy("year")
    so_far = year.orderBy("km")
    exact = "decimal(38,0)"
    sums = counts.select("year", "km", *[F.sum(s).over(w).cast(exact).alias(name) for s, w, name in (
        ("green", year, "green_all"), ("hvfhv", year, "hvfhv_all"), ("green", so_far, "green_to"), ("hvfhv", so_far, "hvfhv_to"))])
    lead = (F.col("green_to") * F.col("hvfhv_all") - F.col("hvfhv_to") * F.col("green_all")).cast(exact)
    widest = F.max(F.struct(F.abs("lead").alias("gap"), (-F.col("km")).alias("minus_km"), "lead"))
    found = (sums.where("green_all > 0 and hvfhv_all > 0").withColumn("lead", lead)
             .groupBy("year", "green_all", "hvfhv_all").agg(widest.alias("at")))
    return found.select(
        "year", F.col("green_all").cast("long").alias("green_trips"), F.col("hvfhv_all").cast("long").alias("hvfhv_trips"),
        (F.col("at.gap").cast("double") / (F.col("green_all").cast("double") * F.col("hvfhv_all").cast("double"))).alias("max_gap"),
        (-F.col("at.minus_km")).alias("at_km"),
        F.when(F.col("at.lead") > 0, "green").when(F.col("at.lead") < 0, "hvfhv").otherwise("tie").alias("shorter"))


DISTANCE_DISTRIBUTION_GAP_SQL = TRIP_FACTS_SQL + """
, c AS (SELECT year, km, COUNT(*) FILTER (service = 'green') AS g, COUNT(*) FILTER (service = 'hvfhv') AS h
        FROM trips WHERE clean AND year BETWEEN 2019 AND 2022 GROUP BY ALL),
s AS (SELECT year, km, SUM(g) OVER y AS ga, SUM(h) OVER y AS ha, SUM(g) OVER r * SUM(h) OVER y - SUM(h) OVER r * SUM(g) OVER y AS d
      FROM c WINDOW y AS (PARTITION BY year), r AS (PARTITION BY year ORDER BY km)),
b AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY abs(d) DESC, km) AS place FROM s WHERE ga > 0 AND ha > 0)
SELECT year, CAST(ga AS BIGINT) AS green_trips, CAST(ha AS BIGINT) AS hvfhv_trips,
       CAST(abs(d) AS DOUBLE) / (CAST(ga AS DOUBLE) * CAST(ha AS DOUBLE)) AS max_gap, km AS at_km,
       CASE WHEN d > 0 THEN 'green' WHEN d < 0 THEN 'hvfhv' ELSE 'tie' END AS shorter
FROM b WHERE place = 1
"""


def share_limits(counts: pd.DataFrame, draws: int = DRAWS, seed: int = 0) -> pd.DataFrame:
    """Limits of the difference of both services' shares when whole days are drawn again.

    ``counts`` (value, day, green, hvfhv) holds the trips of one question. Days are
    drawn with replacement, as many as there are.
    """
    values, value = np.unique(counts["value"], return_inverse=True)
    day, _ = pd.factorize(counts["day"], use_na_sentinel=False)
    n = day.max() + 1
    drawn = np.random.default_rng(seed).multinomial(n, np.full(n, 1 / n), draws).astype(float)
    shares = []
    for service in ("green", "hvfhv"):
        trips = np.zeros((n, len(values)))
        np.add.at(trips, (day, value), counts[service])
        with np.errstate(invalid="ignore"):
            again = drawn @ trips
            shares.append(100 * again / again.sum(axis=1, keepdims=True))
    low, high = np.nanquantile(shares[1] - shares[0], LIMITS, axis=0) if counts[["green", "hvfhv"]].sum().all() else (None, None)
    return pd.DataFrame({"value": values, "low": low, "high": high})


def preference_certainty(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Each hour slot's and distance segment's share of both services' trips, and whether the difference is more than chance.

    Trips are counted for each day first. What is drawn again has a row for each day and
    value, so it is bounded by the calendar and not by the trips.
    """
    t = with_distance(years(trips, first_year, last_year)).withColumn("day", F.to_date("pickup_ts"))
    t = t.select("service", "day", F.hour("slot_ts").alias("hour"), F.when(F.col("clean"), F.col("segment")).alias("segment"))
    of = [F.count_if(F.col("service") == s).alias(s) for s in ("green", "hvfhv")]
    counts = (t.where("hour is not null").groupBy("hour", "day").agg(*of)
              .select(F.lit("hour").alias("question"), slot_label("hour").alias("value"), "day", "green", "hvfhv")
              .unionByName(t.where("segment is not null").groupBy("segment", "day").agg(*of)
                           .select(F.lit("segment").alias("question"), F.col("segment").alias("value"), "day", "green", "hvfhv")))

    def limits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return share_limits(rows).assign(question=key[0])

    found = counts.groupBy("question").applyInPandas(limits, "question string, value string, low double, high double")
    question = Window.partitionBy("question")
    totals = counts.groupBy("question", "value").agg(F.sum("green").alias("green"), F.sum("hvfhv").alias("hvfhv"))
    shares = totals.select("question", "value", *[share(s, F.sum(s).over(question)).alias(f"{s}_share") for s in ("green", "hvfhv")])
    preferred = F.when(F.col("low") > 0, "hvfhv").when(F.col("high") < 0, "green").otherwise("unclear")
    return shares.join(found, ["question", "value"]).withColumn("preferred", preferred)


def substitution_fit(cells: pd.DataFrame) -> tuple[float | None, float | None]:
    """Elasticity and its standard error from cells (zone, month, green, hvfhv).

    Least squares of log green on log hvfhv trips with constants for zones and months;
    errors may be correlated within a zone.
    """
    zone, _ = pd.factorize(cells["zone"], use_na_sentinel=False)
    month, _ = pd.factorize(cells["month"])
    constants = np.zeros((len(cells), zone.max() + month.max() + 2))
    constants[np.arange(len(cells)), zone] = 1
    constants[np.arange(len(cells)), zone.max() + 1 + month] = 1
    logs = np.log(cells[["green", "hvfhv"]].to_numpy(float))
    y, u = (logs - constants @ np.linalg.lstsq(constants, logs, rcond=None)[0]).T
    if np.abs(u).max() < 1e-9:
        return None, None
    b = (u @ y) / (u @ u)
    return b, np.sqrt((np.bincount(zone, u * (y - b * u)) ** 2).sum()) / (u @ u)


def service_substitution(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """By how many percent street-hail use changes where ride-hail use grows by one, on weekdays and at weekends.

    A cell is a pick-up zone in a file month; the fit sees one row for each, however many trips there are.
    """
    cells = (years(trips, first_year, last_year)
             .groupBy(weekend_flag("pickup_ts").alias("weekend"), F.col("pickup_zone").alias("zone"),
                      (F.col("year") * 12 + F.col("month")).alias("month"))
             .agg(*[F.count_if(F.col("service") == s).alias(s) for s in ("green", "hvfhv")]).where("green > 0 and hvfhv > 0"))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], len(rows), *substitution_fit(rows))], columns=["weekend", "cells", "elasticity", "std_error"])

    return cells.groupBy("weekend").applyInPandas(fit, "weekend int, cells long, elasticity double, std_error double")
