"""One clean, enriched trip table that analyses read in place of the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import hour_slot, km, normalize_code, segment, weekend_flag
from tripwise.operators.lookup import bounded_broadcast
from tripwise.plans.quality import DISTINCT_FACTS_SQL
from tripwise.plans.zones import BOROUGH_SQL, with_borough, zone_boroughs

READY_COLUMNS = ("service", "year", "month", "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone",
                 "pickup_borough", "dropoff_borough", "weekend", "slot", "km", "segment", "minutes", "fare", "company")


def ready_trips(checked: DataFrame, zones: DataFrame, bases: DataFrame) -> DataFrame:
    """Rows of ``checked`` (from ``checked_rows``) that break no rule, with everything analyses derive.

    Of exact repeats one row remains. ``minutes`` is the time from pick-up to drop-off.
    Zones that aren't listed have the borough 'Unknown', and bases that aren't listed
    have no company; neither drops a trip.
    """
    boroughs = zone_boroughs(zones)
    trips = checked.where(F.col("reason").isNull())
    trips = with_borough(with_borough(trips, boroughs, "pickup_zone", "pickup_borough"),
                         boroughs, "dropoff_zone", "dropoff_borough")
    companies = bounded_broadcast(bases.groupBy(F.col("base_num").alias("_base")).agg(F.min("company_name").alias("company")))
    microseconds = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("dropoff_ts"))
    return (trips.withColumn("km", km("distance_mi"))
            .join(companies, normalize_code("dispatching_base_num") == F.col("_base"), "left")
            .withColumns({"weekend": weekend_flag("pickup_ts"), "slot": hour_slot("slot_ts"), "segment": segment("km"),
                          "minutes": microseconds / F.lit(60e6)})
            .select(*READY_COLUMNS))


def write_ready_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Write ``trips`` to the new ``folder`` by service and month; the rows as written.

    Rows of one month meet in few files, and Spark splits a month that is too large for one task.
    """
    months = ("service", "year", "month")
    trips.hint("rebalance", *map(F.col, months)).write.partitionBy(*months).parquet(folder)
    return trips.sparkSession.read.schema(trips.schema).parquet(folder).select(*READY_COLUMNS)


ANALYSIS_READY_TRIPS_SQL = DISTINCT_FACTS_SQL + BOROUGH_SQL + """
SELECT service, year, month, pickup_ts, dropoff_ts, pickup_zone, dropoff_zone,
       COALESCE(p.borough, 'Unknown') AS pickup_borough, COALESCE(d.borough, 'Unknown') AS dropoff_borough,
       CASE WHEN isodow(pickup_ts) IN (6, 7) THEN 1 ELSE 0 END AS weekend,
       CASE WHEN slot_ts IS NOT NULL THEN strftime(slot_ts, '%H:00:00 - %H:59:59') END AS slot,
       distance_mi * 1.60934::DOUBLE AS km,
       CASE WHEN distance_mi * 1.60934::DOUBLE < 5 THEN 'short'
            WHEN distance_mi * 1.60934::DOUBLE <= 15 THEN 'medium' ELSE 'long' END AS segment,
       (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60e6::DOUBLE AS minutes, fare, company_name AS company
FROM checked LEFT JOIN zb p ON p.LocationID = pickup_zone LEFT JOIN zb d ON d.LocationID = dropoff_zone
             LEFT JOIN fhv_bases ON base_num = upper(regexp_replace(base, '^\\s+|\\s+$', '', 'g'))
WHERE NOT bad_distance AND NOT bad_zone AND NOT bad_duration AND NOT bad_year
"""
