"""Single steps of the analyses, each runnable on its own over the trips.

The larger analyses are compositions of these steps; exposing them one by
one lets a user check or reuse a step (a cast, a cleaning filter, a count,
a label) on the whole data without running a full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import hour_slot, is_clean_km, km, slot_label, weekend_flag, zone_key
from tripwise.operators.ranking import top_k_per_group
from tripwise.plans.distance import clean_trips, with_distance
from tripwise.sources.tables import TripSources, source_columns
from tripwise.sources.trips import CANONICAL_COLUMNS, TRIP_FACTS_SQL, canonical

_CANON = ", ".join(CANONICAL_COLUMNS)

# Ride-hail columns kept for the hour-of-day analysis.
HVFHV_SLOT_COLUMNS = ("hvfhs_license_num", "dispatching_base_num", "request_datetime", "pickup_datetime")
# Street-hail columns the zone analysis leaves out.
GREEN_DROPPED_COLUMNS = ("mta_tax", "improvement_surcharge", "VendorID")


def select_columns(sources: TripSources, columns: tuple[str, ...] = HVFHV_SLOT_COLUMNS) -> DataFrame:
    """Keep a list of ride-hail columns (by default those the hour-of-day
    analysis needs); the scan reads only them."""
    return sources.hvfhv.select(*columns)


SELECT_COLUMNS_SQL = "SELECT hvfhs_license_num, dispatching_base_num, request_datetime, pickup_datetime FROM hvfhv_trips"


def drop_columns(green_all: DataFrame, columns: tuple[str, ...] = GREEN_DROPPED_COLUMNS) -> DataFrame:
    """Street-hail rows without the given columns (absent names are ignored)."""
    return green_all.drop(*columns)


DROP_COLUMNS_SQL = """
SELECT * EXCLUDE (mta_tax, improvement_surcharge, VendorID) FROM (
    SELECT * FROM green_trips
    UNION ALL BY NAME
    SELECT * REPLACE (CAST(ehail_fee AS DOUBLE) AS ehail_fee), CAST(NULL AS DOUBLE) AS congestion_surcharge
    FROM green_trips_legacy)
"""


def cast_column(sources: TripSources, column: str = "ehail_fee", to: str = "double") -> DataFrame:
    """The older street-hail layout with one column cast (text that does not
    parse becomes NULL instead of failing)."""
    legacy = sources.green_legacy.select(*source_columns(sources.green_legacy))
    return legacy.withColumn(column, F.col(column).try_cast(to))


CAST_COLUMN_SQL = "SELECT * REPLACE (TRY_CAST(ehail_fee AS DOUBLE) AS ehail_fee) FROM green_trips_legacy"


def distance_km(trips: DataFrame) -> DataFrame:
    """Canonical trips with their distance in kilometres."""
    return canonical(trips).withColumn("trip_distance_km", km("distance_mi"))


DISTANCE_KM_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON}, km AS trip_distance_km FROM trips"


def filter_outliers(trips: DataFrame) -> DataFrame:
    """Canonical trips with a clean distance (0 < km <= 500; NULL and NaN out)."""
    return distance_km(trips).where(is_clean_km("trip_distance_km"))


FILTER_OUTLIERS_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON}, km AS trip_distance_km FROM trips WHERE clean"


def filter_range(trips: DataFrame, low_km: float = 0.0, high_km: float = 50.0) -> DataFrame:
    """Clean trips with ``low_km <= km <= high_km`` (the histogram input)."""
    return filter_outliers(trips).where(F.col("trip_distance_km").between(low_km, high_km))


FILTER_RANGE_SQL = TRIP_FACTS_SQL + f"""
SELECT {_CANON}, km AS trip_distance_km FROM trips WHERE clean AND km BETWEEN 0 AND 50
"""


def drop_nulls(trips: DataFrame) -> DataFrame:
    """Canonical trips that have a distance."""
    return canonical(trips).where(F.col("distance_mi").isNotNull())


DROP_NULLS_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON} FROM trips WHERE distance_mi IS NOT NULL"


def distance_segment(trips: DataFrame) -> DataFrame:
    """Canonical trips with their segment (NULL unless the distance is clean)."""
    t = with_distance(trips)
    return t.select(*CANONICAL_COLUMNS, F.col("segment").alias("trip_type_category"))


DISTANCE_SEGMENT_SQL = TRIP_FACTS_SQL + f"""
SELECT {_CANON}, CASE WHEN clean THEN segment END AS trip_type_category FROM trips
"""


def filter_segment(trips: DataFrame, which: str = "long") -> DataFrame:
    """Clean trips of one segment."""
    return distance_segment(trips).where(F.col("trip_type_category") == which)


FILTER_SEGMENT_SQL = TRIP_FACTS_SQL + f"""
SELECT {_CANON}, segment AS trip_type_category FROM trips WHERE clean AND segment = 'long'
"""


def weekend_flag_rows(trips: DataFrame) -> DataFrame:
    """Canonical trips with ``weekend`` (1 Saturday or Sunday, 0 otherwise,
    NULL without a pick-up time)."""
    return canonical(trips).withColumn("weekend", weekend_flag("pickup_ts"))


WEEKEND_FLAG_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON}, weekend FROM trips"


def filter_day_type(trips: DataFrame, weekend: int = 1) -> DataFrame:
    """Trips on weekends (``weekend=1``) or on weekdays (``weekend=0``)."""
    return weekend_flag_rows(trips).where(F.col("weekend") == weekend)


FILTER_DAY_TYPE_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON}, weekend FROM trips WHERE weekend = 1"


def hour_slot_label(trips: DataFrame) -> DataFrame:
    """Canonical trips with their hour-of-day slot label (from the pick-up
    for street-hail trips, the request for ride-hail trips)."""
    return trips.select(*CANONICAL_COLUMNS, hour_slot("slot_ts").alias("slot"))


HOUR_SLOT_LABEL_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON}, slot FROM trips"


def trim_text(trips: DataFrame) -> DataFrame:
    """Drop-off zones as text without outer spaces, one row per trip."""
    return trips.select("service", "year", F.trim(F.col("dropoff_zone").cast("string")).alias("zone_text"))


TRIM_TEXT_SQL = TRIP_FACTS_SQL + "SELECT service, year, trim(CAST(dropoff_zone AS VARCHAR)) AS zone_text FROM trips"


def split_text(trips: DataFrame) -> DataFrame:
    """Drop-off zone text split on commas into a list (items keep their own
    spaces); NULL zones give a NULL list."""
    return trim_text(trips).select("service", "year", F.split("zone_text", ",").alias("zone_items"))


def explode_values(trips: DataFrame) -> DataFrame:
    """One row per drop-off zone item; trips without a zone give no row."""
    return split_text(trips).select("service", "year", F.explode("zone_items").alias("zone"))


EXPLODE_VALUES_SQL = TRIP_FACTS_SQL + """
SELECT service, year, UNNEST(string_split(trim(CAST(dropoff_zone AS VARCHAR)), ',')) AS zone
FROM trips WHERE dropoff_zone IS NOT NULL
"""


def count_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per service, file year and drop-off zone (NULL zones not
    counted); text zone lists are split into their items first."""
    keys = trips.where(F.col("dropoff_zone").isNotNull()).select(
        "service", "year", zone_key(trips, "dropoff_zone").alias("DOLocationID"))
    return keys.groupBy("service", "year", "DOLocationID").agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_ZONE_SQL = TRIP_FACTS_SQL + """
SELECT service, year, CAST(dropoff_zone AS VARCHAR) AS DOLocationID, COUNT(*) AS count
FROM trips WHERE dropoff_zone IS NOT NULL GROUP BY ALL
"""


def sort_by_count(trips: DataFrame) -> DataFrame:
    """Zone counts ordered by count descending, then zone text ascending."""
    return count_by_zone(trips).orderBy(F.col("count").desc(), "service", "year", "DOLocationID")


def top_k(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest drop-off zones per service and file year."""
    ranked = top_k_per_group(count_by_zone(trips), ["service", "year"],
                             [F.col("count").desc(), F.col("DOLocationID")], k)
    return ranked.select("service", "year", F.col("rank").cast("int").alias("rank"), "DOLocationID", "count")


TOP_K_SQL = TRIP_FACTS_SQL + """
, c AS (SELECT service, year, CAST(dropoff_zone AS VARCHAR) AS DOLocationID, COUNT(*) AS count
        FROM trips WHERE dropoff_zone IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY service, year ORDER BY count DESC, DOLocationID) AS rank FROM c)
SELECT service, year, rank::INTEGER AS rank, DOLocationID, count FROM r WHERE rank <= 20
"""


def count_by_slot(trips: DataFrame) -> DataFrame:
    """Trips per service and hour-of-day slot over all dates (NULL slot for
    a NULL time)."""
    counts = trips.groupBy("service", F.hour("slot_ts").alias("_h")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("service", slot_label("_h").alias("timestamp"), "count")


COUNT_BY_SLOT_SQL = TRIP_FACTS_SQL + "SELECT service, slot AS timestamp, COUNT(*) AS count FROM trips GROUP BY ALL"


def sort_by_slot(trips: DataFrame) -> DataFrame:
    """Slot counts in chronological order, NULL slot first."""
    return count_by_slot(trips).orderBy("service", F.col("timestamp").asc_nulls_first())


def segment_counts(trips: DataFrame) -> DataFrame:
    """Clean trips per service and segment, all three segments present."""
    seg = F.col("segment")
    per = with_distance(trips).groupBy("service").agg(
        *[F.count(F.when(seg == s, F.lit(1))).alias(s) for s in ("short", "medium", "long")])
    return per.unpivot("service", ["short", "medium", "long"], "trip_type_category", "count")


SEGMENT_COUNTS_SQL = TRIP_FACTS_SQL + """
, s AS (SELECT * FROM (VALUES ('short'), ('medium'), ('long')) v(trip_type_category)),
v AS (SELECT DISTINCT service FROM trips)
SELECT v.service, s.trip_type_category,
       (SELECT COUNT(*) FROM trips t WHERE t.service = v.service AND t.clean
        AND t.segment = s.trip_type_category) AS count
FROM v, s
"""


def count_mean(trips: DataFrame) -> DataFrame:
    """Per service: clean trips and their mean distance in km."""
    c = clean_trips(trips)
    return c.groupBy("service").agg(F.count("km").alias("total_num_trips"),
                                    F.avg("km").alias("overall_mean_distance"))


COUNT_MEAN_SQL = TRIP_FACTS_SQL + """
SELECT service, COUNT(km) AS total_num_trips, AVG(km) AS overall_mean_distance FROM trips WHERE clean GROUP BY 1
"""


def min_max(trips: DataFrame) -> DataFrame:
    """Per service: the smallest and largest clean distance in km."""
    c = clean_trips(trips)
    return c.groupBy("service").agg(F.min("km").alias("min_distance"), F.max("km").alias("max_distance"))


MIN_MAX_SQL = TRIP_FACTS_SQL + """
SELECT service, MIN(km) AS min_distance, MAX(km) AS max_distance FROM trips WHERE clean GROUP BY 1
"""


def scan_service_year(trips: DataFrame, service: str = "green", year: int = 2019) -> DataFrame:
    """All canonical rows of one service's files of one year."""
    return canonical(trips).where((F.col("service") == service) & (F.col("year") == year))


SCAN_SERVICE_YEAR_SQL = TRIP_FACTS_SQL + f"SELECT {_CANON} FROM trips WHERE service = 'green' AND year = 2019"

