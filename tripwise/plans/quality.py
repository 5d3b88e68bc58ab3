"""Data quality: repeated deliveries, bad values, out-of-month rows and the
published file manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import is_clean_km, km, month_start
from tripwise.operators.duplicates import count_copies, count_rare_copies, expand_counts
from tripwise.operators.lookup import bounded_broadcast
from tripwise.sources.tables import GREEN, GREEN_LEGACY, HVFHV, TRIP_TABLES, TripSources, source_columns
from tripwise.sources.trips import CANONICAL_COLUMNS, TRIP_FACTS_SQL, align_to, green_facts, hvfhv_facts

# Zone ids that stand for an unknown place or one outside the area.
UNKNOWN_ZONE_IDS = (264, 265)

QUARANTINE_COLUMNS = ("service", "source_file", "pickup_ts", "dropoff_zone", "distance_mi", "reason")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _month_bounds() -> tuple[Column, Column]:
    y, m = F.col("year"), F.col("month")
    start = month_start(y, m)
    end = month_start(F.when(m == 12, y + 1).otherwise(y), F.when(m == 12, 1).otherwise(m + 1))
    return start, end


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows picked up before, inside and after the file's
    own month."""
    start, end = _month_bounds()
    p = F.col("pickup_ts")
    return trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(p < start).alias("early"),
        _count_if(p >= end).alias("late_after"), _count_if((p >= start) & (p < end)).alias("in_month"))


LATE_ROWS_BY_FILE_SQL = TRIP_FACTS_SQL + """
, b AS (SELECT *, make_timestamp(year, month, 1, 0, 0, 0) AS s,
               make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS e FROM trips)
SELECT service, source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE pickup_ts < s) AS early,
       COUNT(*) FILTER (WHERE pickup_ts >= e) AS late_after,
       COUNT(*) FILTER (WHERE pickup_ts >= s AND pickup_ts < e) AS in_month
FROM b GROUP BY service, source_file
"""


def manifest_coverage(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Per service and month named by the manifest or by trip rows: how many
    manifest rows list it and how many trip rows came in it."""
    listed = files.groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("listings"))
    rows = trips.groupBy("service", "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    keys = ["service", "year", "month"]
    return listed.join(rows, keys, "full").select(
        *keys, F.coalesce("listings", F.lit(0)).alias("listings"), F.coalesce("rows", F.lit(0)).alias("rows"))


MANIFEST_COVERAGE_SQL = TRIP_FACTS_SQL + """
, l AS (SELECT service, year, month, COUNT(*) AS listings FROM trip_files GROUP BY ALL),
r AS (SELECT service, year, month, COUNT(*) AS rows FROM trips GROUP BY ALL)
SELECT COALESCE(l.service, r.service) AS service, COALESCE(l.year, r.year) AS year,
       COALESCE(l.month, r.month) AS month, COALESCE(listings, 0) AS listings, COALESCE(rows, 0) AS rows
FROM l FULL JOIN r ON l.service = r.service AND l.year = r.year AND l.month = r.month
"""


def source_file_lineage(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Per service and monthly file named by trip rows: rows, first and last
    pick-up, and whether the manifest lists that exact file name."""
    per = trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"))
    listed = bounded_broadcast(files.select(F.col("service").alias("_s"), F.col("file_name").alias("_f")).distinct())
    j = per.join(listed, (per["service"] == listed["_s"]) & (per["source_file"] == listed["_f"]), "left")
    return j.select("service", "source_file", "rows", "first_pickup", "last_pickup",
                    F.col("_f").isNotNull().alias("listed"))


SOURCE_FILE_LINEAGE_SQL = TRIP_FACTS_SQL + """
SELECT service, source_file, COUNT(*) AS rows, MIN(pickup_ts) AS first_pickup, MAX(pickup_ts) AS last_pickup,
       EXISTS (SELECT 1 FROM trip_files f WHERE f.service = trips.service AND f.file_name = trips.source_file)
           AS listed
FROM trips GROUP BY service, source_file
"""


def distinct_facts(sources: TripSources, keep_source_columns: bool = False) -> DataFrame:
    """One row per distinct source row of each trip table, as trip facts with
    ``copies`` = how often the row was delivered.

    Rows are distinct when they differ in any source column of their table
    (NULL equals NULL, NaN equals NaN); rows of different tables are never
    merged, even when their facts are equal. ``table`` names the source table.
    With ``keep_source_columns`` every street-hail and ride-hail source
    column rides along (street-hail ones in the current layout), and only rows
    that may have copies are grouped, so tasks need not hold all rows whole.
    """
    frames = []
    count = count_rare_copies if keep_source_columns else count_copies
    green_schema = sources.green.select(*source_columns(sources.green)).schema
    hvfhv_cols = tuple(source_columns(sources.hvfhv))
    for name in (GREEN, GREEN_LEGACY, HVFHV):
        df = sources.trip_table(name)
        distinct = count(df, source_columns(df))
        if TRIP_TABLES[name] == "green":
            distinct = align_to(distinct, green_schema, keep=("copies",))
            keep = ("copies", *green_schema.fieldNames()) if keep_source_columns else ("copies",)
            facts = green_facts(distinct, keep=keep)
        else:
            keep = ("copies", *hvfhv_cols) if keep_source_columns else ("copies",)
            facts = hvfhv_facts(distinct, keep=keep)
        frames.append(facts.withColumn("table", F.lit(name)))
    if keep_source_columns:
        return frames[0].unionByName(frames[1]).unionByName(frames[2], allowMissingColumns=True)
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def dedupe_trips(sources: TripSources) -> DataFrame:
    """Each distinct delivered row once, with how often it arrived."""
    return distinct_facts(sources).select(*CANONICAL_COLUMNS, "copies")


def with_rule_checks(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Add boolean checks a trip row can fail (never NULL)."""
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone_id")).distinct())
    f = facts.join(ids, facts["dropoff_zone"] == ids["_zone_id"], "left")
    start, end = _month_bounds()
    p = F.col("pickup_ts")
    listed_zone = F.col("_zone_id").isNotNull()
    return f.select(
        "*",
        (~is_clean_km(km("distance_mi"))).alias("bad_distance"),
        (~listed_zone).alias("bad_zone"),
        (~listed_zone | F.col("dropoff_zone").isin(*UNKNOWN_ZONE_IDS)).alias("unknown_zone"),
        (~F.coalesce(F.col("dropoff_ts") > p, F.lit(False))).alias("bad_duration"),
        (~F.coalesce(F.abs(F.year(p) - F.col("year")) <= 1, F.lit(False))).alias("bad_year"),
        (~F.coalesce((p >= start) & (p < end), F.lit(False))).alias("out_of_month"),
    ).drop("_zone_id")


def quality_report_by_file(sources: TripSources) -> DataFrame:
    """Per service and monthly file: rows, repeated deliveries, bad
    distances, unknown zones, bad durations and rows outside the month.

    Rows are first reduced to distinct rows with a copy count (combined
    map-side, so a heavily repeated row costs one partial row per task); the
    per-file sums weight every check by the copies.
    """
    checked = with_rule_checks(distinct_facts(sources), sources.zones)
    c = F.col("copies")

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), c).otherwise(F.lit(0)))

    return checked.groupBy("service", "source_file").agg(
        F.sum(c).alias("rows"), F.sum(c - 1).alias("repeat_rows"),
        weighted("bad_distance").alias("bad_distance"), weighted("unknown_zone").alias("unknown_zone"),
        weighted("bad_duration").alias("bad_duration"), weighted("out_of_month").alias("out_of_month"),
    ).select("service", "source_file", *[F.col(x).cast("bigint").alias(x) for x in (
        "rows", "repeat_rows", "bad_distance", "unknown_zone", "bad_duration", "out_of_month")])


def quarantine_reason() -> Column:
    """First rule a row breaks: bad_distance, bad_zone, bad_time; NULL if none."""
    return (F.when(F.col("bad_distance"), "bad_distance")
            .when(F.col("bad_zone"), "bad_zone")
            .when(F.col("bad_duration") | F.col("bad_year"), "bad_time"))


def checked_rows(sources: TripSources) -> DataFrame:
    """Distinct delivered rows with copies, all source columns, every check
    and the first rule broken (``reason``, NULL when the row passes)."""
    checked = with_rule_checks(distinct_facts(sources, keep_source_columns=True), sources.zones)
    return checked.withColumn("reason", quarantine_reason())


def split_quarantine(sources: TripSources, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split every delivered trip row into accepted rows and quarantined rows.

    Rules, in order: 'repeat' (a copy beyond the first of an exact repeated
    row), 'bad_distance', 'bad_zone', 'bad_time' (drop-off not after pick-up,
    or pick-up year more than one away from the file year). Returns
    ``(accepted, quarantine)``: accepted rows keep all their source columns
    and the ``table`` they came from; quarantined rows carry
    ``QUARANTINE_COLUMNS``. Every input row lands in exactly one of them.
    Pass ``checked`` (from ``checked_rows``, as written) to share it.
    """
    checked = checked if checked is not None else checked_rows(sources)
    green_cols = source_columns(sources.green)
    source_cols = green_cols + [c for c in source_columns(sources.hvfhv) if c not in green_cols]
    accepted = checked.where(F.col("reason").isNull()).select("table", "service", "year", "month", *source_cols)
    first_copies = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    repeats = expand_counts(
        checked.select(*QUARANTINE_COLUMNS[:-1], (F.col("copies") - 1).alias("n")), "n"
    ).select(*QUARANTINE_COLUMNS[:-1], F.lit("repeat").alias("reason"))
    return accepted, first_copies.unionByName(repeats)


# Distinct delivered rows per table with their copy counts, as trip facts.
DISTINCT_FACTS_SQL = r"""
WITH g AS (SELECT *, COUNT(*) AS copies FROM green_trips GROUP BY ALL),
l AS (SELECT *, COUNT(*) AS copies FROM green_trips_legacy GROUP BY ALL),
h AS (SELECT *, COUNT(*) AS copies FROM hvfhv_trips GROUP BY ALL),
d AS (
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup_ts, CAST(NULL AS TIMESTAMP) AS request_ts,
           PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, trip_distance AS distance_mi,
           source_file, lpep_dropoff_datetime AS dropoff_ts, lpep_pickup_datetime AS slot_ts, fare_amount AS fare,
           CAST(NULL AS VARCHAR) AS base, copies FROM g
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, NULL, PULocationID, DOLocationID, trip_distance, source_file,
           lpep_dropoff_datetime, lpep_pickup_datetime, fare_amount, NULL, copies FROM l
    UNION ALL
    SELECT 'hvfhv', pickup_datetime, request_datetime, PULocationID, DOLocationID, trip_miles, source_file,
           dropoff_datetime, request_datetime, base_passenger_fare, dispatching_base_num, copies FROM h
),
f AS (
    SELECT *, TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) AS year,
           TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER) AS month,
           NOT COALESCE(distance_mi * 1.60934::DOUBLE > 0 AND distance_mi * 1.60934::DOUBLE <= 500
                        AND NOT isnan(distance_mi), FALSE) AS bad_distance,
           dropoff_zone IS NULL OR dropoff_zone NOT IN (SELECT LocationID FROM taxi_zones) AS bad_zone,
           NOT COALESCE(dropoff_ts > pickup_ts, FALSE) AS bad_duration
    FROM d
),
checked AS (
    SELECT *, bad_zone OR dropoff_zone IN (264, 265) AS unknown_zone,
           NOT COALESCE(abs(year(pickup_ts) - year) <= 1, FALSE) AS bad_year,
           NOT COALESCE(pickup_ts >= make_timestamp(year, month, 1, 0, 0, 0)
                        AND pickup_ts < make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH, FALSE)
               AS out_of_month
    FROM f
)
"""

DEDUPE_TRIPS_SQL = DISTINCT_FACTS_SQL + """
SELECT service, year, month, pickup_ts, request_ts, pickup_zone, dropoff_zone, distance_mi, source_file, copies
FROM checked
"""

QUALITY_REPORT_BY_FILE_SQL = DISTINCT_FACTS_SQL + """
SELECT service, source_file, SUM(copies)::BIGINT AS rows, SUM(copies - 1)::BIGINT AS repeat_rows,
       SUM(CASE WHEN bad_distance THEN copies ELSE 0 END)::BIGINT AS bad_distance,
       SUM(CASE WHEN unknown_zone THEN copies ELSE 0 END)::BIGINT AS unknown_zone,
       SUM(CASE WHEN bad_duration THEN copies ELSE 0 END)::BIGINT AS bad_duration,
       SUM(CASE WHEN out_of_month THEN copies ELSE 0 END)::BIGINT AS out_of_month
FROM checked GROUP BY service, source_file
"""

QUARANTINE_BAD_TRIPS_SQL = DISTINCT_FACTS_SQL + """
, r AS (SELECT *, CASE WHEN bad_distance THEN 'bad_distance' WHEN bad_zone THEN 'bad_zone'
                       WHEN bad_duration OR bad_year THEN 'bad_time' END AS reason FROM checked)
SELECT service, source_file, pickup_ts, dropoff_zone, distance_mi, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT service, source_file, pickup_ts, dropoff_zone, distance_mi, 'repeat'
FROM (SELECT *, UNNEST(range(copies - 1)) AS i FROM r WHERE copies > 1)
"""
