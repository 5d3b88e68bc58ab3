"""One trip table out of two services and two street-hail layouts.

The street-hail service delivered its monthly files in two layouts: the older
one has ``improvement_surcharge`` before ``mta_tax``, a 32-bit ``ehail_fee``
and no ``congestion_surcharge``. Everything here matches columns by *name*,
never by position, so swapped columns keep their meaning.

``trip_facts`` is the projection most analyses start from. It is a union of
two narrow projections over the raw scans, so Catalyst pushes column pruning
and filters into each scan and drops a whole branch when a query filters on
the other service.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.functions import file_month, file_year
from tripwise.sources.tables import ORIGIN_COLUMNS, TripSources, source_columns

# The columns every canonical trip row has, in order.
CANONICAL_COLUMNS = (
    "service", "year", "month", "pickup_ts", "request_ts",
    "pickup_zone", "dropoff_zone", "distance_mi", "source_file",
)

# Extra per-trip facts some analyses need on top of the canonical columns.
FACT_COLUMNS = CANONICAL_COLUMNS + ("dropoff_ts", "slot_ts", "fare")


def align_to(df: DataFrame, schema: StructType, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name.

    Columns are cast to the target type; a column ``df`` lacks becomes a typed
    NULL. Columns named in ``keep`` are carried along unchanged when present.
    """
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(c) for c in keep if c in have]
    return df.select(*cols)


def harmonize_green(green: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both street-hail layouts as one table with the current layout's schema.

    Legacy values are taken by name; ``ehail_fee`` becomes double and
    ``congestion_surcharge`` is NULL for legacy rows. No row is dropped.
    """
    target = StructType([f for f in green.schema.fields if f.name not in ORIGIN_COLUMNS])
    keep = tuple(c for c in ORIGIN_COLUMNS if c in green.columns and c in legacy.columns)
    return align_to(green, target, keep=keep).unionByName(align_to(legacy, target, keep=keep))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate tables by column name; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_positional(frames: list[DataFrame], columns: list[str] | None = None,
                     casts: dict[str, str] | None = None) -> DataFrame:
    """Concatenate tables by column position.

    Every input is first projected to one column list (by name, the first
    input's columns by default) and the ``casts`` applied, so positions line
    up even when a layout reorders its columns.
    """
    columns = list(columns or source_columns(frames[0]))
    casts = casts or {}

    def project(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c).cast(casts[c]) if c in casts else F.col(c)).alias(c) for c in columns])

    return reduce(DataFrame.union, [project(df) for df in frames])


def green_facts(green_all: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip facts of street-hail rows (current layout); ``keep`` columns ride along."""
    pickup = F.col("lpep_pickup_datetime")
    cols = [
        F.lit("green").alias("service"),
        file_year("source_file").alias("year"),
        file_month("source_file").alias("month"),
        pickup.alias("pickup_ts"),
        F.lit(None).cast("timestamp_ntz").alias("request_ts"),
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        F.col("trip_distance").alias("distance_mi"),
        F.col("source_file"),
        F.col("lpep_dropoff_datetime").alias("dropoff_ts"),
        pickup.alias("slot_ts"),
        F.col("fare_amount").alias("fare"),
    ]
    extra = [c for c in (*ORIGIN_COLUMNS, *keep) if c in green_all.columns and c not in FACT_COLUMNS]
    return green_all.select(*cols, *extra)


def hvfhv_facts(hvfhv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip facts of ride-hail rows; ``keep`` columns ride along."""
    cols = [
        F.lit("hvfhv").alias("service"),
        file_year("source_file").alias("year"),
        file_month("source_file").alias("month"),
        F.col("pickup_datetime").alias("pickup_ts"),
        F.col("request_datetime").alias("request_ts"),
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        F.col("trip_miles").alias("distance_mi"),
        F.col("source_file"),
        F.col("dropoff_datetime").alias("dropoff_ts"),
        F.col("request_datetime").alias("slot_ts"),
        F.col("base_passenger_fare").alias("fare"),
    ]
    extra = [c for c in (*ORIGIN_COLUMNS, *keep) if c in hvfhv.columns and c not in FACT_COLUMNS]
    return hvfhv.select(*cols, *extra)


def trip_facts(sources: TripSources) -> DataFrame:
    """Every trip row of both services with the canonical columns and extras.

    ``slot_ts`` is the time an hour-of-day slot is read from: the pick-up for
    street-hail trips, the request for ride-hail trips. ``fare`` is the
    passenger fare (``fare_amount`` or ``base_passenger_fare``).
    """
    green_all = harmonize_green(sources.green, sources.green_legacy)
    return green_facts(green_all).unionByName(hvfhv_facts(sources.hvfhv))


def canonical(trips: DataFrame) -> DataFrame:
    """Trip facts reduced to the canonical columns."""
    return trips.select(*CANONICAL_COLUMNS)


def years(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Rows whose file year lies in [first_year, last_year].

    Written as an IN list so the year, parsed from the file name, is
    evaluated once per row (a range test would parse it twice). The second
    condition follows from the first but needs no parsing, so it reaches the
    Parquet scan.
    """
    wanted = range(first_year, last_year + 1)
    kept = trips.where(F.col("year").isin(list(wanted)))
    if "source_file" in trips.columns and wanted:
        named = [F.col("source_file").contains(f"{year}-") for year in wanted]
        kept = kept.where(reduce(lambda a, b: a | b, named))
    return kept


# The same trip facts in DuckDB SQL, used as the first common table expression
# of the SQL versions of the queries that tests compare the Spark plans with.
TRIP_FACTS_SQL = r"""
WITH green_all AS (
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, source_file FROM green_trips
    UNION ALL
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, source_file FROM green_trips_legacy
),
raw_trips AS (
    SELECT 'green' AS service,
           TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) AS year,
           TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER) AS month,
           lpep_pickup_datetime AS pickup_ts, CAST(NULL AS TIMESTAMP) AS request_ts,
           PULocationID AS pickup_zone, DOLocationID AS dropoff_zone,
           trip_distance AS distance_mi, source_file,
           lpep_dropoff_datetime AS dropoff_ts, lpep_pickup_datetime AS slot_ts,
           fare_amount AS fare
    FROM green_all
    UNION ALL
    SELECT 'hvfhv',
           TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER),
           TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER),
           pickup_datetime, request_datetime, PULocationID, DOLocationID, trip_miles,
           source_file, dropoff_datetime, request_datetime, base_passenger_fare
    FROM hvfhv_trips
),
trips AS (
    SELECT *, distance_mi * 1.60934::DOUBLE AS km,
           COALESCE(distance_mi * 1.60934::DOUBLE > 0 AND distance_mi * 1.60934::DOUBLE <= 500
                    AND NOT isnan(distance_mi), FALSE) AS clean,
           CASE WHEN distance_mi * 1.60934::DOUBLE < 5 THEN 'short'
                WHEN distance_mi * 1.60934::DOUBLE <= 15 THEN 'medium'
                WHEN distance_mi * 1.60934::DOUBLE > 15 THEN 'long' END AS segment,
           CASE WHEN pickup_ts IS NULL THEN NULL
                WHEN isodow(pickup_ts) IN (6, 7) THEN 1 ELSE 0 END AS weekend,
           CASE WHEN slot_ts IS NOT NULL
                THEN lpad(CAST(hour(slot_ts) AS VARCHAR), 2, '0') || ':00:00 - '
                     || lpad(CAST(hour(slot_ts) AS VARCHAR), 2, '0') || ':59:59' END AS slot
    FROM raw_trips
)
"""
