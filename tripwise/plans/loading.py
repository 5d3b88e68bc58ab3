"""Loading trip rows: one canonical table, year ranges, merged layouts,
unions, previews, samples and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.duplicates import count_copies
from tripwise.operators.sampling import bernoulli_sample
from tripwise.sources.tables import (
    GREEN,
    GREEN_LEGACY,
    TripSources,
    source_columns,
    table_path,
)
from tripwise.sources.trips import (
    TRIP_FACTS_SQL,
    align_to,
    canonical,
    harmonize_green,
    union_by_name,
    union_positional,
    years,
)


CHUNK_ROWS = 100_000    # copies of one row that a task expands at once


def canonical_trips(trips: DataFrame) -> DataFrame:
    """Every delivered trip row of both services in the canonical columns."""
    return canonical(trips)


CANONICAL_TRIPS_SQL = TRIP_FACTS_SQL + """
SELECT service, year, month, pickup_ts, request_ts, pickup_zone, dropoff_zone, distance_mi, source_file
FROM trips
"""

SCAN_JSON_SQL = f"SELECT *, CAST(NULL AS VARCHAR) AS malformed_line FROM ({CANONICAL_TRIPS_SQL})"


def load_years(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Canonical rows of the monthly files of ``first_year`` to ``last_year``.

    The year comes from the file name, so each file counts once and late
    rows stay with their file's year.
    """
    return canonical(years(trips, first_year, last_year))


LOAD_YEARS_SQL = CANONICAL_TRIPS_SQL + "WHERE year BETWEEN 2019 AND 2022\n"


def load_harmonized_green(sources: TripSources) -> DataFrame:
    """Both street-hail layouts in the current layout, matched by name."""
    return harmonize_green(sources.green.select(*source_columns(sources.green)),
                           sources.green_legacy.select(*source_columns(sources.green_legacy)))


LOAD_HARMONIZED_GREEN_SQL = """
SELECT * FROM green_trips
UNION ALL BY NAME
SELECT * REPLACE (CAST(ehail_fee AS DOUBLE) AS ehail_fee), CAST(NULL AS DOUBLE) AS congestion_surcharge
FROM green_trips_legacy
"""


def scan_merge_schema(spark: SparkSession, root: str) -> DataFrame:
    """Both street-hail layouts in one Parquet scan under the current layout's
    schema.

    Parquet columns are resolved by name, so the swapped columns of the older
    layout keep their meaning, its 32-bit ``ehail_fee`` is read as double
    (``mergeSchema`` would stop on that type conflict) and its missing
    ``congestion_surcharge`` reads as NULL.
    """
    schema = spark.read.parquet(table_path(root, GREEN)).schema
    return spark.read.schema(schema).parquet(table_path(root, GREEN), table_path(root, GREEN_LEGACY))


SCAN_MERGE_SCHEMA_SQL = LOAD_HARMONIZED_GREEN_SQL


def union_by_name_all(sources: TripSources) -> DataFrame:
    """All trip tables of both services as one wide table: ``service``, the
    current street-hail columns, then the ride-hail columns it lacks."""
    green = load_harmonized_green(sources).select(F.lit("green").alias("service"), "*")
    hvfhv = sources.hvfhv.select(F.lit("hvfhv").alias("service"), *source_columns(sources.hvfhv))
    return union_by_name([green, hvfhv])


UNION_BY_NAME_SQL = """
SELECT 'green' AS service, * FROM green_trips
UNION ALL BY NAME
SELECT 'green' AS service, * REPLACE (CAST(ehail_fee AS DOUBLE) AS ehail_fee) FROM green_trips_legacy
UNION ALL BY NAME
SELECT 'hvfhv' AS service, * FROM hvfhv_trips
"""


def union_positional_green(sources: TripSources) -> DataFrame:
    """Street-hail tables concatenated by column position after casting the
    e-hail fee to double.

    The older layout is first laid out like the current one, with each value
    under its own name and ``congestion_surcharge`` NULL, so the columns that it
    holds in swapped positions line up.
    """
    schema = sources.green.select(*source_columns(sources.green)).schema
    return union_positional([sources.green, align_to(sources.green_legacy, schema)], casts={"ehail_fee": "double"})


UNION_POSITIONAL_SQL = LOAD_HARMONIZED_GREEN_SQL


def preview_rows(trips: DataFrame, n: int = 20) -> DataFrame:
    """A few canonical trip rows for a look at the data."""
    return canonical(trips).limit(n)


def sample_rows(trips: DataFrame, fraction: float = 0.08, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of canonical trip rows.

    Each row is kept independently with probability ``fraction``, decided by
    a hash of the seed, the row's content and, for repeated rows, the number of
    the copy. So the same seed returns the same rows in whatever files and order
    they lie.
    """
    rows = canonical(trips)
    # Copies are cut into chunks before they are numbered, so one repeated row is spread over tasks.
    chunks = (count_copies(rows, rows.columns, "_copies")
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / CHUNK_ROWS)))))
    parts = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col("_chunk") * CHUNK_ROWS + 1
    copies = chunks.repartition(parts, "_chunk", *rows.columns).withColumn(
        "_copy", F.explode(F.sequence(first, F.least(first + CHUNK_ROWS - 1, "_copies"))))
    return bernoulli_sample(copies, fraction, seed, [*rows.columns, "_copy"]).select(*rows.columns)
