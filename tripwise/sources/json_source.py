"""Trip records delivered as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Canonical trip columns as a JSON read schema; timestamps are wall-clock
# times without a zone.
CANONICAL_JSON_SCHEMA = (
    "service string, year int, month int, pickup_ts timestamp_ntz, request_ts timestamp_ntz, "
    "pickup_zone bigint, dropoff_zone bigint, distance_mi double, source_file string"
)


def read_trip_json(spark: SparkSession, path: str, schema: str = CANONICAL_JSON_SCHEMA) -> DataFrame:
    """Read JSON-lines trip records under an explicit schema (no inference pass).

    Every line gives a row. One that does not parse keeps NULLs in the failing fields
    and its whole text in ``malformed_line``, which is NULL for all others.
    """
    return (spark.read.schema(f"{schema}, malformed_line string").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "malformed_line")
            .option("allowNonNumericNumbers", True).json(path))
