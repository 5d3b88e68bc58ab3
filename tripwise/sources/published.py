"""Reading monthly trip files as they are published.

Published files carry no ``source_file`` column. Service, year and month come from
each file's name, ``green_tripdata_YYYY-MM.parquet`` or ``fhvhv_tripdata_YYYY-MM.parquet``,
which Spark adds at the scan. Each service is one scan of a whole folder tree under a
declared schema: no file is opened on the driver, columns are matched by name, and a
column that a file lacks or stores in a narrower type is read all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.sources.trips import green_facts, hvfhv_facts

GREEN_FILES = "green_tripdata_*.parquet"
HVFHV_FILES = "fhvhv_tripdata_*.parquet"

# The columns that trip facts need; more may be declared by the caller.
GREEN_SCHEMA = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
                "DOLocationID bigint, trip_distance double, fare_amount double")
HVFHV_SCHEMA = ("request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                "PULocationID bigint, DOLocationID bigint, trip_miles double, base_passenger_fare double")


def read_published(spark: SparkSession, folder: str, pattern: str, schema: str) -> DataFrame:
    """All files below ``folder`` whose name fits ``pattern``, with their name as ``source_file``.

    Conditions on ``source_file`` leave whole files unread.
    """
    files = (spark.read.schema(schema).option("recursiveFileLookup", True).option("pathGlobFilter", pattern).parquet(folder))
    return files.select("*", F.col("_metadata.file_name").alias("source_file"))


def published_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip facts (see ``trip_facts``) of all published files of both services below ``folder``.

    Every row is kept as delivered. A folder without files gives no rows.
    """
    green = green_facts(read_published(spark, folder, GREEN_FILES, GREEN_SCHEMA))
    return green.unionByName(hvfhv_facts(read_published(spark, folder, HVFHV_FILES, HVFHV_SCHEMA)))
