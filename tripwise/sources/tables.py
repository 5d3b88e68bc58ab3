"""Reading the raw trip tables and their lookups.

A data folder holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a single file or a folder of part files). Opening a table reads only its
footer for the schema; every reader returns a lazy DataFrame so Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GREEN = "green_trips"
GREEN_LEGACY = "green_trips_legacy"
HVFHV = "hvfhv_trips"
ZONES = "taxi_zones"
BASES = "fhv_bases"
FILES = "trip_files"

# Trip table -> service it belongs to.
TRIP_TABLES = {GREEN: "green", GREEN_LEGACY: "green", HVFHV: "hvfhv"}

# Columns added by ``read_table(..., with_origin=True)``; they identify a row
# by the file it was read from and its position there, independently of how
# the input is split into tasks.
ORIGIN_FILE = "_origin_file"
ORIGIN_ROW = "_origin_row"
ORIGIN_COLUMNS = (ORIGIN_FILE, ORIGIN_ROW)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, with_origin: bool = False,
               schema=None) -> DataFrame:
    """Lazy scan of one table, optionally tagged with its row origin."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if with_origin:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias(ORIGIN_FILE),
            F.col("_metadata.row_index").alias(ORIGIN_ROW),
        )
    return df


def source_columns(df: DataFrame) -> list[str]:
    """The columns a table was delivered with (origin tags excluded)."""
    return [c for c in df.columns if c not in ORIGIN_COLUMNS]


class TripSources:
    """The three trip tables and the three lookups of one data folder.

    Tables are opened on first use, so a query that never touches a lookup
    does not pay for reading its footer.
    """

    def __init__(self, spark: SparkSession, root: str, *, with_origin: bool = False):
        self._spark, self._root, self._with_origin = spark, root, with_origin

    def _trip(self, name: str) -> DataFrame:
        return read_table(self._spark, self._root, name, with_origin=self._with_origin)

    @cached_property
    def green(self) -> DataFrame:
        return self._trip(GREEN)

    @cached_property
    def green_legacy(self) -> DataFrame:
        return self._trip(GREEN_LEGACY)

    @cached_property
    def hvfhv(self) -> DataFrame:
        return self._trip(HVFHV)

    @cached_property
    def zones(self) -> DataFrame:
        return read_table(self._spark, self._root, ZONES)

    @cached_property
    def bases(self) -> DataFrame:
        return read_table(self._spark, self._root, BASES)

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self._spark, self._root, FILES)

    def trip_table(self, name: str) -> DataFrame:
        return {GREEN: self.green, GREEN_LEGACY: self.green_legacy, HVFHV: self.hvfhv}[name]


def load_sources(spark: SparkSession, root: str, *, with_origin: bool = False) -> TripSources:
    """The tables of data folder ``root``, opened on first use."""
    return TripSources(spark, root, with_origin=with_origin)
