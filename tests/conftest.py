"""Shared fixtures: a local Spark session, the test data folders and small
hand-built trip tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("green_trips", "green_trips_legacy", "hvfhv_trips", "taxi_zones", "fhv_bases", "trip_files")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture
def out_dir() -> str:
    """A new folder path that does not exist yet."""
    return os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "out")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=_key)


def ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s)


class TinyTables:
    """Writes small trip tables with the real schemas into a new folder.

    Rows are dicts; columns left out are NULL. Lookup tables are copied from
    a real data folder unless given.
    """

    def __init__(self, spark: SparkSession, template_root: str):
        self.spark = spark
        self.template = template_root
        self.root = tempfile.mkdtemp(prefix="tripwise-tiny-")

    def schema(self, table: str):
        return self.spark.read.parquet(os.path.join(self.template, f"{table}.parquet")).schema

    def write(self, table: str, rows: list[dict] | None = None) -> None:
        schema = self.schema(table)
        if rows is None:
            df = self.spark.read.parquet(os.path.join(self.template, f"{table}.parquet"))
        else:
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            df = self.spark.createDataFrame(data, schema)
        df.coalesce(1).write.parquet(os.path.join(self.root, f"{table}.parquet"))

    def build(self, green=(), legacy=(), hvfhv=()) -> str:
        self.write("green_trips", list(green))
        self.write("green_trips_legacy", list(legacy))
        self.write("hvfhv_trips", list(hvfhv))
        for t in ("taxi_zones", "fhv_bases", "trip_files"):
            self.write(t)
        return self.root

    def build_with_files(self, green: list[dict], files: list[dict]) -> str:
        """Street-hail trips and a manifest of their files; no other trips."""
        for table, rows in (("green_trips", green), ("green_trips_legacy", []), ("hvfhv_trips", []), ("trip_files", files)):
            self.write(table, rows)
        return self.root


@pytest.fixture
def tiny(spark, sf0001) -> TinyTables:
    return TinyTables(spark, sf0001)
