"""Where the columns of published monthly files differ, before the files are merged.

Files of one service can store a column in another type or at another position, or
deliver it empty for years. The report tells since when each form of a column occurs
and is filled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.sources.published import GREEN_FILES, HVFHV_FILES

READ_AT_ONCE = 16       # files whose columns are looked up at the same time
REPORT = ("service string, column_name string, type string, position int, files bigint, filled_files bigint, "
          "first_month string, last_month string, first_filled string")


def file_layouts(spark: SparkSession, folder: str) -> list[tuple[StructType, list[str]]]:
    """Each different list of columns below ``folder`` with the paths of its files.

    The driver holds one path for each service and month. Spark reads the footers.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("pathGlobFilter", f"{{{GREEN_FILES},{HVFHV_FILES}}}").load(folder).select("path"))
    paths = sorted(r.path for r in listed.collect())
    with ThreadPoolExecutor(READ_AT_ONCE) as pool:
        schemas = list(pool.map(inheritable_thread_target(spark)(lambda p: spark.read.parquet(p).schema), paths))
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, schemas, strict=True):
        layouts.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(layouts.values())


def file_columns(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    """One row for each file and column: file_name, column_name, type, position, filled.

    A column is filled if the file has any value in it. Files without rows count too.
    """
    names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "file_name string")
    values = [F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(schema.fields)]
    counts = (spark.read.schema(schema).parquet(*paths).groupBy(F.col("_metadata.file_name").alias("file_name"))
              .agg(*values))
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.lit(i + 1).alias("position"), (F.coalesce(f"n{i}", F.lit(0)) > 0).alias("filled"))
        for i, f in enumerate(schema.fields)])
    return names.join(counts, "file_name", "left").select("file_name", F.inline(columns))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Forms in which the columns of the monthly files below ``folder`` occur.

    One row for each service, column, type and position (from 1): the number of files
    with that form (``files``), of those with a value in it (``filled_files``), their
    first and last month, and the first month with a value. NaN is a value. A folder
    without monthly files gives no rows.
    """
    layouts = [file_columns(spark, *layout) for layout in file_layouts(spark, folder) if layout[0].fields]
    if not layouts:
        return spark.createDataFrame([], REPORT)
    month = F.regexp_extract("file_name", r"_(\d{4}-\d{2})\.parquet$", 1)
    return (reduce(DataFrame.unionByName, layouts).withColumn("month", month)
            .withColumn("service", F.when(F.col("file_name").startswith("green_"), "green").otherwise("hvfhv"))
            .groupBy("service", "column_name", "type", "position")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if("filled").alias("filled_files"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.min(F.when(F.col("filled"), F.col("month"))).alias("first_filled")))


SCHEMA_DRIFT_SQL = """
WITH counts AS (
  SELECT 'green_trips' AS t, * FROM (UNPIVOT (
    SELECT source_file AS f, COUNT(COLUMNS(* EXCLUDE source_file)) FROM green_trips GROUP BY ALL)
    ON COLUMNS(* EXCLUDE f) INTO NAME column_name VALUE n)
  UNION ALL SELECT 'green_trips_legacy', * FROM (UNPIVOT (
    SELECT source_file AS f, COUNT(COLUMNS(* EXCLUDE source_file)) FROM green_trips_legacy GROUP BY ALL)
    ON COLUMNS(* EXCLUDE f) INTO NAME column_name VALUE n)
  UNION ALL SELECT 'hvfhv_trips', * FROM (UNPIVOT (
    SELECT source_file AS f, COUNT(COLUMNS(* EXCLUDE source_file)) FROM hvfhv_trips GROUP BY ALL)
    ON COLUMNS(* EXCLUDE f) INTO NAME column_name VALUE n)),
layout AS (
  SELECT table_name AS t, column_name, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY column_index) AS position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS type
  FROM duckdb_columns() WHERE column_name <> 'source_file')
SELECT CASE WHEN t = 'hvfhv_trips' THEN 'hvfhv' ELSE 'green' END AS service, column_name, type,
       CAST(position AS INTEGER) AS position, COUNT(*) AS files, COUNT(*) FILTER (WHERE n > 0) AS filled_files,
       MIN(substr(f, -15, 7)) AS first_month, MAX(substr(f, -15, 7)) AS last_month,
       MIN(substr(f, -15, 7)) FILTER (WHERE n > 0) AS first_filled
FROM counts JOIN layout USING (t, column_name) GROUP BY ALL
"""
