"""Trip tables read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.sources.tables import GREEN, GREEN_LEGACY, HVFHV, table_path
from tripwise.sources.trips import align_to, green_facts, hvfhv_facts


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.getFileStatus(p).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream over the Parquet files arriving in its folder.

    The schema is taken from the files already there. When the table is a
    single file, the stream watches its folder for that file name only.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def stream_sources(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(green, green_legacy, hvfhv) as streams."""
    return tuple(stream_table(spark, root, n, max_files_per_trigger) for n in (GREEN, GREEN_LEGACY, HVFHV))


def harmonized_green_stream(green: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both street-hail streams in the current layout, matched by column name."""
    return green.unionByName(align_to(legacy, green.schema))


def trip_fact_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip facts (as in ``trip_facts``) of every arriving trip row."""
    green, legacy, hvfhv = stream_sources(spark, root, max_files_per_trigger)
    return green_facts(harmonized_green_stream(green, legacy)).unionByName(hvfhv_facts(hvfhv))
