"""CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv_report(df: DataFrame, path: str, *, header: bool, overwrite: bool,
                     partition_by: tuple[str, ...] = (), single_file: bool = False) -> None:
    """Write ``df`` as comma-separated text.

    ``overwrite`` replaces whatever is at ``path``; otherwise the write fails
    when ``path`` exists and leaves it unchanged. ``single_file`` writes one
    part file, keeping the row order of a sorted ``df``; use it only for small
    reports such as a top-k list.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite" if overwrite else "errorifexists").option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str, *, header: bool) -> DataFrame:
    """Read a report written by ``write_csv_report`` back with its types."""
    return spark.read.schema(schema).option("header", header).csv(path)
