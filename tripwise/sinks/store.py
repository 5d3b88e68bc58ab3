"""The partitioned trip store.

Monthly files of both services land in one Parquet store partitioned by
``service``, ``year`` and ``month`` (taken from the file name, never from trip
times), with every source column and every delivered row, repeats included.
Queries on the store prune partitions by service and month.

Landing is idempotent and resumable:

* each batch of files is one Spark write with dynamic partition overwrite, so
  it replaces exactly the partitions of its files and nothing else, and a
  failed batch leaves earlier partitions untouched. Every supplied month also
  gets a marker row with nothing but its partition, as Spark would leave a
  month that is now empty as it was; reading the store skips the markers;
* after a batch commits, its file names are appended to a small log inside
  the store; a rerun skips logged files, so a stopped run resumes where it
  stopped, and a batch that committed but was not yet logged is simply
  replaced again, never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripwise.functions import file_month, file_year
from tripwise.plans.loading import union_by_name_all
from tripwise.sources.tables import TripSources

PARTITION_COLUMNS = ("service", "year", "month")
LOG_DIR = "_landed_files"


def store_rows(sources: TripSources) -> DataFrame:
    """All trip rows in the store layout: the wide union of both services
    plus ``year`` and ``month`` from the file name."""
    wide = union_by_name_all(sources)
    return wide.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))


def replace_months(rows: DataFrame, months: list[tuple[str, int, int]], store: str) -> None:
    """Write ``rows``, and replace those ``months`` (service, year, month) even if they have none."""
    markers = rows.sparkSession.createDataFrame(months, "service string, year int, month int")
    (rows.unionByName(markers, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(store))


def land_all_trips(sources: TripSources, store: str) -> None:
    """Land every trip row, listed in the manifest or not, in place of what ``store`` held.

    Months that the store has and the tables lack become empty. Rows whose file
    name has no month share one partition, which is replaced when such rows come.
    """
    try:
        # One row for each month of a service.
        held = (sources.files.sparkSession.read.parquet(store).select(*PARTITION_COLUMNS)
                .where("year is not null and month is not null").distinct().collect())
    except AnalysisException:
        held = []
    replace_months(store_rows(sources), [tuple(r) for r in held], store)


def landed_files(spark: SparkSession, store: str) -> set[str]:
    """File names whose landing has committed (from the store's log)."""
    try:
        return {r.file_name for r in spark.read.parquet(f"{store}/{LOG_DIR}").select("file_name").distinct().collect()}
    except AnalysisException:
        return set()


def whole_months(listed: list[tuple], wanted: set[str], batch_size: int) -> list[list[str]]:
    """File names in batches of about ``batch_size``, all files of a month in one batch.

    ``listed`` has the name, service, year and month of the published files. A month
    with any file in ``wanted`` is taken whole, as landing replaces whole months.
    """
    months: dict[tuple, set[str]] = {}
    for name, *month in listed:
        months.setdefault(tuple(month), set()).add(name)
    unlisted = wanted.difference(*months.values())
    groups = [sorted(names) for names in months.values() if names & wanted] + [[name] for name in unlisted]
    batches: list[list[str]] = []
    for names in sorted(groups):
        if not batches or len(batches[-1]) + len(names) > batch_size:
            batches.append([])
        batches[-1] += names
    return batches


def land_monthly_files(sources: TripSources, store: str, file_names: list[str] | None = None,
                       batch_size: int = 64, max_batches: int | None = None) -> list[str]:
    """Land monthly files into ``store``; returns the file names landed now.

    Without ``file_names`` every distinct file of the manifest that is not yet
    logged as landed is landed (a first run, or a resume). With
    ``file_names`` those files are landed again, replacing their partitions.
    Other files of the same service and month are landed with them.
    ``max_batches`` stops early, as an interrupted run would.
    """
    spark = sources.files.sparkSession
    # One row per published file (a few months times two services) plans the batches.
    listed = [tuple(r) for r in sources.files.select("file_name", *PARTITION_COLUMNS).distinct().collect()]
    if file_names is None:
        wanted = {name for name, *_ in listed} - landed_files(spark, store)
    else:
        wanted = set(file_names)
    rows = store_rows(sources)
    landed: list[str] = []
    for batch in whole_months(listed, wanted, batch_size)[:max_batches]:
        # A literal IN list (about ``batch_size`` names) reaches the Parquet
        # scan, where row-group statistics on source_file skip other months.
        months = sorted({tuple(month) for name, *month in listed if name in batch})
        replace_months(rows.where(F.col("source_file").isin(batch)), months, store)
        spark.createDataFrame([(n,) for n in batch], "file_name string").write.mode("append").parquet(
            f"{store}/{LOG_DIR}")
        landed.extend(batch)
    return landed


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The landed rows; filters on service, year and month prune partitions."""
    # Markers of landed months have a year but no file name.
    return spark.read.parquet(store).where("source_file is not null or year is null or month is null")


def store_coverage(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """One row per distinct manifest file with the rows stored for it."""
    stored = read_store(spark, store).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    manifest = files.select("file_name", "service", "year", "month").distinct()
    return (manifest.join(stored, manifest["file_name"] == stored["source_file"], "left")
            .select("file_name", "service", "year", "month", F.coalesce("rows", F.lit(0)).alias("rows")))


def read_service_year(spark: SparkSession, store: str, service: str, year: int) -> DataFrame:
    """All landed rows of one service and year; only that year's partitions
    of that service are listed and read."""
    return read_store(spark, store).where((F.col("service") == service) & (F.col("year") == year))


def store_trip_facts(spark: SparkSession, store: str) -> DataFrame:
    """Trip facts (as ``trip_facts``) read from the landed store.

    ``service``, ``year`` and ``month`` are partition columns here, so the
    analyses' year and service filters prune whole partitions instead of
    being evaluated on every row.
    """
    s = read_store(spark, store)
    green = F.col("service") == "green"
    pickup = F.when(green, F.col("lpep_pickup_datetime")).otherwise(F.col("pickup_datetime"))
    return s.select(
        "service", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        pickup.alias("pickup_ts"), F.when(~green, F.col("request_datetime")).alias("request_ts"),
        F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"),
        F.when(green, F.col("trip_distance")).otherwise(F.col("trip_miles")).alias("distance_mi"),
        "source_file",
        F.when(green, F.col("lpep_dropoff_datetime")).otherwise(F.col("dropoff_datetime")).alias("dropoff_ts"),
        F.when(green, F.col("lpep_pickup_datetime")).otherwise(F.col("request_datetime")).alias("slot_ts"),
        F.when(green, F.col("fare_amount")).otherwise(F.col("base_passenger_fare")).alias("fare"))
