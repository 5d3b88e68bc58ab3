"""Ready-to-run jobs: each takes a Spark session and a data folder.

A data folder holds the trip tables (``green_trips``, ``green_trips_legacy``,
``hvfhv_trips``) and lookups (``taxi_zones``, ``fhv_bases``, ``trip_files``)
as ``<folder>/<table>.parquet``. Every job returns a lazy DataFrame; jobs
that must write (CSV reports, the partitioned store, streams) do so under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans import (breaks, business, comparison, distance, fleet, loading, models, network, operations, quality, ready,
                            summaries, temporal, zones)
from tripwise.session import new_output_dir
from tripwise.sinks.csv import read_csv_report, write_csv_report
from tripwise.sinks.store import land_all_trips, land_monthly_files, store_coverage
from tripwise.sinks.store import store_trip_facts as read_trip_facts
from tripwise.sources import json_source
from tripwise.sources.files import read_monthly_files
from tripwise.sources.tables import GREEN, GREEN_LEGACY, TRIP_TABLES, TripSources, load_sources, table_path
from tripwise.sources.trips import CANONICAL_COLUMNS, trip_facts, years
from tripwise.streaming import jobs as streams


def _trips(spark: SparkSession, root: str, *, with_origin: bool = False) -> DataFrame:
    return trip_facts(load_sources(spark, root, with_origin=with_origin))


# --- distances -------------------------------------------------------------

def distance_profile(spark: SparkSession, root: str) -> DataFrame:
    return distance.distance_profile(_trips(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return distance.null_counts(_trips(spark, root))


def segment_shares(spark: SparkSession, root: str) -> DataFrame:
    return distance.segment_shares(_trips(spark, root))


def distance_preference(spark: SparkSession, root: str) -> DataFrame:
    return distance.distance_preference(_trips(spark, root))


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distance.distance_histogram(_trips(spark, root))


def sampled_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distance.sampled_distance_histogram(_trips(spark, root, with_origin=True))


def distribution_markers(spark: SparkSession, root: str) -> DataFrame:
    return distance.distribution_markers(_trips(spark, root))


def approx_median(spark: SparkSession, root: str) -> DataFrame:
    return distance.approx_median(_trips(spark, root))


def approx_quantile(spark: SparkSession, root: str) -> DataFrame:
    return distance.approx_quantile(_trips(spark, root))


def iterative_distance_trim(spark: SparkSession, root: str) -> DataFrame:
    return distance.iterative_distance_trim(_trips(spark, root))


def fare_per_mile_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return distance.fare_per_mile_by_segment(_trips(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return distance.speed_outliers(_trips(spark, root))


# --- time of day, days, months --------------------------------------------

def hourly_demand_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand without writing it anywhere."""
    return temporal.hourly_demand(_trips(spark, root))


def hourly_preference(spark: SparkSession, root: str) -> DataFrame:
    return temporal.hourly_preference(_trips(spark, root))


def hourly_demand_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    return temporal.hourly_demand_by_day_type(_trips(spark, root))


def day_type_usage(spark: SparkSession, root: str) -> DataFrame:
    return temporal.day_type_usage(_trips(spark, root))


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return temporal.daily_trip_counts(_trips(spark, root))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return temporal.rolling_7day_trips(_trips(spark, root))


def monthly_trend_yoy(spark: SparkSession, root: str) -> DataFrame:
    return temporal.monthly_trend_yoy(_trips(spark, root))


def service_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return temporal.service_share_monthly(_trips(spark, root))


def request_wait_profile(spark: SparkSession, root: str) -> DataFrame:
    return temporal.request_wait_profile(load_sources(spark, root).hvfhv)


def fare_per_minute_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return temporal.fare_per_minute_by_hour(_trips(spark, root))


def trip_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    return temporal.trip_duration_profile(_trips(spark, root))


def segment_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return temporal.segment_by_hour(_trips(spark, root))


# --- zones ----------------------------------------------------------------

def top_dropoff_zones_table(spark: SparkSession, root: str) -> DataFrame:
    """Top drop-off zones without writing them anywhere."""
    return zones.top_dropoff_zones(_trips(spark, root))


def zone_service_preference(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_service_preference(_trips(spark, root))


def zone_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_demand_monthly(_trips(spark, root))


def top_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    return zones.top_od_pairs(_trips(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return zones.borough_flow_matrix(trip_facts(s), s.zones)


def segment_by_borough(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return zones.segment_by_borough(trip_facts(s), s.zones)


def airport_trips(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return zones.airport_trips(trip_facts(s), s.zones)


def busiest_zone_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return zones.busiest_zone_per_hour(_trips(spark, root))


def approx_heavy_zones(spark: SparkSession, root: str) -> DataFrame:
    return zones.approx_heavy_zones(_trips(spark, root))


# --- comparing the services ---------------------------------------------------

def same_route_comparison(spark: SparkSession, root: str) -> DataFrame:
    return comparison.same_route_comparison(load_sources(spark, root))


def distance_distribution_gap(spark: SparkSession, root: str) -> DataFrame:
    return comparison.distance_distribution_gap(_trips(spark, root))


def preference_certainty(spark: SparkSession, root: str) -> DataFrame:
    return comparison.preference_certainty(_trips(spark, root))


def service_substitution(spark: SparkSession, root: str) -> DataFrame:
    return comparison.service_substitution(_trips(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return fleet.peak_trips_under_way(load_sources(spark, root))


def demand_breaks(spark: SparkSession, root: str) -> DataFrame:
    return breaks.demand_breaks(_trips(spark, root))


# --- lasting summaries ----------------------------------------------------------

def _files_by_year(trips: DataFrame) -> list[list[str]]:
    """The monthly files that trips came in, a batch for each year."""
    # One row for each file, so at most two for each month.
    rows = trips.select("year", "source_file").distinct().where("year is not null").collect()
    return [sorted(r.source_file for r in rows if r.year == year) for year in sorted({r.year for r in rows})]


def refresh_usage_summary(spark: SparkSession, root: str, summary: str | None = None) -> DataFrame:
    """Bring the usage summary up to date with all monthly files, a year at a time; return it as stored."""
    summary = summary or new_output_dir(spark, "usage-summary")
    trips = _trips(spark, root)
    for files in _files_by_year(trips):
        summaries.supply_usage_files(trips, files, summary)
    return summaries.read_usage_summary(spark, summary)


def distance_quantile_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sketch the distances of all monthly files, a year at a time; quantiles over twelve months from the sketches."""
    store = store or new_output_dir(spark, "distance-sketches")
    trips = _trips(spark, root)
    for files in _files_by_year(trips):
        summaries.supply_distance_files(trips, files, store)
    return summaries.stored_quantiles(spark, store)


# --- companies, bases, fees -------------------------------------------------

def _green_all(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_harmonized_green(load_sources(spark, root))


def company_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return business.company_share_monthly(load_sources(spark, root).hvfhv)


def driver_pay_share(spark: SparkSession, root: str) -> DataFrame:
    return business.driver_pay_share(load_sources(spark, root).hvfhv)


def shared_ride_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return business.shared_ride_match_rate(load_sources(spark, root).hvfhv)


def wav_fulfilment_rate(spark: SparkSession, root: str) -> DataFrame:
    return business.wav_fulfilment_rate(load_sources(spark, root).hvfhv)


def base_activity(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return business.base_activity(s.hvfhv, s.bases)


def unmatched_bases(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return business.unmatched_bases(s.hvfhv, s.bases)


def approx_distinct_bases(spark: SparkSession, root: str) -> DataFrame:
    return business.approx_distinct_bases(load_sources(spark, root).hvfhv)


def surcharge_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return business.surcharge_revenue_monthly(loading.load_harmonized_green(s), s.hvfhv)


def green_tip_rate(spark: SparkSession, root: str) -> DataFrame:
    return business.green_tip_rate(_green_all(spark, root))


def passenger_count_mix(spark: SparkSession, root: str) -> DataFrame:
    return business.passenger_count_mix(_green_all(spark, root))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return business.payment_mix(_green_all(spark, root))


def ratecode_mix(spark: SparkSession, root: str) -> DataFrame:
    return business.ratecode_mix(_green_all(spark, root))


# --- data quality -------------------------------------------------------------

def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_by_file(_trips(spark, root))


def manifest_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return quality.manifest_coverage(trip_facts(s), s.files)


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return quality.source_file_lineage(trip_facts(s), s.files)


def quality_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report_by_file(load_sources(spark, root))


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_trips(load_sources(spark, root))


def _write_checked(spark: SparkSession, sources: TripSources, out: str) -> DataFrame:
    """Distinct rows with all checks, written once for the outputs that are made from them."""
    quality.checked_rows(sources).write.parquet(f"{out}/checked")
    return spark.read.parquet(f"{out}/checked")


def quarantine_bad_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted trips (per source table) and the quarantine with
    reasons under ``out``; return the quarantine as written."""
    out = out or new_output_dir(spark, "quarantine")
    sources = load_sources(spark, root)
    accepted, quarantine = quality.split_quarantine(sources, _write_checked(spark, sources, out))
    for table in TRIP_TABLES:
        # To write several folders at once, each task would first have to sort all its rows by table.
        rows = accepted.where(F.col("table") == table).drop("table")
        rows.write.mode("errorifexists").parquet(f"{out}/accepted/table={table}")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def analysis_ready_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean, enriched trips by service and month, and refused rows with the first
    rule they break, under ``out``; return the clean trips as written."""
    out = out or new_output_dir(spark, "ready-trips")
    sources = load_sources(spark, root)
    checked = _write_checked(spark, sources, out)
    _, refused = quality.split_quarantine(sources, checked)
    refused.write.parquet(f"{out}/refused")
    return ready.write_ready_trips(ready.ready_trips(checked, sources.zones, sources.bases), f"{out}/trips")


# --- loading, unions, samples -----------------------------------------------

def canonical_trips(spark: SparkSession, root: str) -> DataFrame:
    return loading.canonical_trips(_trips(spark, root))


def load_years(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_years(_trips(spark, root))


def load_harmonized_green(spark: SparkSession, root: str) -> DataFrame:
    return _green_all(spark, root)


def scan_merge_schema(spark: SparkSession, root: str) -> DataFrame:
    return loading.scan_merge_schema(spark, root)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    return loading.union_by_name_all(load_sources(spark, root))


def union_positional(spark: SparkSession, root: str) -> DataFrame:
    return loading.union_positional_green(load_sources(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return loading.preview_rows(_trips(spark, root))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return loading.sample_rows(_trips(spark, root))


def scan_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trip records delivered as JSON lines, read under the canonical schema.

    The canonical trips are first written as JSON lines under ``out`` (as a
    feed would deliver them) and read back with an explicit schema, so no
    schema inference pass runs over the files.
    """
    out = out or new_output_dir(spark, "json-trips")
    loading.canonical_trips(_trips(spark, root)).write.mode("errorifexists").json(out)
    return json_source.read_trip_json(spark, out)


# --- writers ---------------------------------------------------------------

def hourly_demand(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly demand written as CSV with a header (replacing earlier output),
    returned as written."""
    out = out or new_output_dir(spark, "hourly-demand")
    write_csv_report(hourly_demand_table(spark, root), out, header=True, overwrite=True)
    return read_csv_report(spark, out, "service string, year int, slot string, trips bigint", header=True)


def top_dropoff_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top drop-off zones written as headerless CSV, one folder per (service,
    year, day type), rows in rank order; fails if ``out`` exists."""
    out = out or new_output_dir(spark, "top-dropoff-zones")
    top = top_dropoff_zones_table(spark, root)
    groups = ["service", "year", "day_type"]
    ordered = top.repartition(*groups).sortWithinPartitions(*groups, "rank")
    write_csv_report(ordered.select(*groups, "rank", "zone", "trips"), out, header=False, overwrite=False,
                     partition_by=tuple(groups))
    back = read_csv_report(spark, out, "rank int, zone string, trips bigint, service string, year int, "
                           "day_type string", header=False)
    return back.select("service", "year", "day_type", "rank", "zone", "trips")


def sink_csv_plain(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The busiest drop-off zones of street-hail trips in 2019 as headerless
    CSV in rank order; refuses to overwrite ``out``."""
    out = out or new_output_dir(spark, "busiest-green-zones-2019")
    # Filtered before counting, so that the other service and other years' row groups stay unread.
    top = zones.top_dropoff_zones(years(_trips(spark, root), 2019, 2019).where("service = 'green'"))
    rows = (top.where(F.col("day_type") == "all").orderBy("rank").select("zone", "trips"))
    write_csv_report(rows, out, header=False, overwrite=False, single_file=True)
    return read_csv_report(spark, out, "zone string, trips bigint", header=False)


def sink_csv_overwrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ride-hail hourly demand of 2023 as CSV with header 'timestamp,count',
    replacing earlier output at ``out``."""
    out = out or new_output_dir(spark, "hvfhv-hourly-2023")
    demand = temporal.hourly_demand(years(_trips(spark, root), 2023, 2023).where("service = 'hvfhv'"))
    rows = (demand.orderBy(F.col("slot").asc_nulls_first())
            .select(F.col("slot").alias("timestamp"), F.col("trips").alias("count")))
    write_csv_report(rows, out, header=True, overwrite=True, single_file=True)
    return read_csv_report(spark, out, "timestamp string, count bigint", header=True)


def ingest_monthly_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land every published monthly file in the partitioned trip store and
    report the rows stored per manifest file."""
    store = store or new_output_dir(spark, "trip-store")
    sources = load_sources(spark, root)
    land_monthly_files(sources, store)
    return store_coverage(spark, store, sources.files)


def store_trip_facts(spark: SparkSession, root: str, store: str | None = None,
                     services: tuple[str, ...] = ("green", "hvfhv"), first_year: int = 2019,
                     last_year: int = 2022) -> DataFrame:
    """Land all trips in the partitioned store and read the facts of the chosen
    services and file years from it; other partitions are not read."""
    store = store or new_output_dir(spark, "trip-store")
    land_all_trips(load_sources(spark, root), store)
    return (read_trip_facts(spark, store)
            .where(F.col("service").isin(list(services)) & F.col("year").between(first_year, last_year))
            .select(*CANONICAL_COLUMNS, "dropoff_ts", "fare"))


# --- streams ----------------------------------------------------------------

def stream_zone_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running trips per service and drop-off zone over the arriving trip stream."""
    return streams.running_zone_counts(spark, root, out or new_output_dir(spark, "stream-zone-counts"))


def stream_hourly_slot_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running hour-of-day slot demand per service over the arriving trip stream."""
    return streams.running_slot_counts(spark, root, out or new_output_dir(spark, "stream-slot-counts"))


def stream_window_15min(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trips per service, pick-up zone and 15-minute pick-up window over the stream; late rows still count."""
    return streams.window_15min_counts(spark, root, out or new_output_dir(spark, "stream-window-15min"))


def stream_dedupe_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Arriving trip rows with repeated deliveries of identical rows dropped, in canonical columns."""
    return streams.dedupe_stream(spark, root, out or new_output_dir(spark, "stream-dedupe"))


def stream_ingest_trips(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append arriving trip rows to the partitioned store; returns stored rows per service and month."""
    return streams.ingest_stream(spark, root, store or new_output_dir(spark, "stream-store"))


def stream_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate arriving rows; failing ones go to a quarantine with the first rule they break."""
    return streams.quarantine_stream(spark, root, out or new_output_dir(spark, "stream-quarantine"))


# --- networks and models ------------------------------------------------------

def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    s = load_sources(spark, root)
    return network.zone_flow_pagerank(trip_facts(s), s.zones)


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return network.zone_demand_clusters(_trips(spark, root))


def service_choice_model(spark: SparkSession, root: str) -> DataFrame:
    return models.service_choice_model(_trips(spark, root))


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_model(load_sources(spark, root).hvfhv)


def trip_time_model(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_time_model(load_sources(spark, root).hvfhv)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast(_trips(spark, root))


def zone_distance_gap(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_distance_gap(_trips(spark, root))


# --- single steps -----------------------------------------------------------

def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Both street-hail tables read as one list of files, one scan per
    distinct layout, aligned by column name to the current layout."""
    schema = spark.read.parquet(table_path(root, GREEN)).schema
    return read_monthly_files(spark, [table_path(root, GREEN), table_path(root, GREEN_LEGACY)], schema)


def scan_service_year(spark: SparkSession, root: str) -> DataFrame:
    return operations.scan_service_year(_trips(spark, root))


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return operations.select_columns(load_sources(spark, root))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return operations.drop_columns(_green_all(spark, root))


def cast_column(spark: SparkSession, root: str) -> DataFrame:
    return operations.cast_column(load_sources(spark, root))


def distance_km(spark: SparkSession, root: str) -> DataFrame:
    return operations.distance_km(_trips(spark, root))


def filter_outliers(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_outliers(_trips(spark, root))


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_range(_trips(spark, root))


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    return operations.drop_nulls(_trips(spark, root))


def filter_segment(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_segment(_trips(spark, root))


def filter_day_type(spark: SparkSession, root: str) -> DataFrame:
    return operations.filter_day_type(_trips(spark, root))


def weekend_flag(spark: SparkSession, root: str) -> DataFrame:
    return operations.weekend_flag_rows(_trips(spark, root))


def distance_segment(spark: SparkSession, root: str) -> DataFrame:
    return operations.distance_segment(_trips(spark, root))


def hour_slot_label(spark: SparkSession, root: str) -> DataFrame:
    return operations.hour_slot_label(_trips(spark, root))


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    return operations.trim_text(_trips(spark, root))


def split_text(spark: SparkSession, root: str) -> DataFrame:
    return operations.split_text(_trips(spark, root))


def explode_values(spark: SparkSession, root: str) -> DataFrame:
    return operations.explode_values(_trips(spark, root))


def count_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return operations.count_by_zone(_trips(spark, root))


def sort_by_count(spark: SparkSession, root: str) -> DataFrame:
    return operations.sort_by_count(_trips(spark, root))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    return operations.top_k(_trips(spark, root))


def count_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return operations.count_by_slot(_trips(spark, root))


def sort_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return operations.sort_by_slot(_trips(spark, root))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return operations.segment_counts(_trips(spark, root))


def count_mean(spark: SparkSession, root: str) -> DataFrame:
    return operations.count_mean(_trips(spark, root))


def min_max(spark: SparkSession, root: str) -> DataFrame:
    return operations.min_max(_trips(spark, root))


def hourly_preference_by_year(spark: SparkSession, root: str) -> DataFrame:
    return temporal.hourly_preference_by_year(_trips(spark, root))


def zone_pair_distance_profile(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_pair_distance_profile(_trips(spark, root))
