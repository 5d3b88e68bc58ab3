"""Writers refuse or replace as promised; landing and streams survive a stop
and restart without losing or doubling rows."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tripwise import jobs
from tripwise.sinks.store import land_monthly_files, read_store, store_coverage
from tripwise.sources.tables import load_sources
from tripwise.streaming import jobs as streams

from conftest import rows_of, ts



def _listing(path):
    return sorted((os.path.relpath(os.path.join(d, f), path), os.path.getsize(os.path.join(d, f)))
                  for d, _, fs in os.walk(path) for f in fs)


def test_plain_csv_refuses_to_overwrite(spark, sf0001, out_dir):
    first = jobs.sink_csv_plain(spark, sf0001, out_dir).collect()
    before = _listing(out_dir)
    with pytest.raises(AnalysisException):
        jobs.sink_csv_plain(spark, sf0001, out_dir)
    assert _listing(out_dir) == before
    assert len(first) == 20
    lines = open(next(os.path.join(out_dir, f) for f in os.listdir(out_dir) if f.endswith(".csv"))).read().splitlines()
    trips = [int(x.split(",")[1]) for x in lines]
    assert trips == sorted(trips, reverse=True) and "," in lines[0] and not lines[0].startswith("zone")


def test_overwrite_csv_replaces(spark, sf0001, out_dir):
    a = jobs.sink_csv_overwrite(spark, sf0001, out_dir).collect()
    b = jobs.sink_csv_overwrite(spark, sf0001, out_dir).collect()
    assert sorted(a) == sorted(b)
    part = next(os.path.join(out_dir, f) for f in os.listdir(out_dir) if f.endswith(".csv"))
    assert open(part).readline().strip() == "timestamp,count"


def test_top_zones_written_per_group(spark, sf0001, out_dir):
    got = jobs.top_dropoff_zones(spark, sf0001, out_dir)
    assert got.count() == jobs.top_dropoff_zones_table(spark, sf0001).count()
    assert os.path.isdir(os.path.join(out_dir, "service=green", "year=2019", "day_type=all"))
    with pytest.raises(AnalysisException):
        jobs.top_dropoff_zones(spark, sf0001, out_dir)


def test_landing_resumes_and_replaces_months(spark, sf0001):
    sources = load_sources(spark, sf0001)
    full = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "store")
    land_monthly_files(sources, full, batch_size=40)
    expected = sorted(store_coverage(spark, full, sources.files).collect())

    stopped = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "store")
    landed = land_monthly_files(sources, stopped, batch_size=40, max_batches=1)
    assert len(landed) == 40
    land_monthly_files(sources, stopped, batch_size=40)
    assert sorted(store_coverage(spark, stopped, sources.files).collect()) == expected

    month = "green_tripdata_2019-03.parquet"
    land_monthly_files(sources, stopped, file_names=[month])
    assert sorted(store_coverage(spark, stopped, sources.files).collect()) == expected
    stored = read_store(spark, stopped)
    assert stored.count() == read_store(spark, full).count()
    assert stored.where((F.col("service") == "green") & (F.col("year") == 2019)).select("month").distinct().count() == 12


def test_landing_again_empties_months_without_rows(spark, sf0001):
    target, frames = _split_tables(spark, sf0001)
    month = "green_tripdata_2020-03.parquet"
    for n, df in frames.items():
        df.where(F.col("source_file") != month).write.parquet(os.path.join(target, f"{n}.parquet"))
    emptied = jobs.canonical_trips(spark, target).count()
    assert emptied < jobs.canonical_trips(spark, sf0001).count()

    def march(store):
        return read_store(spark, store).where("service = 'green' and year = 2020 and month = 3").count()

    store = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "store")
    land_monthly_files(load_sources(spark, sf0001), store, file_names=[month])
    assert march(store) > 0
    land_monthly_files(load_sources(spark, target), store, file_names=[month])
    assert march(store) == 0

    store = os.path.join(tempfile.mkdtemp(prefix="tripwise-test-"), "store")
    first = jobs.store_trip_facts(spark, sf0001, store, services=("green",), first_year=2020, last_year=2020)
    assert re.search(r"PartitionFilters: \[[^\]]*year", first._jdf.queryExecution().toString())
    assert march(store) > 0
    jobs.store_trip_facts(spark, target, store)
    assert march(store) == 0 and read_store(spark, store).count() == emptied


def _split_tables(spark, root):
    """A new data folder with the lookups copied; trip tables are written later."""
    target = tempfile.mkdtemp(prefix="tripwise-stream-src-")
    names = ["green_trips", "green_trips_legacy", "hvfhv_trips"]
    frames = {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in names}
    for t in ("taxi_zones", "fhv_bases", "trip_files"):
        spark.read.parquet(os.path.join(root, f"{t}.parquet")).write.parquet(os.path.join(target, f"{t}.parquet"))
    return target, frames


def test_streams_resume_without_loss_or_doubling(spark, sf0001):
    target, frames = _split_tables(spark, sf0001)
    halves = {}
    for n, df in frames.items():
        w = df.withColumn("_i", F.monotonically_increasing_id())
        cut = w.count() // 2
        halves[n] = (w.orderBy("_i").limit(cut).drop("_i"), w.orderBy("_i").offset(cut).drop("_i"))
    for n, (first, _) in halves.items():
        first.coalesce(1).write.parquet(os.path.join(target, f"{n}.parquet"))
    out = tempfile.mkdtemp(prefix="tripwise-stream-out-")
    streams.running_zone_counts(spark, target, os.path.join(out, "zones"))
    streams.ingest_stream(spark, target, os.path.join(out, "store"))
    streams.quarantine_stream(spark, target, os.path.join(out, "quarantine"))
    streams.dedupe_stream(spark, target, os.path.join(out, "dedupe"))
    for n, (_, second) in halves.items():
        second.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{n}.parquet"))
    zones = streams.running_zone_counts(spark, target, os.path.join(out, "zones"))
    stored = streams.ingest_stream(spark, target, os.path.join(out, "store"))
    quarantine = streams.quarantine_stream(spark, target, os.path.join(out, "quarantine"))
    deduped = streams.dedupe_stream(spark, target, os.path.join(out, "dedupe"))

    batch_zone = jobs.stream_zone_counts(spark, sf0001)
    assert sorted(zones.collect()) == sorted(batch_zone.collect())
    assert sorted(stored.collect()) == sorted(jobs.stream_ingest_trips(spark, sf0001).collect())
    assert sorted(quarantine.collect()) == sorted(jobs.stream_quarantine(spark, sf0001).collect())
    assert rows_of(deduped) == rows_of(jobs.dedupe_trips(spark, sf0001).drop("copies"))


def test_stream_window_counts_late_rows(spark, sf0001):
    got = jobs.stream_window_15min(spark, sf0001)
    facts = jobs.canonical_trips(spark, sf0001).where("pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL")
    assert got.agg(F.sum("trips")).first()[0] == facts.count()
    assert got.where(F.minute("window_start") % 15 != 0).count() == 0


def test_dedupe_stream_takes_files_in_any_order(spark, sf0001):
    target, frames = _split_tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="tripwise-stream-out-")
    halves = {}
    for n, df in frames.items():
        w = df.withColumn("_i", F.monotonically_increasing_id())
        cut = w.count() // 2
        halves[n] = (w.orderBy("_i").limit(cut).drop("_i"), w.orderBy("_i").offset(cut).drop("_i"))
    for n, (_, later) in halves.items():
        later.coalesce(1).write.parquet(os.path.join(target, f"{n}.parquet"))
    streams.dedupe_stream(spark, target, out)
    for n, (earlier, _) in halves.items():
        earlier.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{n}.parquet"))
    deduped = streams.dedupe_stream(spark, target, out)
    assert rows_of(deduped) == rows_of(jobs.dedupe_trips(spark, sf0001).drop("copies"))


def test_stream_window_counts_rows_of_a_window_once_over_many_batches(spark, sf0001):
    target, frames = _split_tables(spark, sf0001)
    for n, df in frames.items():
        df.repartition(2).write.parquet(os.path.join(target, f"{n}.parquet"))     # every window is in both files
    got = streams.window_15min_counts(spark, target, tempfile.mkdtemp(prefix="tripwise-stream-out-"), 1)
    assert rows_of(got) == rows_of(jobs.stream_window_15min(spark, sf0001))


def test_files_of_one_month_land_together(spark, tiny, out_dir):
    # Made-up names: the second delivery of a month comes in a file of its own.
    names = ["green_tripdata_2020-01.parquet", "green_tripdata_2020-02.parquet", "late/green_tripdata_2020-01.parquet"]
    at = ts("2020-01-05")
    root = tiny.build_with_files(
        [{"source_file": n, "lpep_pickup_datetime": at, "lpep_dropoff_datetime": at, "PULocationID": 1} for n in names],
        [{"file_name": n, "service": "green", "year": 2020, "month": int(n[-10:-8])} for n in names])
    sources = load_sources(spark, root)
    assert land_monthly_files(sources, out_dir, batch_size=1) == [names[0], names[2], names[1]]
    assert land_monthly_files(sources, out_dir) == []
    assert land_monthly_files(sources, out_dir, [names[2]]) == [names[0], names[2]]
    assert sorted(r.source_file for r in read_store(spark, out_dir).collect()) == names


def test_accepted_trips_lie_in_one_folder_per_table(spark, tiny, out_dir):
    trip = {"source_file": "green_tripdata_2020-01.parquet", "lpep_pickup_datetime": ts("2020-01-05 10:00"), "DOLocationID": 7,
            "lpep_dropoff_datetime": ts("2020-01-05 10:20"), "trip_distance": 2.0}
    quarantine = jobs.quarantine_bad_trips(spark, tiny.build(green=[trip, trip, trip | {"trip_distance": None}]), out_dir)
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_distance", "repeat"]
    accepted = spark.read.parquet(os.path.join(out_dir, "accepted"))
    assert [(r.table, r.trip_distance) for r in accepted.collect()] == [("green_trips", 2.0)]
    # Tables without accepted trips can be read too.
    assert spark.read.parquet(os.path.join(out_dir, "accepted", "table=hvfhv_trips")).count() == 0
