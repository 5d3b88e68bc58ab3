"""Laws that hold for any input, checked on random small trip tables with
NULLs, NaN, negative and huge distances, repeated rows and odd file names.

All rows are made up by the test."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.sources.tables import load_sources
from tripwise.sources.trips import trip_facts

from conftest import TinyTables

BASE = datetime(2019, 1, 1)
distances = st.one_of(st.none(), st.just(math.nan), st.just(0.0), st.just(-1.0),
                      st.floats(min_value=0.01, max_value=400.0), st.just(3.106863683249034))
times = st.one_of(st.none(), st.integers(0, 5 * 365 * 24 * 3600).map(lambda s: BASE + timedelta(seconds=s)))
zones = st.one_of(st.none(), st.integers(1, 270))
files = st.sampled_from(["2019-01", "2019-12", "2020-06", "2022-03", "2023-10"])


@st.composite
def green_row(draw):
    pickup = draw(times)
    return dict(VendorID=1, lpep_pickup_datetime=pickup or BASE,
                lpep_dropoff_datetime=(pickup or BASE) + timedelta(minutes=draw(st.integers(-5, 90))),
                PULocationID=draw(st.integers(1, 270)), DOLocationID=draw(zones), trip_distance=draw(distances),
                fare_amount=10.0, total_amount=12.0, source_file=f"green_tripdata_{draw(files)}.parquet")


@st.composite
def hvfhv_row(draw):
    pickup = draw(times) or BASE
    request = draw(st.one_of(st.none(), st.just(pickup - timedelta(minutes=3))))
    return dict(hvfhs_license_num="HV0003", dispatching_base_num="B00001", request_datetime=request,
                pickup_datetime=pickup, dropoff_datetime=pickup + timedelta(minutes=draw(st.integers(-5, 90))),
                PULocationID=draw(st.integers(1, 270)), DOLocationID=draw(st.integers(1, 270)),
                trip_miles=draw(distances), source_file=f"fhvhv_tripdata_{draw(files)}.parquet")


tables = st.tuples(st.lists(green_row(), min_size=1, max_size=12), st.lists(hvfhv_row(), min_size=1, max_size=12),
                   st.integers(0, 3))


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(data=tables)
def test_laws(spark, sf0001, data):
    green, hvfhv, repeats = data
    green = green + green[:repeats]
    root = TinyTables(spark, sf0001).build(green=green, hvfhv=hvfhv)
    facts = trip_facts(load_sources(spark, root))
    rows = {(r.service, r.year): r.n for r in facts.groupBy("service", "year").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_service = {}
    for (s, _), n in rows.items():
        per_service[s] = per_service.get(s, 0) + n

    slots = {}
    for r in jobs.hourly_demand_table(spark, root).collect():
        slots[(r.service, r.year)] = slots.get((r.service, r.year), 0) + r.trips
    assert slots == rows

    usage = {}
    for r in jobs.day_type_usage(spark, root).collect():
        usage[(r.service, r.year)] = usage.get((r.service, r.year), 0) + r.trips
    assert usage == {k: v for k, v in rows.items() if 2019 <= k[1] <= 2022}

    for r in jobs.null_counts(spark, root).collect():
        cleaned = r.rows - r.null_distance - r.nan_distance - r.not_positive - r.above_cap
        clean_n = jobs.canonical_trips(spark, root).where(
            (F.col("service") == r.service) & (F.col("distance_mi") * 1.60934 > 0)
            & (F.col("distance_mi") * 1.60934 <= 500) & ~F.isnan("distance_mi")).count()
        assert cleaned == clean_n

    for r in jobs.distance_profile(spark, root).collect():
        assert r.short_trips + r.medium_trips + r.long_trips == r.cleaned_trips

    zones_all = {}
    zones_split = {}
    for r in jobs.top_dropoff_zones_table(spark, root).collect():
        target = zones_all if r.day_type == "all" else zones_split
        key = (r.service, r.year, r.zone)
        target[key] = target.get(key, 0) + r.trips
    for key, n in zones_split.items():
        assert zones_all[key] >= n

    flows = {}
    for r in jobs.borough_flow_matrix(spark, root).collect():
        flows[(r.service, r.year)] = flows.get((r.service, r.year), 0) + r.trips
    assert flows == rows

    copies = {}
    for r in jobs.dedupe_trips(spark, root).collect():
        copies[r.service] = copies.get(r.service, 0) + r.copies
    assert copies == per_service

    quarantined = jobs.quarantine_bad_trips(spark, root).count()
    accepted = quarantine_accepted_rows(spark, root)
    assert accepted + quarantined == sum(per_service.values())

    bins = {r.service: 0 for r in jobs.distance_histogram(spark, root).collect()}
    for r in jobs.distance_histogram(spark, root).collect():
        bins[r.service] += r.trips
    expected = {}
    for r in facts.where((F.col("year") >= 2019) & (F.col("year") <= 2022)).collect():
        d = r.distance_mi
        if d is not None and not math.isnan(d) and 0 < d * 1.60934 <= 50:
            expected[r.service] = expected.get(r.service, 0) + 1
    assert bins == expected


def quarantine_accepted_rows(spark, root) -> int:
    from tripwise.plans.quality import checked_rows
    checked = checked_rows(load_sources(spark, root))
    return checked.where(F.col("reason").isNull()).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from conftest import rows_of
    queries = (jobs.top_dropoff_zones_table, jobs.hourly_demand_table, jobs.distance_histogram,
               jobs.quality_report_by_file, jobs.dedupe_trips, jobs.segment_shares)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = [rows_of(q(spark, sf001)) for q in queries]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        second = [rows_of(q(spark, sf001)) for q in queries]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert first == second
