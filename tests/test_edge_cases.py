"""Boundary rows: day boundaries, exact segment thresholds, a time in the
spring-forward gap, NULL and NaN distances, ties between zones.

All trip rows here are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.functions import hour_slot, is_clean_km, segment
from tripwise.plans.distance import with_distance
from tripwise.sources.tables import load_sources
from tripwise.sources.trips import trip_facts

from conftest import ts

GREEN = [
    dict(lpep_pickup_datetime=ts("2019-01-04 23:59:59"), lpep_dropoff_datetime=ts("2019-01-05 00:10:00"),
         DOLocationID=74, PULocationID=1, trip_distance=1.0, source_file="green_tripdata_2019-01.parquet"),
    dict(lpep_pickup_datetime=ts("2019-01-05 00:00:00"), lpep_dropoff_datetime=ts("2019-01-05 00:10:00"),
         DOLocationID=74, PULocationID=1, trip_distance=3.106863683249034, source_file="green_tripdata_2019-01.parquet"),
    dict(lpep_pickup_datetime=ts("2019-01-06 23:59:59"), lpep_dropoff_datetime=ts("2019-01-07 00:20:00"),
         DOLocationID=42, PULocationID=1, trip_distance=9.320591049747101, source_file="green_tripdata_2019-01.parquet"),
    dict(lpep_pickup_datetime=ts("2019-01-07 00:00:00"), lpep_dropoff_datetime=ts("2019-01-07 00:20:00"),
         DOLocationID=42, PULocationID=1, trip_distance=9.33, source_file="green_tripdata_2019-01.parquet"),
    dict(lpep_pickup_datetime=ts("2019-03-10 02:30:00"), lpep_dropoff_datetime=ts("2019-03-10 03:40:00"),
         DOLocationID=41, PULocationID=1, trip_distance=0.0, source_file="green_tripdata_2019-03.parquet"),
    dict(lpep_pickup_datetime=None, lpep_dropoff_datetime=None, DOLocationID=None, PULocationID=1,
         trip_distance=None, source_file="green_tripdata_2019-03.parquet"),
    dict(lpep_pickup_datetime=ts("2019-02-01 10:00:00"), lpep_dropoff_datetime=ts("2019-02-01 10:05:00"),
         DOLocationID=100, PULocationID=1, trip_distance=2.0, source_file="green_tripdata_2019-02.parquet"),
    dict(lpep_pickup_datetime=ts("2019-02-01 10:00:00"), lpep_dropoff_datetime=ts("2019-02-01 10:05:00"),
         DOLocationID=100, PULocationID=1, trip_distance=2.0, source_file="green_tripdata_2019-02.parquet"),
]
HVFHV = [
    dict(pickup_datetime=ts("2020-02-29 00:03:00"), request_datetime=ts("2020-02-28 23:58:00"),
         dropoff_datetime=ts("2020-02-29 06:00:00"), DOLocationID=7, PULocationID=2, trip_miles=310.0,
         hvfhs_license_num="HV0003", dispatching_base_num="B00001", source_file="fhvhv_tripdata_2020-02.parquet"),
    dict(pickup_datetime=ts("2021-06-15 12:05:00"), request_datetime=ts("2021-06-15 12:00:00"),
         dropoff_datetime=ts("2021-06-15 20:00:00"), DOLocationID=7, PULocationID=2, trip_miles=400.0,
         hvfhs_license_num="HV0003", dispatching_base_num="B00001", source_file="fhvhv_tripdata_2021-06.parquet"),
    dict(pickup_datetime=ts("2022-12-31 18:05:00"), request_datetime=ts("2022-12-31 17:59:59"),
         dropoff_datetime=ts("2022-12-31 23:00:00"), DOLocationID=138, PULocationID=2, trip_miles=501.0,
         hvfhs_license_num="HV0003", dispatching_base_num="B00001", source_file="fhvhv_tripdata_2022-12.parquet"),
    dict(pickup_datetime=ts("2023-01-01 09:05:00"), request_datetime=ts("2023-01-01 09:00:00"),
         dropoff_datetime=ts("2023-01-01 09:30:00"), DOLocationID=138, PULocationID=2, trip_miles=-1.0,
         hvfhs_license_num="HV0003", dispatching_base_num="B00001", source_file="fhvhv_tripdata_2023-01.parquet"),
    dict(pickup_datetime=ts("2021-06-15 08:00:00"), request_datetime=None,
         dropoff_datetime=ts("2021-06-15 08:30:00"), DOLocationID=61, PULocationID=2, trip_miles=math.nan,
         hvfhs_license_num="HV0003", dispatching_base_num="B00001", source_file="fhvhv_tripdata_2021-06.parquet"),
]


@pytest.fixture(scope="module")
def edge_root(spark, sf0001):
    from conftest import TinyTables
    return TinyTables(spark, sf0001).build(green=GREEN, hvfhv=HVFHV)


def test_row_level_rules(spark, edge_root):
    facts = with_distance(trip_facts(load_sources(spark, edge_root)))
    got = {(r.service, str(r.pickup_ts)): r for r in facts.select(
        "service", "pickup_ts", "segment", F.hour("slot_ts").alias("hour"),
        F.dayofweek("pickup_ts").isin(1, 7).cast("int").alias("weekend")).collect()}
    expect = {
        ("green", "2019-01-04 23:59:59"): (0, 23, "short"),
        ("green", "2019-01-05 00:00:00"): (1, 0, "medium"),
        ("green", "2019-01-06 23:59:59"): (1, 23, "medium"),
        ("green", "2019-01-07 00:00:00"): (0, 0, "long"),
        ("green", "2019-03-10 02:30:00"): (1, 2, None),
        ("green", "None"): (None, None, None),
        ("hvfhv", "2020-02-29 00:03:00"): (1, 23, "long"),
        ("hvfhv", "2021-06-15 12:05:00"): (0, 12, None),
        ("hvfhv", "2022-12-31 18:05:00"): (1, 17, None),
        ("hvfhv", "2023-01-01 09:05:00"): (1, 9, None),
        ("hvfhv", "2021-06-15 08:00:00"): (0, None, None),
    }
    for key, (weekend, hour, seg) in expect.items():
        r = got[key]
        assert (r.weekend, r.hour, r.segment) == (weekend, hour, seg), key


def test_closed_upper_bound_in_km(spark):
    row = spark.range(1).select(is_clean_km(F.lit(500.0)).alias("at"), is_clean_km(F.lit(500.0000001)).alias("above"),
                                is_clean_km(F.lit(0.0)).alias("zero"), segment(F.lit(5.0)).alias("s5"),
                                segment(F.lit(15.0)).alias("s15"), segment(F.lit(4.999)).alias("s4")).first()
    assert (row.at, row.above, row.zero) == (True, False, False)
    assert (row.s5, row.s15, row.s4) == ("medium", "medium", "short")


def test_slot_ignores_session_time_zone(spark, edge_root):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        slots = {(r.service, r.year, r.slot): r.trips for r in jobs.hourly_demand_table(spark, edge_root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert slots[("green", 2019, "02:00:00 - 02:59:59")] == 1
    assert slots[("green", 2019, None)] == 1
    assert slots[("hvfhv", 2020, "23:00:00 - 23:59:59")] == 1
    assert slots[("hvfhv", 2021, None)] == 1


def test_top_zone_ties_break_on_zone_string(spark, edge_root):
    rows = (jobs.top_dropoff_zones_table(spark, edge_root)
            .where("service = 'green' AND day_type = 'all'").orderBy("rank").collect())
    assert [(r.zone, r.trips) for r in rows] == [("100", 2), ("42", 2), ("74", 2), ("41", 1)]


def test_null_and_nan_counts(spark, edge_root):
    got = {r.service: r for r in jobs.null_counts(spark, edge_root).collect()}
    assert (got["green"].rows, got["green"].null_distance, got["green"].not_positive) == (8, 1, 1)
    assert (got["hvfhv"].nan_distance, got["hvfhv"].above_cap, got["hvfhv"].not_positive) == (1, 2, 1)
    assert got["hvfhv"].null_slot_time == 1 and got["green"].null_dropoff_zone == 1


def test_profile_counts_nulls_before_cleaning(spark, edge_root):
    got = {r.service: r for r in jobs.distance_profile(spark, edge_root).collect()}
    g = got["green"]
    assert (g.total_trips, g.null_distance, g.cleaned_trips) == (8, 1, 6)
    assert (g.short_trips, g.medium_trips, g.long_trips) == (3, 2, 1)
    h = got["hvfhv"]
    assert (h.total_trips, h.cleaned_trips, h.long_trips) == (4, 1, 1)


def test_segment_shares_keep_empty_segments(spark, edge_root):
    got = {(r.service, r.segment): (r.trips, r.percent) for r in jobs.segment_shares(spark, edge_root).collect()}
    assert got[("hvfhv", "short")] == (0, 0.0)
    assert got[("hvfhv", "long")] == (1, 100.0)
    assert sum(v[0] for k, v in got.items() if k[0] == "green") == 6


def test_slot_label_null_time(spark):
    row = spark.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS t, TIMESTAMP_NTZ'2019-01-01 07:15:00' AS u").select(
        hour_slot("t").alias("a"), hour_slot("u").alias("b")).first()
    assert row.a is None and row.b == "07:00:00 - 07:59:59"


def test_zone_keys_from_text_lists(spark):
    from tripwise.functions import zone_key
    df = spark.createDataFrame([(" 7 ",), ("1, 2",), ("",), (None,), ("3,3",)], "z string")
    got = sorted(r.k for r in df.select(zone_key(df, "z").alias("k")).collect())
    assert got == sorted(["7", "1", " 2", "", "3", "3"])
    ints = spark.createDataFrame([(74,), (None,)], "z long")
    assert [r.k for r in ints.select(zone_key(ints, "z").alias("k")).collect()] == ["74", None]


def test_monthly_files_with_drifting_types(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tripwise.sources.files import read_monthly_files
    # Made-up monthly files whose fee column changes type between months.
    base = {"VendorID": pa.array([1, 2], pa.int64()), "mta_tax": pa.array([0.5, 0.5]),
            "improvement_surcharge": pa.array([0.3, 0.3])}
    variants = {"2019-01": pa.array([1.5, None], pa.float64()), "2019-02": pa.array([2, None], pa.int32()),
                "2019-03": pa.array([3, None], pa.int64()), "2019-04": pa.array([None, None], pa.null())}
    paths = []
    for month, fee in variants.items():
        cols = dict(base, ehail_fee=fee)
        if month == "2019-03":
            cols = {"VendorID": cols["VendorID"], "improvement_surcharge": cols["improvement_surcharge"],
                    "mta_tax": cols["mta_tax"], "ehail_fee": fee}
        path = str(tmp_path / f"green_tripdata_{month}.parquet")
        pq.write_table(pa.table(cols), path)
        paths.append(path)
    df = read_monthly_files(spark, paths)
    assert dict(df.dtypes)["ehail_fee"] == "double"
    rows = df.collect()
    assert len(rows) == 8
    assert sorted(r.ehail_fee for r in rows if r.ehail_fee is not None) == [1.5, 2.0, 3.0]
    assert {r.mta_tax for r in rows} == {0.5} and {r.improvement_surcharge for r in rows} == {0.3}


def test_store_facts_equal_raw_facts(spark, sf0001, tmp_path):
    from tripwise.plans import distance, temporal
    from tripwise.sinks.store import land_monthly_files, read_service_year, store_trip_facts
    sources = load_sources(spark, sf0001)
    store = str(tmp_path / "store")
    land_monthly_files(sources, store)
    from_store = store_trip_facts(spark, store)
    raw = trip_facts(sources)
    landed = raw.join(sources.files.select(F.col("file_name").alias("source_file")).distinct(), "source_file",
                      "left_semi")
    for plan in (temporal.hourly_demand, distance.null_counts, distance.segment_shares):
        assert sorted(plan(from_store).collect()) == sorted(plan(landed).collect())
    assert read_service_year(spark, store, "green", 2019).count() == landed.where(
        "service = 'green' AND year = 2019").count()
