"""Samples, models and physical plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.plans import loading
from tripwise.plans import models
from tripwise.sources.tables import load_sources
from tripwise.sources.trips import TRIP_FACTS_SQL, trip_facts

from conftest import duck, rows_of


def _bound(n, fraction=0.08):
    return 4 * math.sqrt(fraction * (1 - fraction) * n) + 1


def test_sample_rows_repeatable_across_splits(spark, sf001):
    a = rows_of(jobs.sample_rows(spark, sf001))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = rows_of(jobs.sample_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert a == b
    totals = dict(duck(sf001).execute(TRIP_FACTS_SQL + "SELECT service, COUNT(*) FROM trips GROUP BY 1").fetchall())
    for service, n in totals.items():
        kept = sum(1 for r in a if r[0] == service)
        assert abs(kept - 0.08 * n) <= _bound(n)


def test_sample_does_not_depend_on_the_files(spark, sf001):
    trips = jobs.canonical_trips(spark, sf001)
    assert rows_of(loading.sample_rows(trips)) == rows_of(loading.sample_rows(trips.repartition(13)))


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = jobs.load_years(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(source_file,2019-)" in plan


def test_sampled_histogram_bounds(spark, sf001):
    rows = jobs.sampled_distance_histogram(spark, sf001).collect()
    exact = dict((s, (n, lo, hi)) for s, n, lo, hi in duck(sf001).execute(TRIP_FACTS_SQL + """
        SELECT service, COUNT(*), MIN(km), MAX(km) FROM trips
        WHERE year BETWEEN 2019 AND 2022 AND clean AND km <= 50 GROUP BY 1""").fetchall())
    for service, (n, lo, hi) in exact.items():
        mine = sorted((r for r in rows if r.service == service), key=lambda r: r.bin)
        assert len(mine) == 50
        assert mine[0].low_km >= lo - 1e-9 and mine[-1].high_km <= hi + 1e-9
        assert abs(sum(r.trips for r in mine) - 0.08 * n) <= _bound(n)


def test_service_choice_beats_constant_share(spark, sf001):
    trips = trip_facts(load_sources(spark, sf001))
    pred = models.service_choice_model(trips)
    assert pred.where((F.col("p_hvfhv") < 0) | (F.col("p_hvfhv") > 1)).count() == 0
    r = models.choice_log_loss(trips, pred).first()
    assert r.trips > 0 and r.model_log_loss <= r.baseline_log_loss


def test_clusters_and_pagerank(spark, sf001):
    clusters = jobs.zone_demand_clusters(spark, sf001).collect()
    assert {r.cluster for r in clusters} <= set(range(8)) and len({r.zone for r in clusters}) == len(clusters)
    ranks = jobs.zone_flow_pagerank(spark, sf001).collect()
    assert len(ranks) == 265 and sum(r.pagerank for r in ranks) == pytest.approx(1.0)


def test_regression_models_report_errors(spark, sf001):
    for job in (jobs.fare_model, jobs.trip_time_model):
        rows = models.monthly_errors(job(spark, sf001)).collect()
        assert rows and all(r.rmse >= 0 and r.year >= 2023 for r in rows)


def test_forecast_covers_future_months(spark, sf001):
    f = jobs.demand_forecast(spark, sf001)
    assert f.where("year < 2023").count() == 0
    assert f.where("forecast_trips < 0").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hourly_demand_table(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    hvfhv = [s for s in schemas if "request_datetime" in s]
    assert hvfhv and all("trip_miles" not in s and "base_passenger_fare" not in s for s in schemas)


def test_no_python_in_hot_paths(spark, sf001):
    for job in (jobs.hourly_demand_table, jobs.top_dropoff_zones_table, jobs.distance_profile,
                jobs.quality_report_by_file, jobs.distance_histogram):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_limits_before_the_final_sort(spark, sf001):
    df = jobs.top_dropoff_zones_table(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lookups_are_broadcast(spark, sf001):
    df = jobs.borough_flow_matrix(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
