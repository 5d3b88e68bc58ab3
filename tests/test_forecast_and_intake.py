"""Forecasts by calendar days, and intake of broken records. All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tripwise import jobs
from tripwise.plans import models
from tripwise.sources.json_source import read_trip_json

from conftest import duck, rows_of, sql_rows


def test_forecast_divides_by_calendar_days(spark):
    def trip(time: str, file_month: str):
        return ("green", int(file_month[:4]), int(file_month[5:]), datetime.fromisoformat(time), 7,
                f"green_tripdata_{file_month}.parquet")

    trips = spark.createDataFrame([
        trip("2022-12-05 10:00:00", "2022-12"), trip("2022-12-26 10:59:59", "2022-12"), trip("2022-12-26 10:00:00", "2022-12"),
        trip("2012-12-24 10:00:00", "2022-12"),         # a wrong device date
        trip("2023-01-31 10:30:00", "2023-02"),         # late, in the file of the next month
        trip("2023-01-03 10:30:00", "2023-01"),
    ], "service string, year int, month int, pickup_ts timestamp_ntz, dropoff_zone bigint, source_file string")
    rows = {(r.year, r.month): r for r in models.demand_forecast(trips).collect()}
    assert sorted(rows) == [(2023, m) for m in range(1, 13)]
    # 2022 had 52 Mondays; January 2023 has five in 31 days, February four in 28.
    assert rows[2023, 1].forecast_trips == pytest.approx(3 / 52 * 5 / 31)
    assert rows[2023, 2].forecast_trips == pytest.approx(3 / 52 * 4 / 28)
    assert rows[2023, 1].actual_trips == pytest.approx(2 / 31)
    assert rows[2023, 2].actual_trips == 0 and rows[2023, 3].actual_trips is None


def test_every_json_line_is_a_trip_or_a_reported_error(spark, tmp_path):
    lines = [json.dumps({"service": "green", "year": 2020, "distance_mi": 1.5}), '{"service": "green", "year": ',
             json.dumps({"service": "hvfhv", "year": "soon"}), "no record", "{}"]
    (tmp_path / "trips.json").write_text("\n".join(lines))
    rows = read_trip_json(spark, str(tmp_path)).collect()
    assert len(rows) == len(lines)
    assert sorted(r.malformed_line for r in rows if r.malformed_line) == sorted(lines[1:4])
    assert [(r.year, r.distance_mi) for r in rows if r.service == "green" and not r.malformed_line] == [(2020, 1.5)]


def test_ready_and_refused_trips_are_all_trips(spark, sf0001, out_dir):
    ready = jobs.analysis_ready_trips(spark, sf0001, out_dir)
    refused = spark.read.parquet(f"{out_dir}/refused")
    (total,), = sql_rows(duck(sf0001), "select (select count(*) from green_trips) + (select count(*) from green_trips_legacy)"
                                       " + (select count(*) from hvfhv_trips)")[1]
    assert ready.count() + refused.count() == total
    assert refused.where("reason is null").count() == 0
    assert rows_of(ready) == rows_of(jobs.analysis_ready_trips(spark, sf0001))
