"""Queries without a SQL form, checked on real data against brute-force
versions (NumPy over rows read with DuckDB) or held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from tripwise import jobs
from tripwise.plans import models
from tripwise.sources.trips import TRIP_FACTS_SQL

from conftest import duck, rows_of


def test_trim_query_matches_numpy(spark, sf001):
    con = duck(sf001)
    got = {r.service: r for r in jobs.iterative_distance_trim(spark, sf001).collect()}
    for service in ("green", "hvfhv"):
        cur = np.array([x[0] for x in con.execute(TRIP_FACTS_SQL + f"""
            SELECT km FROM trips WHERE clean AND year BETWEEN 2019 AND 2022 AND service = '{service}'""").fetchall()])
        rounds = 0
        while True:
            m, s = cur.mean(), cur.std()
            keep = cur[np.abs(cur - m) <= 3 * s]
            if len(keep) == len(cur):
                break
            cur, rounds = keep, rounds + 1
        r = got[service]
        assert (r.rounds, r.kept) == (rounds, len(cur))
        assert r.mean_km == pytest.approx(cur.mean(), rel=1e-9)
        assert (r.low_km, r.high_km) == (cur.min(), cur.max())


def test_pagerank_query_matches_numpy(spark, sf001):
    con = duck(sf001)
    ids = [x[0] for x in con.execute("SELECT LocationID FROM taxi_zones ORDER BY 1").fetchall()]
    pos = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for a, b, w in con.execute(TRIP_FACTS_SQL + """
            SELECT pickup_zone, dropoff_zone, COUNT(*) FROM trips
            WHERE pickup_zone IN (SELECT LocationID FROM taxi_zones)
              AND dropoff_zone IN (SELECT LocationID FROM taxi_zones) GROUP BY ALL""").fetchall():
        m[pos[a], pos[b]] += w
    out = m.sum(axis=1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = {row.zone: row.pagerank for row in jobs.zone_flow_pagerank(spark, sf001).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    for z, i in pos.items():
        assert got[z] == pytest.approx(r[i], abs=1e-8)


def test_preview_rows_are_input_rows(spark, sf001):
    preview = rows_of(jobs.preview_rows(spark, sf001))
    everything = rows_of(jobs.canonical_trips(spark, sf001))
    assert len(preview) == 20
    pool = list(everything)
    for row in preview:
        pool.remove(row)


def test_regressions_beat_the_training_mean(spark, sf001):
    con = duck(sf001)
    for job, label, longest in ((jobs.fare_model, "base_passenger_fare", "trip_time"), (jobs.trip_time_model, "trip_time", 86_400)):
        train_mean = con.execute(f"""
            SELECT AVG({label}) FROM hvfhv_trips
            WHERE TRY_CAST(regexp_extract(source_file, '(\\d{{4}})-', 1) AS INTEGER) <= 2022
              AND trip_miles > 0 AND trip_miles * 1.60934 <= 500 AND trip_time > 0""").fetchone()[0]
        rows = models.monthly_errors(job(spark, sf001)).collect()
        model_mse = sum(r.rmse ** 2 * r.trips for r in rows) / sum(r.trips for r in rows)
        test = con.execute(f"""
            SELECT AVG(({label} - {train_mean}) ^ 2) FROM hvfhv_trips
            WHERE TRY_CAST(regexp_extract(source_file, '(\\d{{4}})-', 1) AS INTEGER) > 2022
              AND trip_miles > 0 AND trip_miles * 1.60934 <= 500 AND trip_time > 0""").fetchone()[0]
        assert model_mse < test
        assert sum(r.trips for r in rows) == con.execute(f"""
            SELECT COUNT(*) FROM hvfhv_trips
            WHERE TRY_CAST(regexp_extract(source_file, '(\\d{{4}})-', 1) AS INTEGER) > 2022 AND NOT isnan({label})
              AND request_datetime IS NOT NULL AND trip_miles > 0 AND trip_miles * 1.60934 <= 500
              AND trip_time BETWEEN 1 AND {longest}""").fetchone()[0]


def test_forecast_beats_zero(spark, sf001):
    rows = [r for r in jobs.demand_forecast(spark, sf001).collect() if r.actual_trips is not None]
    # The forecast is a mean, so it is judged on squared error; counts this
    # sparse make a zero forecast hard to beat on absolute error.
    mse = np.mean([(r.forecast_trips - r.actual_trips) ** 2 for r in rows])
    zero = np.mean([r.actual_trips ** 2 for r in rows])
    assert mse < zero
