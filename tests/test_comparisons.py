"""Comparisons of the services, fleet peaks, demand breaks and lasting summaries."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripwise import jobs
from tripwise.plans import breaks, comparison, fleet, summaries
from tripwise.sources import drift, published
from tripwise.sources.tables import load_sources
from tripwise.sources.trips import trip_facts

from conftest import data_dir, duck, rows_of, sql_rows, ts

CASES = {
    "peak_trips_under_way": (jobs.peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    "same_route_comparison": (jobs.same_route_comparison, comparison.SAME_ROUTE_COMPARISON_SQL),
    "distance_distribution_gap": (jobs.distance_distribution_gap, comparison.DISTANCE_DISTRIBUTION_GAP_SQL),
    "refresh_usage_summary": (jobs.refresh_usage_summary, summaries.USAGE_SUMMARY_SQL),
}
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, data_dir(folder))
    cols, expected = sql_rows(duck(data_dir(folder)), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_peaks_equal_a_count_of_every_second(spark):
    rng, start = random.Random(1), datetime(2021, 3, 1, 23, 59, 0)
    trips = []
    for _ in range(300):
        begin = start + timedelta(seconds=rng.randrange(120))
        trips.append((rng.choice(["green", "hvfhv"]), begin, begin + timedelta(seconds=rng.randint(1, 40))))
    trips += [("green", datetime(2021, 5, 1), datetime(2021, 5, 2)), ("green", datetime(2021, 6, 1, 9), datetime(2021, 6, 2, 9))]
    counts = defaultdict(Counter)
    for service, begin, end in trips:
        for second in range(int((end - begin).total_seconds())):
            moment = begin + timedelta(seconds=second)
            counts[service, moment.date()][moment] += 1
    peaks = {key: max(c.values()) for key, c in counts.items()}
    wanted = {key: (peaks[key], min(m for m in c if c[m] == peaks[key])) for key, c in counts.items()}
    found = fleet.peak_under_way(spark.createDataFrame(trips, "service string, start timestamp_ntz, end timestamp_ntz")).collect()
    assert {(r.service, r.day): (r.peak, r.peak_at) for r in found} == wanted


def test_repeated_deliveries_are_one_trip(spark, tiny):
    trip = {"pickup_datetime": ts("2021-01-01 10:00:00"), "dropoff_datetime": ts("2021-01-01 10:10:00"), "PULocationID": 1,
            "DOLocationID": 2, "tips": float("nan"), "source_file": "fhvhv_tripdata_2021-01.parquet"}
    moved = trip | {"originating_base_num": "B1"}       # the same text in another column is another trip
    other = trip | {"dispatching_base_num": "B1"}
    rows = jobs.peak_trips_under_way(spark, tiny.build(hvfhv=[trip, trip, moved, moved, other])).collect()
    assert [(r.service, r.peak) for r in rows] == [("hvfhv", 3)]


def test_distribution_gap_equals_numpy(spark):
    rng = np.random.default_rng(2)
    miles = {"green": rng.integers(1, 60, 700) / 10, "hvfhv": rng.integers(3, 80, 900) / 10}
    rows = [(s, 2020, float(m), "green_tripdata_2020-01.parquet") for s, values in miles.items() for m in values]
    trips = spark.createDataFrame(rows, "service string, year int, distance_mi double, source_file string")
    trips = trips.selectExpr("*", "cast(null as timestamp_ntz) as pickup_ts")
    (found,) = comparison.distance_distribution_gap(trips).collect()
    km = np.unique(np.concatenate([v * 1.60934 for v in miles.values()]))
    share = {s: np.searchsorted(np.sort(v * 1.60934), km, "right") / len(v) for s, v in miles.items()}
    gap = np.abs(share["green"] - share["hvfhv"])
    assert found.max_gap == pytest.approx(gap.max()) and found.at_km == km[gap.argmax()] and found.shorter == "green"
    (same,) = comparison.distance_distribution_gap(trips.where("service = 'green'").unionByName(
        trips.where("service = 'green'").selectExpr("'hvfhv' as service", "year", "distance_mi", "source_file", "pickup_ts"))).collect()
    assert same.max_gap == 0 and same.shorter == "tie" and same.at_km == pytest.approx(miles["green"].min() * 1.60934)


def divide_by_trying_all(series, least, cut_cost):
    n, found = len(series), []
    cut = cut_cost * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (n - 1) / 2 * math.log(n)
    for k in range(n // least):
        for begins in itertools.combinations(range(least, n), k):
            parts = [series[a:b] for a, b in zip((0, *begins), (*begins, n), strict=True)]
            if min(map(len, parts)) >= least:
                found.append((round(sum(np.var(p) * len(p) for p in parts) + k * cut, 6), k, [0, *begins]))
    return min(found)[2]


def test_level_periods_equal_all_divisions():
    rng = random.Random(3)
    for _ in range(30):
        level = rng.choice([5, 50])
        series = [level * step for step in rng.choices(range(1, 5), k=3) for _ in range(rng.randint(2, 5))]
        series = [x + rng.randint(0, 2) for x in series]
        assert breaks.level_periods(series, 3) == divide_by_trying_all(series, 3, breaks.CUT_COST)
    steps = [100] * 40 + [300] * 30 + [50] * 30
    assert breaks.level_periods(steps) == breaks.level_periods([2 * x for x in steps]) == [0, 40, 70]
    assert breaks.level_periods([7] * 50) == [0]


def test_demand_breaks_cover_all_weeks(spark, sf001):
    rows = jobs.demand_breaks(spark, sf001).collect()
    for service in ("green", "hvfhv"):
        assert sum(r.weeks for r in rows if r.service == service) == breaks.WEEKS
    assert all(r.first_day.weekday() == 0 and r.weeks >= breaks.LEAST_WEEKS for r in rows)


def test_share_limits_cover_the_true_difference():
    # Days differ in how they split, so limits from single trips would be far too narrow.
    rng, hits = np.random.default_rng(4), 0
    for run in range(60):
        rows = []
        for day in range(60):
            for service, share in (("green", 0.3), ("hvfhv", 0.4)):
                short = rng.binomial(200, np.clip(rng.normal(share, 0.1), 0, 1))
                rows += [("short", day, service, short), ("long", day, service, 200 - short)]
        counts = pd.DataFrame(rows, columns=["value", "day", "service", "n"]).pivot_table(
            index=["value", "day"], columns="service", values="n").reset_index()
        limits = comparison.share_limits(counts, 500, run).set_index("value").loc["short"]
        hits += limits["low"] <= 10 <= limits["high"]
    assert 50 <= hits


def test_substitution_finds_the_planted_elasticity(spark):
    rng, rows = np.random.default_rng(5), []
    for zone in range(12):
        for month in range(10):
            hvfhv = rng.integers(20, 400)
            rows.append((zone, month, round(1000 * (zone + 1) * 1.1 ** month * hvfhv ** -0.5), hvfhv))
    cells = pd.DataFrame(rows, columns=["zone", "month", "green", "hvfhv"])
    elasticity, error = comparison.substitution_fit(cells)
    assert elasticity == pytest.approx(-0.5, abs=0.01) and 0 < error < 0.01
    assert comparison.substitution_fit(cells.assign(hvfhv=7)) == (None, None) == comparison.substitution_fit(cells[:1])


def test_usage_summary_in_any_order(spark, sf001, out_dir):
    trips = trip_facts(load_sources(spark, sf001))
    files = ["green_tripdata_2019-05.parquet", "fhvhv_tripdata_2020-02.parquet", "green_tripdata_2021-07.parquet"]
    for supplied in ([files[2]], files[:2], [files[0]]):
        summaries.supply_usage_files(trips, supplied, out_dir)
    wanted = rows_of(summaries.usage_summary(trips.where(trips.source_file.isin(files))))
    assert rows_of(summaries.read_usage_summary(spark, out_dir)) == wanted
    summaries.supply_usage_files(trips.where("year != 2019"), [files[0]], out_dir)      # the file has no trips any more
    assert rows_of(summaries.read_usage_summary(spark, out_dir)) == [r for r in wanted if r[1] != 2019]
    with pytest.raises(ValueError):
        summaries.months_of(["green_tripdata.parquet"])


def test_quantiles_from_stored_sketches(spark, sf001, tmp_path):
    store = f"{tmp_path}/sketches"
    rows = jobs.distance_quantile_store(spark, sf001, store).collect()
    clean = defaultdict(list)
    for r in summaries.with_distance(trip_facts(load_sources(spark, sf001))).where("clean").select("service", "year", "month", "km").collect():
        clean[r.service, r.year * 12 + r.month].append(r.km)
    assert len(rows) == len(summaries.QUANTILES) * len(clean)
    for r in rows:
        km = np.sort(np.concatenate([clean.get((r.service, r.year * 12 + r.month - k), []) for k in range(12)]))
        low, high = np.searchsorted(km, r.km, "left") + 1, np.searchsorted(km, r.km, "right")
        assert r.n == len(km) and low <= high
        assert low - 0.05 * r.n - 1 <= r.p * r.n <= high + 0.05 * r.n + 1


def test_published_files_are_read_by_name(spark, tmp_path):
    # Made-up files: the second lacks a column, stores another as a 32-bit number, and has its columns in another order.
    spark.sql("select timestamp_ntz'2020-01-31 23:59:59' as lpep_pickup_datetime, 7L as PULocationID, 8L as DOLocationID, "
              "1.5D as trip_distance").coalesce(1).write.parquet(f"{tmp_path}/a")
    spark.sql("select 9 as PULocationID, 2.5D as trip_distance, timestamp_ntz'2019-02-01 00:00:00' as lpep_pickup_datetime"
              ).coalesce(1).write.parquet(f"{tmp_path}/b")
    for part, name in (("a", "green/2020/green_tripdata_2020-02.parquet"), ("b", "green/2019/green_tripdata_2019-02.parquet")):
        (file,) = (tmp_path / part).glob("part-*.parquet")
        (tmp_path / "all" / name).parent.mkdir(parents=True)
        file.rename(tmp_path / "all" / name)
    trips = published.published_trip_facts(spark, f"{tmp_path}/all")
    rows = trips.select("service", "year", "month", "pickup_zone", "dropoff_zone", "distance_mi", "source_file").collect()
    assert sorted(map(tuple, rows)) == [("green", 2019, 2, 9, None, 2.5, "green_tripdata_2019-02.parquet"),
                                        ("green", 2020, 2, 7, 8, 1.5, "green_tripdata_2020-02.parquet")]


def test_schema_drift_of_monthly_files(spark, tmp_path):
    # Made-up files: a fee changes its type and place, stays empty in the first month, and one file has no rows.
    files = {
        "green/green_tripdata_2019-01.parquet": pa.table({"zone": [1, 2], "Fee": pa.array([None, None], pa.int32())}),
        "green/green_tripdata_2019-02.parquet": pa.table({"Fee": [None, math.nan], "zone": [1, 2]}),
        "green/2020/green_tripdata_2020-01.parquet": pa.table({"Fee": pa.array([], pa.float64()), "zone": pa.array([], pa.int64())}),
        "fhvhv_tripdata_2020-01.parquet": pa.table({"zone": ["a"]}),
        "notes.parquet": pa.table({"other": [1]}),
    }
    for name, table in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, tmp_path / name)
    assert sorted(map(tuple, drift.schema_drift(spark, str(tmp_path)).collect())) == [
        ("green", "Fee", "double", 1, 2, 1, "2019-02", "2020-01", "2019-02"),
        ("green", "Fee", "int", 2, 1, 0, "2019-01", "2019-01", None),
        ("green", "zone", "bigint", 1, 1, 1, "2019-01", "2019-01", "2019-01"),
        ("green", "zone", "bigint", 2, 2, 1, "2019-02", "2020-01", "2019-02"),
        ("hvfhv", "zone", "string", 1, 1, 1, "2020-01", "2020-01", "2020-01"),
    ]
    (tmp_path / "none").mkdir()
    assert drift.schema_drift(spark, str(tmp_path / "none")).count() == 0
