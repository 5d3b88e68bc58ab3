"""Approximate answers stay inside their stated error bounds, checked
against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tripwise import jobs
from tripwise.sources.trips import TRIP_FACTS_SQL

from conftest import duck

CLEAN_KM_SQL = TRIP_FACTS_SQL + "SELECT service, year, km FROM trips WHERE clean"


@pytest.fixture(scope="module")
def clean_km(sf001):
    rows = duck(sf001).execute(CLEAN_KM_SQL).fetchall()
    out: dict = {}
    for service, year, k in rows:
        out.setdefault((service, None), []).append(k)
        out.setdefault((service, year), []).append(k)
    return {key: sorted(v) for key, v in out.items()}


def within_rank(values: list[float], value: float, target_rank: int, slack: float) -> bool:
    """True when some occurrence of ``value`` has a 1-based rank within
    ``slack`` of ``target_rank``."""
    lo = next(i for i, v in enumerate(values) if v == value) + 1
    hi = len(values) - next(i for i, v in enumerate(reversed(values)) if v == value)
    return lo - slack <= target_rank <= hi + slack


def _years(clean_km, service, first=2019, last=2022):
    return sorted(v for (s, y), vals in clean_km.items() if s == service and y is not None and first <= y <= last
                  for v in vals)


def test_approx_median_rank(spark, sf001, clean_km):
    for r in jobs.approx_median(spark, sf001).collect():
        values = _years(clean_km, r.service)
        assert r.n == len(values)
        assert r.median_km in values
        assert within_rank(values, r.median_km, math.ceil(r.n / 2), r.n / 10000)


def test_distance_profile_median(spark, sf001, clean_km):
    for r in jobs.distance_profile(spark, sf001).collect():
        values = _years(clean_km, r.service)
        assert r.cleaned_trips == len(values) == r.short_trips + r.medium_trips + r.long_trips
        assert within_rank(values, r.median_km, math.ceil(len(values) / 2), len(values) / 10000)
        assert r.min_km == values[0] and r.max_km == values[-1]


def test_approx_quantiles(spark, sf001, clean_km):
    rows = jobs.approx_quantile(spark, sf001).collect()
    groups: dict = {}
    for r in rows:
        values = clean_km[(r.service, r.year)]
        assert within_rank(values, r.km, math.ceil(r.p * len(values)), 0.05 * len(values))
        groups.setdefault((r.service, r.year), []).append((r.p, r.km))
    for qs in groups.values():
        kms = [k for _, k in sorted(qs)]
        assert kms == sorted(kms) and len(kms) == 9


def test_distribution_markers(spark, sf001, clean_km):
    rows = jobs.distribution_markers(spark, sf001).collect()
    by = {(r.service, r.marker): r.km for r in rows}
    for service in ("green", "hvfhv"):
        values = _years(clean_km, service)
        assert by[(service, "short_threshold")] == 5.0 and by[(service, "long_threshold")] == 15.0
        assert by[(service, "mean")] == pytest.approx(sum(values) / len(values), rel=1e-9)
        assert within_rank(values, by[(service, "median")], math.ceil(len(values) / 2), 0.05 * len(values))


def test_approx_distinct_bases(spark, sf001):
    exact = dict(((z, y), (t, b)) for z, y, t, b in duck(sf001).execute(r"""
        SELECT DOLocationID, TRY_CAST(regexp_extract(source_file, '(\d{4})-', 1) AS INTEGER) AS y, COUNT(*),
               COUNT(DISTINCT upper(trim(dispatching_base_num))) FROM hvfhv_trips GROUP BY ALL""").fetchall())
    rows = jobs.approx_distinct_bases(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        trips, bases = exact[(r.dropoff_zone, r.year)]
        assert r.trips == trips
        assert abs(r.bases - bases) <= (1 if bases < 10 else 0.1 * bases)


def test_approx_heavy_zones(spark, sf001):
    con = duck(sf001)
    exact = con.execute(TRIP_FACTS_SQL + """
        , c AS (SELECT service, year, dropoff_zone, COUNT(*) AS n FROM trips GROUP BY service, year, dropoff_zone)
        SELECT *, SUM(n) OVER (PARTITION BY service, year) AS total FROM c""").fetchall()
    got = {(r.service, r.year, r.dropoff_zone): r.est_trips for r in jobs.approx_heavy_zones(spark, sf001).collect()}
    for service, year, zone, n, total in exact:
        key = (service, year, zone)
        if zone is not None and n >= 0.01 * total:
            assert key in got and abs(got[key] - n) <= 0.001 * total
        if zone is None or n < 0.005 * total:
            assert key not in got


def test_zone_pair_medians(spark, sf001):
    con = duck(sf001)
    exact = {}
    for s, a, b, k in con.execute(TRIP_FACTS_SQL + """
            SELECT service, pickup_zone, dropoff_zone, km FROM trips
            WHERE clean AND year BETWEEN 2019 AND 2022 AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
            """).fetchall():
        exact.setdefault((s, a, b), []).append(k)
    rows = jobs.zone_pair_distance_profile(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[(r.service, r.pickup_zone, r.dropoff_zone)])
        assert r.trips == len(values)
        assert r.mean_km == pytest.approx(sum(values) / len(values), rel=1e-9)
        assert within_rank(values, r.median_km, math.ceil(len(values) / 2), 0.01 * len(values))
