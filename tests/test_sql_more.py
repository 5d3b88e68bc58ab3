"""Writers, streams and row-level jobs match their reference SQL."""

from __future__ import annotations

import pytest

from tripwise import jobs
from tripwise.plans import loading, quality, ready
from tripwise.sinks import sql as sink_sql
from tripwise.streaming import jobs as streams

from conftest import duck, rows_of, sql_rows

CASES = {
    "dedupe_trips": (jobs.dedupe_trips, quality.DEDUPE_TRIPS_SQL),
    "quality_report_by_file": (jobs.quality_report_by_file, quality.QUALITY_REPORT_BY_FILE_SQL),
    "union_positional": (jobs.union_positional, loading.UNION_POSITIONAL_SQL),
    "sink_csv_plain": (jobs.sink_csv_plain, sink_sql.BUSIEST_GREEN_ZONES_2019_SQL),
    "sink_csv_overwrite": (jobs.sink_csv_overwrite, sink_sql.HVFHV_HOURLY_2023_SQL),
    "ingest_monthly_files": (jobs.ingest_monthly_files, sink_sql.LANDED_ROWS_PER_FILE_SQL),
    "analysis_ready_trips": (jobs.analysis_ready_trips, ready.ANALYSIS_READY_TRIPS_SQL),
    "quarantine_bad_trips": (jobs.quarantine_bad_trips, quality.QUARANTINE_BAD_TRIPS_SQL),
    "scan_json": (jobs.scan_json, loading.SCAN_JSON_SQL),
    "stream_zone_counts": (jobs.stream_zone_counts, streams.RUNNING_ZONE_COUNTS_SQL),
    "stream_hourly_slot_counts": (jobs.stream_hourly_slot_counts, streams.RUNNING_SLOT_COUNTS_SQL),
    "stream_window_15min": (jobs.stream_window_15min, streams.WINDOW_15MIN_COUNTS_SQL),
    "stream_ingest_trips": (jobs.stream_ingest_trips, streams.STREAM_INGEST_SQL),
    "stream_quarantine": (jobs.stream_quarantine, streams.STREAM_QUARANTINE_SQL),
    "stream_dedupe_trips": (jobs.stream_dedupe_trips, streams.STREAM_DEDUPE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    cols, expected = sql_rows(duck(sf001), sql)
    assert df.columns == cols
    assert rows_of(df) == expected
