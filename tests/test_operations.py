"""Single steps run on their own match their SQL forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.plans import loading, operations

from conftest import duck, rows_of, sql_rows

CASES = {
    "scan_files": (jobs.scan_files, loading.LOAD_HARMONIZED_GREEN_SQL),
    "scan_service_year": (jobs.scan_service_year, operations.SCAN_SERVICE_YEAR_SQL),
    "select_columns": (jobs.select_columns, operations.SELECT_COLUMNS_SQL),
    "drop_columns": (jobs.drop_columns, operations.DROP_COLUMNS_SQL),
    "cast_column": (jobs.cast_column, operations.CAST_COLUMN_SQL),
    "distance_km": (jobs.distance_km, operations.DISTANCE_KM_SQL),
    "filter_outliers": (jobs.filter_outliers, operations.FILTER_OUTLIERS_SQL),
    "filter_range": (jobs.filter_range, operations.FILTER_RANGE_SQL),
    "drop_nulls": (jobs.drop_nulls, operations.DROP_NULLS_SQL),
    "filter_segment": (jobs.filter_segment, operations.FILTER_SEGMENT_SQL),
    "filter_day_type": (jobs.filter_day_type, operations.FILTER_DAY_TYPE_SQL),
    "count_by_zone": (jobs.count_by_zone, operations.COUNT_BY_ZONE_SQL),
    "count_by_slot": (jobs.count_by_slot, operations.COUNT_BY_SLOT_SQL),
    "segment_counts": (jobs.segment_counts, operations.SEGMENT_COUNTS_SQL),
    "count_mean": (jobs.count_mean, operations.COUNT_MEAN_SQL),
    "min_max": (jobs.min_max, operations.MIN_MAX_SQL),
    "top_k": (jobs.top_k, operations.TOP_K_SQL),
    "weekend_flag": (jobs.weekend_flag, operations.WEEKEND_FLAG_SQL),
    "trim_text": (jobs.trim_text, operations.TRIM_TEXT_SQL),
    "explode_values": (jobs.explode_values, operations.EXPLODE_VALUES_SQL),
    "hour_slot_label": (jobs.hour_slot_label, operations.HOUR_SLOT_LABEL_SQL),
    "distance_segment": (jobs.distance_segment, operations.DISTANCE_SEGMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    cols, expected = sql_rows(duck(sf001), sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_sorted_steps_are_ordered(spark, sf001):
    counts = [r["count"] for r in jobs.sort_by_count(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
    slots = [(r.service, r.timestamp) for r in jobs.sort_by_slot(spark, sf001).collect()]
    for service in ("green", "hvfhv"):
        labels = [t for s, t in slots if s == service]
        assert labels[0] is None or labels == sorted(labels)
        assert [x for x in labels if x is not None] == sorted(x for x in labels if x is not None)


def test_split_then_explode_round_trip(spark, sf001):
    items = jobs.split_text(spark, sf001).select("service", "year", F.explode("zone_items").alias("zone"))
    assert rows_of(items) == rows_of(jobs.explode_values(spark, sf001))
