"""Column-level building blocks: units, cleaning rules, time slots, codes."""

from tripwise.functions.columns import (
    KM_PER_MILE,
    LONG_ABOVE_KM,
    MAX_KM,
    MIN_KM,
    SEGMENTS,
    SHORT_BELOW_KM,
    day_type,
    file_month,
    file_year,
    flag_is,
    hour_slot,
    is_clean_km,
    km,
    month_start,
    normalize_code,
    seconds_between,
    segment,
    share,
    slot_label,
    strip,
    weekend_flag,
    zone_key,
)

__all__ = [
    "KM_PER_MILE", "LONG_ABOVE_KM", "MAX_KM", "MIN_KM", "SEGMENTS", "SHORT_BELOW_KM",
    "day_type", "file_month", "file_year", "flag_is", "hour_slot", "is_clean_km", "km",
    "month_start", "normalize_code", "seconds_between", "segment", "share", "slot_label", "strip",
    "weekend_flag", "zone_key",
]
