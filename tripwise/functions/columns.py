"""Column expressions shared by every trip analysis.

Each function returns a Spark ``Column`` built from built-in expressions only,
so it stays inside whole-stage code generation and can be pushed into any
projection, filter or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per statute mile as used by the distance analyses (deliberately
# the five-decimal value, not 1.609344, so results match the published ones).
KM_PER_MILE = 1.60934

# A distance is clean when MIN_KM < km <= MAX_KM.
MIN_KM = 0.0
MAX_KM = 500.0

# Segment thresholds in kilometres: short below 5, medium 5 to 15 inclusive,
# long above 15.
SHORT_BELOW_KM = 5.0
LONG_ABOVE_KM = 15.0

SEGMENTS = ("short", "medium", "long")

# Monthly files are named <prefix>_tripdata_YYYY-MM.parquet; the reporting
# year and month come from that name, never from trip times.
FILE_MONTH_PATTERN = r"(\d{4})-(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def km(miles: Column | str) -> Column:
    """Miles to kilometres."""
    return _col(miles) * F.lit(KM_PER_MILE)


def is_clean_km(km_col: Column | str, low: float = MIN_KM, high: float = MAX_KM) -> Column:
    """True when ``low < km <= high``; NULL and NaN give False (never NULL)."""
    d = _col(km_col)
    return F.coalesce((d > F.lit(low)) & (d <= F.lit(high)) & ~F.isnan(d), F.lit(False))


def segment(km_col: Column | str, short_below: float = SHORT_BELOW_KM,
            long_above: float = LONG_ABOVE_KM) -> Column:
    """'short', 'medium' or 'long'; NULL for a NULL distance."""
    d = _col(km_col)
    return (F.when(d < short_below, "short")
            .when(d <= long_above, "medium")
            .when(d > long_above, "long"))


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, 0 on other days, NULL for a NULL time."""
    return F.dayofweek(_col(ts)).isin(1, 7).cast("int")


def day_type(ts: Column | str) -> Column:
    """'weekend' or 'weekday'; NULL for a NULL time."""
    flag = weekend_flag(ts)
    return F.when(flag == 1, "weekend").when(flag == 0, "weekday")


def slot_label(hour: Column | str) -> Column:
    """Label 'HH:00:00 - HH:59:59' for an hour 0-23; NULL stays NULL.

    Cheaper after an aggregate by hour than per row: group by ``hour(ts)``
    first, then label the few groups.
    """
    h = _col(hour)
    return F.when(h.isNotNull(), F.format_string("%02d:00:00 - %02d:59:59", h, h))


def hour_slot(ts: Column | str) -> Column:
    """Label 'HH:00:00 - HH:59:59' from the stored wall-clock hour.

    ``hour`` reads a ``timestamp_ntz`` as stored, so a time in a
    spring-forward gap keeps its hour; NULL times give a NULL label.
    """
    return slot_label(F.hour(_col(ts)))


def _file_year_month(source_file: Column | str) -> Column:
    # One match gives 'YYYY-MM'; year and month are cut from it, so a
    # projection that needs both evaluates the pattern once.
    return F.regexp_extract(_col(source_file), FILE_MONTH_PATTERN, 0)


def file_year(source_file: Column | str) -> Column:
    """Reporting year from a monthly file name; NULL when the name has none."""
    return F.substring(_file_year_month(source_file), 1, 4).try_cast("int")


def file_month(source_file: Column | str) -> Column:
    """Reporting month from a monthly file name; NULL when the name has none."""
    return F.substring(_file_year_month(source_file), 6, 2).try_cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First instant of a reporting month as ``timestamp_ntz``; NULL for no real month."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_code(c: Column | str) -> Column:
    """Base and licence codes compare without case or outer white space."""
    return F.upper(strip(c))


def flag_is(c: Column | str, value: str = "Y") -> Column:
    """Y/N flags compare after trimming, case-insensitively; NULL is False."""
    return F.coalesce(normalize_code(c) == F.lit(value.upper()), F.lit(False))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` on stored wall-clock times.

    For ``timestamp_ntz`` no time-zone shift applies, so a trip across a
    daylight-saving change keeps its clock difference.
    """
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def share(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole, NULL when whole is 0 or NULL (ANSI-safe)."""
    return F.try_divide(_col(part) * F.lit(100.0), _col(whole))


def zone_key(df, name: str) -> Column:
    """Zone ids of column ``name`` as text keys for counting.

    An integer zone id becomes its decimal string. A text column may carry a
    comma-separated list of ids: it is trimmed, split on commas (items keep
    their own spaces) and exploded to one key per item. NULL gives no key, so
    NULL zones are never counted. Use in a ``select``.
    """
    from pyspark.sql.types import IntegralType

    if isinstance(df.schema[name].dataType, IntegralType):
        return F.col(name).cast("string")
    return F.explode(F.split(F.trim(F.col(name).cast("string")), ","))
