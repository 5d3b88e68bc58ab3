"""How far trips go: cleaning, segments, statistics and distributions.

Distances arrive in miles and are analysed in kilometres. A distance is clean
when ``0 < km <= 500``; clean trips fall into short (< 5 km), medium
(5-15 km inclusive) and long (> 15 km) segments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import LONG_ABOVE_KM, SEGMENTS, SHORT_BELOW_KM, is_clean_km, km, segment, share
from tripwise.operators.histogram import equal_width_histogram
from tripwise.operators.quantiles import MERGE_SLACK, bracket_column, refine_quantile
from tripwise.operators.sampling import keep_with_probability
from tripwise.operators.trimming import iterative_sigma_trim
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import ORIGIN_FILE, ORIGIN_ROW
from tripwise.sources.trips import TRIP_FACTS_SQL, years

# percentile_approx accuracy giving a rank error of at most n / 10000.
DEFAULT_ACCURACY = 10_000


def with_distance(trips: DataFrame) -> DataFrame:
    """Add ``km``, ``clean`` and ``segment`` (NULL unless clean)."""
    d = km("distance_mi")
    clean = is_clean_km(d)
    return trips.select("*", d.alias("km"), clean.alias("clean"),
                        F.when(clean, segment(d)).alias("segment"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Clean trips with ``km`` and ``segment``."""
    return with_distance(trips).where(F.col("clean"))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def accuracy_for(rank_error: float) -> int:
    """percentile_approx accuracy for a relative rank error, with room for
    the extra error that merging many task sketches can add."""
    return int(math.ceil(MERGE_SLACK / rank_error))


def distance_profile(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Per service: row and NULL counts, clean count, mean, approximate median,
    extremes and segment counts of clean km.

    The median's rank is within cleaned_trips / 10000 of the middle rank. One
    aggregate computes everything else plus a coarse bracket around the
    median; a second pass refines the median inside the bracket, so no task
    ships a large quantile sketch (see ``tripwise.operators.quantiles``).
    """
    t = with_distance(years(trips, first_year, last_year))
    ckm = F.when(F.col("clean"), F.col("km"))
    seg = F.col("segment")
    main = t.groupBy("service").agg(
        F.count(F.lit(1)).alias("total_trips"),
        _count_if(F.col("distance_mi").isNull()).alias("null_distance"),
        _count_if(F.col("clean")).alias("cleaned_trips"),
        F.avg(ckm).alias("mean_km"),
        bracket_column(ckm, 0.5).alias("bracket"),
        F.min(ckm).alias("min_km"),
        F.max(ckm).alias("max_km"),
        _count_if(seg == "short").alias("short_trips"),
        _count_if(seg == "medium").alias("medium_trips"),
        _count_if(seg == "long").alias("long_trips"),
    )
    ensure_checkpoint_dir(trips.sparkSession)
    main = main.checkpoint(eager=True)
    median = refine_quantile(t.where(F.col("clean")), ["service"], "km",
                             main.select("service", F.col("cleaned_trips").alias("n"), "bracket"), 0.5)
    return main.join(median, "service", "left").select(
        "service", "total_trips", "null_distance", "cleaned_trips", "mean_km",
        F.col("quantile").alias("median_km"), "min_km", "max_km", "short_trips", "medium_trips", "long_trips")


DISTANCE_PROFILE_SQL = TRIP_FACTS_SQL + """
SELECT service, COUNT(*) AS total_trips,
       COUNT(*) FILTER (WHERE distance_mi IS NULL) AS null_distance,
       COUNT(*) FILTER (WHERE clean) AS cleaned_trips,
       AVG(km) FILTER (WHERE clean) AS mean_km,
       quantile_disc(km, 0.5) FILTER (WHERE clean) AS median_km,
       MIN(km) FILTER (WHERE clean) AS min_km,
       MAX(km) FILTER (WHERE clean) AS max_km,
       COUNT(*) FILTER (WHERE clean AND segment = 'short') AS short_trips,
       COUNT(*) FILTER (WHERE clean AND segment = 'medium') AS medium_trips,
       COUNT(*) FILTER (WHERE clean AND segment = 'long') AS long_trips
FROM trips WHERE year BETWEEN 2019 AND 2022
GROUP BY service
"""


def null_counts(trips: DataFrame) -> DataFrame:
    """Per service, before any cleaning: missing and out-of-range distances,
    missing drop-off zones and missing slot times."""
    d = F.col("distance_mi")
    k = km(d)
    return trips.groupBy("service").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(d.isNull()).alias("null_distance"),
        _count_if(F.isnan(d)).alias("nan_distance"),
        _count_if(d <= 0).alias("not_positive"),
        _count_if((k > 500) & ~F.isnan(d)).alias("above_cap"),
        _count_if(F.col("dropoff_zone").isNull()).alias("null_dropoff_zone"),
        _count_if(F.col("slot_ts").isNull()).alias("null_slot_time"),
    )


NULL_COUNTS_SQL = TRIP_FACTS_SQL + """
SELECT service, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE distance_mi IS NULL) AS null_distance,
       COUNT(*) FILTER (WHERE isnan(distance_mi)) AS nan_distance,
       COUNT(*) FILTER (WHERE distance_mi <= 0) AS not_positive,
       COUNT(*) FILTER (WHERE km > 500 AND NOT isnan(distance_mi)) AS above_cap,
       COUNT(*) FILTER (WHERE dropoff_zone IS NULL) AS null_dropoff_zone,
       COUNT(*) FILTER (WHERE slot_ts IS NULL) AS null_slot_time
FROM trips GROUP BY service
"""


def _segment_counts(trips: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: clean count and one count per segment (zeros kept)."""
    seg = F.col("segment")
    return with_distance(trips).groupBy(*group_cols).agg(
        _count_if(F.col("clean")).alias("clean_trips"),
        *[_count_if(seg == s).alias(f"{s}_n") for s in SEGMENTS])


def _unpivot_segments(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(f"{s}_n").alias("trips")) for s in SEGMENTS]))
    return counts.select(*group_cols, "clean_trips", stacked.alias("s")).select(
        *group_cols, "clean_trips", "s.segment", "s.trips")


def segment_shares(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Each segment's clean trips and its percentage (2 decimals) of the
    service's clean trips; all three segments for every service with rows."""
    counts = _segment_counts(years(trips, first_year, last_year), ["service"])
    return _unpivot_segments(counts, ["service"]).select(
        "service", "segment", "trips",
        F.round(share("trips", "clean_trips"), 2).alias("percent"))


SEGMENT_SHARES_SQL = TRIP_FACTS_SQL + """
, svc AS (SELECT service, COUNT(*) FILTER (WHERE clean) AS n,
                 COUNT(*) FILTER (WHERE clean AND segment = 'short') AS s,
                 COUNT(*) FILTER (WHERE clean AND segment = 'medium') AS m,
                 COUNT(*) FILTER (WHERE clean AND segment = 'long') AS l
          FROM trips WHERE year BETWEEN 2019 AND 2022 GROUP BY service),
seg AS (SELECT service, 'short' AS segment, s AS trips, n FROM svc
        UNION ALL SELECT service, 'medium', m, n FROM svc
        UNION ALL SELECT service, 'long', l, n FROM svc)
SELECT service, segment, trips,
       CASE WHEN n = 0 THEN NULL ELSE ROUND(100.0::DOUBLE * trips / n, 2) END AS percent
FROM seg
"""


def distance_preference(trips: DataFrame, first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Per segment: each service's clean trips and share of its own clean
    trips, and the service whose share is larger ('tie' when equal)."""
    counts = _segment_counts(years(trips, first_year, last_year), ["service"])
    long_form = _unpivot_segments(counts, ["service"]).withColumn("pct", share("trips", "clean_trips"))
    by_seg = long_form.groupBy("segment").agg(
        F.sum(F.when(F.col("service") == "green", F.col("trips"))).alias("green_trips"),
        F.sum(F.when(F.col("service") == "hvfhv", F.col("trips"))).alias("hvfhv_trips"),
        F.max(F.when(F.col("service") == "green", F.col("pct"))).alias("green_share"),
        F.max(F.when(F.col("service") == "hvfhv", F.col("pct"))).alias("hvfhv_share"))
    every = trips.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment"))
    g, h = F.col("green_share"), F.col("hvfhv_share")
    preferred = (F.when(g.isNull() & h.isNull(), "tie")
                 .when(h.isNull() | (g > h), "green")
                 .when(g.isNull() | (h > g), "hvfhv")
                 .otherwise("tie"))
    return every.join(by_seg, "segment", "left").select(
        "segment",
        F.coalesce("green_trips", F.lit(0)).cast("bigint").alias("green_trips"),
        F.coalesce("hvfhv_trips", F.lit(0)).cast("bigint").alias("hvfhv_trips"),
        "green_share", "hvfhv_share", preferred.alias("preferred"))


DISTANCE_PREFERENCE_SQL = TRIP_FACTS_SQL + """
, segs AS (SELECT * FROM (VALUES ('short'), ('medium'), ('long')) v(segment)),
c AS (SELECT * FROM trips WHERE year BETWEEN 2019 AND 2022 AND clean),
tot AS (SELECT COUNT(*) FILTER (WHERE service = 'green') AS g,
               COUNT(*) FILTER (WHERE service = 'hvfhv') AS h FROM c),
per AS (SELECT segment, COUNT(*) FILTER (WHERE service = 'green') AS gt,
               COUNT(*) FILTER (WHERE service = 'hvfhv') AS ht FROM c GROUP BY segment),
x AS (SELECT segs.segment, COALESCE(gt, 0) AS green_trips, COALESCE(ht, 0) AS hvfhv_trips,
             CASE WHEN g = 0 THEN NULL ELSE 100.0::DOUBLE * COALESCE(gt, 0) / g END AS green_share,
             CASE WHEN h = 0 THEN NULL ELSE 100.0::DOUBLE * COALESCE(ht, 0) / h END AS hvfhv_share
      FROM segs CROSS JOIN tot LEFT JOIN per ON per.segment = segs.segment)
SELECT segment, green_trips, hvfhv_trips, green_share, hvfhv_share,
       CASE WHEN green_share IS NULL AND hvfhv_share IS NULL THEN 'tie'
            WHEN hvfhv_share IS NULL OR green_share > hvfhv_share THEN 'green'
            WHEN green_share IS NULL OR hvfhv_share > green_share THEN 'hvfhv'
            ELSE 'tie' END AS preferred
FROM x
"""


def _histogram_input(trips: DataFrame, first_year: int, last_year: int, max_km: float) -> DataFrame:
    return clean_trips(years(trips, first_year, last_year)).where(
        (F.col("km") >= 0) & (F.col("km") <= max_km))


def distance_histogram(trips: DataFrame, bins: int = 50, max_km: float = 50.0,
                       first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Equal-width bins of all clean km up to ``max_km`` per service, spanning
    the data's own least to greatest value."""
    data = _histogram_input(trips, first_year, last_year, max_km)
    return equal_width_histogram(data, "km", ["service"], bins)


DISTANCE_HISTOGRAM_SQL = TRIP_FACTS_SQL + """
, d AS (SELECT service, km FROM trips WHERE year BETWEEN 2019 AND 2022 AND clean AND km >= 0 AND km <= 50),
b0 AS (SELECT service, MIN(km) AS mn, MAX(km) AS mx FROM d GROUP BY service),
b AS (SELECT service, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
c AS (SELECT d.service, LEAST(GREATEST(FLOOR((km - lo) / ((hi - lo) / 50)), 0), 49)::INTEGER AS bin,
             COUNT(*) AS n
      FROM d JOIN b USING (service) GROUP BY ALL),
g AS (SELECT service, lo, hi, UNNEST(range(0, 50)) AS bin FROM b)
SELECT g.service, g.bin::INTEGER AS bin, lo + g.bin * ((hi - lo) / 50) AS low_km,
       lo + (g.bin + 1) * ((hi - lo) / 50) AS high_km, COALESCE(n, 0) AS trips
FROM g LEFT JOIN c ON c.service = g.service AND c.bin = g.bin
"""


def sampled_distance_histogram(trips_with_origin: DataFrame, fraction: float = 0.08, seed: int = 42,
                               bins: int = 50, max_km: float = 50.0,
                               first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Histogram of a repeatable Bernoulli sample of the clean trips up to
    ``max_km``, binned between the sample's own extremes.

    Needs trips read with row origins (``load_sources(..., with_origin=True)``)
    so the sample does not depend on how the input is split.
    """
    data = _histogram_input(trips_with_origin, first_year, last_year, max_km)
    sample = data.where(keep_with_probability(fraction, seed, [ORIGIN_FILE, ORIGIN_ROW]))
    return equal_width_histogram(sample, "km", ["service"], bins)


def distribution_markers(trips: DataFrame, rank_error: float = 0.05,
                         first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Reference lines per service: both segment thresholds, and the mean and
    approximate median of all clean km (one aggregate)."""
    t = with_distance(years(trips, first_year, last_year))
    ckm = F.when(F.col("clean"), F.col("km"))
    stats = t.groupBy("service").agg(
        F.avg(ckm).alias("mean"), F.percentile_approx(ckm, 0.5, accuracy_for(rank_error)).alias("median"))
    markers = F.explode(F.array(
        F.struct(F.lit("short_threshold").alias("marker"), F.lit(SHORT_BELOW_KM).alias("km")),
        F.struct(F.lit("long_threshold").alias("marker"), F.lit(LONG_ABOVE_KM).alias("km")),
        F.struct(F.lit("mean").alias("marker"), F.col("mean").alias("km")),
        F.struct(F.lit("median").alias("marker"), F.col("median").alias("km"))))
    return stats.select("service", markers.alias("m")).select("service", "m.marker", "m.km")


def approx_median(trips: DataFrame, accuracy: int = DEFAULT_ACCURACY,
                  first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Per service: clean trip count and an approximate median that is always
    one of the clean km values (never an average of two)."""
    t = with_distance(years(trips, first_year, last_year)).select("service", "km", "clean")
    ensure_checkpoint_dir(trips.sparkSession)
    heads = t.groupBy("service").agg(
        _count_if(F.col("clean")).alias("n"),
        bracket_column(F.when(F.col("clean"), F.col("km")), 0.5).alias("bracket")).checkpoint()
    medians = refine_quantile(t.where("clean"), ["service"], "km", heads, 0.5, 1 / accuracy)
    return (heads.join(medians, "service", "left")
            .select("service", "n", F.col("quantile").alias("median_km")))


APPROX_MEDIAN_SQL = TRIP_FACTS_SQL + """
SELECT service, COUNT(*) FILTER (WHERE clean) AS n,
       quantile_disc(km, 0.5) FILTER (WHERE clean) AS median_km
FROM trips WHERE year BETWEEN 2019 AND 2022 GROUP BY service
"""


def approx_quantile(trips: DataFrame, probs: tuple[float, ...] = tuple(i / 10 for i in range(1, 10)),
                    rank_error: float = 0.05) -> DataFrame:
    """Approximate quantiles of clean km per service and file year, each an
    actual km value within ``rank_error`` of its target rank."""
    c = clean_trips(trips)
    q = c.groupBy("service", "year").agg(
        F.percentile_approx("km", list(probs), accuracy_for(rank_error)).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (q.select("service", "year", F.arrays_zip(ps.alias("p"), F.col("q").alias("km")).alias("z"))
            .select("service", "year", F.explode("z").alias("e"))
            .select("service", "year", F.col("e.p").alias("p"), F.col("e.km").alias("km")))


def iterative_distance_trim(trips: DataFrame, k: float = 3.0,
                            first_year: int = 2019, last_year: int = 2022) -> DataFrame:
    """Clean km per service trimmed at ``k`` standard deviations until stable."""
    c = clean_trips(years(trips, first_year, last_year)).select("service", "km")
    t = iterative_sigma_trim(c, "service", "km", k)
    return t.select("service", "rounds", "kept", F.col("mean").alias("mean_km"),
                    F.col("std").alias("std_km"), F.col("low").alias("low_km"),
                    F.col("high").alias("high_km"))


def fare_per_mile_by_segment(trips: DataFrame) -> DataFrame:
    """Mean and pooled fare per mile of clean, paid trips per service, file
    year and segment."""
    c = clean_trips(trips).where(F.col("fare") > 0)
    return c.groupBy("service", "year", "segment").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("fare") / F.col("distance_mi")).alias("mean_fare_per_mile"),
        (F.sum("fare") / F.sum("distance_mi")).alias("pooled_fare_per_mile"))


FARE_PER_MILE_BY_SEGMENT_SQL = TRIP_FACTS_SQL + """
SELECT service, year, segment, COUNT(*) AS trips,
       AVG(fare / distance_mi) AS mean_fare_per_mile,
       SUM(fare) / SUM(distance_mi) AS pooled_fare_per_mile
FROM trips WHERE clean AND fare > 0 GROUP BY service, year, segment
"""


def speed_outliers(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Clean trips with a positive duration whose average speed exceeds
    ``max_mph``."""
    c = clean_trips(trips)
    dur = F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("dropoff_ts"))
    t = c.select("service", "source_file", "pickup_ts", "distance_mi", dur.alias("duration_s"))
    t = t.where(F.col("duration_s") > 0).withColumn(
        "speed_mph", F.col("distance_mi") / (F.col("duration_s") / F.lit(3600.0)))
    return t.where(F.col("speed_mph") > max_mph)


SPEED_OUTLIERS_SQL = TRIP_FACTS_SQL + """
, d AS (SELECT service, source_file, pickup_ts, distance_mi,
               date_diff('second', pickup_ts, dropoff_ts) AS duration_s
        FROM trips WHERE clean)
SELECT service, source_file, pickup_ts, distance_mi, duration_s,
       distance_mi / (duration_s / 3600.0::DOUBLE) AS speed_mph
FROM d WHERE duration_s > 0 AND distance_mi / (duration_s / 3600.0::DOUBLE) > 80
"""
