"""Company, base, fare and fee analyses on one service's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import file_month, file_year, flag_is, normalize_code, share, strip
from tripwise.operators.lookup import bounded_broadcast
from tripwise.operators.shares import with_share

_FILE_YM = """TRY_CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month"""

_GREEN_ALL_SQL = """
WITH green_all AS (
    SELECT VendorID, RatecodeID, passenger_count, fare_amount, tip_amount, mta_tax,
           improvement_surcharge, total_amount, payment_type, congestion_surcharge, source_file
    FROM green_trips
    UNION ALL
    SELECT VendorID, RatecodeID, passenger_count, fare_amount, tip_amount, mta_tax,
           improvement_surcharge, total_amount, payment_type, NULL, source_file
    FROM green_trips_legacy
)
"""


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _with_file_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))


def company_share_monthly(hvfhv: DataFrame) -> DataFrame:
    """Each ride-hail company's trips and share of all ride-hail trips per
    monthly file."""
    counts = (_with_file_month(hvfhv).groupBy("year", "month", "hvfhs_license_num")
              .agg(F.count(F.lit(1)).alias("trips")))
    return with_share(counts, "trips", ["year", "month"], "share")


COMPANY_SHARE_MONTHLY_SQL = f"""
WITH c AS (SELECT {_FILE_YM}, hvfhs_license_num FROM hvfhv_trips),
g AS (SELECT year, month, hvfhs_license_num, COUNT(*) AS trips FROM c GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY year, month) AS share FROM g
"""


def driver_pay_share(hvfhv: DataFrame) -> DataFrame:
    """Share of positive passenger fares paid to drivers per company and year."""
    t = _with_file_month(hvfhv).where((F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
    agg = t.groupBy("hvfhs_license_num", "year").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fares"),
        F.sum("driver_pay").alias("pay"))
    return agg.withColumn("pay_share", share("pay", "fares"))


DRIVER_PAY_SHARE_SQL = f"""
WITH c AS (SELECT {_FILE_YM}, * FROM hvfhv_trips WHERE base_passenger_fare > 0 AND driver_pay IS NOT NULL)
SELECT hvfhs_license_num, year, COUNT(*) AS trips, SUM(base_passenger_fare) AS fares,
       SUM(driver_pay) AS pay, 100.0::DOUBLE * SUM(driver_pay) / SUM(base_passenger_fare) AS pay_share
FROM c GROUP BY hvfhs_license_num, year
"""


def shared_ride_match_rate(hvfhv: DataFrame) -> DataFrame:
    """Requested shared rides and how many were matched, per reporting month."""
    requested = flag_is("shared_request_flag")
    matched = requested & flag_is("shared_match_flag")
    agg = _with_file_month(hvfhv).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), _count_if(requested).alias("requested"),
        _count_if(matched).alias("matched"))
    return agg.withColumn("match_rate", share("matched", "requested"))


_FLAG = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'Y'"

SHARED_RIDE_MATCH_RATE_SQL = f"""
WITH c AS (SELECT {_FILE_YM}, COALESCE({_FLAG.format(c='shared_request_flag')}, FALSE) AS r,
                  COALESCE({_FLAG.format(c='shared_match_flag')}, FALSE) AS m FROM hvfhv_trips)
SELECT year, month, COUNT(*) AS trips, COUNT(*) FILTER (WHERE r) AS requested,
       COUNT(*) FILTER (WHERE r AND m) AS matched,
       CASE WHEN COUNT(*) FILTER (WHERE r) = 0 THEN NULL
            ELSE 100.0::DOUBLE * COUNT(*) FILTER (WHERE r AND m) / COUNT(*) FILTER (WHERE r) END AS match_rate
FROM c GROUP BY year, month
"""


def wav_fulfilment_rate(hvfhv: DataFrame) -> DataFrame:
    """How often wheelchair-accessible requests got such a vehicle, per
    company and year; requests with an unknown outcome are left out of the
    rate."""
    t = _with_file_month(hvfhv).where(flag_is("wav_request_flag"))
    agg = t.groupBy("hvfhs_license_num", "year").agg(
        F.count(F.lit(1)).alias("requests"), _count_if(flag_is("wav_match_flag")).alias("matched"),
        _count_if(F.col("wav_match_flag").isNull()).alias("unknown"))
    return agg.withColumn("fulfilment", share("matched", F.col("requests") - F.col("unknown")))


WAV_FULFILMENT_RATE_SQL = f"""
WITH c AS (SELECT {_FILE_YM}, hvfhs_license_num, wav_match_flag,
                  COALESCE({_FLAG.format(c='wav_match_flag')}, FALSE) AS m
           FROM hvfhv_trips WHERE COALESCE({_FLAG.format(c='wav_request_flag')}, FALSE)),
g AS (SELECT hvfhs_license_num, year, COUNT(*) AS requests, COUNT(*) FILTER (WHERE m) AS matched,
             COUNT(*) FILTER (WHERE wav_match_flag IS NULL) AS unknown FROM c GROUP BY ALL)
SELECT *, CASE WHEN requests - unknown = 0 THEN NULL
               ELSE 100.0::DOUBLE * matched / (requests - unknown) END AS fulfilment FROM g
"""


def base_activity(hvfhv: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per registered dispatching base and year, with the base's name
    and its share of its company's matched trips that year."""
    b = bounded_broadcast(bases.select(
        F.col("base_num").alias("_base"), F.col("hvfhs_license_num").alias("_company"),
        "company_name", strip("base_name").alias("base_name")))
    t = _with_file_month(hvfhv).select("year", normalize_code("dispatching_base_num").alias("base_num"))
    counts = t.groupBy("base_num", "year").agg(F.count(F.lit(1)).alias("trips"))
    joined = counts.join(b, counts["base_num"] == b["_base"])
    return with_share(joined, "trips", ["_company", "year"], "share").select(
        "base_num", "year", "company_name", "base_name", "trips", "share")


BASE_ACTIVITY_SQL = f"""
WITH c AS (SELECT {_FILE_YM}, upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base_num
           FROM hvfhv_trips),
g AS (SELECT base_num, year, COUNT(*) AS trips FROM c GROUP BY ALL),
j AS (SELECT g.*, b.hvfhs_license_num AS company, b.company_name,
             regexp_replace(b.base_name, '^\\s+|\\s+$', '', 'g') AS base_name
      FROM g JOIN fhv_bases b ON b.base_num = g.base_num)
SELECT base_num, year, company_name, base_name, trips,
       100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY company, year) AS share FROM j
"""


def unmatched_bases(hvfhv: DataFrame, bases: DataFrame) -> DataFrame:
    """Dispatching base codes (normalized) that match no registered base."""
    known = bounded_broadcast(bases.select(F.col("base_num").alias("_base")))
    t = hvfhv.select(normalize_code("dispatching_base_num").alias("base_num"),
                     "dispatching_base_num", "pickup_datetime")
    t = t.join(known, t["base_num"] == known["_base"], "left_anti")
    return t.groupBy("base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("dispatching_base_num").alias("raw_variants"),
        F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"))


UNMATCHED_BASES_SQL = """
WITH c AS (SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base_num,
                  dispatching_base_num, pickup_datetime FROM hvfhv_trips)
SELECT base_num, COUNT(*) AS trips, COUNT(DISTINCT dispatching_base_num) AS raw_variants,
       MIN(pickup_datetime) AS first_pickup, MAX(pickup_datetime) AS last_pickup
FROM c WHERE base_num NOT IN (SELECT base_num FROM fhv_bases) GROUP BY base_num
"""


def approx_distinct_bases(hvfhv: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per drop-off zone and file year: exact trips and a HyperLogLog++
    estimate of the distinct normalized dispatching bases."""
    t = _with_file_month(hvfhv).select(F.col("DOLocationID").alias("dropoff_zone"), "year",
                                        normalize_code("dispatching_base_num").alias("base"))
    return t.groupBy("dropoff_zone", "year").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("base", rsd).alias("bases"))


def surcharge_revenue_monthly(green_all: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Surcharge and fee totals per service and reporting month; a column a
    service does not have is NULL."""
    null = F.lit(None).cast("double")
    g = _with_file_month(green_all).select(
        F.lit("green").alias("service"), "year", "month", "congestion_surcharge",
        null.alias("airport_fee"), "improvement_surcharge", "mta_tax")
    h = _with_file_month(hvfhv).select(
        F.lit("hvfhv").alias("service"), "year", "month", "congestion_surcharge", "airport_fee",
        null.alias("improvement_surcharge"), null.alias("mta_tax"))
    return g.unionByName(h).groupBy("service", "year", "month").agg(
        F.sum("congestion_surcharge").alias("congestion"), F.sum("airport_fee").alias("airport"),
        F.sum("improvement_surcharge").alias("improvement"), F.sum("mta_tax").alias("mta"))


SURCHARGE_REVENUE_MONTHLY_SQL = _GREEN_ALL_SQL + f"""
, u AS (SELECT 'green' AS service, {_FILE_YM}, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee,
               improvement_surcharge, mta_tax FROM green_all
        UNION ALL
        SELECT 'hvfhv', {_FILE_YM}, congestion_surcharge, airport_fee, NULL, NULL FROM hvfhv_trips)
SELECT service, year, month, SUM(congestion_surcharge) AS congestion, SUM(airport_fee) AS airport,
       SUM(improvement_surcharge) AS improvement, SUM(mta_tax) AS mta
FROM u GROUP BY ALL
"""


def green_tip_rate(green_all: DataFrame) -> DataFrame:
    """Tipping on card-paid street-hail trips per reporting month."""
    t = _with_file_month(green_all).where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    tip = F.coalesce(F.col("tip_amount"), F.lit(0.0))
    agg = t.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum(tip) / F.sum("fare_amount")).alias("tip_rate"),
        _count_if(tip > 0).alias("_tipped"))
    return agg.select("year", "month", "trips", "tip_rate", share("_tipped", "trips").alias("tipped_share"))


GREEN_TIP_RATE_SQL = _GREEN_ALL_SQL + f"""
, c AS (SELECT {_FILE_YM}, fare_amount, COALESCE(tip_amount, 0) AS tip FROM green_all
        WHERE payment_type = 1 AND fare_amount > 0)
SELECT year, month, COUNT(*) AS trips, SUM(tip) / SUM(fare_amount) AS tip_rate,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE tip > 0) / COUNT(*) AS tipped_share
FROM c GROUP BY ALL
"""


def _mix(green_all: DataFrame, col: str, extra: list[Column]) -> DataFrame:
    counts = _with_file_month(green_all).groupBy("year", col).agg(F.count(F.lit(1)).alias("trips"), *extra)
    return with_share(counts, "trips", ["year"], "percent")


def passenger_count_mix(green_all: DataFrame) -> DataFrame:
    """Street-hail trips per file year and reported passenger count."""
    return _mix(green_all, "passenger_count", []).select("year", "passenger_count", "trips", "percent")


PASSENGER_COUNT_MIX_SQL = _GREEN_ALL_SQL + f"""
, c AS (SELECT {_FILE_YM}, passenger_count FROM green_all),
g AS (SELECT year, passenger_count, COUNT(*) AS trips FROM c GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY year) AS percent FROM g
"""


def payment_mix(green_all: DataFrame) -> DataFrame:
    """Street-hail trips, their share and total amounts per payment type and
    file year."""
    return _mix(green_all, "payment_type", [F.sum("total_amount").alias("total")]).select(
        "year", "payment_type", "trips", "percent", "total")


PAYMENT_MIX_SQL = _GREEN_ALL_SQL + f"""
, c AS (SELECT {_FILE_YM}, payment_type, total_amount FROM green_all),
g AS (SELECT year, payment_type, COUNT(*) AS trips, SUM(total_amount) AS total FROM c GROUP BY ALL)
SELECT year, payment_type, trips, 100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY year) AS percent, total
FROM g
"""


def ratecode_mix(green_all: DataFrame) -> DataFrame:
    """Street-hail trips and mean fare per rate code and file year."""
    return (_with_file_month(green_all).groupBy("year", "RatecodeID")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")))


RATECODE_MIX_SQL = _GREEN_ALL_SQL + f"""
, c AS (SELECT {_FILE_YM}, RatecodeID, fare_amount FROM green_all)
SELECT year, RatecodeID, COUNT(*) AS trips, AVG(fare_amount) AS mean_fare FROM c GROUP BY ALL
"""
