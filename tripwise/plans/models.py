"""Learned models over trips, trained and evaluated on Spark.

Every model is trained on earlier file years and evaluated on a later one,
so the reported quality is out of time, as it would be in use.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import file_month, file_year, km, weekend_flag
from tripwise.plans.distance import clean_trips
from tripwise.sources.trips import years

CHOICE_FEATURES = ("pickup_hour", "weekend", "segment", "pickup_zone", "dropoff_zone")


def _segment_index():
    return F.when(F.col("segment") == "short", 0).when(F.col("segment") == "medium", 1).otherwise(2)


# Far more than a fit needs; one that gets there has failed.
MAX_ITERATIONS = 2000


def _choice_rows(trips: DataFrame) -> DataFrame:
    c = clean_trips(trips).where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
                                 & F.col("pickup_ts").isNotNull())
    return c.select("year", F.hour("pickup_ts").alias("pickup_hour"),
                    weekend_flag("pickup_ts").alias("weekend"), "segment", "pickup_zone", "dropoff_zone",
                    (F.col("service") == "hvfhv").cast("double").alias("label"))


def _choice_encoded(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("pickup_hour").cast("double").alias("_h"),
                       F.col("weekend").cast("double").alias("_w"), _segment_index().cast("double").alias("_s"),
                       F.col("pickup_zone").cast("string").alias("_pz"), F.col("dropoff_zone").cast("string").alias("_dz"))


def _choice_pipeline() -> Pipeline:
    enc = OneHotEncoder(inputCols=["_h", "_w", "_s", "_pi", "_di"],
                        outputCols=["_h1", "_w1", "_s1", "_pz1", "_dz1"], dropLast=False, handleInvalid="keep")
    vec = VectorAssembler(inputCols=["_h1", "_w1", "_s1", "_pz1", "_dz1"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n",
                            regParam=1e-3, elasticNetParam=0.0, maxIter=MAX_ITERATIONS, tol=1e-6)
    return Pipeline(stages=[_zone_index(), enc, vec, lr])


def _zone_index() -> StringIndexer:
    """A slot for each zone of the training rows, and one for all zones not among them."""
    return StringIndexer(inputCols=["_pz", "_dz"], outputCols=["_pi", "_di"], handleInvalid="keep")


def _converged(model: PipelineModel) -> PipelineModel:
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError("the fit did not converge")
    return model


def service_choice_model(trips: DataFrame, train_years: tuple[int, int] = (2019, 2021),
                         test_year: int = 2022) -> DataFrame:
    """Probability that a trip is ride-hail rather than street-hail, given its
    pick-up hour, day type, segment and zones.

    A logistic regression on one-hot features is fitted on the earlier
    years. Training rows are first collapsed to distinct feature
    combinations with counts (used as weights), which is exact for this model
    and makes each optimizer pass proportional to the combinations, not to
    the trips. Returns one row per feature combination of the test year.
    """
    rows = _choice_rows(trips)
    train = (years(rows, *train_years).groupBy(*CHOICE_FEATURES, "label")
             .agg(F.count(F.lit(1)).cast("double").alias("n")))
    model = _converged(_choice_pipeline().fit(_choice_encoded(train)))
    test = years(rows, test_year, test_year).select(*CHOICE_FEATURES).distinct()
    scored = model.transform(_choice_encoded(test))
    return scored.select(*CHOICE_FEATURES, vector_to_array("probability")[1].alias("p_hvfhv"))


def choice_log_loss(trips: DataFrame, predictions: DataFrame, train_years: tuple[int, int] = (2019, 2021),
                    test_year: int = 2022, eps: float = 1e-6) -> DataFrame:
    """Mean log loss of ``predictions`` on the test year's trips next to that
    of always predicting the training years' ride-hail share.

    Test trips are first counted per feature combination and label, so the
    join to the predictions handles at most two rows per combination however
    many trips share one.
    """
    rows = _choice_rows(trips)
    prior = years(rows, *train_years).agg(F.avg("label")).first()[0]
    test = (years(rows, test_year, test_year).groupBy(*CHOICE_FEATURES, "label")
            .agg(F.count(F.lit(1)).alias("n")))
    scored = test.join(predictions, list(CHOICE_FEATURES), "left").withColumn("prior", F.lit(prior))

    def loss(p):
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

    n = F.col("n")
    return scored.agg((F.sum(loss(F.col("p_hvfhv")) * n) / F.sum(n)).alias("model_log_loss"),
                      (F.sum(loss(F.col("prior")) * n) / F.sum(n)).alias("baseline_log_loss"),
                      F.sum(n).alias("trips"))


def _hvfhv_model_rows(hvfhv: DataFrame) -> DataFrame:
    miles = F.col("trip_miles")
    return hvfhv.select(
        file_year("source_file").alias("year"), file_month("source_file").alias("month"),
        miles.alias("miles"), F.col("trip_time").cast("double").alias("secs"),
        F.col("base_passenger_fare").alias("fare"),
        F.col("request_datetime").alias("request_ts"), F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"), F.hour("request_datetime").cast("double").alias("_h"),
        weekend_flag("request_datetime").cast("double").alias("_w"),
        F.col("PULocationID").cast("string").alias("_pz"), F.col("DOLocationID").cast("string").alias("_dz"),
    ).where(F.col("_h").isNotNull() & F.col("_w").isNotNull()
            & (km(miles) > 0) & (km(miles) <= 500) & ~F.isnan(miles))


def _predicted(rows: DataFrame, numeric: list[str], label: str, train_last_year: int) -> DataFrame:
    enc = OneHotEncoder(inputCols=["_h", "_w", "_pi", "_di"], outputCols=["_h1", "_w1", "_pz1", "_dz1"],
                        dropLast=False, handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*numeric, "_h1", "_w1", "_pz1", "_dz1"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=1e-3, maxIter=MAX_ITERATIONS)
    train = rows.where(F.col("year") <= train_last_year)
    model = _converged(Pipeline(stages=[_zone_index(), enc, vec, lr]).fit(train))
    return model.transform(rows.where(F.col("year") > train_last_year)).select(
        "year", "month", "request_ts", "pickup_zone", "dropoff_zone", *numeric,
        F.col(label).alias("actual"), F.col("prediction").alias("predicted"))


def monthly_errors(predictions: DataFrame) -> DataFrame:
    """How far the predictions of ``fare_model`` or ``trip_time_model`` are off in each month."""
    err = F.col("predicted") - F.col("actual")
    return predictions.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


def fare_model(hvfhv: DataFrame, train_last_year: int = 2022) -> DataFrame:
    """Ride-hail passenger fare from distance, duration, zones and request
    time (linear model with zone and hour effects).

    One row per trip of the later files, with its actual and its predicted fare.
    """
    rows = _hvfhv_model_rows(hvfhv).where(F.col("fare").isNotNull() & ~F.isnan("fare")
                                          & F.col("secs").isNotNull() & (F.col("secs") > 0))
    return _predicted(rows, ["miles", "secs"], "fare", train_last_year)


def trip_time_model(hvfhv: DataFrame, train_last_year: int = 2022) -> DataFrame:
    """Ride-hail trip duration (seconds) from distance, zones and request time.

    One row per trip of the later files, with its actual and its predicted duration.
    """
    rows = _hvfhv_model_rows(hvfhv).where(F.col("secs").isNotNull() & (F.col("secs") > 0)
                                          & (F.col("secs") <= 86_400))
    return _predicted(rows, ["miles"], "secs", train_last_year)


def _calendar(spark: SparkSession, first: date, end: date) -> DataFrame:
    """Days from ``first`` up to, but not including, ``end``."""
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range((end - first).days).select(
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofweek(day).alias("dow"))


def demand_forecast(trips: DataFrame, train_last_year: int = 2022, history_months: int = 12,
                    months_ahead: int = 12) -> DataFrame:
    """Hourly trips per service and drop-off zone for the months after the
    training period.

    The forecast for an hour of a future day is the mean trips the zone had in
    that hour on the same weekday over the last ``history_months`` training
    months. Trips count for the day of their pick-up, and every calendar day
    counts, with or without trips. Per forecast month there is one row for each
    hour in which the zone had trips: the forecast mean trips per day next to the
    actual mean, which is NULL for months that no file of the service covers yet.
    """
    spark = trips.sparkSession

    def month_after(months: int) -> date:
        return date(train_last_year + 1 + months // 12, months % 12 + 1, 1)

    start, split, end = month_after(-history_months), month_after(0), month_after(months_ahead)
    pickup = F.col("pickup_ts")

    def picked_up(first: date, before: date, last_file_year: int) -> DataFrame:
        rows = years(trips, first.year, last_file_year).where(F.col("dropoff_zone").isNotNull())
        return (rows.where((pickup >= F.lit(first).cast("timestamp_ntz")) & (pickup < F.lit(before).cast("timestamp_ntz")))
                .select("service", F.col("dropoff_zone").alias("zone"), F.year(pickup).alias("year"),
                        F.month(pickup).alias("month"), F.dayofweek(pickup).alias("dow"), F.hour(pickup).alias("hour")))

    days = _calendar(spark, start, split).groupBy("dow").agg(F.count(F.lit(1)).alias("n_days"))
    profile = (picked_up(start, split, train_last_year).groupBy("service", "zone", "dow", "hour")
               .agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(days), "dow")
               .select("service", "zone", "dow", "hour", (F.col("n") / F.col("n_days")).alias("rate")))
    # At most seven rows for each forecast month.
    ahead = _calendar(spark, split, end)
    lengths = ahead.groupBy("year", "month").agg(F.count(F.lit(1)).alias("days"))
    mix = ahead.groupBy("year", "month", "dow").agg(F.count(F.lit(1)).alias("dow_days")).join(lengths, ["year", "month"])
    keys = ["service", "zone", "year", "month", "hour"]
    forecast = (profile.join(F.broadcast(mix), "dow").groupBy(*keys, "days")
                .agg((F.sum(F.col("rate") * F.col("dow_days")) / F.col("days")).alias("forecast_trips")))
    # Late trips of the last month come with the files of the next one.
    actual = picked_up(split, end, end.year).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    covered = (years(trips, split.year, end.year).select("service", "year", "month").distinct()
               .withColumn("covered", F.lit(True)))
    return (forecast.join(actual, keys, "left").join(F.broadcast(covered), ["service", "year", "month"], "left")
            .select(*keys, "forecast_trips",
                    F.when(F.col("covered"), F.coalesce("n", F.lit(0)) / F.col("days")).alias("actual_trips")))
