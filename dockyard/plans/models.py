"""Learned predictions on held-out data: rider type, availability and trip duration.

Training and scoring run as Spark ML pipelines or grouped aggregates, so both scale
with the tables. Stations enter as smoothed target encodings learned from the training rows (a
grouped aggregate), so unseen stations fall back to the overall mean and the
number of stations is not limited by a categorical-feature bound.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.plans.trips import distinct_trips
from dockyard.sources import tables


def _trip_features(trips: DataFrame) -> DataFrame:
    start = tp.wallclock("start_date")
    weekday = F.coalesce(tp.iso_weekday(tp.utc_date(start)), F.lit(0)).cast("double")
    return trips.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("duration"), F.lit(0)), F.lit(0)).cast("double")).alias("log_duration"),
        F.coalesce(tp.utc_hour(start), F.lit(-1)).cast("double").alias("hour"),
        weekday.alias("weekday"),
        (weekday >= 6).cast("double").alias("weekend"),
        F.coalesce((F.col("start_station") == F.col("end_station")).cast("double"), F.lit(0.0)).alias("round_trip"),
    )


def target_encoding(train: DataFrame, key: str, target: str, overall: float, out: str, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed mean of ``target`` per ``key`` from training rows: (sum + w * overall) / (n + w).

    A grouped aggregate, so it scales with the number of keys rather than being bound
    by a categorical-feature limit.
    """
    smoothed = (F.sum(target) + F.lit(prior_weight * overall)) / (F.count(F.lit(1)) + F.lit(prior_weight))
    return train.groupBy(key).agg(smoothed.alias(out))


def _mean(train: DataFrame, target: str) -> float:
    return train.agg(F.avg(target)).first()[0] or 0.0


def _encode(rows: DataFrame, enc: DataFrame, key: str, overall: float, out: str) -> DataFrame:
    """``rows`` with the encoding of ``key``; keys not seen in training get the overall mean."""
    return rows.join(enc, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(overall)))


_CLASSIFIER_INPUTS = ["log_duration", "hour", "weekday", "weekend", "round_trip", "start_share", "end_share"]


def subscription_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(Customer) for held-out trips (trip_id divisible by 5), trained on the other labelled trips.

    Features: log duration, start hour and weekday, round trip, and the smoothed
    Customer share of the start and end stations learned from the training trips.
    Subscription and zip code are never used as inputs.
    """
    t = distinct_trips(tables.trips(spark, tables_dir))
    labelled = _trip_features(
        t.where(F.col("subscription").isin("Customer", "Subscriber")).withColumn(
            "label", (F.col("subscription") == "Customer").cast("int")
        )
    )
    test_rows = F.col("trip_id") % 5 == 0
    train = labelled.where(~test_rows)
    test = labelled.where(test_rows)
    overall = _mean(train, "label")
    ends = {"start_station": "start_share", "end_station": "end_share"}
    shares = {key: target_encoding(train, key, "label", overall, out) for key, out in ends.items()}

    def encode(rows: DataFrame) -> DataFrame:
        for key, out in ends.items():
            rows = _encode(rows, shares[key], key, overall, out)
        return rows

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_CLASSIFIER_INPUTS, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=7),
        ]
    ).fit(encode(train))
    scored = model.transform(encode(test))
    return scored.select("trip_id", "label", vector_to_array("probability")[1].alias("p_customer"))


def availability_forecast(spark: SparkSession, tables_dir: str, split: str = "2015-08-01") -> DataFrame:
    """Forecast bikes available from station, weekday and hour; trained before ``split``.

    The model is a table of medians of bikes available per (station, weekday, hour),
    backed off to (station, hour), the station and then all stations where a cell is empty;
    the median minimises absolute error. Fitting and scoring are grouped aggregates
    and joins on bounded tables (stations x 168 cells).
    """
    st = tables.stations(spark, tables_dir).select("station_id")
    r = (
        tables.station_status(spark, tables_dir)
        .where(F.col("station_id").isNotNull() & F.col("time").isNotNull() & F.col("bikes_available").isNotNull())
        .dropDuplicates()
        .join(st, "station_id", "left_semi")
        .withColumn("weekday", tp.iso_weekday(tp.utc_date("time")))
        .withColumn("hour", tp.utc_hour("time"))
    )
    boundary = tp.utc_instant(*[int(x) for x in split.split("-")])
    train = r.where(F.col("time") < F.lit(boundary))
    test = r.where(F.col("time") >= F.lit(boundary))
    med = F.percentile_approx("bikes_available", 0.5, 10_000).cast("double")
    cell = train.groupBy("station_id", "weekday", "hour").agg(med.alias("p_cell"))
    hourly = train.groupBy("station_id", "hour").agg(med.alias("p_hour"))
    station = train.groupBy("station_id").agg(med.alias("p_station"))
    overall = train.agg(med).scalar()
    scored = (
        test.join(cell, ["station_id", "weekday", "hour"], "left")
        .join(hourly, ["station_id", "hour"], "left")
        .join(station, ["station_id"], "left")
    )
    return scored.select(
        "station_id",
        "time",
        F.col("bikes_available").alias("actual"),
        F.coalesce("p_cell", "p_hour", "p_station", overall).alias("predicted"),
    )


def trip_duration_model(spark: SparkSession, tables_dir: str, split: str = "2015-08-01") -> DataFrame:
    """Predict trip duration at the start from station, time, rider type and the day's weather.

    Trained on trips that start before ``split`` and scored on the later ones. The
    target is log duration (durations are heavy-tailed); predictions are seconds.
    The start station enters as its smoothed mean log duration over training trips,
    and weather is reduced to one row per day (mean over zip codes) before the join.
    """
    t = distinct_trips(tables.trips(spark, tables_dir)).where(F.col("duration").isNotNull())
    w = (
        tables.weather(spark, tables_dir)
        .groupBy(tp.day_of_text("date").alias("day"))
        .agg(
            F.avg("mean_temperature_f").alias("temp"),
            F.max(F.coalesce(F.lower("events").contains("rain"), F.lit(False)).cast("int")).alias("rain"),
        )
    )
    start = tp.wallclock("start_date")
    f = (
        t.withColumn("day", tp.day_of_text("start_date"))
        .join(w, "day", "left")
        .select(
            "trip_id",
            "duration",
            "start_station",
            start.alias("start_time"),
            F.log1p(F.greatest(F.col("duration"), F.lit(0)).cast("double")).alias("label"),
            F.coalesce(tp.utc_hour(start), F.lit(-1)).cast("double").alias("hour"),
            F.coalesce(tp.iso_weekday(tp.utc_date(start)), F.lit(0)).cast("double").alias("weekday"),
            F.coalesce((F.col("subscription") == "Customer").cast("double"), F.lit(0.5)).alias("customer"),
            F.coalesce("temp", F.lit(0.0)).cast("double").alias("temp"),
            F.coalesce("rain", F.lit(0)).cast("double").alias("rain"),
        )
    )
    boundary = tp.utc_instant(*[int(x) for x in split.split("-")])
    test_rows = F.col("start_time") >= F.lit(boundary)
    train = f.where(F.col("start_time") < F.lit(boundary))
    overall = _mean(train, "label")
    enc = target_encoding(train, "start_station", "label", overall, "station_level")
    model = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["hour", "weekday", "customer", "station_level", "temp", "rain"],
                outputCol="features",
                handleInvalid="keep",
            ),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=7),
        ]
    ).fit(_encode(train, enc, "start_station", overall, "station_level"))
    scored = model.transform(_encode(f.where(test_rows), enc, "start_station", overall, "station_level"))
    return scored.select("trip_id", F.col("duration").alias("actual"), F.expm1("prediction").alias("predicted"))
