"""Weather next to trips: daily trip counts, rainy against dry days, monthly summaries.

Weather is a small fixed-size table (days x zip codes); trips are reduced to one
count per day before they meet it, so the join input is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.plans.trips import distinct_trips
from dockyard.sources import tables


def is_rainy(events: Column) -> Column:
    """True when the events text mentions rain in any case; NULL events are dry."""
    return F.coalesce(F.lower(events).contains("rain"), F.lit(False))


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Distinct trips by the date part of their start text."""
    return (
        distinct_trips(trips.select("trip_id", "start_date"))
        .groupBy(tp.day_of_text("start_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("day").isNotNull())
    )


def _weather_with_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = tables.weather(spark, tables_dir).withColumn("day", tp.day_of_text("date"))
    per_day = trips_per_day(tables.trips(spark, tables_dir))
    return w.join(per_day, "day", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))


def daily_trips_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather row's day and zip code with the day's trip count."""
    return _weather_with_trips(spark, tables_dir).select(
        "day", "zip_code", "trips", "mean_temperature_f", "precipitation_inches", "events"
    )


def rain_day_trip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather zip code: rainy and dry days and mean daily trips on each."""
    j = _weather_with_trips(spark, tables_dir).withColumn("_rain", is_rainy(F.col("events")))
    return j.groupBy("zip_code").agg(
        F.count_if(F.col("_rain")).alias("rain_days"),
        F.count_if(~F.col("_rain")).alias("dry_days"),
        F.avg(F.when(F.col("_rain"), F.col("trips"))).alias("avg_trips_rain"),
        F.avg(F.when(~F.col("_rain"), F.col("trips"))).alias("avg_trips_dry"),
    )


def weather_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather per zip code: mean temperature, hottest day, rain total, rainy days."""
    w = tables.weather(spark, tables_dir).withColumn("day", tp.day_of_text("date"))
    return w.groupBy("zip_code", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("mean_temperature_f").alias("avg_mean_temperature"),
        F.max("max_temperature_f").alias("max_temperature"),
        F.coalesce(F.sum("precipitation_inches"), F.lit(0.0)).alias("total_precipitation"),
        F.count_if(is_rainy(F.col("events"))).alias("rain_days"),
    )


def weather_trip_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather zip code: least-squares fit of a day's trips on its mean temperature.

    Days are weather rows with a known mean temperature, paired with the day's distinct
    trips (0 when none). Returns the number of days, slope (trips per degree F),
    intercept and correlation; all are single-pass aggregates.
    """
    j = _weather_with_trips(spark, tables_dir).where(F.col("mean_temperature_f").isNotNull())
    y, x = F.col("trips").cast("double"), F.col("mean_temperature_f").cast("double")
    return j.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.corr(y, x).alias("correlation"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

_DUCK_DAY = (
    "CASE WHEN regexp_matches(split_part({c}, ' ', 1), '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{{4}})$') "
    "THEN try_strptime(split_part({c}, ' ', 1), '%m/%d/%Y')::DATE END"
)

_DUCK_WEATHER_TRIPS = f"""
WITH t AS (SELECT {_DUCK_DAY.format(c='start_date')} AS day, count(*) AS trips
           FROM (SELECT DISTINCT ON (trip_id) * FROM trips) GROUP BY 1),
w AS (SELECT *, {_DUCK_DAY.format(c='date')} AS day FROM weather),
j AS (SELECT w.*, coalesce(t.trips, 0) AS trips,
             coalesce(contains(lower(w.events), 'rain'), false) AS rain
      FROM w LEFT JOIN t ON t.day = w.day AND t.day IS NOT NULL)
"""

DAILY_TRIPS_WEATHER_DUCKDB = (
    _DUCK_WEATHER_TRIPS + "SELECT day, zip_code, trips, mean_temperature_f, precipitation_inches, events FROM j"
)

RAIN_DAY_TRIP_RATIO_DUCKDB = (
    _DUCK_WEATHER_TRIPS
    + """
SELECT zip_code, count(*) FILTER (WHERE rain) AS rain_days, count(*) FILTER (WHERE NOT rain) AS dry_days,
       avg(trips) FILTER (WHERE rain) AS avg_trips_rain, avg(trips) FILTER (WHERE NOT rain) AS avg_trips_dry
FROM j GROUP BY 1
"""
)

WEATHER_MONTHLY_SUMMARY_DUCKDB = f"""
SELECT zip_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS days,
       avg(mean_temperature_f) AS avg_mean_temperature, max(max_temperature_f) AS max_temperature,
       coalesce(sum(precipitation_inches), 0.0) AS total_precipitation,
       count(*) FILTER (WHERE contains(lower(events), 'rain')) AS rain_days
FROM (SELECT *, {_DUCK_DAY.format(c='date')} AS d FROM weather) GROUP BY 1, 2, 3
"""

WEATHER_TRIP_ELASTICITY_DUCKDB = (
    _DUCK_WEATHER_TRIPS
    + """
SELECT zip_code, count(*) AS days, regr_slope(trips, mean_temperature_f) AS slope,
       regr_intercept(trips, mean_temperature_f) AS intercept, corr(trips, mean_temperature_f) AS correlation
FROM j WHERE mean_temperature_f IS NOT NULL GROUP BY 1
"""
)
