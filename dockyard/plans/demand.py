"""Trip reports over time and groups: overlaps, rolling demand, the trip cube, bikes seen per station."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.reshape import explode_rows
from dockyard.operators.spans import overlapping_pairs, trailing_sum
from dockyard.plans.trips import DISTINCT_TRIPS_DUCKDB, distinct_trips, duck_wallclock
from dockyard.session import work_folder
from dockyard.sources import tables

WEEK_MINUTES = 7 * 24 * 60


def _minute(text: str):
    return F.floor(F.unix_seconds(tp.wallclock(text)) / 60)


def _instant(minute: str):
    return F.timestamp_seconds(F.col(minute) * 60)


def overlapping_bike_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trips that had one bike under way at the same time, and how long.

    Such pairs can't be, so they show wrong bike numbers or times. Trips without two valid
    times, or that end before they start, are left out.
    """
    trips = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "bike", "start_date", "end_date"))
    timed = trips.select("trip_id", "bike", _minute("start_date").alias("start"), _minute("end_date").alias("end"))
    pairs = overlapping_pairs(timed, "bike", "trip_id", "start", "end")
    for side in ("first", "second"):
        pairs = pairs.join(timed.select(F.col("trip_id").alias(side), F.col("start").alias(f"{side}_start"), F.col("end").alias(f"{side}_end")), side)
    ends = pairs.withColumns({"from": F.greatest("first_start", "second_start"), "to": F.least("first_end", "second_end")})
    return ends.select(
        "bike", F.col("first").alias("first_trip"), F.col("second").alias("second_trip"),
        _instant("from").alias("overlap_start"), _instant("to").alias("overlap_end"),
    )


def rolling_station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trip, departures of its start station in the last seven days and the station's rank that day.

    Trips are counted per station and minute before anything is put in order.
    """
    trips = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_terminal", "start_date"))
    timed = trips.select("trip_id", "start_terminal", _minute("start_date").alias("minute")).where("start_terminal IS NOT NULL AND minute IS NOT NULL")
    minutes = timed.groupBy("start_terminal", "minute").agg(F.count(F.lit(1)).alias("n"))
    rolled = trailing_sum(minutes, ["start_terminal"], "minute", "n", WEEK_MINUTES, "trips_7d").drop("n")
    days = minutes.groupBy("start_terminal", F.floor(F.col("minute") / 1440).alias("day")).agg(F.sum("n").alias("n"))
    ranked = days.withColumn("day_rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("n")))).drop("n")
    found = rolled.withColumn("day", F.floor(F.col("minute") / 1440)).join(ranked, ["start_terminal", "day"])
    return timed.join(found, ["start_terminal", "minute"]).select("trip_id", "start_terminal", _instant("minute").alias("start_time"), "trips_7d", "day_rank")


def trip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration, different bikes and trips by hour for landmark, weekday and rider type, with all subtotals.

    ``all_...`` tells a subtotal over a column from the group of trips without a value there.
    Trips are reduced to one row per group and bike first, which is what the subtotals share.
    """
    trips = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_terminal", "start_date", "subscription", "duration", "bike"))
    places = tables.stations(spark, tables_dir).select(F.col("station_id").alias("start_terminal"), "landmark")
    day = tp.iso_weekday(tp.utc_date(tp.wallclock("start_date"))).cast("int")
    named = trips.join(places, "start_terminal", "left").withColumn("weekday", day)
    named = named.withColumn("hour", F.when(F.col("weekday").isNotNull(), tp.wallclock_hour("start_date")))
    hours = [f"h{h:02d}" for h in range(24)]
    groups = ["landmark", "weekday", "subscription"]
    per_bike = named.groupBy(*groups, "bike").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("seconds"), F.count("duration").alias("timed"),
        *[F.count(F.when(F.col("hour") == h, 1)).alias(c) for h, c in enumerate(hours)],
    )
    return per_bike.cube(*groups).agg(
        *[(F.grouping(g) == 1).alias(f"all_{g}s") for g in groups],
        F.sum("trips").alias("trips"), F.try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"), F.count_distinct("bike").alias("bikes"),
        *[F.sum(c).alias(c) for c in hours],
    )


#: Size of a sketch as a power of two: about 1.6 % standard error, 2 KB at most.
SKETCH = 12


def add_daily_bikes(trips: DataFrame, folder: str) -> None:
    """Add sketches of the bikes in ``trips``, one per station and day, to the table in ``folder``.

    Earlier trips aren't read. Sketches of one day merge, and trips that were added before
    change nothing, so a load may be repeated.
    """
    ends = [[F.col(f"{e}_terminal"), F.to_date(tp.wallclock(f"{e}_date"))] for e in ("start", "end")]
    seen = trips.select("bike", explode_rows(["station_id", "day"], ends)).where("station_id IS NOT NULL AND day IS NOT NULL")
    daily = seen.groupBy("station_id", "day").agg(F.hll_sketch_agg("bike", SKETCH).alias("bikes"))
    daily.write.mode("append").parquet(folder)


def bikes_between(daily: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many different bikes each station saw in each of ``ranges`` (first and last day), from sketches alone."""
    each = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day")) for a, b in ranges])
    inside = F.filter(each, lambda r: F.col("day").between(r["from_day"], r["to_day"]))
    merged = daily.select("station_id", "bikes", F.inline(inside)).groupBy("from_day", "to_day", "station_id")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bikes"))


def bikes_seen_between(
    spark: SparkSession, tables_dir: str, root: str | None = None,
    ranges: Sequence[tuple[dt.date, dt.date]] = ((dt.date(2015, 2, 22), dt.date(2015, 2, 28)), (dt.date(2014, 9, 1), dt.date(2015, 8, 31))),
) -> DataFrame:
    """Bikes seen per station and range of days; the daily summaries stay in ``root`` and later calls add to them."""
    folder = f"{root or work_folder(spark, 'bikes_seen')}/daily"
    add_daily_bikes(tables.trips(spark, tables_dir), folder)
    return bikes_between(spark.read.parquet(folder), ranges)


OVERLAPPING_BIKE_TRIPS_DUCKDB = f"""
WITH t AS (SELECT trip_id, bike, {duck_wallclock('start_date')} AS s, {duck_wallclock('end_date')} AS e FROM {DISTINCT_TRIPS_DUCKDB})
SELECT a.bike, a.trip_id AS first_trip, b.trip_id AS second_trip, b.s AS overlap_start, least(a.e, b.e) AS overlap_end
FROM t a JOIN t b ON a.bike = b.bike AND a.s < a.e AND b.s < b.e AND b.s < a.e AND (a.s, a.trip_id) < (b.s, b.trip_id)
"""

ROLLING_STATION_DEMAND_DUCKDB = f"""
WITH t AS (SELECT trip_id, start_terminal, {duck_wallclock('start_date')} AS start_time FROM {DISTINCT_TRIPS_DUCKDB}),
v AS (SELECT * FROM t WHERE start_terminal IS NOT NULL AND start_time IS NOT NULL),
d AS (SELECT start_terminal, CAST(start_time AS DATE) AS day, rank() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY count(*) DESC) AS day_rank
      FROM v GROUP BY 1, 2)
SELECT trip_id, v.start_terminal, start_time,
       count(*) OVER (PARTITION BY v.start_terminal ORDER BY start_time RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS trips_7d,
       CAST(day_rank AS INTEGER) AS day_rank
FROM v JOIN d ON v.start_terminal = d.start_terminal AND CAST(start_time AS DATE) = day
"""

TRIP_CUBE_DUCKDB = f"""
WITH t AS (SELECT s.landmark, isodow({duck_wallclock('start_date')}) AS weekday, subscription, duration, bike, hour({duck_wallclock('start_date')}) AS h
           FROM {DISTINCT_TRIPS_DUCKDB} t LEFT JOIN stations s ON s.station_id = t.start_terminal)
SELECT landmark, CAST(weekday AS INTEGER) AS weekday, subscription, grouping(landmark) = 1 AS all_landmarks, grouping(weekday) = 1 AS all_weekdays,
       grouping(subscription) = 1 AS all_subscriptions, count(*) AS trips, avg(duration) AS mean_duration, count(DISTINCT bike) AS bikes,
       {", ".join(f"count(*) FILTER (h = {h}) AS h{h:02d}" for h in range(24))}
FROM t GROUP BY CUBE (landmark, weekday, subscription)
"""
