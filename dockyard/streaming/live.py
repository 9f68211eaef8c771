"""Answers that grow while readings, trips and messages arrive: confirmed departures, alarms, re-sent messages.

All three are exact whatever the order in which rows arrive and however they are split into
batches (see :mod:`dockyard.streaming.slices`). Every job takes ``root``, the folder of its
tables: called again with the same one, it takes up what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.sequence import neighbours
from dockyard.plans.trips import DISTINCT_TRIPS_DUCKDB, duck_wallclock
from dockyard.session import work_folder
from dockyard.streaming import io, slices

_MINUTE = 60_000_000
_TRIP = ["trip_id", "start_terminal", "start_time", "slice"]


def confirmations(trips: DataFrame, readings: DataFrame, minutes: int = 10) -> DataFrame:
    """``trips`` with the readings of their start station in the first ``minutes``; at least one row each.

    Both sides meet by station and stretch of time, so a busy station is spread over tasks.
    """
    span = minutes * _MINUTE
    at, time = F.unix_micros("start_time"), F.unix_micros("time")
    trips = trips.select(*_TRIP).distinct()
    stretch = F.floor(at / span)
    looking = trips.where("start_terminal IS NOT NULL AND start_time IS NOT NULL")
    looking = looking.select("trip_id", F.col("start_terminal").alias("station_id"), at.alias("at"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    seen = readings.select("station_id", "time", "bikes_available", "docks_available").distinct()
    found = looking.join(seen.withColumn("stretch", F.floor(time / span)), ["station_id", "stretch"]).where(time.between(F.col("at"), F.col("at") + span))
    found = found.select("trip_id", F.col("time").alias("reading_time"), "bikes_available", "docks_available")
    return trips.join(found, "trip_id", "left")


def trip_departure_confirmed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every trip with the readings that its start station sent in the ten minutes after it began."""
    root = root or work_folder(spark, "departures")
    start = tp.wallclock("start_date")
    trips = io.table_stream(spark, tables_dir, "trips").select("trip_id", "start_terminal", start.alias("start_time"))
    slices.land(trips.withColumn("slice", slices.slice_of(F.unix_micros("start_time"))), root, "trips")
    readings = io.table_stream(spark, tables_dir, "station_status").where("station_id IS NOT NULL AND time IS NOT NULL")
    slices.land(readings.withColumn("slice", slices.slice_of(F.unix_micros("time"))), root, "readings")
    slices.refresh(spark, root, ["trips", "readings"], 1, confirmations)
    schema = "trip_id long, start_terminal int, start_time timestamp, slice long, reading_time timestamp, bikes_available int, docks_available int"
    return slices.current(spark, root, schema).drop("slice")


def runs_of_empty_readings(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """Where stations run empty for ``minutes`` at least, and how each closes a slice.

    Rows with ``closing`` hold a station's last reading in the slice: whether it is ``empty`` and
    its time. The others hold the first reading of a run; where ``open``, it is also the
    station's first in the slice, and only the closing before tells whether the run began there.
    """
    used = readings.groupBy("station_id", "time", "slice").agg(F.max("bikes_available").alias("bikes"))
    used = used.withColumn("micros", F.unix_micros("time"))
    hour = F.floor(F.col("micros") / (60 * _MINUTE))
    begins = neighbours(used, ["station_id", "slice"], ["micros"], hour, prev_cols=["bikes"])
    begins = begins.where((F.col("bikes") == 0) & (~F.col("has_prev") | (F.col("prev_bikes") != 0)))
    span = minutes * _MINUTE
    stretch = F.floor(F.col("micros") / span)
    stops = used.where("bikes <> 0").select("station_id", stretch.alias("stretch"), F.col("micros").alias("stop"))
    near = begins.select("station_id", "micros", F.explode(F.array(stretch, stretch + 1)).alias("stretch")).join(stops, ["station_id", "stretch"])
    near = near.where((F.col("stop") > F.col("micros")) & (F.col("stop") < F.col("micros") + span)).select("station_id", "micros")
    long = begins.join(near, ["station_id", "micros"], "left_anti")
    closings = used.groupBy("slice", "station_id").agg(F.max("time").alias("time"), (F.max_by("bikes", "micros") == 0).alias("empty"))
    return long.select("slice", "station_id", "time", (~F.col("has_prev")).alias("open"), F.lit(False).alias("closing"), F.lit(True).alias("empty")).unionByName(
        closings.select("slice", "station_id", "time", F.lit(False).alias("open"), F.lit(True).alias("closing"), "empty")
    )


def stockout_alarms(spark: SparkSession, tables_dir: str, root: str | None = None, minutes: int = 30) -> DataFrame:
    """One alarm for each time that a station has been empty for half an hour, also if it fell silent."""
    root = root or work_folder(spark, "alarms")
    readings = io.table_stream(spark, tables_dir, "station_status").select("station_id", "bikes_available", "time").dropna()
    slices.land(readings.withColumn("slice", slices.slice_of(F.unix_micros("time"))), root, "readings")
    slices.refresh(spark, root, ["readings"], 1, lambda r: runs_of_empty_readings(r, minutes))
    rows = slices.current(spark, root, "slice long, station_id int, time timestamp, open boolean, closing boolean, empty boolean")
    closings = rows.where("closing")  # a row per station and slice
    before = F.lag("empty").over(Window.partitionBy("station_id").orderBy("slice"))
    before = closings.select("slice", "station_id", before.alias("was_empty"))
    began = rows.where("NOT closing").join(before, ["slice", "station_id"]).where("NOT open OR was_empty IS NULL OR NOT was_empty")
    alarm = F.timestamp_micros(F.unix_micros("time") + minutes * _MINUTE)
    latest = closings.agg(F.max("time")).scalar()
    return began.select("station_id", F.col("time").alias("empty_since"), alarm.alias("alarm_time")).where(F.col("alarm_time") <= latest)


def without_resends(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """``messages`` whose value was not sent in the ``minutes`` before.

    A value that is sent all the time is put in order hour by hour.
    """
    timed = messages.distinct().withColumn("micros", F.unix_micros("timestamp"))
    hour = F.floor(F.col("micros") / (60 * _MINUTE))
    order = ["micros", "topic", "partition", "offset"]
    after = neighbours(timed, ["value"], order, hour, prev_cols=["micros"])
    again = F.col("has_prev") & (F.col("micros") - F.col("prev_micros") <= minutes * _MINUTE)
    return after.where(~again).select("slice", "topic", "partition", "offset", "timestamp", "value")


def metric_recent_resends(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Messages without those sent again within ten minutes; only the day before is ever looked at again."""
    root = root or work_folder(spark, "resends")
    messages = io.table_stream(spark, tables_dir, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    slices.land(messages.where("value IS NOT NULL").withColumn("slice", slices.slice_of(F.unix_micros("timestamp"))), root, "messages")
    slices.refresh(spark, root, ["messages"], -1, without_resends)
    kept = slices.current(spark, root, "slice long, topic string, partition int, offset long, timestamp timestamp, value binary")
    return kept.select("topic", "partition", "offset", "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


TRIP_DEPARTURE_CONFIRMED_DUCKDB = f"""
WITH t AS (SELECT trip_id, start_terminal, {duck_wallclock('start_date')} AS start_time FROM {DISTINCT_TRIPS_DUCKDB}),
r AS (SELECT DISTINCT * FROM station_status)
SELECT trip_id, start_terminal, start_time, r.time AS reading_time, bikes_available, docks_available
FROM t LEFT JOIN r ON r.station_id = start_terminal AND r.time BETWEEN start_time AND start_time + INTERVAL 10 MINUTES
"""

STOCKOUT_ALARMS_DUCKDB = """
WITH u AS (SELECT station_id, time, max(bikes_available) AS bikes FROM station_status
           WHERE station_id IS NOT NULL AND time IS NOT NULL AND bikes_available IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(bikes) OVER (PARTITION BY station_id ORDER BY time) AS before,
             min(CASE WHEN bikes <> 0 THEN time END) OVER (PARTITION BY station_id ORDER BY time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS stop FROM u)
SELECT station_id, time AS empty_since, time + INTERVAL 30 MINUTES AS alarm_time FROM s
WHERE bikes = 0 AND (before IS NULL OR before <> 0) AND (stop IS NULL OR stop >= time + INTERVAL 30 MINUTES)
  AND time + INTERVAL 30 MINUTES <= (SELECT max(time) FROM u)
"""

METRIC_RECENT_RESENDS_DUCKDB = """
SELECT topic, partition, "offset", timestamp, decode(value) AS value FROM topic_messages WHERE value IS NOT NULL
QUALIFY coalesce(timestamp - lag(timestamp) OVER (PARTITION BY value ORDER BY timestamp, topic, partition, "offset") > INTERVAL 10 MINUTES, true)
"""
