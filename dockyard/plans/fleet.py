"""Bikes in motion: trips under way, stock against trips, truck routes and the trip fact table.

These jobs combine trips with dock readings over time. Rows are reduced to one per minute,
hour or day before anything is put in order, so that windows along time hold a number of
rows that the calendar bounds, however many readings or trips a station has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.reshape import explode_rows
from dockyard.operators.sequence import last_marker
from dockyard.plans.trips import DISTINCT_TRIPS_DUCKDB, distinct_trips, duck_wallclock
from dockyard.session import work_folder
from dockyard.sources import tables

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def _before(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def trips_under_way(trips: DataFrame) -> DataFrame:
    """``hour``, ``peak`` and ``mean`` of the trips under way, from ``start_time`` and ``end_time``.

    Trips become steps up and down, summed per minute. Hours in which nothing starts or ends
    repeat the level before them. Trips that do not end after they start are left out.
    """
    minute = {c: F.floor(F.unix_micros(c) / _MINUTE) for c in ("start_time", "end_time")}
    valid = trips.where(F.col("end_time") > F.col("start_time"))
    steps = valid.select(explode_rows(["minute", "step"], [[minute["start_time"], F.lit(1)], [minute["end_time"], F.lit(-1)]]))
    steps = steps.groupBy("minute").agg(F.sum("step").alias("step")).withColumn("hour", F.floor(F.col("minute") / 60))
    in_hour = Window.partitionBy("hour").orderBy("minute")
    until = F.coalesce(F.lead("minute").over(in_hour), (F.col("hour") + 1) * 60)
    levels = steps.withColumn("level", F.sum("step").over(in_hour)).withColumn("minutes", until - F.col("minute"))
    hours = levels.groupBy("hour").agg(
        F.sum("step").alias("step"),
        F.max("level").alias("highest"),
        F.sum(F.col("level") * F.col("minutes")).alias("area"),
        F.min("minute").alias("first"),
    )
    # One row per hour of the calendar.
    along = Window.partitionBy(F.lit(0)).orderBy("hour")
    hours = hours.withColumn("before", F.coalesce(F.sum("step").over(_before(along)), F.lit(0)))
    hours = hours.withColumn("next", F.lead("hour").over(along)).withColumn("after", F.col("before") + F.col("step"))
    opening = F.when(F.col("first") > F.col("hour") * 60, F.col("before")).otherwise(0)
    busy = F.struct(
        F.col("hour"), F.greatest(F.col("before") + F.col("highest"), opening).alias("peak"),
        (F.col("before") + F.col("area") / 60).alias("mean"),
    )
    quiet = F.when(
        (F.col("after") > 0) & (F.col("next") > F.col("hour") + 1),
        F.transform(
            F.sequence(F.col("hour") + 1, F.col("next") - 1),
            lambda h: F.struct(h.alias("hour"), F.col("after").alias("peak"), F.col("after").cast("double").alias("mean")),
        ),
    )
    every = hours.select(F.inline(F.concat(F.array(busy), F.coalesce(quiet, F.array().cast("array<struct<hour:bigint,peak:bigint,mean:double>>")))))
    return every.where("peak > 0").select(F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), "peak", "mean")


def fleet_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and mean bikes out at once in every hour, to size the fleet."""
    trips = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_date", "end_date"))
    return trips_under_way(trips.select(tp.wallclock("start_date").alias("start_time"), tp.wallclock("end_date").alias("end_time")))


def _trip_ends(trips: DataFrame, *keep: str) -> DataFrame:
    """Both ends of every trip: ``keep``, ``is_start``, ``station_id`` and ``time``; ends without either are left out."""
    ends = [
        [F.lit(side == "start"), F.col(f"{side}_terminal"), tp.wallclock(f"{side}_date")] for side in ("start", "end")
    ]
    found = trips.select(*keep, explode_rows(["is_start", "station_id", "time"], ends))
    return found.where(F.col("station_id").isNotNull() & F.col("time").isNotNull())


def bike_stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each station's bikes from one daily closing reading to the next, less what trips explain.

    Trips are counted up to each closing reading; the difference of two such counts is what
    happened between them. What is left over was moved by trucks, lost or miscounted.
    """
    readings = tables.station_status(spark, tables_dir).where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull() & F.col("bikes_available").isNotNull()
    )
    closing = readings.groupBy("station_id", tp.utc_date("time").alias("day")).agg(
        F.max(F.struct("time", "bikes_available")).alias("last")
    )
    trips = tables.trips(spark, tables_dir).select("trip_id", "start_terminal", "start_date", "end_terminal", "end_date")
    per_minute = _trip_ends(distinct_trips(trips)).groupBy("station_id", "time").agg(
        F.count_if("is_start").alias("out"), F.count_if(~F.col("is_start")).alias("back")
    )
    dated = per_minute.withColumn("day", tp.utc_date("time")).join(closing, ["station_id", "day"], "left")
    in_time = F.col("time") <= F.col("last.time")
    daily = dated.groupBy("station_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("out", "back")],
        *[F.coalesce(F.sum(F.when(in_time, F.col(c))), F.lit(0)).alias(f"{c}_in_time") for c in ("out", "back")],
    )
    days = closing.join(daily, ["station_id", "day"], "full")
    along = Window.partitionBy("station_id").orderBy("day")
    for c in ("out", "back"):
        earlier = F.coalesce(F.sum(c).over(_before(along)), F.lit(0))
        days = days.withColumn(f"{c}_so_far", earlier + F.coalesce(f"{c}_in_time", F.lit(0)))
    closed = days.where(F.col("last").isNotNull()).select(
        "station_id",
        "day",
        F.lag("last.bikes_available").over(along).alias("opening"),
        F.col("last.bikes_available").alias("closing"),
        (F.col("out_so_far") - F.lag("out_so_far").over(along)).alias("departures"),
        (F.col("back_so_far") - F.lag("back_so_far").over(along)).alias("arrivals"),
    )
    unexplained = F.col("closing").cast("long") - F.col("opening") - F.col("arrivals") + F.col("departures")
    return closed.where(F.col("opening").isNotNull()).withColumn("unexplained", unexplained)


def _episodes(readings: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """Per station and UTC day, how many runs of zeros begin in each of ``columns``; NULLs are skipped.

    Readings are put in order within an hour only; whether an hour's first zero goes on from
    before is told by the last value of the station's earlier hours.
    """
    hourly = readings.withColumn("_hour", tp.hour_number("time"))
    w = Window.partitionBy("station_id", "_hour").orderBy(*order)
    for c in columns:
        hourly = hourly.withColumn(f"_prev_{c}", F.last(c, ignorenulls=True).over(_before(w)))
    sums = []
    for c in columns:
        value, prev = F.col(c), F.col(f"_prev_{c}")
        sums += [
            F.count_if((value == 0) & (prev != 0)).alias(f"_begun_{c}"),
            F.max(F.when(prev.isNull(), value)).alias(f"_first_{c}"),
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(f"_last_{c}"),
        ]
    hours = hourly.groupBy("station_id", "_hour").agg(*sums)
    along = Window.partitionBy("station_id").orderBy("_hour")
    begun = []
    for c in columns:
        before = F.last(f"_last_{c}", ignorenulls=True).over(_before(along))
        opens = (F.col(f"_first_{c}") == 0) & F.coalesce(before != 0, F.lit(True))
        begun.append((F.col(f"_begun_{c}") + F.coalesce(opens.cast("long"), F.lit(0))).alias(c))
    day = F.date_from_unix_date(F.floor(F.col("_hour") / 24).cast("int")).alias("day")
    counted = hours.select("station_id", day, *begun)
    return counted.groupBy("station_id", "day").agg(*[F.sum(c).alias(c) for c in columns])


def rebalancing_truck_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's moves of bikes, north to south, from stations that were full to those that were empty.

    A full-dock episode frees half of a station's docks in bikes, a stockout episode needs as
    many. Surplus and missing bikes are laid out along one line per day; each stretch between
    two ends of stations on that line is a move.
    """
    stations = tables.stations(spark, tables_dir).where("dockcount > 0").select("station_id", "lat", "dockcount")
    readings = tables.station_status(spark, tables_dir).where(F.col("time").isNotNull())
    readings = readings.join(stations.select("station_id"), "station_id", "left_semi")
    episodes = _episodes(readings, ["bikes_available", "docks_available"], ["time", "bikes_available", "docks_available"])
    half = F.floor(F.col("dockcount") / 2)
    net = episodes.join(stations, "station_id").select(
        "day", "station_id", "lat", ((F.col("docks_available") - F.col("bikes_available")) * half).alias("net")
    )
    southwards = Window.partitionBy("day", F.col("net") > 0).orderBy(F.col("lat").desc_nulls_last(), "station_id")
    ends = net.where("net != 0").withColumn("end", F.sum(F.abs("net")).over(southwards))
    marks = ends.groupBy("day", "end").agg(
        F.max(F.when(F.col("net") > 0, F.col("station_id"))).alias("from"),
        F.max(F.when(F.col("net") < 0, F.col("station_id"))).alias("to"),
    )
    # At most two rows per station and day.
    line = Window.partitionBy("day").orderBy("end")
    onward = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moves = marks.select(
        "day",
        F.row_number().over(line).alias("move"),
        F.first("from", ignorenulls=True).over(onward).alias("from_station"),
        F.first("to", ignorenulls=True).over(onward).alias("to_station"),
        (F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))).alias("bikes"),
    )
    return moves.where(F.col("from_station").isNotNull() & F.col("to_station").isNotNull())


def last_readings(ends: DataFrame, readings: DataFrame) -> DataFrame:
    """``ends`` with ``reading``: the last complete one of the station at or before ``time``, NULL if there is none.

    Both are merged along time within a station's hour, and what an hour starts with comes from
    the hours before, so that a busy station is spread over many tasks.
    """
    known = F.struct("bikes_available", "docks_available")
    complete = readings.where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull()
        & F.col("bikes_available").isNotNull() & F.col("docks_available").isNotNull()
    )
    # Of equal times, readings come first.
    facts = complete.groupBy("station_id", "time").agg(F.max(known).alias("_known")).withColumn("_end", F.lit(False))
    both = ends.withColumn("_end", F.lit(True)).unionByName(facts, allowMissingColumns=True)
    hour = tp.hour_number("time")
    found = last_marker(both, ["station_id"], ["time", "_end"], hour, "_known", "reading")
    return found.where("_end").select(*ends.columns, "reading")


def trip_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip once with real times, landmarks, and the bikes and docks last reported at its ends; written as a table."""
    trips = distinct_trips(
        tables.trips(spark, tables_dir).select(
            "trip_id", "duration", "subscription", "start_date", "start_terminal", "end_date", "end_terminal"
        )
    )
    reported = last_readings(_trip_ends(trips, "trip_id"), tables.station_status(spark, tables_dir))
    at_ends = reported.groupBy("trip_id").agg(
        F.max(F.when(F.col("is_start"), F.col("reading.bikes_available"))).alias("bikes_at_start"),
        F.max(F.when(~F.col("is_start"), F.col("reading.docks_available"))).alias("docks_at_end"),
    )
    stations = tables.stations(spark, tables_dir)
    for side in ("start", "end"):
        landmarks = stations.select(F.col("station_id").alias(f"{side}_terminal"), F.col("landmark").alias(f"{side}_landmark"))
        trips = trips.join(landmarks, f"{side}_terminal", "left")
    facts = trips.join(at_ends, "trip_id", "left").select(
        "trip_id",
        tp.wallclock("start_date").alias("start_time"),
        tp.wallclock("end_date").alias("end_time"),
        "duration",
        "subscription",
        "start_landmark",
        "end_landmark",
        "bikes_at_start",
        "docks_at_end",
    )
    folder = work_folder(spark, "trip_facts")
    facts.write.parquet(folder)
    return spark.read.schema(facts.schema).parquet(folder)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

_TIMED_TRIPS = f"""
t AS (SELECT trip_id, duration, subscription, start_terminal, end_terminal,
             {duck_wallclock('start_date')} AS s, {duck_wallclock('end_date')} AS e
      FROM {DISTINCT_TRIPS_DUCKDB})"""

FLEET_IN_USE_DUCKDB = f"""
WITH {_TIMED_TRIPS},
h AS (SELECT unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MINUTE, INTERVAL 1 HOUR)) AS hour, s, e
      FROM t WHERE e > s),
moments AS (SELECT DISTINCT hour, greatest(s, hour) AS m FROM h),
levels AS (SELECT a.hour, a.m, count(*) AS n FROM moments a JOIN h b ON a.hour = b.hour AND b.s <= a.m AND a.m < b.e
           GROUP BY 1, 2),
peaks AS (SELECT hour, max(n) AS peak FROM levels GROUP BY 1),
means AS (SELECT hour, sum(date_diff('minute', greatest(s, hour), least(e, hour + INTERVAL 1 HOUR))) / 60 AS mean FROM h GROUP BY 1)
SELECT hour, peak, mean FROM peaks JOIN means USING (hour)
"""

BIKE_STOCK_RECONCILIATION_DUCKDB = f"""
WITH {_TIMED_TRIPS},
c AS (SELECT station_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, time AT TIME ZONE 'UTC' AS closed, bikes_available AS closing
      FROM station_status WHERE station_id IS NOT NULL AND time IS NOT NULL AND bikes_available IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY time DESC, bikes_available DESC) = 1),
p AS (SELECT *, lag(closed) OVER w AS since, lag(closing) OVER w AS opening FROM c
      WINDOW w AS (PARTITION BY station_id ORDER BY day)),
r AS (SELECT station_id, day, opening, closing,
             (SELECT count(*) FROM t WHERE start_terminal = station_id AND s > since AND s <= closed) AS departures,
             (SELECT count(*) FROM t WHERE end_terminal = station_id AND e > since AND e <= closed) AS arrivals
      FROM p WHERE since IS NOT NULL)
SELECT *, closing - opening - arrivals + departures AS unexplained FROM r
"""

REBALANCING_TRUCK_ROUTES_DUCKDB = f"""
WITH r AS (SELECT DISTINCT s.*, dockcount // 2 AS half, lat FROM station_status s JOIN stations USING (station_id)
           WHERE dockcount > 0 AND time IS NOT NULL),
v AS (SELECT *, bikes_available AS value, -1 AS sign FROM r WHERE bikes_available IS NOT NULL
      UNION ALL SELECT *, docks_available, 1 FROM r WHERE docks_available IS NOT NULL),
b AS (SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, lag(value) OVER (PARTITION BY station_id, sign
             ORDER BY time, bikes_available NULLS FIRST, docks_available NULLS FIRST) AS prev FROM v),
n AS (SELECT day, station_id, any_value(lat) AS lat, sum(sign * half) AS net FROM b
      WHERE value = 0 AND prev IS DISTINCT FROM 0 GROUP BY 1, 2),
e AS (SELECT *, sum(abs(net)) OVER (PARTITION BY day, net > 0 ORDER BY lat DESC NULLS LAST, station_id) AS upto
      FROM n WHERE net <> 0),
m AS (SELECT a.day, a.station_id AS from_station, b.station_id AS to_station,
             least(a.upto, b.upto) - greatest(a.upto - a.net, b.upto + b.net) AS bikes, least(a.upto, b.upto) AS place
      FROM e a JOIN e b ON a.day = b.day AND a.net > 0 AND b.net < 0)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY place) AS INTEGER) AS move, from_station, to_station,
       CAST(bikes AS BIGINT) AS bikes
FROM m WHERE bikes > 0
"""


def _duck_reported(terminal: str, at: str, value: str) -> str:
    return (
        f"(SELECT arg_max({value}, (time, bikes_available, docks_available)) FROM station_status r "
        f"WHERE r.station_id = t.{terminal} AND r.time AT TIME ZONE 'UTC' <= t.{at} "
        "AND bikes_available IS NOT NULL AND docks_available IS NOT NULL)"
    )


TRIP_FACT_TABLE_DUCKDB = f"""
WITH {_TIMED_TRIPS}
SELECT trip_id, s AS start_time, e AS end_time, duration, subscription, a.landmark AS start_landmark, b.landmark AS end_landmark,
       {_duck_reported('start_terminal', 's', 'bikes_available')} AS bikes_at_start,
       {_duck_reported('end_terminal', 'e', 'docks_available')} AS docks_at_end
FROM t LEFT JOIN stations a ON a.station_id = start_terminal LEFT JOIN stations b ON b.station_id = end_terminal
"""
