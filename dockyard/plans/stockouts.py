"""What empty stations cost riders: departures that were lost, and where else a bike was to be had."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.sequence import last_marker, neighbours
from dockyard.plans.trips import DISTINCT_TRIPS_DUCKDB, distinct_trips, duck_wallclock
from dockyard.sources import tables

_HOUR = 3_600_000_000
EARTH_RADIUS_M = 6_371_000.0


def _readings(status: DataFrame) -> DataFrame:
    """``station_id``, ``micros`` and ``bikes`` of complete readings, one for each station and time."""
    known = status.select("station_id", F.unix_micros("time").alias("micros"), F.col("bikes_available").alias("bikes")).dropna()
    return known.groupBy("station_id", "micros").agg(F.max("bikes").alias("bikes"))


def _hour(micros: str = "micros"):
    return F.floor(F.col(micros) / _HOUR)


def empty_and_open_time(readings: DataFrame, departures: DataFrame) -> DataFrame:
    """``empty`` and ``open`` microseconds and ``departures`` in open time, by station and hour of day.

    ``readings`` are as from :func:`_readings`; ``departures`` has ``station_id`` and ``micros``.
    Both are put in order together, hour by hour, so a departure finds the reading that holds.
    A stretch without readings counts in at most 24 rows, however long it lasts.
    """
    left = departures.select("station_id", "micros", F.lit(None).cast("int").alias("bikes"), F.lit(1).alias("trips"))
    events = readings.withColumn("trips", F.lit(0)).unionByName(left).groupBy("station_id", "micros")
    events = events.agg(F.max("bikes").alias("bikes"), F.sum("trips").alias("trips"))
    timed = neighbours(events, ["station_id"], ["micros"], _hour(), next_cols=["micros"], keep_bucket=True)
    timed = last_marker(timed, ["station_id"], ["micros"], None, "bikes", "held")
    # A station's last reading holds for no time.
    last = readings.groupBy("station_id").agg(F.max("micros").alias("last"))
    held = timed.join(last, "station_id").where((F.col("micros") < F.col("last")) & F.col("held").isNotNull())

    first, final = _hour(), F.floor((F.col("next_micros") - 1) / _HOUR)
    hours = F.sequence(first, F.least(final, first + 23))
    spread = held.select("station_id", "micros", "next_micros", "trips", (F.col("held") == 0).alias("empty"), F.posexplode(hours).alias("place", "at"))
    of_day = F.pmod("at", F.lit(24))

    def up_to(micros: str):
        """Time within this hour of day, from the epoch to an instant."""
        days = F.floor(F.col(micros) / (24 * _HOUR))
        into = F.col(micros) - days * (24 * _HOUR) - of_day * _HOUR
        return days * _HOUR + F.greatest(F.lit(0), F.least(F.lit(_HOUR), into))

    spread = spread.withColumns({"time": up_to("next_micros") - up_to("micros"), "hour": of_day.cast("int")})
    open_trips = F.when(~F.col("empty") & (F.col("place") == 0), F.col("trips")).otherwise(0)
    return spread.groupBy("station_id", "hour").agg(
        F.sum(F.when(F.col("empty"), F.col("time")).otherwise(0)).alias("empty"),
        F.sum(F.when(F.col("empty"), 0).otherwise(F.col("time"))).alias("open"),
        F.sum(open_trips).alias("departures"),
    )


def lost_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures that each station lost while it stood empty, by hour of day.

    They are estimated from its departures in the same hour of day while it had bikes. ``lost`` is
    NULL where it never had any in that hour.
    """
    trips = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_terminal", "start_date"))
    starts = trips.select(F.col("start_terminal").alias("station_id"), F.unix_micros(tp.wallclock("start_date")).alias("micros")).dropna()
    times = empty_and_open_time(_readings(tables.station_status(spark, tables_dir)), starts).where("empty > 0")
    hours = times.select("station_id", "hour", (F.col("empty") / _HOUR).alias("empty_hours"), (F.col("open") / _HOUR).alias("open_hours"), "departures")
    return hours.withColumn("lost", F.try_divide("departures", "open_hours") * F.col("empty_hours"))


def _metres(lat, long, to_lat, to_long) -> np.ndarray:
    """Great-circle distance between points in radians."""
    half = np.sin((lat - to_lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((long - to_long) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


#: Time that one task takes, for all stations. Six hours of a reading a minute from 10,000 stations are 3.6 million rows.
_STRETCH = 6 * _HOUR
#: Distances that a task works out at once.
_AT_ONCE = 1 << 20
_FOUND = "station_id int, start_micros long, alternative int, bikes int, distance_m double"


def _nearest_with_bikes(rows: pd.DataFrame) -> pd.DataFrame:
    """The stockouts of one stretch with the nearest other station that had bikes.

    ``rows`` has the readings of that stretch and each station's last one before it.
    """
    rows = rows.sort_values(["station_id", "micros"])
    ids, first, rank = np.unique(rows["station_id"].to_numpy(), return_index=True, return_inverse=True)
    lat, long = (np.radians(rows[c].to_numpy(float)[first]) for c in ("lat", "long"))
    micros, bikes, begins = rows["micros"].to_numpy(), rows["bikes"].to_numpy(), rows["begins"].to_numpy()
    start, span = micros.min(), 2 * _STRETCH
    places = rank * span + (micros - start)  # in order of station, then time
    found = []
    asked = np.flatnonzero(begins)
    for part in np.array_split(asked, len(asked) * len(ids) // _AT_ONCE + 1):
        own = rank[part][:, None]
        last = np.searchsorted(places, np.arange(len(ids)) * span + (micros[part] - start)[:, None], "right") - 1
        usable = (last >= first) & (bikes[last] > 0) & (own != np.arange(len(ids)))
        away = _metres(lat[own], long[own], lat, long)
        away = np.where(usable & ~np.isnan(away), away, np.inf)
        best = away.argmin(axis=1)  # of equally near ones the smallest id
        each = np.arange(len(part))
        none = np.isinf(away[each, best])
        found.append(pd.DataFrame({
            "station_id": ids[rank[part]],
            "start_micros": micros[part],
            "alternative": pd.array(ids[best], "Int64"),
            "bikes": pd.array(bikes[last[each, best]], "Int64"),
            "distance_m": away[each, best],
        }))
        found[-1].loc[none, ["alternative", "bikes", "distance_m"]] = None
    return pd.concat(found)


def nearest_alternatives(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Every stockout in ``readings`` with the nearest other station that still had bikes.

    ``places`` has ``station_id``, ``lat`` and ``long``, NULL where unknown. Work is cut by time:
    a task takes the readings of all stations in six hours and what they reported last before,
    so its size depends on the number of stations and not on the length of the history.
    """
    stretch = F.floor(F.col("micros") / _STRETCH).alias("stretch")
    timed = neighbours(readings, ["station_id"], ["micros"], _hour(), prev_cols=["bikes"])
    begins = (F.col("bikes") == 0) & (~F.col("has_prev") | (F.col("prev_bikes") != 0))
    inside = timed.select("station_id", "micros", "bikes", begins.alias("begins"), stretch)
    asked = inside.where("begins").select("stretch").distinct()

    # A station's last reading in a stretch is what later ones start with, until it reports again.
    closing = readings.groupBy("station_id", stretch).agg(F.max_by("bikes", "micros").alias("bikes"))
    until = asked.agg(F.max("stretch")).scalar()
    closing = neighbours(closing, ["station_id"], ["stretch"], F.floor(F.col("stretch") / 120), next_cols=["stretch"])
    to = F.least(F.coalesce("next_stretch", until), until)
    before = closing.where(F.col("stretch") < to).select("station_id", "bikes", F.explode(F.sequence(F.col("stretch") + 1, to)).alias("stretch"))
    before = before.withColumns({"micros": F.col("stretch") * _STRETCH - 1, "begins": F.lit(False)})
    rows = inside.unionByName(before).join(asked, "stretch", "left_semi").join(places, "station_id")
    return rows.groupBy("stretch").applyInPandas(_nearest_with_bikes, _FOUND)


def stockout_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each time a station ran out of bikes, the nearest station that still had some.

    Stations without a position, or at latitude and longitude 0, are nobody's alternative; their
    own stockouts stay, without one.
    """
    placed = F.col("lat").isNotNull() & F.col("long").isNotNull() & ~((F.col("lat") == 0) & (F.col("long") == 0))
    places = tables.stations(spark, tables_dir).select("station_id", *[F.when(placed, F.col(c)).alias(c) for c in ("lat", "long")])
    readings = _readings(tables.station_status(spark, tables_dir)).join(places, "station_id", "left_semi")
    found = nearest_alternatives(readings, places)
    return found.select("station_id", F.timestamp_micros("start_micros").alias("start_time"), "alternative", "bikes", "distance_m")


_DUCK_READINGS = """r AS (SELECT station_id, time, max(bikes_available) AS bikes FROM station_status
      WHERE station_id IS NOT NULL AND time IS NOT NULL AND bikes_available IS NOT NULL GROUP BY 1, 2)"""

LOST_DEPARTURES_DUCKDB = f"""
WITH {_DUCK_READINGS},
held AS (SELECT *, lead(time) OVER (PARTITION BY station_id ORDER BY time) AS until FROM r),
pieces AS (SELECT station_id, bikes, greatest(time, h) AS a, least(until, h + INTERVAL 1 HOUR) AS b, hour(h) AS hour
           FROM (SELECT *, unnest(generate_series(date_trunc('hour', time), until, INTERVAL 1 HOUR)) AS h FROM held WHERE until IS NOT NULL)
           WHERE h < until),
hours AS (SELECT station_id, hour, sum(CASE WHEN bikes = 0 THEN epoch_us(b) - epoch_us(a) ELSE 0 END) / 3.6e9 AS empty_hours,
                 sum(CASE WHEN bikes <> 0 THEN epoch_us(b) - epoch_us(a) ELSE 0 END) / 3.6e9 AS open_hours FROM pieces GROUP BY 1, 2),
t AS (SELECT start_terminal AS station_id, {duck_wallclock('start_date')} AS began FROM {DISTINCT_TRIPS_DUCKDB}),
d AS (SELECT station_id, hour(began) AS hour, count(*) AS n FROM t JOIN held USING (station_id)
      WHERE began >= held.time AND began < held.until AND bikes <> 0 GROUP BY 1, 2)
SELECT station_id, CAST(hour AS INTEGER) AS hour, empty_hours, open_hours, coalesce(n, 0) AS departures,
       CASE WHEN open_hours > 0 THEN coalesce(n, 0) / open_hours * empty_hours END AS lost
FROM hours LEFT JOIN d USING (station_id, hour) WHERE empty_hours > 0
"""

STOCKOUT_ALTERNATIVES_DUCKDB = f"""
WITH {_DUCK_READINGS},
p AS (SELECT station_id, radians(lat) AS lat, radians(long) AS long FROM stations
      WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = 0 AND long = 0)),
s AS (SELECT station_id, time AS start_time FROM (SELECT *, lag(bikes) OVER (PARTITION BY station_id ORDER BY time) AS before FROM r)
      WHERE bikes = 0 AND (before IS NULL OR before <> 0) AND station_id IN (SELECT station_id FROM stations)),
asked AS (SELECT s.station_id, s.start_time, o.station_id AS other, 2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, sin((p.lat - o.lat) / 2) ** 2
                 + cos(p.lat) * cos(o.lat) * sin((p.long - o.long) / 2) ** 2))) AS metres
          FROM s JOIN p USING (station_id) JOIN p o ON o.station_id <> s.station_id),
known AS (SELECT asked.*, r.bikes FROM asked ASOF JOIN r ON r.station_id = asked.other AND r.time <= asked.start_time),
best AS (SELECT * FROM known WHERE bikes > 0
         QUALIFY row_number() OVER (PARTITION BY station_id, start_time ORDER BY metres, other) = 1)
SELECT station_id, start_time, other AS alternative, bikes, metres AS distance_m FROM s LEFT JOIN best USING (station_id, start_time)
"""
