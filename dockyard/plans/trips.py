"""Trip analytics: round trips, flows between stations, bikes and data checks.

Exported trips repeat some rows verbatim (same trip_id, same row). Jobs that speak
of trips count each trip_id once: :func:`distinct_trips` drops the copies with a
hash aggregate on trip_id that is partially applied before the shuffle. The round-trip
top list (:func:`top_round_trips`) is defined over exported rows instead and counts
copies each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.reshape import explode_rows
from dockyard.operators.sequence import neighbours
from dockyard.session import work_folder
from dockyard.sources import tables


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; ``trips`` must hold that column.

    Exported copies are exact repeats, so whole rows are compared: unlike picking a row per
    trip_id, that is a hash aggregate and needs no sort.
    """
    return trips.dropDuplicates()


def round_trip_counts(trips: DataFrame, subscription: str = "Customer") -> DataFrame:
    """Rows per start station where start and end names are equal, for one rider type."""
    return (
        trips.where((F.col("subscription") == F.lit(subscription)) & (F.col("start_station") == F.col("end_station")))
        .groupBy(F.col("start_station").alias("station"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


# Round trips as SQL over a replaceable ``trips`` view; values bound as parameters.
TOP_ROUND_TRIPS_SQL = (
    "SELECT start_station AS station, count(*) AS count FROM trips "
    "WHERE subscription = :subscription AND start_station = end_station "
    "GROUP BY start_station ORDER BY count DESC, station LIMIT :k"
)


def top_round_trips(spark: SparkSession, tables_dir: str, k: int = 5, subscription: str = "Customer") -> DataFrame:
    """The k stations with most round trips by one rider type, ties by station name."""
    counts = round_trip_counts(tables.trips(spark, tables_dir), subscription)
    return top_k(counts, k, F.desc("count"), F.asc("station"))


def top_round_trips_sql(
    spark: SparkSession, tables_dir: str, k: int = 5, subscription: str = "Customer"
) -> DataFrame:
    """The round-trip top list as SQL over a ``trips`` view."""
    tables.trips(spark, tables_dir).createOrReplaceTempView("trips")
    return spark.sql(TOP_ROUND_TRIPS_SQL, args={"subscription": subscription, "k": k})


def trips_by_start_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips by the hour field of their start time, in hour order."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_date"))
    return (
        t.select(tp.wallclock_hour("start_date").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour")
    )


def trip_duration_by_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and duration statistics per subscription text as stored."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "subscription", "duration"))
    return t.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of station names: trips and mean duration."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_station", "end_station", "duration"))
    return (
        t.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
        .groupBy("start_station", "end_station")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_duration"))
    )


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station name and day."""
    t = distinct_trips(
        tables.trips(spark, tables_dir).select("trip_id", "start_station", "start_date", "end_station", "end_date")
    )
    moves = t.select(
        explode_rows(
            ["station", "day", "dep", "arr"],
            [
                [F.col("start_station"), tp.day_of_text("start_date"), F.lit(1), F.lit(0)],
                [F.col("end_station"), tp.day_of_text("end_date"), F.lit(0), F.lit(1)],
            ],
        )
    )
    return (
        moves.where(F.col("station").isNotNull())
        .groupBy("station", "day")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start station: trips, round trips, Customer round trips and their share."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_station", "end_station", "subscription"))
    rt = F.col("start_station") == F.col("end_station")
    return (
        t.where(F.col("start_station").isNotNull())
        .groupBy(F.col("start_station").alias("station"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(rt).alias("round_trips"),
            F.count_if(rt & (F.col("subscription") == "Customer")).alias("customer_round_trips"),
        )
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


def bike_usage_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used bikes by distinct trips, with total riding seconds."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "bike", "duration"))
    usage = t.groupBy("bike").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("total_duration")
    )
    return top_k(usage, k, F.desc("trips"), F.asc("bike"))


def subscriber_zip_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Home zip codes with the most Subscriber trips."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "subscription", "zip_code"))
    counts = (
        t.where((F.col("subscription") == "Subscriber") & F.col("zip_code").isNotNull())
        .groupBy("zip_code")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return top_k(counts, k, F.desc("trips"), F.asc("zip_code"))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that start where the same bike's previous trip did not end.

    Trips of a bike are ordered by wall-clock start time, then trip_id. The per-bike
    order is computed in day buckets, so a bike with a huge history is not sorted by
    one task.
    """
    # Exported copies of a trip are whole-row repeats, so deduplicating whole rows after
    # hash-partitioning by (bike, start day) is exact and the bike windows reuse that
    # partitioning: the trips move once.
    t = (
        tables.trips(spark, tables_dir)
        .select("trip_id", "bike", "start_date", "start_station", "end_station")
        .withColumn("start_time", tp.wallclock("start_date"))
        .withColumn("_bucket", tp.utc_date("start_time"))
        .repartition("bike", "_bucket")
        .dropDuplicates()
    )
    seq = neighbours(
        t,
        key=["bike"],
        order=["start_time", "trip_id"],
        bucket=None,
        prev_cols=["trip_id", "end_station"],
    )
    moved = (
        F.col("has_prev")
        & F.col("prev_end_station").isNotNull()
        & F.col("start_station").isNotNull()
        & (F.col("prev_end_station") != F.col("start_station"))
    )
    return seq.where(moved).select(
        "bike",
        F.col("prev_trip_id"),
        "trip_id",
        F.col("prev_end_station").alias("from_station"),
        F.col("start_station").alias("to_station"),
    )


def trips_unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip station names that match no station name, with trip counts per end."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_station", "end_station"))
    uses = t.select(
        "trip_id",
        explode_rows(
            ["station", "s", "e"],
            [[F.col("start_station"), F.lit(1), F.lit(0)], [F.col("end_station"), F.lit(0), F.lit(1)]],
        ),
    ).where(F.col("station").isNotNull())
    known = tables.stations(spark, tables_dir).select(F.col("name").alias("station")).distinct()
    unknown = uses.join(known, "station", "left_anti")
    per_trip = unknown.groupBy("station", "trip_id").agg(F.max("s").alias("s"), F.max("e").alias("e"))
    return per_trip.groupBy("station").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("s").cast("long").alias("as_start"),
        F.sum("e").cast("long").alias("as_end"),
    )


def trip_terminal_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ends whose terminal id is unknown or names another station."""
    t = distinct_trips(
        tables.trips(spark, tables_dir).select(
            "trip_id", "start_station", "start_terminal", "end_station", "end_terminal"
        )
    )
    ends = t.select(
        "trip_id",
        explode_rows(
            ["side", "station", "terminal"],
            [
                [F.lit("start"), F.col("start_station"), F.col("start_terminal")],
                [F.lit("end"), F.col("end_station"), F.col("end_terminal")],
            ],
        ),
    ).where(F.col("station").isNotNull() & F.col("terminal").isNotNull())
    st = tables.stations(spark, tables_dir).select(
        F.col("station_id").alias("terminal"), F.col("name").alias("terminal_name")
    )
    j = ends.join(st, "terminal", "left")
    return j.where(F.col("terminal_name").isNull() | (F.col("terminal_name") != F.col("station"))).select(
        "trip_id", "side", "station", "terminal", "terminal_name"
    )


def trip_date_problems(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """The first problem of each trip's dates and duration; trips without one are dropped."""
    s, e = tp.wallclock("start_date"), tp.wallclock("end_date")
    t = trips.select("trip_id", "duration", s.alias("start_time"), e.alias("end_time"))
    elapsed = F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time"))
    seconds = elapsed / 1_000_000
    problem = (
        F.when(F.col("start_time").isNull(), "bad_start_date")
        .when(F.col("end_time").isNull(), "bad_end_date")
        .when(F.col("end_time") < F.col("start_time"), "end_before_start")
        .when(F.col("duration").isNull(), "duration_null")
        .when(F.abs(seconds - F.col("duration")) > tolerance_seconds, "duration_mismatch")
    )
    return t.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "trip_id",
        "problem",
        "start_time",
        "end_time",
        "duration",
    )


def trip_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of trip dates, written as a table and read back."""
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "duration", "start_date", "end_date"))
    out = work_folder(spark, "trip_date_validation")
    trip_date_problems(t).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trips_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips table, one row per trip_id, written and read back."""
    out = work_folder(spark, "trips_clean")
    distinct_trips(tables.trips(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

DISTINCT_TRIPS_DUCKDB = "(SELECT DISTINCT ON (trip_id) * FROM trips)"
_DUCK_WALL = r"'^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{4}) ([0-9]|1[0-9]|2[0-3]):([0-5][0-9])$'"


def duck_wallclock(c: str) -> str:
    parts = [f"CAST(regexp_extract({c}, {_DUCK_WALL}, {i}) AS INTEGER)" for i in (3, 1, 2, 4, 5)]
    return (
        f"CASE WHEN regexp_matches({c}, {_DUCK_WALL}) THEN "
        f"try_cast(printf('%04d-%02d-%02d %02d:%02d:00', {', '.join(parts)}) AS TIMESTAMP) END"
    )


TOP_ROUND_TRIPS_DUCKDB = """
SELECT start_station AS station, count(*) AS count FROM trips
WHERE subscription = 'Customer' AND start_station = end_station
GROUP BY 1 ORDER BY count DESC, station LIMIT 5
"""

TRIPS_BY_START_HOUR_DUCKDB = f"""
SELECT CAST(regexp_extract(start_date, {_DUCK_WALL}, 4) AS INTEGER) AS hour, count(*) AS trips
FROM {DISTINCT_TRIPS_DUCKDB} WHERE regexp_matches(start_date, {_DUCK_WALL}) GROUP BY 1 ORDER BY 1
"""

TRIP_DURATION_BY_SUBSCRIPTION_DUCKDB = f"""
SELECT subscription, count(*) AS trips, avg(duration) AS avg_duration,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM {DISTINCT_TRIPS_DUCKDB} GROUP BY 1
"""

STATION_PAIR_FLOWS_DUCKDB = f"""
SELECT start_station, end_station, count(*) AS trips, avg(duration) AS avg_duration
FROM {DISTINCT_TRIPS_DUCKDB} WHERE start_station IS NOT NULL AND end_station IS NOT NULL GROUP BY 1, 2
"""

STATION_DAILY_NET_FLOW_DUCKDB = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRIPS_DUCKDB}),
m AS (
  SELECT start_station AS station, CAST({duck_wallclock('start_date')} AS DATE) AS day, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT end_station, CAST({duck_wallclock('end_date')} AS DATE), 0, 1 FROM t
)
SELECT station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM m WHERE station IS NOT NULL GROUP BY 1, 2
"""

ROUND_TRIP_SHARE_DUCKDB = f"""
SELECT start_station AS station, count(*) AS trips,
       count(*) FILTER (WHERE start_station = end_station) AS round_trips,
       count(*) FILTER (WHERE start_station = end_station AND subscription = 'Customer') AS customer_round_trips,
       (count(*) FILTER (WHERE start_station = end_station)) / count(*) AS share
FROM {DISTINCT_TRIPS_DUCKDB} WHERE start_station IS NOT NULL GROUP BY 1
"""

BIKE_USAGE_TOP_DUCKDB = f"""
SELECT bike, count(*) AS trips, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM {DISTINCT_TRIPS_DUCKDB} GROUP BY 1 ORDER BY trips DESC, bike LIMIT 10
"""

SUBSCRIBER_ZIP_TOP_DUCKDB = f"""
SELECT zip_code, count(*) AS trips FROM {DISTINCT_TRIPS_DUCKDB}
WHERE subscription = 'Subscriber' AND zip_code IS NOT NULL
GROUP BY 1 ORDER BY trips DESC, zip_code LIMIT 10
"""

BIKE_RELOCATIONS_DUCKDB = f"""
WITH t AS (SELECT *, {duck_wallclock('start_date')} AS st FROM {DISTINCT_TRIPS_DUCKDB}),
s AS (
  SELECT bike, trip_id, start_station,
         lag(trip_id) OVER w AS prev_trip_id, lag(end_station) OVER w AS prev_end,
         row_number() OVER w AS rn
  FROM t WINDOW w AS (PARTITION BY bike ORDER BY st ASC NULLS FIRST, trip_id)
)
SELECT bike, prev_trip_id, trip_id, prev_end AS from_station, start_station AS to_station
FROM s WHERE rn > 1 AND prev_end IS NOT NULL AND start_station IS NOT NULL AND prev_end <> start_station
"""

TRIPS_UNKNOWN_STATIONS_DUCKDB = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRIPS_DUCKDB}),
u AS (
  SELECT trip_id, start_station AS station, 1 AS s, 0 AS e FROM t
  UNION ALL SELECT trip_id, end_station, 0, 1 FROM t
),
k AS (SELECT * FROM u WHERE station IS NOT NULL AND station NOT IN (SELECT name FROM stations WHERE name IS NOT NULL))
SELECT station, count(DISTINCT trip_id) AS trips,
       count(DISTINCT trip_id) FILTER (WHERE s = 1) AS as_start,
       count(DISTINCT trip_id) FILTER (WHERE e = 1) AS as_end
FROM k GROUP BY 1
"""

TRIP_TERMINAL_MISMATCH_DUCKDB = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRIPS_DUCKDB}),
e AS (
  SELECT trip_id, 'start' AS side, start_station AS station, start_terminal AS terminal FROM t
  UNION ALL SELECT trip_id, 'end', end_station, end_terminal FROM t
)
SELECT e.trip_id, e.side, e.station, e.terminal, s.name AS terminal_name
FROM e LEFT JOIN stations s ON s.station_id = e.terminal
WHERE e.station IS NOT NULL AND e.terminal IS NOT NULL AND (s.name IS NULL OR s.name <> e.station)
"""

TRIP_DATE_VALIDATION_DUCKDB = f"""
WITH t AS (
  SELECT trip_id, duration, {duck_wallclock('start_date')} AS s, {duck_wallclock('end_date')} AS e
  FROM {DISTINCT_TRIPS_DUCKDB}
),
p AS (
  SELECT *, CASE
    WHEN s IS NULL THEN 'bad_start_date'
    WHEN e IS NULL THEN 'bad_end_date'
    WHEN e < s THEN 'end_before_start'
    WHEN duration IS NULL THEN 'duration_null'
    WHEN abs(epoch(e) - epoch(s) - duration) > 60 THEN 'duration_mismatch'
  END AS problem FROM t
)
SELECT trip_id, problem, s AS start_time, e AS end_time, duration FROM p WHERE problem IS NOT NULL
"""

TRIPS_DEDUP_DUCKDB = f"SELECT * FROM {DISTINCT_TRIPS_DUCKDB}"


# ---------------------------------------------------------------------------
# Sketch-based summaries (bounded memory per group)
# ---------------------------------------------------------------------------


def approx_distinct_bikes(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct bikes leaving each start station (HyperLogLog++)."""
    t = tables.trips(spark, tables_dir).where(F.col("start_station").isNotNull())
    return t.groupBy(F.col("start_station").alias("station")).agg(
        F.approx_count_distinct("bike", rsd).alias("bikes")
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per subscription (NULL is a group).

    ``percentile_approx`` keeps a bounded quantile sketch per group and returns values
    that occur in the group, with rank error about n / accuracy.
    """
    t = distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "subscription", "duration")).where(
        F.col("duration").isNotNull()
    )
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("subscription").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "subscription",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def station_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips started and ended per station name and hour of day (distinct trips).

    Departures count at the start station and the start text's hour; arrivals at the end
    station and the end text's hour. Null names and unparseable times are left out.
    """
    t = distinct_trips(
        tables.trips(spark, tables_dir).select("trip_id", "start_station", "start_date", "end_station", "end_date")
    )
    moves = t.select(
        explode_rows(
            ["station", "hour", "dep", "arr"],
            [
                [F.col("start_station"), tp.wallclock_hour("start_date"), F.lit(1), F.lit(0)],
                [F.col("end_station"), tp.wallclock_hour("end_date"), F.lit(0), F.lit(1)],
            ],
        )
    ).where(F.col("station").isNotNull() & F.col("hour").isNotNull())
    return moves.groupBy("station", "hour").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )


STATION_HOURLY_DEMAND_DUCKDB = f"""
WITH t AS (SELECT * FROM {DISTINCT_TRIPS_DUCKDB}),
m AS (
  SELECT start_station AS station,
         CASE WHEN regexp_matches(start_date, {_DUCK_WALL}) THEN CAST(regexp_extract(start_date, {_DUCK_WALL}, 4) AS INTEGER) END AS hour,
         1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT end_station,
         CASE WHEN regexp_matches(end_date, {_DUCK_WALL}) THEN CAST(regexp_extract(end_date, {_DUCK_WALL}, 4) AS INTEGER) END,
         0, 1 FROM t
)
SELECT station, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM m WHERE station IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
"""
