"""Dock readings: snapshots, daily summaries, stockouts, jumps and data quality.

Readings carry about 1% exact repeats; jobs that say so count each distinct
reading once (``dropDuplicates`` over all four columns, a hash aggregate that is
partially applied before the shuffle). Per-station sequences use the bucketed
operators of :mod:`dockyard.operators.sequence`, so a station that holds a large
share of all readings is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.sequence import neighbours, prior_count
from dockyard.plans.trips import distinct_trips
from dockyard.sources import tables

_ORDER = ["time", "bikes_available", "docks_available"]
#: Readings that one task puts in order, about. Larger tables get more tasks, not larger ones.
READINGS_PER_TASK = 250_000
#: Readings of one task (about 1 GB) before there are more tasks than Spark writes to directly.
MOST_READINGS_PER_TASK = 4_000_000


def distinct_readings(status: DataFrame) -> DataFrame:
    return status.dropDuplicates()


def status_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading once (NULLs compare equal)."""
    return distinct_readings(tables.station_status(spark, tables_dir))


def latest_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent reading per station; ties by bikes, then docks (NULLs lowest)."""
    status = tables.station_status(spark, tables_dir).where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull()
    )
    best = status.groupBy("station_id").agg(F.max(F.struct(*_ORDER)).alias("r"))
    return best.select("station_id", "r.time", "r.bikes_available", "r.docks_available")


def daily_station_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings per station and UTC day with mean, min and max bikes."""
    status = distinct_readings(tables.station_status(spark, tables_dir)).where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull()
    )
    return status.groupBy("station_id", tp.utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("bikes_available").alias("avg_bikes"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
    )


def station_stockout_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: distinct readings, how many were empty and how many full."""
    st = tables.stations(spark, tables_dir).select("station_id", "name")
    status = distinct_readings(
        tables.station_status(spark, tables_dir).join(st.select("station_id"), "station_id", "left_semi")
    )
    per = status.groupBy("station_id").agg(
        F.count("bikes_available").alias("readings"),
        F.count_if(F.col("bikes_available") == 0).alias("empty"),
        F.count_if(F.col("docks_available") == 0).alias("full"),
    )
    j = st.join(per, "station_id", "left")
    return j.select(
        "station_id",
        "name",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("empty", F.lit(0)).alias("empty"),
        F.coalesce("full", F.lit(0)).alias("full"),
        F.try_divide(F.col("empty"), F.col("readings")).alias("empty_share"),
    )


def _ordering_partitions(spark: SparkSession, tables_dir: str) -> int:
    """Partitions in which readings are put in order; 0 leaves the number to Spark.

    It follows the number of readings, as Spark would otherwise merge partitions until there is
    one for each core, however large.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task that reads the table
    writes its rows straight to them. With more it gathers all its rows in memory first, and
    readings take 20 times their size in Parquet there, so partitions are filled up before that,
    whatever ``spark.sql.shuffle.partitions`` says.
    """
    readings = tables.station_status(spark, tables_dir).count()
    direct = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    parts = max(min(readings // READINGS_PER_TASK, direct), readings // MOST_READINGS_PER_TASK)
    return parts if parts > spark.sparkContext.defaultParallelism else 0


def _sequenced_readings(spark: SparkSession, tables_dir: str, parts: int | None = None) -> DataFrame:
    """Distinct complete readings, hash-partitioned by (station, hour) in a ``_bucket`` column.

    The hour is a function of the time, so deduplicating after this partitioning is exact,
    and the per-(station, hour) windows that follow reuse it: the readings move once.
    ``parts`` is their number of partitions, by default that of :func:`_ordering_partitions`.
    """
    if parts is None:
        parts = _ordering_partitions(spark, tables_dir)
    place = [parts] if parts else []
    complete = tables.station_status(spark, tables_dir).where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull() & F.col("bikes_available").isNotNull()
    )
    hourly = complete.withColumn("_bucket", tp.hour_number("time"))
    return hourly.repartition(*place, "station_id", "_bucket").dropDuplicates()


def rebalancing_jumps(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Consecutive readings of a station whose bike count changed by at least ``threshold``."""
    parts = _ordering_partitions(spark, tables_dir)
    seq = neighbours(
        _sequenced_readings(spark, tables_dir, parts),
        key=["station_id"],
        order=_ORDER,
        bucket=None,
        prev_cols=["time", "bikes_available"],
        partitions=parts,
    )
    change = F.col("bikes_available") - F.col("prev_bikes_available")
    return seq.where(F.col("has_prev") & (F.abs(change) >= threshold)).select(
        "station_id",
        F.col("prev_time"),
        "time",
        F.col("prev_bikes_available").alias("prev_bikes"),
        F.col("bikes_available").alias("bikes"),
        change.alias("change"),
    )


def station_stockout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive empty readings per station.

    Each reading is numbered by how many non-empty readings of its station came before
    it. The empty readings of one run share that number, and so does the non-empty
    reading that ends the run (it is the first one counted after them), so one grouped
    aggregate yields every run with its recovery time.
    """
    parts = _ordering_partitions(spark, tables_dir)
    readings = _sequenced_readings(spark, tables_dir, parts)
    numbered = prior_count(readings, ["station_id"], _ORDER, None, F.col("bikes_available") != 0, "_run", parts)
    empty = F.col("bikes_available") == 0
    runs = numbered.groupBy("station_id", "_run").agg(
        F.count_if(empty).alias("readings"),
        F.min(F.when(empty, F.col("time"))).alias("start_time"),
        F.max(F.when(empty, F.col("time"))).alias("last_empty_time"),
        F.max(F.when(~empty, F.col("time"))).alias("recovered_time"),
    )
    return runs.where(F.col("readings") > 0).select(
        "station_id", "start_time", "last_empty_time", "readings", "recovered_time"
    )


def status_capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings whose bikes plus free docks differ from the dock count."""
    st = tables.stations(spark, tables_dir).where(F.col("dockcount").isNotNull()).select("station_id", "dockcount")
    status = distinct_readings(
        tables.station_status(spark, tables_dir)
        .where(F.col("bikes_available").isNotNull() & F.col("docks_available").isNotNull())
        .join(st.select("station_id"), "station_id", "left_semi")
    )
    missing = F.col("dockcount") - F.col("bikes_available") - F.col("docks_available")
    return (
        status.join(st, "station_id")
        .where(missing != 0)
        .select("station_id", "time", "bikes_available", "docks_available", "dockcount", missing.alias("missing"))
    )


def station_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names held by two or more station ids, with the ids in order."""
    st = tables.stations(spark, tables_dir)
    return (
        st.groupBy("name")
        .agg(F.count(F.lit(1)).alias("stations"), F.sort_array(F.collect_list("station_id")).alias("station_ids"))
        .where(F.col("stations") >= 2)
    )


def landmark_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and docks per landmark spelling as stored."""
    st = tables.stations(spark, tables_dir)
    return st.groupBy("landmark").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("dockcount"), F.lit(0)).cast("long").alias("total_docks"),
        F.count_if(F.col("dockcount").isNull()).alias("no_dockcount"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    One small aggregate per column, unioned: each branch reads a single column (Parquet
    prunes the rest) and deduplicates it in two phases, so the table is read once in
    total and no row is replicated per column as a multi-distinct aggregate would do.
    """
    parts = [
        df.select(c).agg(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.countDistinct(F.col(c)).alias("distinct_values"),
        )
        for c in df.columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_share", F.try_divide(F.col("nulls"), F.col("rows")))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the status and trips tables."""
    return null_profile(tables.station_status(spark, tables_dir), "station_status").unionByName(
        null_profile(tables.trips(spark, tables_dir), "trips")
    )


def approx_availability_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact reading count and approximate 10th and 50th percentile of bikes.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n/accuracy).
    """
    status = tables.station_status(spark, tables_dir).where(
        F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull()
    )
    q = F.percentile_approx("bikes_available", [0.1, 0.5], accuracy)
    return (
        status.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("station_id", "readings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"))
    )


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: departures (by terminal id), readings and mean bikes."""
    st = tables.stations(spark, tables_dir).select("station_id", "name")
    known = st.select("station_id")
    readings = (
        distinct_readings(
            tables.station_status(spark, tables_dir)
            .where(F.col("time").isNotNull())
            .join(known, "station_id", "left_semi")
        )
        .groupBy("station_id", tp.utc_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("bikes_available").alias("avg_bikes"))
    )
    deps = (
        distinct_trips(tables.trips(spark, tables_dir).select("trip_id", "start_terminal", "start_date"))
        .select(F.col("start_terminal").alias("station_id"), tp.day_of_text("start_date").alias("day"))
        .join(known, "station_id", "left_semi")
        .where(F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    both = readings.join(deps, ["station_id", "day"], "full")
    return st.join(both, "station_id").select(
        "station_id",
        "day",
        "name",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "avg_bikes",
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

STATUS_DEDUP_DUCKDB = "SELECT DISTINCT * FROM station_status"

LATEST_STATION_STATUS_DUCKDB = """
SELECT station_id, time, bikes_available, docks_available FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
         ORDER BY time DESC, bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST) AS rn
  FROM station_status WHERE station_id IS NOT NULL AND time IS NOT NULL) WHERE rn = 1
"""

DAILY_STATION_AVAILABILITY_DUCKDB = """
SELECT station_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       avg(bikes_available) AS avg_bikes, min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes
FROM (SELECT DISTINCT * FROM station_status) WHERE station_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
"""

STATION_STOCKOUT_SHARE_DUCKDB = """
WITH r AS (SELECT DISTINCT * FROM station_status),
p AS (SELECT station_id, count(bikes_available) AS readings,
             count(*) FILTER (WHERE bikes_available = 0) AS empty,
             count(*) FILTER (WHERE docks_available = 0) AS full FROM r GROUP BY 1)
SELECT s.station_id, s.name, coalesce(p.readings, 0) AS readings, coalesce(p.empty, 0) AS empty,
       coalesce(p.full, 0) AS full,
       CASE WHEN coalesce(p.readings, 0) = 0 THEN NULL ELSE p.empty / p.readings END AS empty_share
FROM stations s LEFT JOIN p ON s.station_id = p.station_id
"""

_DUCK_SEQ = """
WITH r AS (SELECT DISTINCT * FROM station_status
           WHERE station_id IS NOT NULL AND time IS NOT NULL AND bikes_available IS NOT NULL),
s AS (SELECT *, lag(time) OVER w AS prev_time, lag(bikes_available) OVER w AS prev_bikes,
             lead(time) OVER w AS next_time, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY station_id ORDER BY time, bikes_available, docks_available NULLS FIRST))
"""

REBALANCING_JUMPS_DUCKDB = (
    _DUCK_SEQ
    + """
SELECT station_id, prev_time, time, prev_bikes, bikes_available AS bikes, bikes_available - prev_bikes AS change
FROM s WHERE rn > 1 AND abs(bikes_available - prev_bikes) >= 5
"""
)

STATION_STOCKOUT_EPISODES_DUCKDB = (
    _DUCK_SEQ
    + """,
e AS (SELECT *, sum(CASE WHEN bikes_available = 0 AND (rn = 1 OR prev_bikes <> 0) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY station_id ORDER BY time, bikes_available, docks_available NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM s)
SELECT station_id, min(time) AS start_time, max(time) AS last_empty_time, count(*) AS readings,
       arg_max_null(next_time, rn) AS recovered_time
FROM e WHERE bikes_available = 0 GROUP BY station_id, run
"""
)

STATUS_CAPACITY_VIOLATIONS_DUCKDB = """
SELECT r.station_id, r.time, r.bikes_available, r.docks_available, s.dockcount,
       s.dockcount - r.bikes_available - r.docks_available AS missing
FROM (SELECT DISTINCT * FROM station_status) r JOIN stations s ON s.station_id = r.station_id
WHERE s.dockcount IS NOT NULL AND r.bikes_available IS NOT NULL AND r.docks_available IS NOT NULL
  AND r.bikes_available + r.docks_available <> s.dockcount
"""

STATION_NAME_COLLISIONS_DUCKDB = """
SELECT name, count(*) AS stations, list_sort(list(station_id)) AS station_ids
FROM stations GROUP BY name HAVING count(*) >= 2
"""

LANDMARK_STATION_COUNTS_DUCKDB = """
SELECT landmark, count(*) AS stations, CAST(coalesce(sum(dockcount), 0) AS BIGINT) AS total_docks,
       count(*) FILTER (WHERE dockcount IS NULL) AS no_dockcount
FROM stations GROUP BY landmark
"""

COLUMN_NULL_PROFILE_DUCKDB = """
WITH s AS (
  SELECT 'station_id' AS c, count(*) AS rows, count(*) - count(station_id) AS nulls, count(DISTINCT station_id) AS d FROM station_status
  UNION ALL SELECT 'bikes_available', count(*), count(*) - count(bikes_available), count(DISTINCT bikes_available) FROM station_status
  UNION ALL SELECT 'docks_available', count(*), count(*) - count(docks_available), count(DISTINCT docks_available) FROM station_status
  UNION ALL SELECT 'time', count(*), count(*) - count(time), count(DISTINCT time) FROM station_status
),
t AS (
  SELECT 'trip_id' AS c, count(*) AS rows, count(*) - count(trip_id) AS nulls, count(DISTINCT trip_id) AS d FROM trips
  UNION ALL SELECT 'duration', count(*), count(*) - count(duration), count(DISTINCT duration) FROM trips
  UNION ALL SELECT 'start_date', count(*), count(*) - count(start_date), count(DISTINCT start_date) FROM trips
  UNION ALL SELECT 'start_station', count(*), count(*) - count(start_station), count(DISTINCT start_station) FROM trips
  UNION ALL SELECT 'start_terminal', count(*), count(*) - count(start_terminal), count(DISTINCT start_terminal) FROM trips
  UNION ALL SELECT 'end_date', count(*), count(*) - count(end_date), count(DISTINCT end_date) FROM trips
  UNION ALL SELECT 'end_station', count(*), count(*) - count(end_station), count(DISTINCT end_station) FROM trips
  UNION ALL SELECT 'end_terminal', count(*), count(*) - count(end_terminal), count(DISTINCT end_terminal) FROM trips
  UNION ALL SELECT 'bike', count(*), count(*) - count(bike), count(DISTINCT bike) FROM trips
  UNION ALL SELECT 'subscription', count(*), count(*) - count(subscription), count(DISTINCT subscription) FROM trips
  UNION ALL SELECT 'zip_code', count(*), count(*) - count(zip_code), count(DISTINCT zip_code) FROM trips
)
SELECT 'station_status' AS table_name, c AS column_name, rows, nulls, d AS distinct_values,
       CASE WHEN rows = 0 THEN NULL ELSE nulls / rows END AS null_share FROM s
UNION ALL
SELECT 'trips', c, rows, nulls, d, CASE WHEN rows = 0 THEN NULL ELSE nulls / rows END FROM t
"""

STATION_DAILY_SUMMARY_DUCKDB = r"""
WITH r AS (SELECT station_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
                  avg(bikes_available) AS avg_bikes
           FROM (SELECT DISTINCT * FROM station_status) WHERE time IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
d AS (SELECT start_terminal AS station_id,
             CASE WHEN regexp_matches(split_part(start_date, ' ', 1), '^([1-9]|1[0-2])/([1-9]|[12][0-9]|3[01])/([0-9]{4})$')
                  THEN try_strptime(split_part(start_date, ' ', 1), '%m/%d/%Y')::DATE END AS day,
             count(*) AS departures
      FROM t GROUP BY 1, 2),
b AS (SELECT coalesce(r.station_id, d.station_id) AS station_id, coalesce(r.day, d.day) AS day,
             d.departures, r.readings, r.avg_bikes
      FROM r FULL JOIN d ON r.station_id = d.station_id AND r.day = d.day)
SELECT s.station_id, b.day, s.name, coalesce(b.departures, 0) AS departures, coalesce(b.readings, 0) AS readings,
       b.avg_bikes
FROM stations s JOIN b ON s.station_id = b.station_id WHERE b.day IS NOT NULL
"""


def station_dock_utilisation(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 3600) -> DataFrame:
    """Time-weighted share of time each station spent empty, full or in between.

    Distinct readings with known station, time and bikes hold until the station's next
    reading, for at most ``max_gap_seconds`` (a longer silence is not evidence of the
    state). A reading is empty when no bike is available and full when no dock is free.
    """
    parts = _ordering_partitions(spark, tables_dir)
    seq = neighbours(
        _sequenced_readings(spark, tables_dir, parts),
        key=["station_id"],
        order=_ORDER,
        bucket=None,
        next_cols=["time"],
        partitions=parts,
    )
    span = F.least(
        (F.unix_micros("next_time") - F.unix_micros("time")) / 1_000_000.0, F.lit(float(max_gap_seconds))
    )
    held = seq.where(F.col("has_next")).withColumn("_s", span)
    empty = F.col("bikes_available") == 0
    full = F.coalesce(F.col("docks_available") == 0, F.lit(False))
    per = held.groupBy("station_id").agg(
        F.sum("_s").alias("observed_seconds"),
        F.sum(F.when(empty, F.col("_s")).otherwise(0.0)).alias("_e"),
        F.sum(F.when(full & ~empty, F.col("_s")).otherwise(0.0)).alias("_f"),
    )
    return per.select(
        "station_id",
        "observed_seconds",
        F.try_divide(F.col("_e"), F.col("observed_seconds")).alias("empty_share"),
        F.try_divide(F.col("_f"), F.col("observed_seconds")).alias("full_share"),
    )


STATION_DOCK_UTILISATION_DUCKDB = (
    _DUCK_SEQ
    + """
SELECT station_id, sum(least(epoch(next_time) - epoch(time), 3600)) AS observed_seconds,
       sum(CASE WHEN bikes_available = 0 THEN least(epoch(next_time) - epoch(time), 3600) ELSE 0 END)
         / sum(least(epoch(next_time) - epoch(time), 3600)) AS empty_share,
       sum(CASE WHEN bikes_available <> 0 AND docks_available = 0 THEN least(epoch(next_time) - epoch(time), 3600) ELSE 0 END)
         / sum(least(epoch(next_time) - epoch(time), 3600)) AS full_share
FROM s WHERE next_time IS NOT NULL GROUP BY station_id
"""
)
