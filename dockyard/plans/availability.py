"""Bike availability: landmark stations, period readings and hourly means.

The flagship report is the mean number of bikes available per station name and
hour label, for one landmark and the tail of one month. Stations that share a
name merge into one group, repeated readings count each time, and a group whose
readings are all NULL is kept with a NULL mean. Both a DataFrame and a SQL form
are offered; Catalyst gives them the same plan (filter pushed into the scan,
the small station dimension broadcast when its size allows, partial aggregation
before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.sources import tables

LANDMARK = "San Jose"
YEAR, MONTH, FIRST_DAY = 2015, 2, 22


# ---------------------------------------------------------------------------
# DataFrame building blocks
# ---------------------------------------------------------------------------


def landmark_stations(stations: DataFrame, landmark: str = LANDMARK) -> DataFrame:
    """Stations whose landmark equals ``landmark`` exactly (case and spaces count)."""
    return stations.where(F.col("landmark") == F.lit(landmark)).select("station_id", "name")


def readings_in_period(
    status: DataFrame, year: int = YEAR, month: int = MONTH, first_day: int = FIRST_DAY, clock: int = 12
) -> DataFrame:
    """Readings from ``first_day`` to the end of the month, with their hour label."""
    start, end = tp.month_tail(year, month, first_day)
    return status.where(tp.in_period("time", start, end)).select(
        "station_id", "bikes_available", tp.hour_label("time", clock).alias("hour")
    )


def hourly_availability_frame(
    stations: DataFrame,
    status: DataFrame,
    landmark: str = LANDMARK,
    year: int = YEAR,
    month: int = MONTH,
    first_day: int = FIRST_DAY,
    clock: int = 12,
) -> DataFrame:
    """Mean bikes available by station name and hour label, highest first."""
    joined = landmark_stations(stations, landmark).join(
        readings_in_period(status, year, month, first_day, clock), "station_id"
    )
    return (
        joined.groupBy("name", "hour")
        .agg(F.avg("bikes_available").alias("avg"))
        .orderBy(F.desc_nulls_last("avg"), F.asc("name"), F.asc("hour"))
    )


def calendar_parts_frame(status: DataFrame) -> DataFrame:
    """Year, month, day and hour labels of every reading time, in UTC."""
    day = tp.utc_date("time")
    return status.where(F.col("time").isNotNull()).select(
        "time",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, "yyyy").alias("yyyy"),
        F.date_format(day, "MM").alias("mm"),
        F.date_format(day, "dd").alias("dd"),
        tp.hour12_label("time").alias("hh12"),
        tp.hour24_label("time").alias("hh24"),
    )


def join_type_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts of ``left`` joined to ``right`` on ``key`` under six join types.

    Both sides are first reduced to a count per key (partial aggregation absorbs hot
    keys), then the per-key counts are combined: matched pairs = sum(L_k * R_k). The
    result is six rows without materialising any join output.
    """
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("l"))
    rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("r"))
    both = lk.join(rk, lk[key].eqNullSafe(rk[key]), "full").select(
        F.coalesce(lk[key], rk[key]).alias("k"),
        F.coalesce("l", F.lit(0)).alias("l"),
        F.coalesce("r", F.lit(0)).alias("r"),
    )
    matched = F.col("k").isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)
    sums = both.agg(
        F.sum(F.when(matched, F.col("l") * F.col("r")).otherwise(0)).alias("inner_rows"),
        F.sum(F.when(~matched, F.col("l")).otherwise(0)).alias("left_only"),
        F.sum(F.when(~matched, F.col("r")).otherwise(0)).alias("right_only"),
        F.sum(F.when(matched, F.col("l")).otherwise(0)).alias("semi_rows"),
    )
    pairs = [
        ("inner", F.col("inner_rows")),
        ("left", F.col("inner_rows") + F.col("left_only")),
        ("right", F.col("inner_rows") + F.col("right_only")),
        ("full", F.col("inner_rows") + F.col("left_only") + F.col("right_only")),
        ("semi", F.col("semi_rows")),
        ("anti", F.col("left_only")),
    ]
    rows = [F.struct(F.lit(t).alias("join_type"), c.cast("long").alias("rows")) for t, c in pairs]
    return sums.select(F.inline(F.array(*rows))).select(
        "join_type", F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")
    )


def table_summary_frame(df: DataFrame, preview: int = 5) -> DataFrame:
    """Column names and types (from the schema), row count and preview size."""
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
        F.array(*[F.lit(t) for t in types]).alias("column_types"),
        F.col("row_count"),
        F.least(F.lit(preview).cast("long"), F.col("row_count")).cast("int").alias("preview_count"),
    )


def join_readings(stations: DataFrame, status: DataFrame, join_type: str = "inner") -> DataFrame:
    """Stations joined to readings by ``join_type``: 'inner', 'left', 'right', 'full', 'semi' or 'anti'.

    'semi' and 'anti' give the stations with and without a reading, each once. NULL ids never match.
    """
    left = stations.select("station_id", "name")
    return left.join(status.select("station_id", "bikes_available", "time"), "station_id", join_type)


# ---------------------------------------------------------------------------
# SQL forms over replaceable session views, parameters bound as values
# ---------------------------------------------------------------------------

# Hour label on a 12-hour clock from UTC epoch microseconds ('01'..'12').
_HOUR12_SQL = "lpad(CAST(pmod(floor(unix_micros({t}) / 3600000000) + 11, 12) + 1 AS STRING), 2, '0')"
_PERIOD_SQL = (
    "{t} >= make_timestamp(:year, :month, :first_day, 0, 0, 0, 'UTC') "
    "AND {t} < make_timestamp(year(add_months(make_date(:year, :month, 1), 1)), "
    "month(add_months(make_date(:year, :month, 1), 1)), 1, 0, 0, 0, 'UTC')"
)

STATIONS_IN_LANDMARK_SQL = "SELECT station_id, name FROM stations WHERE landmark = :landmark"

STATUS_IN_PERIOD_SQL = (
    "SELECT station_id, bikes_available, "
    + _HOUR12_SQL.format(t="time")
    + " AS hour FROM station_status WHERE "
    + _PERIOD_SQL.format(t="time")
)

HOURLY_AVAILABILITY_SQL = f"""
WITH seen AS (
    SELECT name, landmark, time, bikes_available, {_HOUR12_SQL.format(t="time")} AS hour
    FROM stations JOIN station_status USING (station_id)
)
SELECT name, hour, avg(bikes_available) AS avg
FROM seen
WHERE landmark = :landmark AND {_PERIOD_SQL.format(t="time")}
GROUP BY name, hour
ORDER BY avg DESC NULLS LAST, name, hour
"""


def register_views(spark: SparkSession, **views: DataFrame) -> None:
    """Register DataFrames as replaceable session views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def period_args(year: int = YEAR, month: int = MONTH, first_day: int = FIRST_DAY) -> dict:
    return {"year": year, "month": month, "first_day": first_day}


# ---------------------------------------------------------------------------
# Jobs over the project tables
# ---------------------------------------------------------------------------


def table_preview(spark: SparkSession, tables_dir: str, table: str = "station_status", rows: int = 5) -> DataFrame:
    """A few rows of a table, whichever come first."""
    return tables.read_table(spark, tables_dir, table).limit(rows)


def station_readings_any_join(spark: SparkSession, tables_dir: str, join_type: str = "full") -> DataFrame:
    """Stations with their readings; by default those without a counterpart are kept on both sides."""
    return join_readings(tables.stations(spark, tables_dir), tables.station_status(spark, tables_dir), join_type)


def stations_in_landmark(spark: SparkSession, tables_dir: str, landmark: str = LANDMARK) -> DataFrame:
    """Stations of one landmark by exact text match."""
    return landmark_stations(tables.stations(spark, tables_dir), landmark)


def stations_in_landmark_sql(spark: SparkSession, tables_dir: str, landmark: str = LANDMARK) -> DataFrame:
    """The landmark station list as SQL over a ``stations`` view, landmark bound as a value."""
    register_views(spark, stations=tables.stations(spark, tables_dir))
    return spark.sql(STATIONS_IN_LANDMARK_SQL, args={"landmark": landmark})


def status_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, bikes available and time of every reading, repeats and NULLs kept."""
    return tables.station_status(spark, tables_dir).select("station_id", "bikes_available", "time")


def status_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from the period's first day to the month end, with a 12-hour label."""
    return readings_in_period(tables.station_status(spark, tables_dir))


def status_in_period_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period filter as SQL over a ``station_status`` view with bound parameters."""
    register_views(spark, station_status=tables.station_status(spark, tables_dir))
    return spark.sql(STATUS_IN_PERIOD_SQL, args=period_args())


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar parts and clock labels of every reading time."""
    return calendar_parts_frame(tables.station_status(spark, tables_dir))


def station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its station name (inner join on station_id)."""
    st = tables.stations(spark, tables_dir).select("station_id", "name")
    status = tables.station_status(spark, tables_dir).select("station_id", "bikes_available")
    return st.join(status, "station_id").select("name", "bikes_available")


def station_readings_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landmark's stations joined to the period's readings: name, bikes, hour."""
    st = landmark_stations(tables.stations(spark, tables_dir))
    rd = readings_in_period(tables.station_status(spark, tables_dir))
    return st.join(rd, "station_id").select("name", "bikes_available", "hour")


def hourly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: mean bikes by station name and 12-hour label, San Jose, 22-28 Feb 2015."""
    return hourly_availability_frame(tables.stations(spark, tables_dir), tables.station_status(spark, tables_dir))


def hourly_availability_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report on a 24-hour clock, so 01:00 and 13:00 stay apart."""
    return hourly_availability_frame(
        tables.stations(spark, tables_dir), tables.station_status(spark, tables_dir), clock=24
    )


def hourly_availability_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report as SQL over views, filtering after the join."""
    register_views(
        spark,
        stations=tables.stations(spark, tables_dir),
        station_status=tables.station_status(spark, tables_dir),
    )
    return spark.sql(HOURLY_AVAILABILITY_SQL, args={"landmark": LANDMARK, **period_args()})


def hourly_availability_all_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-long profile: distinct readings by landmark (as stored) and UTC hour.

    Readings are first reduced to one row per (landmark, hour, station), so the distinct
    station count is a plain count of those rows rather than a distinct aggregate that
    would multiply the rows entering the shuffle.
    """
    st = tables.stations(spark, tables_dir).select("station_id", "landmark")
    status = (
        tables.station_status(spark, tables_dir)
        .where(F.col("time").isNotNull())
        .join(st.select("station_id"), "station_id", "left_semi")
        .dropDuplicates()
    )
    per_station = (
        status.join(st, "station_id")
        .groupBy("landmark", tp.utc_hour("time").alias("hour"), "station_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("bikes_available").alias("bikes"),
            F.count("bikes_available").alias("known"),
        )
    )
    return per_station.groupBy("landmark", "hour").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("readings"),
        F.try_divide(F.sum("bikes"), F.sum("known")).cast("double").alias("avg_bikes"),
    )


def hourly_availability_by_weekday(spark: SparkSession, tables_dir: str, landmark: str = LANDMARK) -> DataFrame:
    """Typical week: distinct readings of one landmark by ISO weekday and UTC hour."""
    st = landmark_stations(tables.stations(spark, tables_dir), landmark).select("station_id")
    # Keep only the landmark's readings before the dedup shuffle (equivalent: the dedup
    # is over all columns, station_id included).
    status = (
        tables.station_status(spark, tables_dir)
        .where(F.col("time").isNotNull())
        .join(st, "station_id", "left_semi")
        .dropDuplicates()
    )
    return (
        status.groupBy(tp.iso_weekday(tp.utc_date("time")).alias("weekday"), tp.utc_hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("bikes_available").alias("avg_bikes"))
    )


def station_join_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the landmark's stations joined to all readings, per join type."""
    left = landmark_stations(tables.stations(spark, tables_dir)).select("station_id")
    right = tables.station_status(spark, tables_dir).select("station_id")
    return join_type_counts(left, right, "station_id")


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, row count and preview size of the status table."""
    return table_summary_frame(tables.station_status(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

_DUCK_PERIOD = "{t} >= TIMESTAMPTZ '2015-02-22 00:00:00+00' AND {t} < TIMESTAMPTZ '2015-03-01 00:00:00+00'"
_DUCK_H12 = "lpad(CAST((hour({t} AT TIME ZONE 'UTC') + 11) % 12 + 1 AS VARCHAR), 2, '0')"
_DUCK_H24 = "lpad(CAST(hour({t} AT TIME ZONE 'UTC') AS VARCHAR), 2, '0')"

STATIONS_IN_LANDMARK_DUCKDB = "SELECT station_id, name FROM stations WHERE landmark = 'San Jose'"

STATUS_PROJECTION_DUCKDB = "SELECT station_id, bikes_available, time FROM station_status"

STATUS_IN_PERIOD_DUCKDB = (
    f"SELECT station_id, bikes_available, {_DUCK_H12.format(t='time')} AS hour "
    f"FROM station_status WHERE {_DUCK_PERIOD.format(t='time')}"
)

CALENDAR_PARTS_DUCKDB = """
SELECT time,
       CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month, CAST(day(u) AS INTEGER) AS day,
       strftime(u, '%Y') AS yyyy, strftime(u, '%m') AS mm, strftime(u, '%d') AS dd,
       strftime(u, '%I') AS hh12, strftime(u, '%H') AS hh24
FROM (SELECT time, time AT TIME ZONE 'UTC' AS u FROM station_status WHERE time IS NOT NULL)
"""

STATION_READINGS_DUCKDB = (
    "SELECT s.name, r.bikes_available FROM stations s JOIN station_status r ON s.station_id = r.station_id"
)

STATION_READINGS_FILTERED_DUCKDB = (
    f"SELECT s.name, r.bikes_available, {_DUCK_H12.format(t='r.time')} AS hour "
    "FROM stations s JOIN station_status r ON s.station_id = r.station_id "
    f"WHERE s.landmark = 'San Jose' AND {_DUCK_PERIOD.format(t='r.time')}"
)

HOURLY_AVAILABILITY_DUCKDB = (
    f"SELECT s.name, {_DUCK_H12.format(t='r.time')} AS hour, avg(r.bikes_available) AS avg "
    "FROM stations s JOIN station_status r ON s.station_id = r.station_id "
    f"WHERE s.landmark = 'San Jose' AND {_DUCK_PERIOD.format(t='r.time')} "
    "GROUP BY 1, 2 ORDER BY avg DESC NULLS LAST, name, hour"
)

HOURLY_AVAILABILITY_24H_DUCKDB = (
    f"SELECT s.name, {_DUCK_H24.format(t='r.time')} AS hour, avg(r.bikes_available) AS avg "
    "FROM stations s JOIN station_status r ON s.station_id = r.station_id "
    f"WHERE s.landmark = 'San Jose' AND {_DUCK_PERIOD.format(t='r.time')} "
    "GROUP BY 1, 2 ORDER BY avg DESC NULLS LAST, name, hour"
)

HOURLY_AVAILABILITY_ALL_LANDMARKS_DUCKDB = """
SELECT s.landmark, CAST(hour(r.time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(DISTINCT r.station_id) AS stations, count(*) AS readings, avg(r.bikes_available) AS avg_bikes
FROM (SELECT DISTINCT * FROM station_status WHERE time IS NOT NULL) r
JOIN stations s ON s.station_id = r.station_id
GROUP BY 1, 2
"""

HOURLY_AVAILABILITY_BY_WEEKDAY_DUCKDB = """
SELECT CAST(isodow(r.time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(r.time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS readings, avg(r.bikes_available) AS avg_bikes
FROM (SELECT DISTINCT * FROM station_status WHERE time IS NOT NULL) r
JOIN stations s ON s.station_id = r.station_id
WHERE s.landmark = 'San Jose'
GROUP BY 1, 2
"""

STATION_JOIN_TYPES_DUCKDB = """
WITH l AS (SELECT station_id FROM stations WHERE landmark = 'San Jose'),
     r AS (SELECT station_id FROM station_status)
SELECT 'inner' AS join_type, (SELECT count(*) FROM l JOIN r USING (station_id)) AS rows
UNION ALL SELECT 'left', (SELECT count(*) FROM l LEFT JOIN r ON l.station_id = r.station_id)
UNION ALL SELECT 'right', (SELECT count(*) FROM l RIGHT JOIN r ON l.station_id = r.station_id)
UNION ALL SELECT 'full', (SELECT count(*) FROM l FULL JOIN r ON l.station_id = r.station_id)
UNION ALL SELECT 'semi', (SELECT count(*) FROM l SEMI JOIN r ON l.station_id = r.station_id)
UNION ALL SELECT 'anti', (SELECT count(*) FROM l ANTI JOIN r ON l.station_id = r.station_id)
"""

TABLE_SUMMARY_DUCKDB = """
SELECT ['station_id', 'bikes_available', 'docks_available', 'time'] AS column_names,
       ['int', 'int', 'int', 'timestamp'] AS column_types,
       count(*) AS row_count, CAST(least(5, count(*)) AS INTEGER) AS preview_count
FROM station_status
"""
