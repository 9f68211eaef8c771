"""Bike-share reports kept current while readings and trips arrive as streams.

Both jobs are streaming aggregations: Spark keeps the per-group running state in the
checkpoint, and after every micro-batch the complete, updated report is written as
a new snapshot (the report has a bounded size: names x hours, or stations). The
final report therefore does not depend on how the input was split into batches, and
a restart neither loses nor double-counts rows.

Every job takes ``root``, the folder of its output and checkpoint. Called again with the same
one it goes on where it stopped and reads only what is new; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockyard.plans import availability
from dockyard.plans.trips import round_trip_counts, top_k
from dockyard.session import work_folder
from dockyard.sources import tables
from dockyard.streaming import io


def hourly_availability_state(stations: DataFrame, status_stream: DataFrame) -> DataFrame:
    """Running sum and count of bikes per (name, hour) for the landmark and period."""
    st = availability.landmark_stations(stations)
    readings = availability.readings_in_period(status_stream)
    return (
        readings.join(st, "station_id")
        .groupBy("name", "hour")
        .agg(F.sum("bikes_available").alias("bikes"), F.count("bikes_available").alias("n"))
    )


_HOURLY_DDL = "name string, hour string, bikes bigint, n bigint"


def current_hourly_availability(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the latest batch, from its newest snapshot."""
    cur = io.read_latest_snapshot(spark, f"{root}/report", StructType.fromDDL(_HOURLY_DDL))
    return cur.select("name", "hour", F.try_divide(F.col("bikes"), F.col("n")).alias("avg")).orderBy(
        F.desc_nulls_last("avg"), "name", "hour"
    )


def status_stream_hourly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The flagship hourly availability maintained over a stream of status readings."""
    root = root or work_folder(spark, "status_stream_hourly")
    state = hourly_availability_state(
        tables.stations(spark, tables_dir), io.table_stream(spark, tables_dir, "station_status")
    )
    writer = state.writeStream.outputMode("complete").foreachBatch(io.snapshot_writer(f"{root}/report"))
    io.run_until_drained(writer, f"{root}/_checkpoint")
    return current_hourly_availability(spark, root)


_COUNTS_DDL = "station string, count bigint"


def round_trips_stream_top(spark: SparkSession, tables_dir: str, k: int = 5, root: str | None = None) -> DataFrame:
    """Top Customer round-trip stations maintained over a stream of trips."""
    root = root or work_folder(spark, "round_trips_stream")
    counts = round_trip_counts(io.table_stream(spark, tables_dir, "trips"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(io.snapshot_writer(f"{root}/counts"))
    io.run_until_drained(writer, f"{root}/_checkpoint")
    cur = io.read_latest_snapshot(spark, f"{root}/counts", StructType.fromDDL(_COUNTS_DDL))
    return top_k(cur, k, F.desc("count"), F.asc("station"))
