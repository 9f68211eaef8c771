"""Stream sources, idempotent batch sinks and a run-to-completion helper.

Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``<root>/batch_id=<n>`` and overwrite it, so a batch replayed after a failure
replaces its own output and nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark knows."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def batch_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the ``batch_id=<n>`` folders in ``root``; only names are read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(place)] if store.exists(place) else []
    return [int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")]


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a file stream (new files are picked up as they land).

    The table is a folder of part files or a single file. A stream reads folders only, so a
    single file is read through its parent folder and picked by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir)


def folder_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None):
    """Read a folder of Parquet files as a file stream."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic (needs Spark's Kafka connector on the classpath).

    ``max_offsets_per_trigger`` caps a micro-batch so a backlog is worked off in
    bounded batches instead of one huge one.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to its own overwritten folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their ``batch_id``; empty before the first batch."""
    if not exists(spark, root):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType(), True)]))
    return spark.read.option("basePath", root).parquet(root)


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def snapshot_writer(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for complete-mode results: one full snapshot per batch.

    Each batch's complete result goes to ``<root>/batch_id=<n>``; readers take the newest
    snapshot, so they never see a half-written table, and a replayed batch rewrites its
    own snapshot. Suited to results of bounded size (a report, a ranking).
    """
    return batch_writer(root)


def newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The number of the newest snapshot that holds rows; None before there is one."""
    if not exists(spark, root):
        return None
    return spark.read.option("basePath", root).parquet(root).agg(F.max("batch_id")).first()[0]


def read_latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest snapshot written by :func:`snapshot_writer`; empty when there is none."""
    newest = newest_snapshot(spark, root)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={newest}")
