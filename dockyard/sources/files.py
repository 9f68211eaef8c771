"""Readers for files in storage: positional CSV, text lines, envelope files, id ranges.

These read paths directly (local folders, HDFS or object stores) and produce the same
shapes as the table-based readers, so every job can start from landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockyard.operators.iterative import cut_lineage


def read_positional_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    mode: str = "PERMISSIVE",
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read CSV files by position with a fixed schema, nothing inferred.

    With the defaults a header line is an ordinary row, fields that do not parse become
    NULL, surplus fields are dropped and missing ones are NULL. Times are read in UTC.
    """
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("mode", mode)
    reader = reader.option("timeZone", "UTC")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def read_text_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """One row per line (``line``, after its file's ``path`` if asked for); only '\\n' ends a line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    origin = [F.col("_metadata.file_path").alias("path")] if with_path else []
    return lines.select(*origin, F.col("value").alias("line"))


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files below ``folder``: ``path`` within it, ``line_no`` from 1, ``line``.

    Paths are written as in a URL, so a blank is ``%20``. A large file is read in blocks by many tasks. Each task numbers the lines of its blocks, and
    a table of one row per block says how many lines its file has before them. The lines are
    checkpointed first, since a second scan could cut the files at other places.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().getRawPath()
    file = F.col("_metadata.file_path")
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = cut_lineage(
        files.select(
            F.substr(file, F.instr(file, f"{root}/") + F.lit(len(root) + 1)).alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_at"),
            F.col("value").alias("line"),
        )
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(blocks, ["path", "_block"]).select("path", number.alias("line_no"), "line")


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and the whole file text as ``body``.

    Each file is read by one task, so an envelope must fit in a task's memory; many
    envelopes spread over many tasks.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def id_range(spark: SparkSession, per_partition: int = 100_000, partitions: int = 2) -> DataFrame:
    """Ids 1..per_partition*partitions in ``partitions`` slices (column ``id``)."""
    n = per_partition * partitions
    return spark.range(1, n + 1, 1, partitions)
