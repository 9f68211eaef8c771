"""Aggregates of a stream, kept as partial rows that are merged when they are read.

Every batch adds one partial row for each of its groups, such as a count and a sum. Nothing is
held in memory between batches, so a stream can run for ever, and a late row simply adds to its
group. ``merge`` turns partial rows of any batches into one row a group, in the same columns; it
may not depend on the order of rows or on how they were grouped before.

Partial rows pile up as ``<root>/changes/batch_id=<n>``. Once there are more than a few batches,
they are folded with the last snapshot into ``<root>/snapshots/batch_id=<n>``, which counts from
the moment its job has ended: Spark writes ``_SUCCESS`` last. A reader therefore opens one
snapshot and the newest batches, however long the stream has run, and a stop at any point
leaves the snapshot before in force. Only one job at a time may write to a ``root``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockyard.streaming import io

Merge = Callable[[DataFrame], DataFrame]

#: Batches that a reader opens beside the snapshot, at most.
FOLD_AFTER = 16


def _sources(spark: SparkSession, root: str) -> tuple[int, list[str], list[int]]:
    """The last batch in the newest whole snapshot (-1: none), its folder, and the batches since."""
    snapshots = sorted(io.batch_numbers(spark, f"{root}/snapshots"), reverse=True)
    upto = next((n for n in snapshots if io.exists(spark, f"{root}/snapshots/batch_id={n}/_SUCCESS")), -1)
    since = sorted(n for n in io.batch_numbers(spark, f"{root}/changes") if n > upto)
    return upto, [f"{root}/snapshots/batch_id={upto}"] if upto >= 0 else [], since


def current(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    """One row for each group, over all batches so far; empty before the first."""
    _, snapshot, since = _sources(spark, root)
    folders = snapshot + [f"{root}/changes/batch_id={n}" for n in since]
    return merge(spark.read.schema(schema).parquet(*folders)) if folders else spark.createDataFrame([], schema)


def fold(spark: SparkSession, root: str, schema: str, merge: Merge, after: int = FOLD_AFTER) -> None:
    """Write a new snapshot if more than ``after`` batches have come since the last one."""
    _, _, since = _sources(spark, root)
    if len(since) > after:
        current(spark, root, schema, merge).write.mode("overwrite").parquet(f"{root}/snapshots/batch_id={since[-1]}")


def add_rows(rows: DataFrame, root: str, schema: str, merge: Merge) -> None:
    """Add ``rows`` as the next batch."""
    spark = rows.sparkSession
    upto, _, since = _sources(spark, root)
    io.batch_writer(f"{root}/changes")(merge(rows), (since[-1] if since else upto) + 1)
    fold(spark, root, schema, merge)


def add_stream(stream: DataFrame, root: str, schema: str, merge: Merge) -> None:
    """Add all waiting rows of ``stream``, each in the form of a partial row; its progress is kept in ``root``."""
    write = io.batch_writer(f"{root}/changes")
    io.run_until_drained(stream.writeStream.foreachBatch(lambda rows, n: write(merge(rows), n)), f"{root}/_checkpoint")
    fold(stream.sparkSession, root, schema, merge)
