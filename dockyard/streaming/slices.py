"""Results over streams that stay exact however late or mixed the rows arrive.

Rows land in a table cut into slices of time. A result row depends on its own slice and one
neighbour, before or after it. After new rows have landed, only the slices that they can
change are worked out again, from landed rows of those slices and their neighbours, so the
cost follows the new rows. Older slices are not read again unless rows still arrive for
them; nothing is kept in memory between runs.

Landed batches and results are only ever added. The last step of a refresh is one small
commit, which says what it has read and which slices it replaces; without it the refresh
doesn't count and is done again. So a stop at any point neither loses nor repeats a row.

Files lie in a folder for each shelf of neighbouring slices, in order of slices, so that a year
of days is a dozen folders and a reader of some slices skips the other parts of a file.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.streaming import io

#: Slice of rows without a time.
TIMELESS = -1_000_000
#: Neighbouring slices that share a folder.
SHELF = 32
_COMMIT = "name string, batch_id long, slice long, refresh long"


def slice_of(micros, days: int = 1):
    """Number of the slice in which an instant (in microseconds) lies."""
    return F.coalesce(F.floor(micros / (days * 86_400_000_000)), F.lit(TIMELESS)).cast("long")


def part_of(key: str, parts: int):
    """Number of the slice of a key, one of ``parts``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("long")


def _by_slice(rows: DataFrame, folder: str) -> None:
    """Write rows in order of slices; Spark splits slices that are too big for one task."""
    shelved = rows.withColumn("shelf", F.floor(F.col("slice") / SHELF)).hint("rebalance", F.col("slice"))
    shelved.sortWithinPartitions("shelf", "slice").write.mode("overwrite").partitionBy("shelf").parquet(folder)


def _in_slices(numbers: list[int]) -> Column:
    """Rows of these slices; no other shelf is opened."""
    return F.col("shelf").isin(sorted({n // SHELF for n in numbers})) & F.col("slice").isin(numbers)


def land(stream: DataFrame, root: str, name: str) -> None:
    """Add all waiting rows of ``stream``, which has a ``slice`` column, to the landed table ``name``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _by_slice(batch, f"{root}/landed/{name}/batch_id={batch_id}")

    io.run_until_drained(stream.writeStream.foreachBatch(write), f"{root}/checkpoints/{name}")


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    folder = f"{root}/landed/{name}"
    return spark.read.option("basePath", folder).parquet(folder) if io.exists(spark, folder) else None


def _commits(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/commits"
    return spark.read.schema(_COMMIT).parquet(folder) if io.exists(spark, folder) else spark.createDataFrame([], _COMMIT)


def refresh(spark: SparkSession, root: str, names: list[str], looks: int, result: Callable[..., DataFrame]) -> None:
    """Work out again the slices that newly landed rows can change.

    ``result`` takes the landed tables ``names`` and returns rows with their ``slice``; those of
    slice s may depend on slices s and ``s + looks``. Slices are days or longer, or a set number
    of parts, so the numbers of those touched, which reach the driver, are bounded.
    """
    tables = {n: t for n in names if (t := _landed(spark, root, n)) is not None}
    if len(tables) < len(names):
        return
    commits = _commits(spark, root)
    known = {(r.name, r.batch_id) for r in commits.where("name IS NOT NULL").select("name", "batch_id").distinct().collect()}
    new = []
    for name, table in tables.items():
        batches = [b for b in io.batch_numbers(spark, f"{root}/landed/{name}") if (name, b) not in known]
        landed = table.where(F.col("batch_id").isin(batches)).select(F.lit(name).alias("name"), "batch_id", "slice")
        new += landed.distinct().collect()
    if not new:
        return
    again = sorted({s for r in new for s in (r.slice, r.slice - looks)})
    read = sorted({s for a in again for s in (a, a + looks)})
    number = (commits.agg(F.max("refresh")).first()[0] or 0) + 1
    rows = result(*[t.where(_in_slices(read)).drop("batch_id", "shelf") for t in tables.values()]).where(F.col("slice").isin(again))
    _by_slice(rows, f"{root}/results/refresh={number}")
    done = [(r.name, r.batch_id, None, number) for r in new] + [(None, None, s, number) for s in again]
    spark.createDataFrame(done, _COMMIT).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The result rows of every slice, each from the last refresh that worked it out."""
    latest = _commits(spark, root).where("slice IS NOT NULL").groupBy("slice").agg(F.max("refresh").alias("refresh"))
    live = latest.groupBy("refresh").agg(F.collect_list("slice").alias("slices")).collect()  # one number a slice
    if not live:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/results/refresh={r.refresh}" for r in live]
    rows = spark.read.schema(f"{schema}, refresh long, shelf long").option("basePath", f"{root}/results").parquet(*folders)
    wanted = [(F.col("refresh") == r.refresh) & _in_slices(r.slices) for r in live]
    return rows.where(reduce(or_, wanted)).drop("refresh", "shelf")
