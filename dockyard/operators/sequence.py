"""Ordered per-key operations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task,
so a station holding a third of all readings would be sorted by a single core.
These operators split each key into ordered *buckets* (for example the UTC day
of the reading), run the window per ``(key, bucket)``, and repair the bucket
edges with a small table of one row per ``(key, bucket)``:

* :func:`neighbours` - previous and next row values along the order;
* :func:`last_marker` - the latest non-NULL marker at or before each row (run ids);
* :func:`prior_max` - the maximum of a value over all earlier rows;
* :func:`prior_count` - how many earlier rows meet a condition (run numbering).

The bucket expression must be non-decreasing along the order. Passing ``bucket=None``
uses a ``_bucket`` column the input already has (for example one it was partitioned
on), so no new shuffle is needed. The edge table has
keys x buckets rows, which is small next to the data; Spark broadcasts it when
its measured size allows and shuffles it otherwise. Input that was hashed into a set
number of partitions by key and ``_bucket`` says so with ``partitions``: the edges are then
dealt the same way, and the data stays in place even if Spark's own shuffles have more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.operators.iterative import cut_lineage

_B = "_bucket"


def _keyed(df: DataFrame, bucket: Column | None) -> DataFrame:
    """Attach the bucket column; ``None`` reuses a ``_bucket`` column kept by an earlier step."""
    return df if bucket is None else df.withColumn(_B, bucket)


def _kept(df: DataFrame, keep_bucket: bool) -> list[Column]:
    cols = [F.col(c) for c in df.columns if c != _B]
    return cols + [F.col(_B)] if keep_bucket else cols


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _chunk_window(key: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*key, _B).orderBy(*order)


def _dealt_alike(edges: DataFrame, key: Sequence[str], partitions: int | None) -> DataFrame:
    """Deal edges like data hashed into ``partitions`` by key and bucket; without a number Spark decides."""
    return edges.repartition(partitions, *key, _B) if partitions else edges


def _with_chunk_ends(data: DataFrame, w: Window) -> DataFrame:
    """Flag the first and last row of every (key, bucket) chunk."""
    return data.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).withColumn(
        "_last", F.lead(F.lit(1)).over(w).isNull()
    )


def neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    keep_bucket: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` and ``has_prev`` / ``has_next`` along ``order`` per ``key``.

    Ordering is ascending with NULLs first, as in ``orderBy``; ``order`` should make
    rows within a key distinct for a deterministic result. With ``keep_bucket`` the
    ``_bucket`` column stays in the output, so a following bucketed step (called with
    ``bucket=None``) reuses the existing partitioning instead of shuffling again.
    """
    key = list(key)
    w = _chunk_window(key, order)
    data = _with_chunk_ends(_keyed(df, bucket), w)
    for c in prev_cols:
        data = data.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in next_cols:
        data = data.withColumn(f"_lead_{c}", F.lead(c).over(w))

    tail = F.struct(*[F.col(c).alias(c) for c in prev_cols] or [F.lit(1).alias("_")])
    head = F.struct(*[F.col(c).alias(c) for c in next_cols] or [F.lit(1).alias("_")])
    edges = (
        data.where(F.col("_first") | F.col("_last"))
        .groupBy(*key, _B)
        .agg(
            F.first(F.when(F.col("_last"), tail), ignorenulls=True).alias("_tail"),
            F.first(F.when(F.col("_first"), head), ignorenulls=True).alias("_head"),
        )
    )
    wk = Window.partitionBy(*key).orderBy(_B)
    edges = edges.select(
        *key, _B, F.lag("_tail").over(wk).alias("_prev_tail"), F.lead("_head").over(wk).alias("_next_head")
    )
    out = data.join(_dealt_alike(edges, key, partitions), key + [_B], "left")
    first, last = F.col("_first"), F.col("_last")
    cols = _kept(df, keep_bucket)
    for c in prev_cols:
        cols.append(F.when(first, F.col(f"_prev_tail.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
    for c in next_cols:
        cols.append(F.when(last, F.col(f"_next_head.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}"))
    cols.append((~first | F.col("_prev_tail").isNotNull()).alias("has_prev"))
    cols.append((~last | F.col("_next_head").isNotNull()).alias("has_next"))
    return out.select(*cols)


def last_marker(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column | None, marker: str, out: str
) -> DataFrame:
    """Add ``out`` = the last non-NULL ``marker`` at or before each row, per key."""
    key = list(key)
    w = _chunk_window(key, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = _with_chunk_ends(_keyed(df, bucket), w).withColumn("_in", F.last(marker, ignorenulls=True).over(upto))
    wk = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = data.where("_last").select(*key, _B, F.last("_in", ignorenulls=True).over(wk).alias("_carry"))
    res = data.join(edges, key + [_B], "left")
    return res.select(*_kept(df, False), F.coalesce("_in", "_carry").alias(out))


def prior_max(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly before each row, per key."""
    key = list(key)
    w = _chunk_window(key, order)
    data = _keyed(df, bucket)
    wk = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = data.groupBy(*key, _B).agg(F.max(value).alias("_most")).select(*key, _B, F.max("_most").over(wk).alias("_carry"))
    data = data.withColumn("_in", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    res = data.join(edges, key + [_B], "left")
    both = F.greatest(F.col("_in"), F.col("_carry"))
    return res.select(*[F.col(c) for c in df.columns], both.alias(out))


def prior_count(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    predicate: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = number of rows strictly before each row (per key) where ``predicate`` holds."""
    key = list(key)
    w = _chunk_window(key, order)
    flag = F.coalesce(predicate, F.lit(False)).cast("long")
    data = _keyed(df, bucket).withColumn("_hit", flag)
    wk = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = data.groupBy(*key, _B).agg(F.sum("_hit").alias("_hits")).select(*key, _B, F.sum("_hits").over(wk).alias("_carry"))
    data = data.withColumn("_upto", F.sum("_hit").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    res = data.join(_dealt_alike(edges, key, partitions), key + [_B], "left")
    before = F.col("_upto") - F.col("_hit") + F.coalesce(F.col("_carry"), F.lit(0))
    return res.select(*_kept(df, False), before.alias(out))


def dense_index(df: DataFrame, order: Sequence[str], out: str = "index", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... along ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on ``order``; each partition's offset is the
    sum of the sizes of the partitions before it (a table of one row per partition).
    Range bounds come from sampling, so the ranged rows are checkpointed before they are
    counted: both uses then see the same partitions.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    res = tagged.join(F.broadcast(sizes), "_pid")
    return res.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_pos")).alias(out))
