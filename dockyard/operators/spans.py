"""Joins and sums over stretches of time that stay balanced when one key is huge.

Rows meet in buckets of time, never by key alone, so a bike or station that holds a third of
all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bucket widths for intervals of any length: each is this many times the one before.
STEP = 16


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str, start: str, end: str, width: int = 60) -> DataFrame:
    """``key``, ``first`` and ``second``: ids of every two intervals of one key with a common moment.

    ``start`` (included) and ``end`` (excluded) are whole numbers, ``id_col`` is unique. First is
    the interval that starts first, or has the smaller id. An interval lies in at most two
    buckets of the narrowest width that is as long as itself; the start of the later one lies in
    exactly one of them, where the pair is found. An interval that lasts for years therefore
    takes no more rows than a short one.
    """
    valid = intervals.where(F.col(end) > F.col(start)).select(key, F.col(id_col).alias("id"), F.col(start).cast("long").alias("s"), F.col(end).cast("long").alias("e"))
    length, widths = F.col("e") - F.col("s"), [width]
    longest = valid.agg(F.max(length)).first()[0] or 0
    while widths[-1] < longest:
        widths.append(widths[-1] * STEP)
    level = F.lit(len(widths) - 1)
    for i in range(len(widths) - 2, -1, -1):
        level = F.when(length <= widths[i], i).otherwise(level)
    wide = F.element_at(F.array(*[F.lit(w).cast("long") for w in widths]), F.col("level") + 1)
    first = valid.withColumn("level", level)
    first = first.withColumn("block", F.explode(F.sequence(F.floor(F.col("s") / wide), F.floor((F.col("e") - 1) / wide))))
    places = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(F.col("s") / w).alias("block")) for i, w in enumerate(widths)])
    later = valid.select(key, F.col("id").alias("id2"), F.col("s").alias("s2"), F.inline(places))
    order = (F.col("s2") > F.col("s")) | ((F.col("s2") == F.col("s")) & (F.col("id2") > F.col("id")))
    met = first.join(later, [key, "level", "block"]).where((F.col("s2") < F.col("e")) & order)
    return met.select(key, F.col("id").alias("first"), F.col("id2").alias("second"))


def trailing_sum(rows: DataFrame, key: Sequence[str], at: str, value: str, span: int, out: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``value`` over rows of the key from ``at - span`` to ``at``, both included.

    Keys are cut into stretches of ``span``. Rows are copied to the next stretch, where they
    can still count, so that each window lies within one stretch.
    """
    stretch = F.floor(F.col(at) / span)
    copies = F.array(F.struct(stretch.alias("_stretch"), F.lit(True).alias("_own")), F.struct((stretch + 1).alias("_stretch"), F.lit(False).alias("_own")))
    window = Window.partitionBy(*key, "_stretch").orderBy(at).rangeBetween(-span, Window.currentRow)
    return rows.select("*", F.inline(copies)).withColumn(out, F.sum(value).over(window)).where("_own").drop("_own", "_stretch")
