"""Shards of near-equal size by Karmarkar-Karp differencing.

Documents with equal texts form a group that must not be split. Groups are dealt in blocks:
every group starts as a partition of its own, with all its bytes in one shard. The two
partitions with the largest spread are combined again and again, the fullest shard of one
with the emptiest of the other, until one is left. Each block thus ends with a small
spread; blocks are then combined in the same way, as partial partitions themselves.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.shared import stored
from dockyard.sources.tables import read_table

#: Partial partitions combined in one task.
BLOCK = 10_000
#: Rows numbered in one task, about.
NUMBERED = 50_000


def difference(sums: np.ndarray) -> np.ndarray:
    """For rows of per-shard sums, the final shard of each column, after combining all rows."""
    n, shards = sums.shape
    heap, joins, own = [], [], []
    for i, row in enumerate(sums.tolist()):
        order = sorted(range(shards), key=lambda s: (-row[s], s))
        own.append(order)
        ranked = [row[s] for s in order]
        heap.append((ranked[-1] - ranked[0], i, ranked))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        both = [p + q for p, q in zip(x, reversed(y))]
        order = sorted(range(shards), key=lambda s: (-both[s], s))
        ranked = [both[s] for s in order]
        joins.append((a, b, order))
        heapq.heappush(heap, (ranked[-1] - ranked[0], n + len(joins) - 1, ranked))
    placed: list = [None] * (n + len(joins))
    placed[-1] = list(range(shards))
    for i in range(len(joins) - 1, -1, -1):
        a, b, order = joins[i]
        left, right = [0] * shards, [0] * shards
        for rank, s in enumerate(order):
            left[s] = right[shards - 1 - s] = placed[n + i][rank]
        placed[a], placed[b] = left, right
    final = np.empty((n, shards), np.int64)
    for i, order in enumerate(own):
        final[i, order] = placed[i]
    return final


def group_shards(groups: DataFrame, shards: int = 8, block: int = BLOCK) -> DataFrame:
    """``key`` and ``shard`` (0 to ``shards`` - 1) for groups with a distinct ``key`` and a ``size``."""
    blocks = -(-groups.count() // block) or 1

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=False, kind="stable")
        sums = np.zeros((len(rows), shards), np.int64)
        sums[:, 0] = rows["size"]
        return rows.assign(part=difference(sums)[:, 0].astype(np.int32))

    def later(rows: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(rows["block"], return_inverse=True)
        sums = np.zeros((names.size, shards), np.int64)
        sums[at, rows["part"]] = rows["size"]
        return rows.assign(to=difference(sums)[at, rows["part"]].astype(np.int32))

    dealt = groups.select("key", "size", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    dealt = stored(dealt.groupBy("block").applyInPandas(first, "key string, size long, block long, part int"), "dealt-groups")
    while blocks > 1:
        sums = dealt.groupBy("block", "part").agg(F.sum("size").alias("size"))
        sums = sums.withColumn("next", F.floor(F.col("block") / block))
        moved = sums.groupBy("next").applyInPandas(later, "block long, part int, size long, next long, to int")
        moved = stored(moved, "combined-blocks")
        dealt = dealt.join(moved.select("block", "part", "next", "to"), ["block", "part"])
        dealt = dealt.select("key", "size", F.col("next").alias("block"), F.col("to").alias("part"))
        blocks = -(-blocks // block)
    return dealt.select("key", F.col("part").alias("shard"))


def numbered(rows: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``, however large it is.

    Each group is cut into parts by a hash of ``order``; a part's rows follow those of the
    parts before it.
    """
    parts = -(-rows.count() // NUMBERED) or 1
    cut = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order)) - 1
    return cut.withColumn("_nth", within).join(sizes, [group, "_part"]).select(*rows.columns, (F.col("_before") + F.col("_nth")).alias(out))


def sharded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8, block: int = BLOCK) -> DataFrame:
    """``id``, ``size`` (bytes plus one for the end of the text), ``text_crc32``, ``shard`` and ``slot``.

    Equal texts share a shard; NULL counts as an empty text. Shards have nearly the same
    bytes, as far as no single group exceeds its share. ``slot`` counts the rows of a shard
    from 0.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("key"),
    )
    rows = stored(rows, "document-keys")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    placed = stored(group_shards(groups, shards, block), "group-shards")
    return numbered(stored(rows.join(placed, "key").drop("key"), "document-shards"), "shard", "id", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    found = sharded(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
