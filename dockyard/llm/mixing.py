"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. Its documents are taken a whole number of
times for sure, and once more with the probability that is left. The cube method settles
those probabilities to 0 or 1: it moves three of them at a time in the one direction that
changes neither the expected words nor the expected documents, until one reaches 0 or 1.
At most two open probabilities remain per block of documents; these go on to a next,
much smaller pass, and the last two are rounded.

Beside short documents a long one can hardly move, so it would stay open and be rounded by
up to half its words. Sizes are therefore settled from the longest to the shortest, each
power of two by itself, and the words one size misses set the probabilities of all shorter
documents. What a source misses in the end is a part of one of its short documents.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.shared import stored, word_count
from dockyard.sources.tables import read_table

#: Documents settled together in one block.
BLOCK = 10_000

WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, NULL last, take the weights in turn and divide ``share``
    times the whole size. No target exceeds ``most`` times its source; what is above goes
    to the others by weight. The windows hold one row per source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("w", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy(cap / F.col("w"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("w").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # What one unit of weight gets if just the sources before this one are full.
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    levels = weighted.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("w") <= cap, F.col("level"))
    reached = levels.withColumn("unit", F.max(fits).over(everything))
    target = F.least(cap, F.coalesce(F.col("unit") * F.col("w"), cap))
    return reached.select("source", "source_size", target.alias("target"))


def _flight(p: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Probabilities after moving along the null space; at most two are still between 0 and 1."""
    p, size = p.tolist(), size.tolist()
    draws = np.random.default_rng(seed).random(len(p) + 1).tolist()
    open_: list[int] = []
    for i in range(len(p)):
        if not 0.0 < p[i] < 1.0:
            continue
        open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if way == (0.0, 0.0, 0.0):
                way = (1.0, -1.0, 0.0)
            moves = [(j, w) for j, w in zip(open_, way) if w]
            up = min(((1.0 - p[j]) / w if w > 0 else p[j] / -w) for j, w in moves)
            down = min((p[j] / w if w > 0 else (1.0 - p[j]) / -w) for j, w in moves)
            step = up if draws[i] * (up + down) < down else -down
            for j, w in moves:
                moved = p[j] + step * w
                p[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1.0 - 1e-9 else moved
            open_ = [j for j in open_ if 0.0 < p[j] < 1.0]
    return np.array(p)


def _land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open probabilities so that the words stay nearest to their expectation."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    choices = np.array(list(product((0.0, 1.0), repeat=open_.size)))
    expected = (p[open_] * size[open_]).sum()
    p[open_] = choices[np.argmin(np.abs(choices @ size[open_] - expected))]
    return p


def _chances(n, words, squares, low, high, want_words, want_docs):
    """``base`` and ``slope``: taken with probability base + slope * size, documents give the wanted words.

    They also give the wanted number of documents, or come as near to it as probabilities from
    0 to 1 allow. The documents are known by their number, the sums of their sizes and of the
    squares, and the least and greatest size. Takes numbers or arrays of them.
    """
    some = np.maximum(words, 1.0)
    even = np.clip(np.where(words > 0, want_words / some, want_docs / np.maximum(n, 1)), 0.0, 1.0)
    # Turning the line around this size leaves the words as they are.
    pivot = squares / some
    above, below = np.maximum(high - pivot, 1e-9), np.maximum(pivot - low, 1e-9)
    turn = words - n * pivot
    slope = np.where(turn < -1e-9 * some, (want_docs - n * even) / np.minimum(turn, -1e-9), 0.0)
    slope = np.clip(slope, -np.minimum(even / above, (1 - even) / below), np.minimum((1 - even) / above, even / below))
    return even - slope * pivot, slope


def _fall(p: np.ndarray, size: np.ndarray, tier: np.ndarray, seed: int) -> np.ndarray:
    """Settle all of ``p`` from the highest tier to the lowest; lower tiers make up what a higher one misses."""
    for t in np.unique(tier)[::-1]:
        own, rest = tier == t, tier < t
        want_words, want_docs = (p * size)[own | rest].sum(), p[own | rest].sum()
        p[own] = _land(_flight(p[own], size[own], seed), size[own])
        if rest.any():
            left = size[rest]
            base, slope = _chances(
                left.size, left.sum(), (left * left).sum(), left.min(), left.max(),
                want_words - (p * size)[own].sum(), want_docs - p[own].sum(),
            )
            p[rest] = _whole(base + slope * left)
    return p


def _whole(p: np.ndarray) -> np.ndarray:
    """Probabilities with those that rounding errors keep from 0 or 1 put there."""
    return np.where(p < 1e-9, 0.0, np.where(p > 1.0 - 1e-9, 1.0, p))


def _settle(units: DataFrame, last: bool) -> DataFrame:
    """Run the flight in every (source, block); the last pass settles all that is left."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "id", "size"], kind="stable")
        size, seed = rows["size"].to_numpy(np.float64), abs(int(rows["order"].iloc[0]))
        p = _whole(rows["p"].to_numpy(np.float64))
        return rows.assign(p=_fall(p, size, rows["tier"].to_numpy(), seed) if last else _flight(p, size, seed))

    return units.groupBy("source", "block").applyInPandas(settle, units.schema)


def _settle_blocks(open_: DataFrame, most_blocks: int, block: int) -> DataFrame:
    """Settle all documents of ``open_``, pass by pass, until each source fits into one block."""
    settled = []
    while True:
        passed = stored(_settle(open_, last=most_blocks == 1), "settled-probabilities")
        settled.append(passed.where(F.col("p").isin(0.0, 1.0)))
        if most_blocks == 1:
            return reduce(DataFrame.unionByName, settled)
        # Two open documents a block at most: this many blocks fit into one of the next pass.
        joined = block // 2
        open_ = passed.where(~F.col("p").isin(0.0, 1.0)).withColumn("block", F.floor(F.col("block") / joined))
        most_blocks = -(-most_blocks // joined)


def _runs(crowds: list[tuple[int, int]], block: int) -> list[tuple[int, int, int]]:
    """Highest tier, lowest tier and documents of what is settled together, from (tier, documents).

    Tiers share a run while they fit into one block; a larger tier is a run of its own.
    """
    runs: list[tuple[int, int, int]] = []
    for tier, n in sorted(crowds, reverse=True):
        if runs and runs[-1][2] + n <= block:
            runs[-1] = (runs[-1][0], tier, runs[-1][2] + n)
        else:
            runs.append((tier, tier, n))
    return runs


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block: int = BLOCK,
) -> DataFrame:
    """``id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every document.

    Rows that share an id and a source are one document and are taken together. NULL texts
    have no words; NULL ids and sources are values like any other. Draws depend only on the
    ids, so reruns agree.
    """
    words = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    sized = words.groupBy("id", "source").agg(F.sum("size").alias("size"))
    # Tier: the number of binary digits of the size.
    units = stored(sized.withColumn("tier", F.length(F.bin("size"))), "document-sizes")
    tiers = units.groupBy("source", "tier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"),
        F.min("size").alias("low"), F.max("size").alias("high"),
    )
    tiers = stored(tiers, "size-tiers")
    counts = tiers.groupBy("source").agg(F.sum("n").alias("n")).withColumnRenamed("source", "s")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(tiers.select("source", F.col("words").alias("size")), weights, share, most)
    targets = targets.join(counts, F.col("source").eqNullSafe(F.col("s"))).select(
        "s", "source_size", "target", F.floor(ratio).cast("long").alias("sure"), (ratio - F.floor(ratio)).alias("p"), "n"
    )
    targets = stored(targets, "source-targets")
    chances = F.pandas_udf(lambda *sums: pd.DataFrame(dict(zip(("base", "slope"), _chances(*sums)))), "base double, slope double")
    order = F.xxhash64("id", "source")
    wanted = targets.select("s", (F.col("p") * F.col("source_size")).alias("want_words"), (F.col("p") * F.col("n")).alias("want_docs"))
    settled = []
    crowds = [tuple(r) for r in tiers.groupBy("tier").agg(F.max("n")).collect()]
    for high, low, crowd in _runs(crowds, block) or [(0, 0, 0)]:
        own = F.sum(F.when(F.col("tier") >= low, F.col("n")).otherwise(0))
        rest = tiers.where(F.col("tier") <= high).groupBy("source").agg(
            *[F.sum(c).cast("double").alias(c) for c in ("n", "words", "squares")],
            F.min("low").cast("double").alias("low"), F.max("high").cast("double").alias("high"),
            F.greatest(F.ceil(own / block), F.lit(1)).alias("blocks"),
        )
        line = chances("n", "words", "squares", "low", "high", "want_words", "want_docs")
        lines = rest.join(wanted, F.col("source").eqNullSafe(F.col("s"))).select("s", "blocks", line.alias("line"))
        open_ = units.where(F.col("tier").between(low, high)).join(lines, F.col("source").eqNullSafe(F.col("s"))).select(
            "id", "source", "size", "tier", (F.col("line.base") + F.col("line.slope") * F.col("size")).alias("p"),
            order.alias("order"), F.pmod(order, F.col("blocks")).alias("block"),
        )
        settled.append(_settle_blocks(open_, max(1, -(-crowd // block)), block))
        got = settled[-1].groupBy("source").agg(F.sum(F.col("p") * F.col("size")).alias("words"), F.sum("p").alias("docs"))
        wanted = wanted.join(got, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "s", *[(F.col(f"want_{c}") - F.coalesce(c, F.lit(0.0))).alias(f"want_{c}") for c in ("words", "docs")]
        )
        wanted = stored(wanted, "words-still-wanted")
    taken = reduce(DataFrame.unionByName, settled)
    return taken.join(targets.drop("p", "n"), F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", "source_size", "target", (F.col("sure") + F.col("p").cast("long")).alias("copies")
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with every row as often as the mixture takes it, none at all included."""
    copies = mixture(docs, id_col, text_col, source_col, **options).where("copies > 0").select("id", "source", "copies")
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    same = F.col(names[id_col]).eqNullSafe(F.col("id")) & F.col(names[source_col]).eqNullSafe(F.col("source"))
    taken = docs.toDF(*names.values()).join(copies, same)
    each = taken.select(*names.values(), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth"))
    return each.drop("nth").toDF(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    found = mixture(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
