"""Near-duplicate documents: SimHash over word shingles, linked by deletion variants.

Fingerprints within ``radius`` bits are found without comparing all pairs. A fingerprint
is cut into so few segments that one of them differs by at most one bit. Each segment is
indexed once per bit with that bit left out; two fingerprints then share at least one
index key, an equality match, and are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.shared import hex64, lower_ascii, shingles, stored, voted_fingerprint
from dockyard.operators.iterative import linked_components
from dockyard.sources.tables import read_table

#: Fingerprints compared together in one block; keys shared by more are split into pairs of blocks.
BLOCK = 8192

#: Runs up to this length are compared pair by pair, all at once; longer ones by walking the links.
SHORT_RUN = 24


def shingle_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) for every row.

    Words are split at white space after lower-casing A-Z; shingles keep their repeats. A
    text of fewer words counts as one shingle; one without words, or NULL, gets zero.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col), lower_ascii(F.col(text_col)).alias("_text")
    )
    grams = shingles(rows, ["_row", id_col], F.col("_text"), shingle)
    present = F.col("shingle").isNotNull().cast("long")
    hashed = grams.select("_row", id_col, F.xxhash64("shingle").alias("_h"), present.alias("_one"))
    return voted_fingerprint(hashed, ["_row", id_col], "_h", "_one").select(id_col, "fingerprint")


def _segments(radius: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments: few enough that one holds at most one differing bit."""
    count = radius // 2 + 1
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _walk(values: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that join all of ``values`` within ``radius`` of each other, at most one per value."""
    left, from_, to = values, [], []
    while left.size:
        open_, left = [left[0]], left[1:]
        while open_ and left.size:
            centre = open_.pop()
            near = np.bitwise_count(left ^ centre) <= radius
            if near.any():
                found, left = left[near], left[~near]
                from_.append(np.full(found.size, centre))
                to.append(found)
                open_.extend(found)
    return from_, to


def _verified(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of equal key (keys are sorted) that differ in at most ``radius`` bits."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, keys.size])
    from_, to = [], []
    for s, n in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        a, b = _walk(values[s : s + n], radius)
        from_ += a
        to += b
    short = np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths)
    keys, values = keys[short], values[short]
    for step in range(1, SHORT_RUN):
        if keys.size <= step:
            break
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= radius)
        from_.append(values[:-step][near])
        to.append(values[step:][near])
    if not from_:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(from_), np.concatenate(to)


def fingerprint_links(prints: DataFrame, radius: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Values sharing a key are compared in one task, in blocks of bounded size: a key held
    by more values is split into blocks, and each pair of blocks is a group of its own, so
    every pair is still compared and no task holds more than two blocks. The output has at
    most one link per value and group, not all pairs.
    """
    prints = prints.select("fingerprint").distinct()
    segments = _segments(radius)

    def variants(value, first: int, width: int, number: int) -> list:
        """Keys of one segment value: its number, the bit left out, and the other bits."""
        return [
            (F.lit((number << 6 | bit) << width) + value.bitwiseAND(F.lit(((1 << width) - 1) & ~(1 << bit))))
            for bit in range(width)
        ]

    def segment(first: int, width: int):
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))

    parts = [(segment(a, w), a, w, i) for i, (a, w) in enumerate(segments)]
    keyed = prints.select("fingerprint", F.explode(F.array(*[k for p in parts for k in variants(*p)])).alias("key"))

    # How many values share a key follows from the counts of whole segment values.
    exact = prints.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), v.alias("v")) for v, _, _, i in parts])))
    crowded = exact.groupBy("col.i", "col.v").count().where(F.col("count") > block // 2)
    of_segment = F.array(*[F.array(*variants(F.col("v"), a, w, i)) for _, a, w, i in parts])
    busy = crowded.select("count", F.explode(F.element_at(of_segment, F.col("i") + 1)).alias("key"))
    busy = stored(busy.groupBy("key").agg(F.ceil(F.sum("count") / block).cast("int").alias("blocks")), "busy-keys")
    if busy.isEmpty():
        groups = keyed.select("key", F.lit(0).alias("pair"), "fingerprint")
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
        spread = keyed.join(busy, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        groups = spread.select("key", F.explode(pairs).alias("pair"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)

        def found(group: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            a, b = _verified(group, values.view(np.uint64), radius)
            if a.size:
                links = np.unique(np.stack([a, b]).view(np.int64), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if rows.shape[1]:
                changed = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
                group = np.r_[0, np.cumsum(changed)]
                last = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
                yield from found(group[:last], rows[2, :last])
                rest = rows[:, last:]
        yield from found(np.zeros(rest.shape[1], np.int64), np.ascontiguousarray(rest[2]))

    sorted_groups = groups.repartition("key", "pair").sortWithinPartitions("key", "pair")
    return sorted_groups.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links can reach, the row's own included.
    Copies share one fingerprint and are linked once, not pair by pair. Rows with a NULL id
    are linked like any other but never name a component; if nothing else is in it, its
    name is NULL. An empty table gives an empty result.
    """
    prints = stored(shingle_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = linked_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "fingerprint-components")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one document of each group left: the one with the smallest id, NULL last.

    Rows are one document when both id and text are equal; one of them stays. Unrelated
    texts that share an id, or have none, are documents of their own.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    id_, text = F.col(names[id_col]), F.coalesce(names[text_col], F.lit(""))
    # Two hashes with different seeds stand for the text.
    key = F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    keyed = docs.toDF(*names.values()).withColumn("key", key)
    found = near_duplicates(keyed, "key", names[text_col], shingle, radius)
    keep = found.where(F.col("key") == F.col("component_id")).select("key")
    return keyed.join(keep, "key", "left_semi").dropDuplicates(["key"]).drop("key").toDF(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")
