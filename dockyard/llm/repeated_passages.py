"""Passages that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes is repeated if it also starts anywhere else, in the same text or
another. Sorting all suffixes of a corpus puts equal strings next to each other, so the
common prefix of neighbours tells. No task can hold all suffixes, so they are dealt out
first: among the short hashes inside every string the smallest is its anchor, which equal
strings share. Strings whose anchor occurs once are not repeated; the others meet in the
group of their anchor, as segments of text with just the bytes that they cover.

In a group the suffix array is built in two stages. Only suffixes smaller than their
successor are sorted directly; one scan over the buckets of first bytes then puts each of
the others in place, next to the order of the suffixes that follow them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.byte_hashes import SpanHashes, text_bytes
from dockyard.llm.shared import stored
from dockyard.sources.tables import read_table

#: Bytes in a repeated string, at least.
LENGTH = 200
#: Starts searched for their anchors at once, and starts in a segment at most.
AT_ONCE, LONGEST = 1 << 20, 4096
#: Different segments in a group; a larger group is dealt out again by longer anchors.
GROUP = 20_000
#: Bytes whose suffixes are sorted at once; a group is never cut.
CHUNK = 2_000_000

_PLACE = np.uint64((1 << 21) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.concatenate([values, np.full(-values.size % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: values.size - width + 1], upto[width - 1 : values.size])


def _anchored(data: np.ndarray, bounds: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: text, anchor's hash, first and last start within the text.

    The anchor of a start is the smallest hash of ``core`` bytes within the ``length`` bytes
    from there on. The last array tells whether those bytes lie at several places in the run,
    as in text that repeats itself.
    """
    runs = [np.empty((4, 0), np.int64)]
    for begin in range(0, max(data.size - length + 1, 0), AT_ONCE):
        part = data[begin : begin + AT_ONCE + length - 1]
        hashes = SpanHashes(part).of(slice(0, part.size - core + 1), slice(core, None))
        low = _lowest(hashes & ~_PLACE | np.arange(hashes.size, dtype=np.uint64), length - core + 1)
        anchor = hashes[low & _PLACE].view(np.int64)
        ends = bounds[(bounds > begin) & (bounds < begin + part.size)] - begin
        over = np.zeros(part.size + 1, np.int32)  # starts that would run past the end of their text
        np.add.at(over, np.maximum(ends - length + 1, 0), 1)
        np.add.at(over, ends, -1)
        start = np.flatnonzero(np.cumsum(over)[: low.size] == 0)
        if start.size:
            anchor, place = anchor[start], (low & _PLACE)[start]
            cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | (np.diff(start) != 1)) + 1
            first, last = np.r_[0, cut], np.r_[cut - 1, start.size - 1]
            runs.append(np.stack([anchor[first], start[first] + begin, start[last] + begin, place[first] != place[last]]))
    anchor, first, last, again = np.concatenate(runs, axis=1)
    pieces = (last - first) // LONGEST + 1
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    anchor, first, last, again = np.repeat([anchor, first, last, again], pieces, axis=1)
    first = first + nth * LONGEST
    last = np.minimum(last, first + LONGEST - 1)
    owner = np.searchsorted(bounds, first, "right") - 1
    return owner, anchor, first - bounds[owner], last - bounds[owner], again > 0


def _anchors(text: Column, length: int, core: int) -> Column:
    """``hash``, ``first``, ``last`` and ``again`` of every run of starts with one anchor."""

    def find(texts: pa.Array) -> pa.Array:
        owner, *found = _anchored(*text_bytes(texts), length, core)
        types = [pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        runs = pa.StructArray.from_arrays([pa.array(f, t) for f, t in zip(found, types)], ["hash", "first", "last", "again"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), runs)

    return F.arrow_udf(find, "array<struct<hash:long,first:int,last:int,again:boolean>>")(text)


def suffix_order(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` starts (a flag for each byte) in the order of their suffixes, by ``depth`` bytes at least.

    A suffix needs its successors up to the next one that is sorted directly, so only those
    take part.
    """
    n = len(text)
    byte = np.r_[np.frombuffer(text, np.uint8).astype(np.int16) + 1, np.int16(0)]
    change = np.flatnonzero(byte[:-1] != byte[1:])
    change = np.repeat(change, np.diff(np.r_[-1, change]))
    smaller = np.r_[byte[change] < byte[change + 1], True]
    direct = np.flatnonzero(smaller)
    start = np.flatnonzero(wanted)
    taking = np.zeros(n + 2, np.int32)
    np.add.at(taking, start, 1)
    np.add.at(taking, direct[np.searchsorted(direct, start)] + 1, -1)
    taking = np.cumsum(taking)[: n + 1] > 0
    induced = taking & ~smaller
    sorted_ = np.array(sorted(np.flatnonzero(taking & smaller).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    bucket = np.searchsorted(byte[sorted_], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    if induced[n - 1]:
        waiting[byte[n - 1]].append(np.array([n - 1]))
    order = []
    for b in range(1, 257):
        found = []
        wave = np.concatenate(waiting[b]) if waiting[b] else np.empty(0, np.int64)
        while wave.size:  # a run of one byte puts its suffixes in place one after the other
            found.append(wave)
            before = wave - 1
            wave = before[induced[before] & (byte[before] == b)]
        found.append(sorted_[bucket[b] : bucket[b + 1]])
        found = np.concatenate(found)
        order.append(found)
        before = found - 1
        before = before[induced[before] & (byte[before] > b)]
        if before.size:
            before = before[np.argsort(byte[before], kind="stable")]
            for part in np.split(before, np.flatnonzero(np.diff(byte[before])) + 1):
                waiting[byte[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated_starts(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """Flags of the ``wanted`` starts whose next ``length`` bytes (8 or more) another of them has too."""
    order = suffix_order(text, wanted, length)
    a, b = order[:-1], order[1:]
    words = np.ndarray((len(text) - 7,), np.uint64, text, strides=(1,))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    out = np.zeros(len(text), bool)
    out[a] = out[b] = True
    return out


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2] - 1


def _search_groups(segments: DataFrame, length: int) -> DataFrame:
    """``id1``, ``id2``, ``from``, ``to``: runs of repeated starts in segments, relative to the segment."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            data, bounds = text_bytes(rows["segment"].combine_chunks())
            last = bounds[1:] - length
            edge = np.zeros(data.size + 1, np.int32)
            np.add.at(edge, bounds[:-1], 1)
            np.add.at(edge, last + 1, -1)
            wanted = np.cumsum(edge)[:-1] > 0
            hit = repeated_starts(data.tobytes(), wanted, length)
            copied = np.flatnonzero(rows["copies"].to_numpy() > 1)
            first, end = _runs_of(hit)
            owner = np.searchsorted(bounds, first, "right") - 1
            single = ~np.isin(owner, copied)
            owner = np.r_[owner[single], copied]
            first, end = np.r_[first[single], bounds[copied]], np.r_[end[single], last[copied]]
            ids = [rows[c].combine_chunks().take(pa.array(owner)) for c in ("id1", "id2")]
            places = [pa.array(x - bounds[owner], pa.int32()) for x in (first, end)]
            return pa.RecordBatch.from_arrays([*ids, *places], names=["id1", "id2", "from", "to"])

        held: list[pa.RecordBatch] = []
        size, last_group = 0, None
        for batch in batches:
            groups = batch["group"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1, groups.size]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if size > CHUNK and groups[a] != last_group:
                    yield found(pa.Table.from_batches(held))
                    held, size = [], 0
                part = batch.slice(a, b - a)
                held.append(part)
                size += int(part["bytes"].to_numpy().sum())
                last_group = groups[a]
        if held:
            yield found(pa.Table.from_batches(held))

    dealt = segments.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(search, "id1 long, id2 long, from int, to int")


def _dealt_again(segments: DataFrame, length: int, core: int) -> DataFrame:
    """Groups of too many different segments split by longer anchors, until none is left."""
    while core < length:
        busy = segments.groupBy("group").count().where(F.col("count") > GROUP).select("group")
        busy = segments.join(busy, "group", "left_semi").groupBy("group").agg(F.approx_count_distinct("segment").alias("n"))
        busy = stored(busy.where(F.col("n") > GROUP).select("group"), "busy-anchors")
        if busy.isEmpty():
            break
        core = (core + length + 1) // 2
        parts = segments.join(busy, "group").select("k1", "k2", "group", "first", "segment", F.explode(_anchors(F.col("segment"), length, core)).alias("r"))
        split = parts.select(
            "k1", "k2", F.xxhash64("group", "r.hash").alias("group"), (F.col("first") + F.col("r.first")).alias("first"),
            F.substring("segment", F.col("r.first") + 1, F.col("r.last") - F.col("r.first") + length).alias("segment"),
        )
        segments = stored(segments.join(busy, "group", "left_anti").select(*split.columns).unionByName(split), "segments")
    return segments


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id_col``, ``n_bytes``, ``spans`` and ``kept_sha256`` for every row.

    ``spans`` are the maximal runs of bytes (``start``, ``end`` exclusive) that lie in a string
    of ``length`` bytes which also starts elsewhere; ``kept_sha256`` is the digest of the other
    bytes, which :func:`without_spans` gives. Texts are compared as UTF-8 and NULL counts as
    empty. A text that occurs twice is repeated as a whole; only one copy of it is searched.
    """
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"))
    rows = stored(keyed.select("id", "k1", "k2", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole")), "text-keys")
    texts = rows.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("searched"))

    core = length // 4
    runs = keyed.select("k1", "k2", F.explode(_anchors(F.col("text"), length, core)).alias("r"))
    place = F.xxhash64("k1", "k2", "r.first")
    several = runs.groupBy("r.hash").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("r.again").alias("again"))
    several = several.where("again OR a <> b").select("hash")
    runs = runs.select("k1", "k2", "r.*").join(several, "hash", "left_semi")
    runs = runs.groupBy("k1", "k2").agg(F.collect_set(F.struct("hash", "first", "last")).alias("runs"))
    runs = runs.join(texts, ["k1", "k2"]).select("k1", "k2", "searched", "runs")
    searched = keyed.join(runs, ["k1", "k2"]).where(F.col("id").eqNullSafe(F.col("searched"))).select("k1", "k2", "text", "runs")
    searched = stored(searched, "texts-with-common-anchors")

    bytes_ = F.col("text").cast("binary")
    cut = F.transform("runs", lambda r: F.struct(r["hash"].alias("group"), r["first"].alias("first"), F.substring(bytes_, r["first"] + 1, r["last"] - r["first"] + length).alias("segment")))
    segments = _dealt_again(searched.select("k1", "k2", F.inline(cut)), length, core)
    ids = {"id1": F.xxhash64("group", "segment"), "id2": F.xxhash64("segment", "group")}
    different = segments.groupBy("group", "segment").agg(F.count(F.lit(1)).alias("copies"))
    hits = _search_groups(different.select("*", F.octet_length("segment").alias("bytes"), *[c.alias(n) for n, c in ids.items()]), length)
    covered = segments.select("k1", "k2", "first", *[c.alias(n) for n, c in ids.items()]).join(hits, ["id1", "id2"])
    covered = covered.groupBy("k1", "k2").agg(F.collect_set(F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("end"))).alias("covered"))

    spans = F.arrow_udf(_merged, "array<struct<start:int,end:int>>")("covered")
    merged = covered.select("k1", "k2", spans.alias("spans"))
    rest = searched.join(merged, ["k1", "k2"]).dropDuplicates(["k1", "k2"])
    rest = rest.select("k1", "k2", "spans", F.sha2(without_spans(F.col("text"), F.col("spans")), 256).alias("rest"))
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = rows.join(texts.select("k1", "k2", "copies"), ["k1", "k2"]).join(rest, ["k1", "k2"], "left")
    return found.select(
        F.col("id").alias(id_col), "n_bytes",
        F.when(copied, whole).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("rest", "whole")).alias("kept_sha256"),
    )


def _merged(lists: pa.Array) -> pa.Array:
    """Overlapping and touching spans joined into maximal ones, by start."""
    out = []
    for spans in lists.to_pylist():
        joined: list[dict] = []
        for s in sorted(spans, key=lambda s: s["start"]):
            if joined and s["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], s["end"])
            else:
                joined.append(s)
        out.append(joined)
    return pa.array(out, lists.type)


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans``, which are sorted and apart; cutting may split a character."""

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        out = []
        for a, b, cuts in zip(bounds, bounds[1:], lists.to_pylist()):
            own, at, kept = data[a:b].tobytes(), 0, []
            for s in cuts or []:
                kept.append(own[at : s["start"]])
                at = s["end"]
            out.append(b"".join([*kept, own[at:]]))
        return pa.array(out, pa.binary())

    return F.arrow_udf(cut, "binary")(text, spans)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left without it."""
    found = repeated_spans(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
