"""Phrases whose words occur together far more often than apart, counted with stripes.

A stripe belongs to a phrase and counts the words that follow it. Tasks count their own
text; stripes of one phrase are then added element by element, so that even the stripe of
a very common word is spread over tasks. One level of stripes gives everything that the
next step asks for: the phrases that are a word longer, the total of the phrase they start
with, and the largest count, which tells whether the phrase ever stands alone.

A phrase is never more frequent than its parts. Each level therefore counts only phrases
whose two parts, without the last and without the first word, were frequent one level
before. Tasks look parts up in a bit table of fixed size; a wrong "yes" costs some counting
and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.byte_hashes import SpanHashes, mixed, text_bytes
from dockyard.llm.shared import stored
from dockyard.sources.tables import read_table

#: Words in a phrase at most, and times it must occur at least.
LONGEST, LEAST = 5, 100
#: Phrases listed for each group.
LISTED = 2000
#: Bits in the table of frequent parts (16 MB), as a power of two.
TABLE_BITS = 27
#: Bytes of text searched at once; blocks end between pieces of text.
AT_ONCE = 1 << 20

#: What a byte is: part of a word (0), blank (1), or the end of a piece (2).
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of ``data`` at ends of texts or pieces, after AT_ONCE bytes or the first such end beyond."""
    begin = 0
    while begin < data.size:
        end, reach = begin + AT_ONCE, AT_ONCE
        if end < data.size:
            last = bounds[np.searchsorted(bounds, end, "right") - 1]
            while last <= begin:
                breaks = np.flatnonzero(_KIND[data[begin : begin + reach]] == 2)
                last = begin + breaks[-1] + 1 if breaks.size else begin
                if begin + reach >= data.size:
                    last = max(last, data.size)
                reach *= 2
            end = last
        yield begin, int(min(end, data.size))
        begin = end


def _words(data: np.ndarray, bounds: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, begin and end of every word, its text's place in ``salts``, and whether the next word follows in the same piece."""
    kind = _KIND[data]
    word = kind == 0
    begins = word & np.r_[True, ~word[:-1]]
    ends = word & np.r_[~word[1:], True]
    inner = bounds[(bounds > 0) & (bounds < data.size)]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    split = np.searchsorted(begin, np.clip(bounds, 0, data.size))
    owner = np.repeat(np.arange(salts.size), np.diff(split))
    follows = np.ones(begin.size + 1, bool)
    follows[np.searchsorted(begin, np.flatnonzero(kind == 2)) - 1] = False
    follows[split - 1] = False
    follows[begin.size - 1 :] = False
    # The group comes first, as the start of a phrase would: word "es" of group "de" differs from word "de" of group "es".
    return _longer(salts[owner], SpanHashes(data).of(begin, end)), begin, end, owner, follows[: begin.size]


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mixed(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Lower-cased bytes and words of every block of a batch of (group, text)."""
    data, bounds = text_bytes(batch["text"])
    names, ends = text_bytes(batch["group"])
    salts = SpanHashes(names).of(ends[:-1], ends[1:])
    for a, b in _blocks(data, bounds):
        part = _LOWER[data[a:b]]
        yield part, _words(part, bounds - a, salts)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``group``, ``phrase``, ``id`` and ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, (hashes, begin, end, owner, _) in _texts(batch):
                ids, first, n = np.unique(hashes, return_index=True, return_counts=True)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())]
                groups = batch["group"].take(pa.array(owner[first]))
                yield pa.RecordBatch.from_arrays(
                    [groups, pa.array(words, pa.binary()).cast(pa.string()), pa.array(ids.view(np.int64)), pa.array(n)], names=["group", "phrase", "id", "n"]
                )

    counts = docs.mapInArrow(count, "group string, phrase string, id long, n long")
    return counts.groupBy("group", "phrase").agg(F.max("id").alias("id"), F.sum("n").alias("n"))


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """Bits set at the ids of ``frequent``. At most one row for every 64 bits reaches the driver."""
    bit = F.col("id").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    places = frequent.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"))
    rows = places.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _stripes(docs: DataFrame, shorter: DataFrame, size: int, least: int) -> DataFrame:
    """Stripes of the phrases ``shorter``, of ``size - 1`` words: ``prefix``, ``next``, ``id`` and ``n``, from ``least`` on."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for _, (word, _, _, _, follows) in _texts(batch):
                phrase, whole = word, np.ones(word.size, bool)
                for i in range(1, size - 1):
                    phrase = _longer(phrase[:-1], word[i:])
                    whole = whole[:-1] & follows[i - 1 : -1]
                place = phrase & np.uint64((1 << TABLE_BITS) - 1)
                known = whole & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
                at = np.flatnonzero(known[:-1] & known[1:] & follows[size - 2 : -1])
                _, first, n = np.unique(_longer(phrase[at], word[at + size - 1]), return_index=True, return_counts=True)
                columns = [phrase[at[first]], word[at[first] + size - 1]]
                yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(n)], names=["prefix", "next", "n"])

    def longer(phrase: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(_longer(phrase.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64)).view(np.int64))

    # Ids are left to the few stripes that stay: they would be a third of what moves.
    counts = docs.mapInArrow(count, "prefix long, next long, n long").groupBy("prefix", "next").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).withColumn("id", F.arrow_udf(longer, "long")("prefix", "next"))


def frequent_phrases(docs: DataFrame, group_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times within a group, and the groups' totals.

    The first table has ``group``, ``phrase`` (words joined by spaces), ``size`` and ``n``, the
    second ``group`` and ``total``, the number of its words.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = stored(_word_counts(texts), "word-counts")
    totals = words.groupBy("group").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    levels = [words]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        named = _stripes(texts, shorter, size, least).join(shorter.select("group", F.col("phrase").alias("_start"), F.col("id").alias("prefix")), "prefix")
        named = named.join(words.select(F.col("phrase").alias("_word"), F.col("id").alias("next")), "next")
        levels.append(stored(named.select("group", F.concat_ws(" ", "_start", "_word").alias("phrase"), "id", "n"), f"phrases-{size}"))
    table = levels[0].withColumn("size", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        table = table.unionByName(level.withColumn("size", F.lit(size)))
    return table.select("group", "phrase", "size", "n"), totals


def exact_score(together: Column, total: Column, left: Column, right: Column) -> Column:
    """1000 times ``together * total / (left * right)``, rounded down, in exact decimals."""
    wide = [c.cast("decimal(19,0)") for c in (together, total, left, right)]
    over = (wide[0] * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)") * wide[1]
    return F.call_function("div", over, wide[2] * wide[3])


def collocations(docs: DataFrame, group_col: str = "lang", text_col: str = "text", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``group``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of every phrase of two or more words.

    Letters A-Z count without case. Phrases stay within a piece of text, between any of
    ``.,;:!?`` and line ends. ``a`` is the phrase's own count and ``n`` that of all words of
    its group; a NULL group is ``und`` and a NULL text empty. The phrase is cut in two where
    its score is lowest, first cut first; ``l`` and ``r`` count the two parts. A phrase that
    occurs only inside one longer frequent phrase is left out.
    """
    phrases, totals = frequent_phrases(docs, group_col, text_col, longest, least)
    words = F.split("phrase", " ")

    def part(begin: int | Column, size: Column) -> Column:
        return F.array_join(F.slice(words, begin, size), " ")

    inside = phrases.where("size > 2").select("group", "n", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"))
    inside = inside.groupBy("group", "phrase").agg(F.max("n").alias("within"))
    alone = phrases.where("size > 1").join(inside, ["group", "phrase"], "left").where("within IS NULL OR within < n").drop("within")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(k.alias("k"), part(1, k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))
    cuts = alone.select("group", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("group", F.col("phrase").alias(side), F.col("n").alias(count)), ["group", side])
    scored = cuts.join(totals, "group").withColumn("score", exact_score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("c"))
    return lowest.select("group", "phrase", "c.a", "c.l", "c.r", F.col("c.total").alias("n"), "c.score")


def top_collocations(found: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each group with their ``rank``: by score, count, then bytes of the phrase.

    Parts of a group are ranked first, so that no task ranks a whole group.
    """
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parts = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    short = found.withColumn("_nth", F.row_number().over(parts)).where(F.col("_nth") <= listed).drop("_nth")
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= listed)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    top = top_collocations(collocations(read_table(spark, tables_dir, "documents")))
    return top.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
