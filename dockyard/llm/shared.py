"""Small helpers that several corpus operators share."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.session import work_folder

#: What separates words: the space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so losing an
    executor never repeats the work before this point.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays. NULL counts as empty."""

    def lowered(values: pa.Array) -> pa.Array:
        return pc.ascii_lower(values)

    return F.arrow_udf(lowered, "string")(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """The words of a text in order, repeats included; a text without words gives an empty array."""
    return F.array_remove(F.split(text, SPACES), "")


def shingles(rows: DataFrame, keys: list[str], text: Column, size: int) -> DataFrame:
    """``keys`` and ``shingle``: every run of ``size`` words, repeats included, joined by spaces.

    A text of fewer words is one shingle; one without words gives a single NULL.
    """
    split = rows.select(*keys, words(text).alias("_words"))
    count = F.greatest(F.size("_words") - (size - 1), F.lit(1))
    names = [f"_w{i}" for i in range(size)]
    shifted = [F.slice("_words", i + 1, count).alias(n) for i, n in enumerate(names)]
    grams = split.select(*keys, F.inline_outer(F.arrays_zip(*shifted)))
    return grams.select(*keys, F.when(F.col("_w0").isNotNull(), F.concat_ws(" ", *names)).alias("shingle"))


def word_count(text: Column) -> Column:
    """Number of words as a long, without building them; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def hex64(value: Column) -> Column:
    """A long as 16 lower-case hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


#: Bit 0 of both halves of a long: one sum then counts two fingerprint bits.
_BOTH_HALVES = 0x1_0000_0001


def voted_fingerprint(terms: DataFrame, keys: list[str], hash_col: str, weight_col: str) -> DataFrame:
    """``keys`` and ``fingerprint``: bit i is 1 if hashes holding more than half the weight have it.

    ``terms`` has one row per hashed term; a key whose terms are all NULL gets zero. The
    64 counters travel as 32 sums, each counting bit i in its low and bit i + 32 in its
    high half, so the weights of one key must stay below 2^31. Counting starts before the
    shuffle, which therefore moves one row per key and task however long the text is.
    """
    weight = F.coalesce(F.col(weight_col).cast("long"), F.lit(0))
    term = F.coalesce(F.col(hash_col), F.lit(0))
    sums = [
        F.sum(F.shiftrightunsigned(term, i).bitwiseAND(F.lit(_BOTH_HALVES)) * weight).alias(f"_v{i}") for i in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.sum(weight).alias("_all"), *sums)
    bits = []
    for i in range(32):
        low = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFF_FFFF))
        high = F.shiftrightunsigned(F.col(f"_v{i}"), 32)
        for ones, place in ((low, i), (high, i + 32)):
            bits.append(F.shiftleft((ones * 2 > F.col("_all")).cast("long"), place))
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))
