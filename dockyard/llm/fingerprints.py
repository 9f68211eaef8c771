"""SimHash fingerprints of documents, and the search for similar ones, in Spark SQL alone.

Every shingle of words is hashed; its 64 bits vote for or against the bits of the
fingerprint with the weight of the shingle. Similar texts get fingerprints that differ in
few bits. The search keeps several tables of all fingerprints, each sorted by another
choice of blocks moved to the front: two fingerprints within the radius agree on all front
blocks of at least one table, so an equality join finds every pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.shared import shingles, voted_fingerprint

#: Words in a shingle.
SHINGLE = 3
#: Differing bits up to which fingerprints count as similar.
RADIUS = 3


def fingerprints(docs: DataFrame, id_cols: list[str], text_cols: list[str], shingle: int = SHINGLE) -> DataFrame:
    """``id_cols`` and, under the name of each of ``text_cols``, the fingerprint (long) of that text.

    Letters are compared without case. A shingle weighs as much as it has letters, since
    long words are rarer, and once more for each repeat. One row per row of ``docs``,
    whatever its ids; texts without words, and NULL, get fingerprint zero.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *id_cols, *text_cols)
    texts = F.array(*[F.struct(F.lit(i).alias("_which"), F.lower(c).alias("_text")) for i, c in enumerate(text_cols)])
    keys = ["_row", *id_cols, "_which"]
    grams = shingles(rows.select("_row", *id_cols, F.inline(texts)), keys, F.coalesce("_text", F.lit("")), shingle)
    terms = grams.select(*keys, F.xxhash64("shingle").alias("_h"), F.char_length("shingle").alias("_weight"))
    votes = voted_fingerprint(terms, keys, "_h", "_weight")
    each = [F.max(F.when(F.col("_which") == i, F.col("fingerprint"))).alias(c) for i, c in enumerate(text_cols)]
    return votes.groupBy("_row", *id_cols).agg(*each).drop("_row")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1.0 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def _block_tables(radius: int) -> list[tuple[int, list[int]]]:
    """(mask of the front blocks, masks of blocks that must differ) for every table.

    With ``2 * radius`` blocks, at least ``radius`` are free of differences. A pair is taken
    from one table only: that of its first equal blocks, so earlier other blocks must differ.
    """
    count = 2 * radius
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = []
    for front in combinations(range(count), count - radius):
        differ = [signed[b] for b in range(front[-1]) if b not in front]
        tables.append((reduce(int.__or__, (signed[b] for b in front)), differ))
    return tables


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query`` and ``fingerprint``: every pair of distinct values within ``radius`` bits, equal ones included.

    Both inputs have a ``fingerprint`` column; repeats and NULLs are dropped first, so copies
    of a text cost nothing here.
    """
    tables = _block_tables(radius)

    def spread(values: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("front")) for i, (m, _) in enumerate(tables)]
        return values.select(name, F.inline(F.array(*keys)))

    distinct = [t.where("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(n)).distinct() for t, n in ((queries, "query"), (prints, "fingerprint"))]
    difference = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.lit(False)
    for i, (_, differ) in enumerate(tables):
        first = first | reduce(Column.__and__, [difference.bitwiseAND(F.lit(m)) != 0 for m in differ], F.col("table") == i)
    pairs = spread(distinct[0], "query").join(spread(distinct[1], "fingerprint"), ["table", "front"])
    return pairs.where((F.bit_count(difference) <= radius) & first).select("query", "fingerprint")


def similar_documents(queries: DataFrame, docs: DataFrame, id_col: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """``id_col`` of every query and ``n_similar``: how many rows of ``docs`` are within ``radius`` bits of it.

    Both inputs have ``id_col`` and ``fingerprint``. Rows are counted per fingerprint first.
    """
    sizes = docs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_n"))
    found = similar_fingerprints(queries, sizes, radius).join(sizes, "fingerprint").groupBy("query").agg(F.sum("_n").alias("n_similar"))
    return queries.join(found, F.col("fingerprint") == F.col("query"), "left").select(id_col, F.coalesce("n_similar", F.lit(0)).alias("n_similar"))
