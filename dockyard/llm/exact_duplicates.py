"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Documents are split by their first bytes; a group that still holds several documents is
split again by the next bytes, and so on until a group holds one document or its text has
ended. Equality is decided by the bytes themselves, so no digest can collide. Most
documents are alone after the first few bytes and are never looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.shared import lower_ascii, stored
from dockyard.sources.tables import read_table

#: Bytes looked at in the first split; each later split takes GROWTH times as many.
FIRST_BYTES = 256
GROWTH = 16


def _levels(docs: DataFrame, id_col: str, text_col: str, columns: list[Column]) -> list[DataFrame]:
    """Per split, the rows whose group is settled: ``columns``, ``_group``, ``_n`` and ``_keep``.

    ``columns`` may use ``_text``, the text as compared. They are taken before rows move to
    their group, so that whoever needs no text moves none. The merge joins keep one plan at
    every size, and let a group with many rows be spread over several tasks.
    """
    settled, rest = [], docs.withColumn("_group", F.lit(0).cast("long"))
    start, width = 0, FIRST_BYTES
    key = ["_group", "_bytes", "_ended"]
    while True:
        normal = rest.withColumn("_text", lower_ascii(F.col(text_col)))
        keyed = normal.withColumns(
            {
                "_bytes": F.substring(F.col("_text").cast("binary"), start + 1, width),
                "_ended": F.octet_length("_text") <= start + width,
            }
        )
        shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(id_col).alias("_keep"))
        # Numbered once and stored, so that every later use sees the same group numbers.
        shared = stored(shared.where("_n > 1").withColumn("_next", F.monotonically_increasing_id()), "shared-bytes")
        split = keyed.select(*columns, *key).join(shared.hint("merge"), key, "left")
        done = split.where(F.col("_n").isNull() | F.col("_ended"))
        settled.append(done.drop(*key).withColumnRenamed("_next", "_group"))
        onward = shared.where(~F.col("_ended"))
        if onward.isEmpty():
            return settled
        moved = keyed.select(*docs.columns, *key).where(~F.col("_ended")).join(onward.hint("merge"), key)
        rest = stored(moved.select(*docs.columns, F.col("_next").alias("_group")), "same-start")
        start, width = start + width, width * GROWTH


def _kept(id_col: str) -> Column:
    return F.col("_n").isNull() | F.col(id_col).eqNullSafe(F.col("_keep"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty.
    The row with the largest id stays. Rows that repeat that id are all marked as kept; a
    group whose ids are all NULL has no ``keep_id`` and all its rows are marked as kept.
    The digest is of the text as compared; it takes no part in the comparison.
    """
    columns = [F.col(id_col), F.sha2("_text", 256).alias("text_sha256")]
    parts = [
        part.select(
            id_col,
            F.when(F.col("_n").isNull(), F.col(id_col)).otherwise(F.col("_keep")).alias("keep_id"),
            F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
            _kept(id_col).alias("kept"),
            "text_sha256",
        )
        for part in _levels(docs.select(id_col, text_col), id_col, text_col, columns)
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts: the one with the largest id.

    All columns are returned as they were. Of rows that repeat the largest id, one stays.
    """
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    inner = docs.toDF(*names.values())
    parts = []
    for part in _levels(inner, names[id_col], names[text_col], [F.col(c) for c in inner.columns]):
        chosen = part.where(F.col("_n").isNotNull() & _kept(names[id_col])).dropDuplicates(["_group"])
        parts += [part.where(F.col("_n").isNull()).select(*inner.columns), chosen.select(*inner.columns)]
    return reduce(DataFrame.unionByName, parts).toDF(*docs.columns)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and how many copies there are."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_DUCKDB = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY n) AS keep_id, count(*) OVER (PARTITION BY n) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY n) AS kept, sha256(n) AS text_sha256
FROM t
"""
