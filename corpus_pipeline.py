"""From raw documents to encoded training data, one corpus operator per stage.

Each stage takes what its predecessor kept, as read back from Parquet, and returns
documents with the same columns; the last one returns their encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.llm.exact_duplicates import drop_exact_duplicates
from dockyard.llm.mixing import mix_documents
from dockyard.llm.near_duplicates import drop_near_duplicates
from dockyard.llm.pieces import encoded_documents
from dockyard.llm.quality import drop_low_quality
from dockyard.llm.shared import stored
from dockyard.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are nearly the same."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source has its target share of words; some are taken twice."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
