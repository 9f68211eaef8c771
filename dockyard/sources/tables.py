"""Access to the project's tables: one Parquet dataset per table, or files as they landed.

Jobs pass on what they got as ``tables_dir``. That is a folder of Parquet tables, or a mapping
from table names to paths, so that a report can run straight over exported files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dockyard import schemas
from dockyard.sources.files import read_envelope_files, read_landed_lines, read_text_lines
from dockyard.sources.landing import parse_positional, whole_lines

_CSV_SCHEMAS = {
    "stations": schemas.STATIONS,
    "station_status": schemas.STATUS,
    "trips": schemas.TRIPS,
    "weather": schemas.WEATHER,
}


def read_table(spark: SparkSession, tables_dir: str | Mapping[str, str], name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``), or from its path in a mapping."""
    if isinstance(tables_dir, Mapping):
        return read_files(spark, tables_dir[name], name)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of table ``name`` from the files at ``path``: a file, a folder or a pattern.

    A path ending in ``.parquet`` is read as Parquet. Otherwise the bike-share datasets are CSV
    typed by position like landed lines (a header line is an ordinary row without numbers),
    ``apt_envelopes`` are JSON files, ``corpus_lines`` text files and ``csv_lines`` the numbered
    lines of all files below a folder. Other tables have no such form and are refused.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if name in _CSV_SCHEMAS:
        return parse_positional(whole_lines(read_text_lines(spark, path)), _CSV_SCHEMAS[name], keep=())
    if name == "apt_envelopes":
        return read_envelope_files(spark, path)
    if name == "corpus_lines":
        return read_text_lines(spark, path, with_path=True)
    if name == "csv_lines":
        return read_landed_lines(spark, path)
    raise ValueError(f"table {name} can be read from Parquet only, not from {path}")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_status")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def apt_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "apt_envelopes")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")
