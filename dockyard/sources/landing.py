"""Parse landed CSV lines by position into typed rows.

Landed files arrive as raw lines (``path, line_no, line``). Each dataset has a fixed
positional schema; a line is split with Spark's CSV parser (``from_csv``, RFC-4180
quoting with doubled quotes) into text fields, then each field is typed strictly:

* integers must be a plain optionally signed integer, doubles a plain number,
  after the parser removed enclosing quotes ('nil', 'n/a', 'T', '12.0' for an int
  and ' 7' all become NULL);
* times must be ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds, read as UTC;
* surplus fields are dropped, missing fields are NULL, and a header line is an
  ordinary row (NULL numbers, its text kept in string fields).

A trailing carriage return belongs to the line ending, and blank lines give no row.
Everything runs as JVM expressions, so parsing scales with the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampType

from dockyard import schemas
from dockyard.operators.evaluate import with_columns_once

_INT = r"^[+-]?[0-9]+$"
_UINT = r"^[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]{1,9})?)$"

PREFIXES = {
    "stations": "landing/stations/",
    "status": "landing/status/",
    "trips": "landing/trips/",
    "weather": "landing/weather/",
}


def strip_line_end(line) -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r$", "")


def is_blank(line) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c) == ""


def whole_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines, with the line end removed."""
    return lines.withColumn("line", strip_line_end("line")).where(~is_blank("line"))


def lines_of(lines: DataFrame, dataset: str) -> DataFrame:
    """Non-blank lines of one landed dataset, with the line end removed."""
    return whole_lines(lines.where(F.col("path").startswith(PREFIXES[dataset])))


def text_fields(line, width: int) -> Column:
    """Struct ``f0..f{width-1}`` of the line's CSV fields as text (quotes removed)."""
    ddl = ", ".join(f"f{i} string" for i in range(width))
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, ddl, {"escape": '"', "mode": "PERMISSIVE"})


def strict_int(text: Column, unsigned: bool = False) -> Column:
    return F.when(text.rlike(_UINT if unsigned else _INT), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(_INT), text.try_cast("long"))


def strict_double(text: Column) -> Column:
    return F.when(text.rlike(_DOUBLE), text.try_cast("double"))


def strict_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' read as UTC, else NULL."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIME, i)

    stamp = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(_TIME), stamp)


def typed(text: Column, dtype) -> Column:
    if isinstance(dtype, IntegerType):
        return strict_int(text)
    if isinstance(dtype, LongType):
        return strict_long(text)
    if isinstance(dtype, DoubleType):
        return strict_double(text)
    if isinstance(dtype, TimestampType):
        return strict_timestamp(text)
    if isinstance(dtype, StringType):
        return text
    raise TypeError(f"unsupported field type {dtype}")


def parse_positional(lines: DataFrame, schema: StructType, keep=("path", "line_no")) -> DataFrame:
    """One typed row per line, by position, permissively."""
    width = len(schema.fields)
    parsed = with_columns_once(lines.select(*keep, "line"), {"_f": text_fields("line", width)})
    cols = [
        typed(F.col(f"_f.f{i}"), field.dataType).cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return parsed.select(*keep, *cols)


def landed_dataset(lines: DataFrame, dataset: str, keep=("path", "line_no")) -> DataFrame:
    """The typed rows of one landed dataset (stations, status, trips or weather)."""
    return parse_positional(lines_of(lines, dataset), schemas.DATASETS[dataset], keep)
