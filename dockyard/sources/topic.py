"""Metric messages from a topic capture or a live topic.

Rows have the columns of Spark's Kafka source (``topic, partition, offset, key,
value, timestamp``), so the same parsing applies to a captured table, a file
stream of captures or ``readStream.format("kafka")``.

A message is valid when its value is UTF-8 JSON holding a numeric ``event_time``
(epoch seconds) and an integer ``value`` in 0..100; a quoted number is not valid
and key order does not matter. Event times become instants rounded to the nearest
microsecond, computed in decimal so the rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.jsontext import before_end_mark, ends_in_mark
from dockyard.operators.evaluate import with_columns_once

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _payload(value: Column) -> Column:
    """The message as the first element of a list; the end mark follows if it is exactly one JSON value."""
    return F.try_parse_json(before_end_mark(F.try_validate_utf8(value.cast("string"))))


def parse_metric_messages(messages: DataFrame) -> DataFrame:
    """Add ``valid``, ``event_time`` (instant), ``event_micros`` and ``metric`` (int)."""
    parsed = with_columns_once(messages, {"_doc": _payload(F.col("value"))})
    doc = F.col("_doc")
    fields = with_columns_once(
        parsed,
        {
            "_et_type": F.schema_of_variant(F.try_variant_get(doc, "$[0].event_time", "variant")),
            "_mv_type": F.schema_of_variant(F.try_variant_get(doc, "$[0].value", "variant")),
            "_metric": F.try_variant_get(doc, "$[0].value", "int"),
            "_whole": ends_in_mark(F.size(F.try_variant_get(doc, "$", "array<variant>")), F.try_variant_get(doc, "$[1]", "string")),
            "_seconds": F.try_variant_get(doc, "$[0].event_time", "decimal(24,6)"),
        },
    )
    valid = (
        F.col("_whole")
        & F.coalesce(F.col("_et_type").rlike(_NUMERIC), F.lit(False))
        & F.coalesce(F.col("_mv_type").rlike(_INTEGER), F.lit(False))
        & F.coalesce(F.col("_metric").between(0, 100), F.lit(False))
    )
    micros = (F.col("_seconds") * 1_000_000).cast("long")
    out = fields.withColumn("valid", valid)
    return out.select(
        *messages.columns,
        "valid",
        F.when(F.col("valid"), micros).alias("event_micros"),
        F.when(F.col("valid"), F.timestamp_micros(micros)).alias("event_time"),
        F.when(F.col("valid"), F.col("_metric")).alias("metric"),
    )


def valid_metrics(messages: DataFrame) -> DataFrame:
    """Valid messages only: partition, offset, timestamp, event_time, event_micros, metric."""
    return (
        parse_metric_messages(messages)
        .where("valid")
        .select("topic", "partition", "offset", "timestamp", "event_time", "event_micros", "metric")
    )
