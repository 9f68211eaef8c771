"""Metric topic analytics over a captured topic (batch form).

Late arrivals use the bucketed operators of :mod:`dockyard.operators.sequence` and sessions
are built from one row per minute, so a topic partition holding most messages is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.operators.sequence import prior_max
from dockyard.sources import tables
from dockyard.sources.topic import valid_metrics

_MICROS = 1_000_000
OFFSETS_PER_BUCKET = 1 << 16


def value_histogram(metrics: DataFrame) -> DataFrame:
    """Messages per metric value 0..100 (zeros included) and each value's share."""
    spark = metrics.sparkSession
    counts = metrics.groupBy(F.col("metric").alias("value")).agg(F.count(F.lit(1)).alias("messages"))
    values = spark.range(0, 101).select(F.col("id").cast("int").alias("value"))
    j = values.join(counts, "value", "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
    # The 101 value rows form one window group; its size is fixed by the value range.
    total = F.sum("messages").over(Window.partitionBy(F.lit(0)))
    return j.select("value", "messages", F.try_divide(F.col("messages"), total).alias("share"))


def metric_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each metric value 0..100 occurs among valid messages."""
    return value_histogram(valid_metrics(tables.topic_messages(spark, tables_dir)))


def late_arrivals(metrics: DataFrame, allowed_seconds: int = 60) -> DataFrame:
    """Messages whose event time is more than ``allowed_seconds`` behind the partition's maximum so far."""
    seen = prior_max(
        metrics,
        key=["partition"],
        order=["offset"],
        bucket=F.floor(F.col("offset") / OFFSETS_PER_BUCKET),
        value="event_micros",
        out="max_seen_micros",
    )
    late = F.col("event_micros") < F.col("max_seen_micros") - allowed_seconds * _MICROS
    return seen.where(late).select(
        "partition",
        "offset",
        "event_time",
        F.timestamp_micros("max_seen_micros").alias("max_seen"),
        ((F.col("max_seen_micros") - F.col("event_micros")) / _MICROS).alias("lateness_seconds"),
    )


def metric_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid metric messages late by more than 60 s against their partition."""
    return late_arrivals(valid_metrics(tables.topic_messages(spark, tables_dir)))


def sessions(metrics: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Event-time sessions per topic partition: a new one starts after ``gap_seconds`` of silence.

    Events within one slot of that length always belong together, so each slot becomes one
    row first. Only these rows, whose number the calendar bounds, are put in order.
    """
    gap = gap_seconds * _MICROS
    slots = metrics.groupBy("partition", F.floor(F.col("event_micros") / gap).alias("_slot")).agg(
        F.min("event_micros").alias("_first"),
        F.max("event_micros").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("metric").alias("_total"),
    )
    along = Window.partitionBy("partition").orderBy("_slot")
    silence = F.col("_first") - F.lag("_last").over(along)
    opened = slots.withColumn("_open", F.when(silence.isNull() | (silence >= gap), F.col("_first")))
    tagged = opened.withColumn("_session", F.last("_open", ignorenulls=True).over(along))
    found = tagged.groupBy("partition", "_session").agg(
        F.sum("_n").alias("messages"), (F.sum("_total") / F.sum("_n")).alias("avg_value"), F.max("_last").alias("_last")
    )
    return found.select(
        "partition",
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap).alias("session_end"),
        "messages",
        "avg_value",
    )


def metric_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of activity per partition: sessions closing after a minute of silence."""
    m = valid_metrics(tables.topic_messages(spark, tables_dir)).dropDuplicates(["partition", "offset"])
    return sessions(m)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

_DUCK_VALID = """
WITH p AS (SELECT partition, "offset", timestamp, try_cast(decode(value) AS JSON) AS j FROM topic_messages
           WHERE value IS NOT NULL),
v AS (SELECT partition, "offset", timestamp,
             CAST(round(CAST(json_extract(j, '$.event_time') AS DECIMAL(24,6)) * 1000000) AS BIGINT) AS em,
             CAST(json_extract(j, '$.value') AS INTEGER) AS metric
      FROM p WHERE json_type(j) = 'OBJECT'
        AND json_type(j, '$.event_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(j, '$.value') IN ('UBIGINT', 'BIGINT')
        AND CAST(json_extract(j, '$.value') AS DOUBLE) BETWEEN 0 AND 100)
"""

METRIC_VALUE_HISTOGRAM_DUCKDB = (
    _DUCK_VALID
    + """
SELECT CAST(r.range AS INTEGER) AS value, count(v.metric) AS messages,
       count(v.metric) / (SELECT count(*) FROM v) AS share
FROM range(0, 101) r LEFT JOIN v ON v.metric = r.range GROUP BY 1
"""
)

METRIC_LATE_ARRIVALS_DUCKDB = (
    _DUCK_VALID
    + """,
s AS (SELECT *, max(em) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms FROM v)
SELECT partition, "offset", make_timestamp(em) AS event_time, make_timestamp(ms) AS max_seen,
       (ms - em) / 1000000.0 AS lateness_seconds
FROM s WHERE em < ms - 60000000
"""
)

METRIC_SESSION_WINDOWS_DUCKDB = (
    _DUCK_VALID
    + """,
s AS (SELECT *, CASE WHEN lag(em) OVER w IS NULL OR em - lag(em) OVER w >= 60000000 THEN 1 ELSE 0 END AS o
      FROM v WINDOW w AS (PARTITION BY partition ORDER BY em, "offset")),
g AS (SELECT *, sum(o) OVER (PARTITION BY partition ORDER BY em, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT partition, make_timestamp(min(em)) AS session_start, make_timestamp(max(em) + 60000000) AS session_end,
       count(*) AS messages, avg(metric) AS avg_value
FROM g GROUP BY partition, sid
"""
)
