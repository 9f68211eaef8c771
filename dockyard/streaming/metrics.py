"""Metric topic consumed as a stream: ingestion, windows, deduplication.

The source has the Kafka source's columns (``topic, partition, offset, key, value,
timestamp``): a live topic (:func:`dockyard.streaming.io.kafka_stream`) or a file
stream of captures (:func:`dockyard.streaming.io.table_stream`). Every job keeps
its progress and state in a checkpoint, so a stop and restart neither loses nor
repeats a message.

Windowed counts and first copies keep late messages without any state in memory: each
batch adds its own partial counts, which are merged when they are read (see
:mod:`dockyard.streaming.partials`). The watermark variant emits each window once, when it
is final, into an exactly-once file sink.

Every job takes ``root``, the folder of its output and checkpoint. Called again with the same
one it goes on where it stopped and reads only what is new; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockyard.plans.metrics import sessions
from dockyard.session import work_folder
from dockyard.sources.topic import parse_metric_messages
from dockyard.streaming import io, partials


def ingest_metrics(messages: DataFrame, root: str, checkpoint: str) -> None:
    """Write valid events to ``root/events`` and malformed messages to ``root/quarantine``."""
    parsed = parse_metric_messages(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("valid").select(
            "partition",
            "offset",
            "event_time",
            F.col("metric").alias("value"),
            F.col("timestamp").alias("broker_time"),
        ).write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}")
        batch.where(~F.col("valid")).select(
            "topic", "partition", "offset", F.col("value").alias("raw_value"), "timestamp"
        ).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    io.run_until_drained(parsed.writeStream.foreachBatch(write), checkpoint)


EVENT_DDL = "partition int, offset bigint, event_time timestamp, value int, broker_time timestamp"


def metric_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consume the metric topic, keep valid events in a table and quarantine the rest."""
    root = root or work_folder(spark, "metric_ingest")
    ingest_metrics(io.table_stream(spark, tables_dir, "topic_messages"), root, f"{root}/_checkpoint")
    return io.read_batches(spark, f"{root}/events", StructType.fromDDL(EVENT_DDL)).drop("batch_id")


def metric_session_windows(spark: SparkSession, tables_dir: str, gap_seconds: int = 60, root: str | None = None) -> DataFrame:
    """Activity sessions per topic partition from the topic read as a stream.

    The stream lands valid events in a table exactly once (restartable); sessions are
    then derived from that table, so a late message that bridges two sessions merges
    them, which an emitted-once streaming session window could not undo.
    """
    root = root or work_folder(spark, "metric_sessions")
    ingest_metrics(io.table_stream(spark, tables_dir, "topic_messages"), root, f"{root}/_checkpoint")
    events = io.read_batches(spark, f"{root}/events", StructType.fromDDL(EVENT_DDL)).drop("batch_id")
    valid = events.select(
        "partition",
        "offset",
        "event_time",
        F.unix_micros("event_time").alias("event_micros"),
        F.col("value").alias("metric"),
    )
    # A message sent again is a whole-row repeat, so this is a hash aggregate.
    return sessions(valid.dropDuplicates(), gap_seconds)


def _valid_stream(messages: DataFrame) -> DataFrame:
    return parse_metric_messages(messages).where("valid").select("partition", "offset", "event_time", "metric")


_WINDOW_DDL = "w struct<start: timestamp, end: timestamp>, messages bigint, total bigint, min_value int, max_value int"


def _merge_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("w").agg(
        F.sum("messages").alias("messages"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def windowed_metrics(messages: DataFrame, root: str, duration: str, slide: str | None = None) -> DataFrame:
    """Add a stream's valid messages to the windows kept in ``root`` and return all windows."""
    value = F.col("metric").cast("int")
    ones = _valid_stream(messages).select(
        F.window("event_time", duration, slide).alias("w"),
        F.lit(1).cast("long").alias("messages"),
        value.cast("long").alias("total"),
        value.alias("min_value"),
        value.alias("max_value"),
    )
    partials.add_stream(ones, root, _WINDOW_DDL, _merge_windows)
    return partials.current(messages.sparkSession, root, _WINDOW_DDL, _merge_windows).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        (F.col("total") / F.col("messages")).alias("avg_value"),
        "min_value",
        "max_value",
    )


def metric_tumbling_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Count, mean, min and max metric per one-minute event-time window, late messages kept."""
    root = root or work_folder(spark, "metric_tumbling")
    return windowed_metrics(io.table_stream(spark, tables_dir, "topic_messages"), root, "1 minute")


def metric_sliding_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Five-minute metric windows sliding every minute, by event time."""
    root = root or work_folder(spark, "metric_sliding")
    windows = windowed_metrics(io.table_stream(spark, tables_dir, "topic_messages"), root, "5 minutes", "1 minute")
    return windows.select("window_start", "window_end", "messages", "avg_value")


def final_windows(messages: DataFrame, watermark: str = "10 minutes", duration: str = "1 minute") -> DataFrame:
    """One-minute windows emitted once the watermark passes them; later messages are dropped."""
    valid = _valid_stream(messages).withWatermark("event_time", watermark)
    return valid.groupBy(F.window("event_time", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("metric").alias("avg_value"),
        F.min("metric").alias("min_value"),
        F.max("metric").alias("max_value"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        "avg_value",
        "min_value",
        "max_value",
    )


def metric_windows_with_watermark(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Final one-minute windows under a ten-minute watermark, appended to a file table."""
    root = root or work_folder(spark, "metric_final_windows")
    agg = final_windows(io.table_stream(spark, tables_dir, "topic_messages"))
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", f"{root}/windows")
    io.run_until_drained(writer, f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/windows")


_DEDUP_DDL = "value binary, first struct<timestamp: timestamp, partition: int, offset: bigint>"


def _merge_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("value").agg(F.min("first").alias("first"))


def metric_stream_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Drop re-sent payloads, keeping the earliest copy of each distinct value."""
    root = root or work_folder(spark, "metric_dedup")
    sent = io.table_stream(spark, tables_dir, "topic_messages").where("value IS NOT NULL")
    copies = sent.select("value", F.struct("timestamp", "partition", "offset").alias("first"))
    partials.add_stream(copies, root, _DEDUP_DDL, _merge_copies)
    return partials.current(spark, root, _DEDUP_DDL, _merge_copies).select(
        "first.partition", "first.offset", "first.timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("value")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the final results, used by the test-suite as oracles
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

METRIC_STREAM_INGEST_DUCKDB = (
    _DUCK_VALID
    + 'SELECT partition, "offset", make_timestamp(em) AS event_time, metric AS value, timestamp AS broker_time FROM v'
)

METRIC_TUMBLING_WINDOWS_DUCKDB = (
    _DUCK_VALID
    + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, count(*) AS messages,
       avg(metric) AS avg_value, min(metric) AS min_value, max(metric) AS max_value
FROM (SELECT *, CAST(floor(em / 60000000) AS BIGINT) * 60000000 AS s FROM v) GROUP BY s
"""
)

METRIC_SLIDING_WINDOWS_DUCKDB = (
    _DUCK_VALID
    + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end, count(*) AS messages,
       avg(metric) AS avg_value
FROM (SELECT v.*, (CAST(floor(em / 60000000) AS BIGINT) - k.range) * 60000000 AS s FROM v, range(0, 5) k)
GROUP BY s
"""
)

METRIC_STREAM_DEDUP_DUCKDB = """
SELECT partition, "offset", timestamp, decode(value) AS value FROM topic_messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") = 1
"""
