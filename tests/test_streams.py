"""Streaming jobs: restarts from a checkpoint neither lose nor repeat rows."""

import json
import os
import time

from pyspark.sql import functions as F

from helpers import write_tables
from dockyard.plans import availability
from dockyard.sources.topic import parse_metric_messages
from dockyard.streaming import io, metrics, tables


def _metric_rows(start, n, partition=0):
    out = []
    for i in range(n):
        payload = json.dumps({"event_time": 1_424_563_200 + 7 * (start + i), "value": (start + i) % 101})
        out.append(("TestTopic1", partition, start + i, None, payload.encode(), None))
    return out


def test_metric_ingest_restart_exactly_once(spark, scratch):
    ddl = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    landing_dir = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    spark.createDataFrame(_metric_rows(0, 50), ddl).write.parquet(os.path.join(landing_dir, "part=1"))
    schema = spark.createDataFrame([], ddl).schema
    metrics.ingest_metrics(io.folder_stream(spark, landing_dir + "/part=1", schema), root, ck)
    # Made-up malformed payloads: a quoted number and truncated JSON.
    bad = [("TestTopic1", 0, 1000, None, b'{"event_time": 1, "value": "5"}', None),
           ("TestTopic1", 0, 1001, None, b'{"event_time": 1', None)]
    spark.createDataFrame(_metric_rows(50, 30) + bad, ddl).write.mode("append").parquet(os.path.join(landing_dir, "part=1"))
    metrics.ingest_metrics(io.folder_stream(spark, landing_dir + "/part=1", schema), root, ck)
    metrics.ingest_metrics(io.folder_stream(spark, landing_dir + "/part=1", schema), root, ck)
    events = spark.read.parquet(os.path.join(root, "events"))
    assert events.count() == 80
    assert events.select("offset").distinct().count() == 80
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 2


def test_event_time_rounds_to_microseconds(spark):
    df = spark.createDataFrame(
        [(b'{"value": 3, "event_time": 1409532924.7095345}',), (b'{"event_time": 1e9, "value": 100}',),
         (b'{"event_time": 5, "value": 101}',), (None,)],
        "value binary",
    )
    got = [(r.valid, r.event_micros, r.metric) for r in parse_metric_messages(df).collect()]
    assert got == [(True, 1409532924709535, 3), (True, 1_000_000_000_000_000, 100), (False, None, None), (False, None, None)]


def test_status_stream_hourly_matches_batch_across_batches(spark, scratch, sf0001):
    st = spark.read.parquet(f"{sf0001}/stations.parquet")
    status = spark.read.parquet(f"{sf0001}/station_status.parquet")
    land = os.path.join(scratch, "status")
    for i in range(3):
        status.where(F.pmod(F.hash("station_id", "time"), F.lit(3)) == i).write.parquet(f"{land}/chunk={i}")
    root, ck = os.path.join(scratch, "agg"), os.path.join(scratch, "ck")
    for _ in range(2):
        state = tables.hourly_availability_state(st, io.folder_stream(spark, land, status.schema, 1))
        w = state.writeStream.outputMode("complete").foreachBatch(io.snapshot_writer(f"{root}/report"))
        io.run_until_drained(w, ck)
    got = sorted(tuple(r) for r in tables.current_hourly_availability(spark, root).collect())
    d = write_tables(spark, os.path.join(scratch, "t"), stations=st, station_status=status)
    expected = sorted(tuple(r) for r in availability.hourly_availability(spark, d).collect())
    assert got == expected


def test_watermark_windows_drop_late_messages_and_emit_final_windows(spark, scratch):
    ddl = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    base = 1_424_563_200

    def msg(offset, seconds, value):
        return ("TestTopic1", 0, offset, None, json.dumps({"event_time": base + seconds, "value": value}).encode(), None)

    land = os.path.join(scratch, "landing")
    spark.createDataFrame([msg(0, 10, 1), msg(1, 70, 2), msg(2, 75, 4)], ddl).coalesce(1).write.parquet(land)
    # 30 minutes later (moves the watermark), then a message 29 minutes late in the next batch.
    # File streams order new files by modification time, so the writes are spaced apart.
    # Rows are dropped as late against the previous batch's watermark, so the late
    # message comes two batches after the one that moved the event time forward.
    for rows in ([msg(3, 1810, 5)], [msg(4, 1815, 7)], [msg(5, 65, 100)]):
        time.sleep(1.1)
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(land)
    schema = spark.createDataFrame([], ddl).schema
    out, ck = os.path.join(scratch, "windows"), os.path.join(scratch, "ck")
    agg = metrics.final_windows(io.folder_stream(spark, land, schema, 1))
    io.run_until_drained(agg.writeStream.outputMode("append").format("parquet").option("path", out), ck)
    got = sorted((r.window_start.minute, r.messages, r.avg_value) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1, 1.0), (1, 2, 3.0)]
