"""Jobs read all of their input, whatever its form, and go on where they stopped."""

import json
import os

import pytest
from helpers import rows, write_tables
from pyspark.sql import functions as F

from dockyard.operators.sequence import dense_index
from dockyard.plans import availability, metrics, sampling, trips
from dockyard.sources.topic import parse_metric_messages
from dockyard.streaming import metrics as metric_streams


def in_parts(spark, source, folder, name, part, parts=2):
    """Add one part of a table to its folder of part files."""
    table = spark.read.parquet(f"{source}/{name}.parquet")
    kept = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part)
    kept.repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_final_windows_of_a_folder_equal_those_of_a_file(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    table.repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    job = metric_streams.metric_windows_with_watermark
    assert rows(job(spark, scratch).collect()) == rows(job(spark, sf0001).collect())


def test_values_that_are_not_text_are_set_aside(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    broken = table.limit(1).withColumn("value", F.lit(bytearray(b"\xff\xfe{")))  # deliberately not UTF-8
    write_tables(spark, scratch, topic_messages=table.unionByName(broken))
    assert rows(metrics.metric_value_histogram(spark, scratch).collect()) == rows(metrics.metric_value_histogram(spark, sf0001).collect())
    metric_streams.metric_stream_ingest(spark, scratch, root=f"{scratch}/out").count()
    aside = spark.read.parquet(f"{scratch}/out/quarantine")
    assert aside.where(F.col("raw_value") == F.lit(bytearray(b"\xff\xfe{"))).count() == 1
    metric_streams.metric_stream_dedup(spark, scratch).count()


def test_dense_numbers_have_no_gaps(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        table = spark.range(120_000).select(F.xxhash64("id").alias("k"), F.rand(3).alias("more"), F.lit("x" * 20).alias("text"))
        got = dense_index(table, ["k"], "n").agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()
        assert tuple(got) == (120_000, 0, 119_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_trips_are_deduplicated_by_hash_and_without_hidden_jobs(spark, sf0001):
    plan = trips.station_pair_flows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    sampling.uniform_columns(spark, sf0001)
    stages = [s for j in tracker.getJobIdsForGroup("building") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) <= 1  # reading the schema


@pytest.mark.parametrize("kind, want", [("inner", 2), ("left", 3), ("right", 4), ("full", 5), ("semi", 1), ("anti", 1)])
def test_every_join_type_keeps_its_rows(spark, kind, want):
    stations = spark.createDataFrame([(1, "a"), (2, "b")], "station_id int, name string")
    status = spark.createDataFrame([(1, 5), (1, 5), (9, 1), (None, 2)], "station_id int, bikes_available int").withColumn("time", F.current_timestamp())
    got = availability.join_readings(stations, status, kind)
    assert got.count() == want
    assert got.columns == ["station_id", "name"] + ["bikes_available", "time"] * (kind not in ("semi", "anti"))


def test_preview_shows_rows_of_any_table(spark, sf0001):
    table = spark.read.parquet(os.path.join(sf0001, "stations.parquet"))
    got = availability.table_preview(spark, sf0001, "stations", 3)
    assert got.columns == table.columns and got.count() == 3 and got.subtract(table).count() == 0


def test_messages_with_text_after_the_value_are_refused(spark):
    texts = {  # deliberately odd JSON
        '{"event_time":1.5,"value":5}': True, ' {"value":5,"event_time":2} \n': True, '{"event_time":1.5,"value":5} junk': False,
        '{"event_time":1.5,"value":5}] junk': False, '{"event_time":1.5,"value":5},{}': False, '{"event_time":1.5,"value":5': False, "": False,
    }
    table = spark.createDataFrame([(t, t.encode()) for t in texts], "text string, value binary")
    assert {r.text: r.valid for r in parse_metric_messages(table).collect()} == texts
