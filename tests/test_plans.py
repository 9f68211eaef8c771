"""The physical plans have the shape the jobs rely on at scale."""

import os
import re

import pytest

from dockyard.plans import availability, status, text, trips


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_period_filter_reaches_parquet(spark, folder):
    plan = plan_text(availability.hourly_availability(spark, folder))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan
    assert "EqualTo(landmark,San Jose)" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_text(availability.station_readings(spark, folder))
    assert "docks_available" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True
    read_schemas = [seg.split("\n")[0] for seg in plan.split("ReadSchema: ")[1:]]
    assert all("lat" not in s and "docks_available" not in s for s in read_schemas)


def test_top_k_is_bounded(spark, folder):
    for df in (text.top_words(spark, folder), trips.top_round_trips(spark, folder), trips.bike_usage_top(spark, folder)):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_no_python_evaluation_in_table_jobs(spark, folder):
    jobs = [
        availability.hourly_availability,
        availability.hourly_availability_sql,
        trips.bike_relocations,
        status.station_stockout_episodes,
        status.rebalancing_jumps,
        text.word_counts,
    ]
    for job in jobs:
        plan = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = plan_text(text.word_counts(spark, folder))
    assert "partial_count" in plan


def test_sql_and_dataframe_forms_agree(spark, folder):
    a = sorted(tuple(r) for r in availability.hourly_availability(spark, folder).collect())
    b = sorted(tuple(r) for r in availability.hourly_availability_sql(spark, folder).collect())
    assert a == b


def test_sql_forms_push_the_bound_period_into_the_scan(spark, folder):
    for df in (availability.status_in_period_sql(spark, folder), availability.hourly_availability_sql(spark, folder)):
        plan = plan_text(df)
        assert "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan


def test_larger_tables_are_ordered_by_more_tasks(spark, folder, monkeypatch):
    rows = status.tables.station_status(spark, folder).count()
    monkeypatch.setattr(status, "READINGS_PER_TASK", rows // 40)
    assert status._sequenced_readings(spark, folder).rdd.getNumPartitions() >= 40


def test_ordering_tasks_are_filled_before_readers_must_gather_their_rows(spark, folder, monkeypatch):
    rows = status.tables.station_status(spark, folder).count()
    monkeypatch.setattr(status, "READINGS_PER_TASK", rows // 400)
    assert status._sequenced_readings(spark, folder).rdd.getNumPartitions() == 200
    monkeypatch.setattr(status, "MOST_READINGS_PER_TASK", rows // 300)
    assert status._sequenced_readings(spark, folder).rdd.getNumPartitions() >= 300


def test_jumps_are_the_same_over_more_tasks(spark, folder, monkeypatch):
    before = status.rebalancing_jumps(spark, folder).collect()
    monkeypatch.setattr(status, "READINGS_PER_TASK", 200)
    assert sorted(status.rebalancing_jumps(spark, folder).collect()) == sorted(before)


def test_dock_utilisation_is_the_same_over_more_tasks(spark, folder, monkeypatch):
    before = {r.station_id: r[1:] for r in status.station_dock_utilisation(spark, folder).collect()}
    monkeypatch.setattr(status, "READINGS_PER_TASK", 200)
    after = {r.station_id: r[1:] for r in status.station_dock_utilisation(spark, folder).collect()}
    assert after.keys() == before.keys()
    assert all(a == pytest.approx(b) for k in before for a, b in zip(after[k], before[k]))


def test_dock_utilisation_reads_without_gathering_rows(spark, folder, monkeypatch):
    rows = status.tables.station_status(spark, folder).count()
    monkeypatch.setattr(status, "READINGS_PER_TASK", rows // 400)
    plan = plan_text(status.station_dock_utilisation(spark, folder))
    assert set(re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)) == {"200"}


@pytest.mark.parametrize(
    "query", [status.station_dock_utilisation, status.rebalancing_jumps, status.station_stockout_episodes]
)
def test_readings_move_once_however_many_shuffle_partitions_are_set(spark, scratch, monkeypatch, query):
    spark.range(400).selectExpr(
        "int(id % 2) AS station_id",
        "int(id * 7 % 11) AS bikes_available",
        "int(id % 5) AS docks_available",
        "timestamp_seconds(1409529600 + id * 1000) AS time",
    ).write.parquet(f"{scratch}/station_status.parquet")
    before = sorted(query(spark, scratch).collect())
    monkeypatch.setattr(status, "READINGS_PER_TASK", 10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        found = query(spark, scratch)
        by_hour = re.findall(r"hashpartitioning\(station_id#\d+, _bucket#\w+, (\d+)\), (\w+)", plan_text(found))
        after = sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert set(by_hour) == {("40", "REPARTITION_BY_NUM")}
    assert [r[0] for r in after] == [r[0] for r in before] and len(before) > 0
    assert all(x == pytest.approx(y) if isinstance(y, float) else x == y for a, b in zip(after, before) for x, y in zip(a, b))
