"""Results do not depend on the session time zone; per-key sequences never hash on the key alone."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows
from dockyard.operators.sequence import neighbours
from dockyard.plans import  status, trips


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_sequence_windows_partition_by_key_and_bucket(spark, folder):
    """Readings are hashed on (station_id, bucket); a key alone only hashes the small edge table."""
    for df in (status.rebalancing_jumps(spark, folder), status.station_stockout_episodes(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        parts = [seg.split(")")[0] for seg in plan.split("hashpartitioning(")[1:]]
        keyed = [[c.strip().split("#")[0] for c in p.split(",")[:-1]] for p in parts]
        assert ["station_id", "_bucket"] in keyed


def test_hot_key_is_spread_over_many_tasks(spark):
    # One key holds a third of the rows, spread over many days.
    hot = spark.range(0, 30_000).select(F.lit(1).alias("k"), (F.col("id") * 60).alias("t"))
    cold = spark.range(0, 60_000).select((F.col("id") % 500 + 2).cast("int").alias("k"), (F.col("id") * 60).alias("t"))
    df = hot.unionByName(cold).withColumn("v", (F.col("t") % 7).cast("int"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = neighbours(df, ["k"], ["t"], F.floor(F.col("t") / 86_400), prev_cols=["v"])
        tasks = out.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks > 1


def test_checkpoint_folder_comes_from_the_session(spark):
    from dockyard.session import checkpoint_root, work_folder

    root = checkpoint_root(spark)
    assert root and root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root)
