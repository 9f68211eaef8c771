"""Bucketed per-key operators equal a plain per-key window, whatever the bucket size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockyard.operators.sequence import dense_index, last_marker, neighbours, prior_count, prior_max


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(4):
        n = [1, 2, 40, 300][k]
        for t in rnd.sample(range(10_000), n):
            v = rnd.choice([None, 0, 0, 1, 5, 9])
            rows.append((k, t, v, rnd.choice([None, t]) if v == 0 else None))
    return spark.createDataFrame(rows, "k int, t int, v int, m int")


@pytest.mark.parametrize("width", [1, 7, 100, 100_000])
def test_neighbours_match_plain_window(data, width):
    bucket = F.floor(F.col("t") / width)
    got = neighbours(data, ["k"], ["t"], bucket, prev_cols=["v", "t"], next_cols=["v"])
    w = Window.partitionBy("k").orderBy("t")
    exp = data.select(
        "*",
        F.lag("v").over(w).alias("prev_v"),
        F.lag("t").over(w).alias("prev_t"),
        F.lead("v").over(w).alias("next_v"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.select(got.columns).collect()))


@pytest.mark.parametrize("width", [1, 13, 100_000])
def test_last_marker_and_prior_max_match_plain_window(data, width):
    bucket = F.floor(F.col("t") / width)
    lm = last_marker(data, ["k"], ["t"], bucket, "m", "last_m")
    pm = prior_max(data, ["k"], ["t"], bucket, "v", "max_before")
    w = Window.partitionBy("k").orderBy("t")
    exp_lm = data.select("*", F.last("m", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_m"))
    exp_pm = data.select("*", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"))
    assert sorted(map(tuple, lm.collect())) == sorted(map(tuple, exp_lm.collect()))
    assert sorted(map(tuple, pm.collect())) == sorted(map(tuple, exp_pm.collect()))


@pytest.mark.parametrize("width", [1, 13, 100_000])
def test_prior_count_matches_plain_window(data, width):
    got = prior_count(data, ["k"], ["t"], F.floor(F.col("t") / width), F.col("v") != 0, "n")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    hit = F.coalesce(F.col("v") != 0, F.lit(False)).cast("long")
    exp = data.select("*", F.coalesce(F.sum(hit).over(w), F.lit(0)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_dense_index_is_a_gapless_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("x"))
    got = sorted((r["index"], r["x"]) for r in dense_index(df, ["x"], partitions=6).collect())
    assert [i for i, _ in got] == list(range(5000))
    assert [x for _, x in got] == sorted(x for _, x in got)
