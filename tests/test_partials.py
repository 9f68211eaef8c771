"""Partial rows merge to the same result however often they are folded."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from dockyard.streaming import io, partials

_DDL = "word string, n long"


def add_up(rows):
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def counts(df):
    return {r.word: r.n for r in df.collect()}


def test_batches_fold_into_snapshots(spark, scratch):
    rng, seen = random.Random(1), Counter()
    assert counts(partials.current(spark, scratch, _DDL, add_up)) == {}
    for _ in range(5):
        words = [rng.choice(["a", "b", None, ""]) for _ in range(20)]
        seen.update(words)
        partials.add_rows(spark.createDataFrame([(w, 1) for w in words], _DDL), scratch, _DDL, add_up)
        partials.fold(spark, scratch, _DDL, add_up, after=1)
        assert counts(partials.current(spark, scratch, _DDL, add_up)) == seen
    opened = partials.current(spark, scratch, _DDL, add_up).inputFiles()
    folders = {os.path.relpath(f.removeprefix("file://"), scratch).rsplit("/", 1)[0] for f in opened}
    assert folders == {"snapshots/batch_id=3", "changes/batch_id=4"}


def test_a_snapshot_cut_short_does_not_count(spark, scratch):
    for word in "ab":
        partials.add_rows(spark.createDataFrame([(word, 1)], _DDL), scratch, _DDL, add_up)
    os.makedirs(f"{scratch}/snapshots/batch_id=1")  # what a job leaves that was stopped before its end
    assert counts(partials.current(spark, scratch, _DDL, add_up)) == {"a": 1, "b": 1}
    partials.fold(spark, scratch, _DDL, add_up, after=1)
    assert counts(partials.current(spark, scratch, _DDL, add_up)) == {"a": 1, "b": 1}
    partials.add_rows(spark.createDataFrame([("a", 1)], _DDL), scratch, _DDL, add_up)
    assert counts(partials.current(spark, scratch, _DDL, add_up)) == {"a": 2, "b": 1}


def test_streams_go_on_where_they_stopped(spark, scratch):
    rng, seen = random.Random(2), Counter()
    schema = spark.createDataFrame([], _DDL).schema
    for _ in range(3):
        words = [rng.choice("abc") for _ in range(10)]
        seen.update(words)
        spark.createDataFrame([(w, 1) for w in words], _DDL).coalesce(2).write.mode("append").parquet(f"{scratch}/in")
        for _ in range(2):  # the second run finds nothing new
            partials.add_stream(io.folder_stream(spark, f"{scratch}/in", schema, 1), f"{scratch}/out", _DDL, add_up)
    assert counts(partials.current(spark, f"{scratch}/out", _DDL, add_up)) == seen
