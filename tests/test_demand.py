"""Overlaps, rolling sums, sketches and audits against plain computations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from helpers import write_tables
from pyspark.sql import functions as F

from dockyard.functions import timeparts as tp
from dockyard.operators.spans import overlapping_pairs, trailing_sum
from dockyard.plans import demand, text
from dockyard.sources import tables


def test_overlaps_of_any_length(spark):
    rng = random.Random(2)
    rows = []
    for i in range(250):
        start = rng.randrange(-(10**4), 10**4)
        rows.append((rng.randrange(3), i, start, start + rng.choice([0, -5, 1, 30, 60, 61, 5000, 10**7]) + rng.randrange(3)))
    got = overlapping_pairs(spark.createDataFrame(rows, "bike int, id long, s long, e long"), "bike", "id", "s", "e").collect()
    real = [r for r in rows if r[3] > r[2]]
    pairs = [(a[0], a[1], b[1]) for a in real for b in real if a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < a[3]]
    assert sorted(map(tuple, got)) == sorted(pairs)


def test_trailing_sums(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(2), rng.randrange(-500, 500), rng.randrange(5)) for _ in range(300)]
    got = trailing_sum(spark.createDataFrame(rows, "k int, at long, v long"), ["k"], "at", "v", 70, "total").collect()
    assert sorted(map(tuple, got)) == sorted((k, t, v, sum(x for j, u, x in rows if j == k and t - 70 <= u <= t)) for k, t, v in rows)


def test_bikes_seen_within_the_stated_error(spark, sf001, scratch):
    ranges = [(dt.date(2015, 2, 22), dt.date(2015, 2, 28)), (dt.date(2014, 9, 1), dt.date(2015, 8, 31))]
    trips = tables.trips(spark, sf001)
    half = F.col("trip_id") % 2 == 0
    for part in (trips.where(half), trips.where(~half), trips.where(half)):
        demand.add_daily_bikes(part, f"{scratch}/daily")
    got = {tuple(r)[:3]: r.bikes for r in demand.bikes_between(spark.read.parquet(f"{scratch}/daily"), ranges).collect()}
    seen = defaultdict(set)
    for r in trips.select("bike", *[c for e in ("start", "end") for c in (f"{e}_terminal", F.to_date(tp.wallclock(f"{e}_date")).alias(e))]).collect():
        for station, day in ((r.start_terminal, r.start), (r.end_terminal, r.end)):
            for a, b in ranges:
                if station is not None and day is not None and a <= day <= b:
                    seen[a, b, station].add(r.bike)
    assert got.keys() == seen.keys()
    errors = [abs(got[k] - len(v)) / len(v) for k, v in seen.items()]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05
    assert all(abs(got[k] - len(v)) <= max(1, 0.2 * len(v)) for k, v in seen.items())


def test_keywords_of_files(spark, scratch):
    files = {"a": "cat cat dog the", "b": "dog The the fish", "c": "the bird bird bird ant", "d": " ,. "}
    lines = spark.createDataFrame([(p, 1, t) for p, t in files.items()], "path string, line_no long, line string")
    got = text.file_keywords(spark, write_tables(spark, scratch, corpus_lines=lines), k=2).collect()
    counts = {p: Counter(t.lower().split()) for p, t in files.items() if p != "d"}
    expected = []
    for p, words in counts.items():
        spread = {w: sum(w in c for c in counts.values()) for w in words}
        best = sorted((-round(n * math.log(3 / spread[w]), 6), w) for w, n in words.items() if spread[w] < 3)[:2]
        expected += [(p, i, w, words[w], spread[w], -s) for i, (s, w) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
