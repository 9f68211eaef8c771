"""Jobs without a SQL statement, checked against plain-Python computations and stated bounds."""

import collections
import csv
import datetime as dt
import io
import json
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from dockyard.plans import  models, network, sampling, status, text, trips


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def python_words(line):
    return [w.lower() for w in re.findall(r"[^\W]+", line)] if line else []


def test_word_jobs_match_python(spark, folder):
    lines = table(folder, "corpus_lines")
    cnt, files = collections.Counter(), collections.defaultdict(set)
    for r in lines:
        for w in python_words(r["line"]):
            cnt[w] += 1
            files[w].add(r["path"])
    assert {r.word: r["count"] for r in text.word_counts(spark, folder).collect()} == dict(cnt)
    wdf = {r.word: (r.files, r["count"]) for r in text.word_document_frequency(spark, folder).collect()}
    assert wdf == {w: (len(files[w]), c) for w, c in cnt.items()}
    top = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r["count"], r.word) for r in text.top_words(spark, folder).collect()] == [(c, w) for w, c in top]
    assert [(r["count"], r.word) for r in text.top_words_report(spark, folder).collect()] == [(c, w) for w, c in top]


def test_approx_words_within_bounds(spark, folder):
    lines = table(folder, "corpus_lines")
    cnt = collections.Counter(w for r in lines for w in python_words(r["line"]))
    n = sum(cnt.values())
    k, eps = 20, 0.0005
    kth = sorted(cnt.values(), reverse=True)[k - 1]
    got = [(r.word, r["count"]) for r in text.approx_top_words(spark, folder).collect()]
    assert len(got) == k
    for w, c in got:
        assert abs(c - cnt[w]) <= eps * n and cnt[w] >= kth - 2 * eps * n
    reported = {w for w, _ in got}
    assert all(w in reported for w, c in cnt.items() if c > kth + 2 * eps * n)
    per_file = collections.defaultdict(set)
    for r in lines:
        per_file[r["path"]].update(python_words(r["line"]))
    truth = {p: len(s) for p, s in per_file.items()}
    truth[None] = len(cnt)
    got = {r.path: r.distinct_words for r in text.approx_distinct_words(spark, folder).collect()}
    assert set(got) == set(truth)
    for p, v in truth.items():
        assert (got[p] == 0) if v == 0 else abs(got[p] - v) <= 0.08 * v


def test_text_roundtrip_multiset(spark, folder):
    lines = [r["line"] for r in table(folder, "corpus_lines") if len(r["line"]) > 0]
    assert sorted(r.line for r in text.text_roundtrip(spark, folder).collect()) == sorted(lines)


def _parse_status_line(line):
    fields = next(csv.reader(io.StringIO(line)))
    fields = (fields + [None] * 4)[:4]

    def num(x):
        return int(x) if x is not None and re.fullmatch(r"[+-]?[0-9]+", x) else None

    ts = fields[3] if fields[3] and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", fields[3]) else None
    return (num(fields[0]), num(fields[1]), num(fields[2]), ts)


def test_quantiles_within_rank_bounds(spark, folder):
    by_station = collections.defaultdict(list)
    for r in table(folder, "station_status"):
        if r["station_id"] is not None and r["bikes_available"] is not None:
            by_station[r["station_id"]].append(r["bikes_available"])
    for r in status.approx_availability_quantiles(spark, folder).collect():
        vals = sorted(by_station[r.station_id])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_trip_sketches_within_bounds(spark, folder):
    rows = {r["trip_id"]: r for r in table(folder, "trips")}.values()
    bikes = collections.defaultdict(set)
    for r in table(folder, "trips"):
        if r["start_station"] is not None:
            bikes[r["start_station"]].add(r["bike"])
    for r in trips.approx_distinct_bikes(spark, folder).collect():
        true = len(bikes[r.station])
        assert abs(r.bikes - true) <= 0.2 * true
    durs = collections.defaultdict(list)
    for r in rows:
        if r["duration"] is not None:
            durs[r["subscription"]].append(r["duration"])
    for r in trips.approx_duration_quantiles(spark, folder).collect():
        vals = sorted(durs[r.subscription])
        n = len(vals)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_pi_estimate_bound(spark, folder):
    r = sampling.pi_estimate(spark, folder).first()
    assert r.n == len(table(folder, "station_status"))
    assert abs(r.estimate - math.pi) <= 8.3 / math.sqrt(r.n)
    again = sampling.pi_estimate(spark, folder, partitions=5).first()
    assert abs(again.estimate - math.pi) <= 8.3 / math.sqrt(again.n)


def test_uniform_columns_do_not_depend_on_partitioning(spark, folder):
    a = {r.id: tuple(r) for r in sampling.uniform_columns(spark, folder, partitions=2).collect()}
    b = {r.id: tuple(r) for r in sampling.uniform_columns(spark, folder, partitions=7).collect()}
    assert a == b
    assert all(-1 <= x < 1 and -1 <= y < 1 and 0 <= v <= 100 for _, x, y, v in a.values())


def _terminal_graph(folder):
    seen, edges, nodes = set(), collections.Counter(), set()
    for r in table(folder, "trips"):
        if r["trip_id"] in seen:
            continue
        seen.add(r["trip_id"])
        s, e = r["start_terminal"], r["end_terminal"]
        nodes.update(x for x in (s, e) if x is not None)
        if s is not None and e is not None:
            edges[(s, e)] += 1
    return sorted(nodes), edges


def test_pagerank_matches_power_iteration(spark, folder):
    nodes, edges = _terminal_graph(folder)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (s, e), w in edges.items():
        m[idx[e], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row.station_id: row.rank for row in network.station_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - r[idx[v]]) < 1e-9 for v in nodes)


def test_components_match_union_find(spark, folder):
    nodes, edges = _terminal_graph(folder)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for s, e in edges:
        a, b = find(s), find(e)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.station_id: (r.component, r.size) for r in network.station_components(spark, folder).collect()}
    assert got == expected


def test_kmeans_matches_lloyd(spark, folder):
    pts = sorted(
        (r["station_id"], r["lat"], r["long"])
        for r in table(folder, "stations")
        if r["lat"] is not None and r["long"] is not None and not (r["lat"] == 0.0 and r["long"] == 0.0)
    )
    centers = [(x, y) for _, x, y in pts[:5]]
    assign = None
    while True:
        new = [min(range(5), key=lambda j: ((x - centers[j][0]) ** 2 + (y - centers[j][1]) ** 2, j)) for _, x, y in pts]
        if new == assign:
            break
        assign = new
        for j in range(5):
            members = [(x, y) for (_, x, y), a in zip(pts, assign) if a == j]
            if members:
                centers[j] = (sum(m[0] for m in members) / len(members), sum(m[1] for m in members) / len(members))
    got = {r.station_id: (r.cluster, r.center_lat, r.center_long) for r in network.station_kmeans(spark, folder).collect()}
    for (sid, _, _), a in zip(pts, assign):
        c, cx, cy = got[sid]
        assert c == a and abs(cx - centers[a][0]) < 1e-9 and abs(cy - centers[a][1]) < 1e-9


def test_models_meet_quality_bars(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    c = models.subscription_classifier(spark, folder).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_customer", labelCol="label").evaluate(c)
    assert auc >= 0.75
    assert c.where((F.col("p_customer") < 0) | (F.col("p_customer") > 1)).count() == 0
    p = F.when(F.col("label") == 1, F.col("p_customer")).otherwise(1 - F.col("p_customer"))
    loss, share = c.agg(-F.avg(F.log(F.greatest(p, F.lit(1e-15)))), F.avg("label")).first()
    assert loss < -(share * math.log(share) + (1 - share) * math.log(1 - share))

    f = models.availability_forecast(spark, folder)
    history = spark.read.parquet(f"{folder}/station_status.parquet").where(F.col("time") < F.lit("2015-08-01").cast("timestamp"))
    means = history.dropDuplicates().groupBy("station_id").agg(F.avg("bikes_available").alias("mean"))
    error = [F.avg(F.abs(F.col("actual") - F.col(c))) for c in ("predicted", "mean")]
    learned, constant = f.join(means, "station_id").agg(*error).first()
    assert learned < 0.85 * constant

    d = models.trip_duration_model(spark, folder).cache()
    typical = trips.distinct_trips(spark.read.parquet(f"{folder}/trips.parquet")).join(d.select("trip_id"), "trip_id", "left_anti")
    middle = typical.agg(F.median("duration")).first()[0]
    error = [F.avg(F.abs(F.log1p("actual") - F.log1p(c))) for c in (F.col("predicted"), F.lit(middle))]
    learned, constant = d.where("actual >= 0").agg(*error).first()
    assert learned < 0.95 * constant
