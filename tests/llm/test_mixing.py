import random

import pytest
from pyspark.sql import functions as F

from dockyard.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare what exceeds a cap until nothing does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in full]
        unit = (left - sum(most * sizes[s] for s in full)) / max(1, sum(w[s] for s in open_))
        over = {s for s in open_ if unit * w[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * w[s] for s in names}
        full |= over


def documents(spark, n=6000):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        source = rng.choice(["hot"] * 6 + ["b", "é", "Z", None, "none"])
        rows.append((i, None if source == "none" else "w " * int(rng.expovariate(0.03)), source))
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("block", [60, 10_000])
def test_sources_meet_their_targets_in_words_and_documents(spark, block):
    docs = documents(spark)
    found = mixing.mixture(docs, block=block)
    rows = found.collect()
    assert sorted(rows) == sorted(mixing.mixture(docs, block=block).collect())
    assert len(rows) == 6000 and len({r.id for r in rows}) == 6000
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes)
    for s, target in want.items():
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own)
        if sizes[s]:
            assert abs(sum(r.copies for r in own) - target / sizes[s] * len(own)) <= 2
    assert {r.copies for r in rows} <= {0, 1, 2}


@pytest.mark.parametrize("block", [100, 10_000])
def test_short_documents_make_up_for_a_long_one(spark, block):
    sizes = {"even": [200_000] + [400] * 500, "steps": [90_000, 70_000] + [3_000] * 9 + [300] * 900}
    rows = [(i, "w " * n, s) for s, all_ in sizes.items() for i, n in enumerate(all_)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for s, all_ in sizes.items():
        found = mixing.mixture(docs.where(F.col("source") == s), block=block).collect()
        assert len(found) == len(all_) and found[0].target == 1.5 * sum(all_)
        assert abs(sum(r.copies * r.size for r in found) - found[0].target) <= min(all_)


def test_mixed_rows_repeat_whole_documents(spark):
    docs = documents(spark, 300).withColumn("copies", F.lit("clash"))
    copies = {r.id: r.copies for r in mixing.mixture(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in copies.items() if n}


def test_odd_tables(spark):
    docs = documents(spark, 5)
    assert mixing.mixture(docs.limit(0)).count() == 0
    blank = docs.withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    assert all(r.copies == 0 and r.target == 0 for r in mixing.mixture(blank).collect())
