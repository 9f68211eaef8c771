import random
import zlib

import numpy as np
import pytest

from dockyard.llm import sharding


def test_differencing_places_every_part_once_and_evenly():
    rng = np.random.default_rng(1)
    sums = rng.integers(0, 1000, (300, 8))
    final = sharding.difference(sums)
    assert all(sorted(row) == list(range(8)) for row in final.tolist())
    totals = np.bincount(final.ravel(), sums.ravel(), 8)
    assert totals.sum() == sums.sum() and np.ptp(totals) <= 20


@pytest.mark.parametrize("block", [40, 10_000])
def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch, block):
    monkeypatch.setattr(sharding, "NUMBERED", 100)
    rng = random.Random(8)
    texts = ["é" * int(rng.expovariate(0.01)) + str(i) for i in range(1500)] + ["same"] * 300 + [None, "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = sharding.sharded(docs, block=block).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    shards, of_text = {}, {}
    for r in rows:
        text = (texts[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards.setdefault(r.shard, []).append(r)
        of_text.setdefault(text, set()).add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 10
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, None)], "doc_id long, text string")
    assert sorted(r.size for r in sharding.sharded(docs).collect()) == [1, 2, 2]
    assert sharding.sharded(docs.limit(0)).count() == 0
