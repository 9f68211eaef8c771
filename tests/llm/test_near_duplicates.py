import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockyard.llm import near_duplicates as near
from dockyard.operators.iterative import linked_components


def plain_fingerprint(text, shingle=4):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest reachable id by comparing every pair."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_documents_equal_brute_force(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(prints, 4)
    got = near.near_duplicate_documents(spark, small).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == want


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\x0btwo "), (6, "a b c d e f"), (7, "É x y z w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("clash"))
    got = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    for i, t in rows:
        assert got[i].fingerprint % 2**64 == plain_fingerprint(t)
    assert [got[i].component_id for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 4]
    assert near.near_duplicates(docs.limit(0)).count() == 0
    kept = near.drop_near_duplicates(docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 4, 6, 7]


def test_one_document_of_each_group_stays_whatever_the_ids_are(spark):
    a, b, c = ("".join(f"{w}{i} " for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(1, a), (1, b), (2, b.upper()), (None, a), (None, c), (None, c.upper()), (None, c), (3, None), (None, "")]
    kept = near.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), (r.text or "")[:3].lower()) for r in kept) == [(0, "blu"), (1, "gre"), (1, "red"), (3, "")]


@pytest.mark.parametrize("block", [8, near.BLOCK])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c for c in centres}
    for c in centres[:6]:  # dense clusters and chains
        for _ in range(60):
            v = c
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.add(v)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = near.fingerprint_links(prints, 4, block)
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links.collect())
    roots = {r.node: r.root for r in linked_components(links).collect()}
    want = plain_components({s: s % 2**64 for s in signed}, 4)
    assert {s: roots.get(s, s) for s in signed} == want


def test_components_of_chains_rings_and_odd_rows(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3), (200, 150), (150, 200)]
    roots = {r.node: r.root for r in linked_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 150: 150, 200: 150}
