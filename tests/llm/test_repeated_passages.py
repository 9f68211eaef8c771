"""Repeated passages against a count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np

from dockyard.llm import repeated_passages as rp


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans, at = [], None
        for i, g in enumerate([*gone, False]):
            if g and at is None:
                at = i
            elif not g and at is not None:
                spans.append((at, i))
                at = None
        yield spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


def odd_texts():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    common = [word(n) for n in (30, 45, 60, 200)]
    texts = [None, "", "short", "a" * 500, "ab" * 200, "zyx" * 100 + "a", word(300), common[3], common[3]]
    for _ in range(60):
        texts.append("".join(rng.choice(common) if rng.random() < 0.4 else word(rng.randint(1, 80)) for _ in range(rng.randint(1, 12))))
    near = word(400)
    return texts + [near[:i] + "X" + near[i + 1 :] for i in (50, 200, 201, 390)]


def check(spark, texts, length):
    docs = spark.createDataFrame([(i if i != 5 else None, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in rp.repeated_spans(docs, length=length).collect()}
    assert len(got) == len(texts)
    for i, (spans, digest) in enumerate(expected(texts, length)):
        row = got[i if i != 5 else None]
        assert [tuple(s) for s in row.spans] == spans, i
        assert row.kept_sha256 == digest and row.n_bytes == len((texts[i] or "").encode())


def test_equals_a_count_of_every_string(spark):
    check(spark, odd_texts(), 40)


def test_large_groups_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(rp, "GROUP", 5)
    monkeypatch.setattr(rp, "LONGEST", 16)
    monkeypatch.setattr(rp, "CHUNK", 300)
    check(spark, odd_texts(), 40)


def test_suffixes_are_in_order():
    rng = random.Random(2)
    for letters in ("ab", "abcdefgh", "a"):
        text = "".join(rng.choice(letters) for _ in range(500)).encode()
        wanted = np.array([rng.random() < 0.5 for _ in text])
        order = rp.suffix_order(text, wanted, 500)
        assert order.tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])


def test_empty_table(spark):
    assert rp.repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
