import random

from pyspark.sql import functions as F

from dockyard.llm import fingerprints as fp


def test_search_equals_all_pairs(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        for bits in (1, 2, 3, 4, 5):
            near = v
            for b in rng.sample(range(64), bits):
                near ^= 1 << b
            values.append(near)
    signed = [v - 2**64 if v >> 63 else v for v in values] + [0, 0, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(signed)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.n_similar for r in fp.similar_documents(rows.where("doc_id % 3 = 0"), rows).collect()}
    known = [v for v in signed if v is not None]
    for i in range(0, len(signed), 3):
        want = 0 if signed[i] is None else sum(((signed[i] ^ v) % 2**64).bit_count() <= 3 for v in known)
        assert got[i] == want
    pairs = fp.similar_fingerprints(rows, rows)
    assert pairs.count() == pairs.distinct().count()


def test_similar_texts_have_similar_fingerprints(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(500)]
    rows = []
    for i in range(40):
        text = [rng.choice(words) for _ in range(300)]
        rows.append((i, " ".join(text), " ".join(text[:270] + text[:30]), "clash"))
    rows += [(40, None, "", "x"), (40, "Two words", "two  WORDS", "x"), (None, " \n", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, fingerprint string")
    got = fp.fingerprints(docs, ["doc_id"], ["a", "b"])
    like = got.select("doc_id", "a", fp.likeness("a", "b").alias("own")).collect()
    assert len(like) == 43
    assert sum(r.own for r in like[:]) / 43 > 0.85
    assert [r.own for r in like if r.doc_id in (40, None)] == [1.0] * 3
    others = [1 - ((x.a ^ y.a) % 2**64).bit_count() / 64 for x in like for y in like if (x.doc_id or 99) < (y.doc_id or 99) < 40]
    assert abs(sum(others) / len(others) - 0.5) < 0.05
    assert fp.fingerprints(docs.limit(0), ["doc_id"], ["a"]).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()


def test_votes_equal_brute_force(spark):
    docs = spark.createDataFrame([(1, "a bb ccc dddd a bb ccc")], "doc_id long, t string")
    grams = ["a bb ccc", "bb ccc dddd", "ccc dddd a", "dddd a bb", "a bb ccc"]
    hashes = [r[0] for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g")).collect()]
    weight = sum(map(len, grams))
    want = sum(1 << i for i in range(64) if 2 * sum(len(g) for g, h in zip(grams, hashes) if h >> i & 1) > weight)
    assert fp.fingerprints(docs, ["doc_id"], ["t"]).first().t % 2**64 == want
