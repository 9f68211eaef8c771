import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dockyard.llm import quality


def corpus(spark, n=400):
    """Made-up texts: clean prose, and prose of which a part shouts, repeats itself or is full of symbols."""
    rng = random.Random(2)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(60, 600))) + "."
        bad = i % 4 == 0
        if bad:
            junk = [rng.choice(words) for _ in range(80)]
            text += rng.choice([" ".join(w.upper() + "!!" for w in junk), " ".join(junk[:1] * 80), "*** ".join(junk)])
        rows.append((i, text, "x"))
        labels.append((i, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    scored = quality.score_documents(docs.drop("score"), labels).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    rows = scored.collect()
    assert len(rows) > 50
    wrong = [r.doc_id for r in rows if (r.score >= quality.ACCEPTED) != bool(r.quality)]
    assert len(wrong) <= 0.08 * len(rows)
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    clean = labels.where("quality = 1").join(kept, "doc_id").count()
    assert clean >= 0.97 * labels.where("quality = 1").count()


def test_every_part_of_a_text_counts_and_batches_do_not_matter():
    texts = pa.array(["", None, "a b " * 2000 + "!!!!", "é" * 1500, "x"])
    x, count = quality.passages(texts)
    assert count.tolist() == [1, 1, 8, 3, 1]
    alone = np.concatenate([quality.passages(texts[i : i + 1])[0] for i in range(5)])
    assert np.array_equal(x, alone)


def test_no_labels_and_empty_table(spark):
    docs, labels = corpus(spark, 30)
    assert {r.score for r in quality.score_documents(docs.drop("score"), labels.limit(0)).collect()} == {1.0}
    nothing = labels.withColumn("quality", F.lit(None).cast("int"))
    assert quality.drop_low_quality(docs, nothing).count() == 30
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0


def test_forward_pass_and_slopes_equal_plain_loops():
    rng = np.random.default_rng(4)
    counts, hidden, gate = np.array([3, 1, 4]), 5, 3
    x, label = rng.normal(size=(8, quality.FEATURES)), np.array([1.0, 0.0, 1.0])
    shapes = {"W": (quality.FEATURES, hidden), "b": (hidden,), "V": (hidden, gate), "U": (hidden, gate), "w": (gate,), "c": (hidden,), "d": (1,)}
    model = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()} | {"mean": x.mean(0), "spread": x.std(0) + 0.1}

    def scores(m):
        out, at = [], 0
        for n in counts:
            h = [np.tanh((p - m["mean"]) / m["spread"] @ m["W"] + m["b"]) for p in x[at : at + n]]
            e = [np.exp(np.tanh(v @ m["V"]) / (1 + np.exp(-(v @ m["U"]))) @ m["w"]) for v in h]
            z = sum(a * v for a, v in zip(e, h)) / sum(e)
            out.append(1 / (1 + np.exp(-(z @ m["c"] + m["d"][0]))))
            at += n
        return np.array(out)

    def loss(m):
        s = scores(m)
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    assert np.allclose(quality._forward(model, x, counts)["score"], scores(model))
    slopes = quality._slopes(model, x, counts, label)
    for name, shape in shapes.items():
        for at in {tuple(rng.integers(0, n) for n in shape) for _ in range(4)}:
            near = []
            for step in (1e-5, -1e-5):
                moved = model | {name: model[name].copy()}
                moved[name][at] += step
                near.append(loss(moved))
            assert np.isclose(slopes[name][at], (near[0] - near[1]) / 2e-5, atol=1e-7), name


def test_long_documents_take_part(spark, monkeypatch):
    monkeypatch.setattr(quality, "DOCUMENT_PASSAGES", 4)
    good, bad = "A plain sentence, as people write. " * 1000, "$$$ 00 ## " * 4000  # made-up texts
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scored = quality.score_documents(docs, labels).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored)
