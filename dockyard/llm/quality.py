"""Document quality by attention-based multiple-instance learning.

Labels are known per document, but what spoils a document is often a part of it. Every
text is cut into passages; each is encoded by how kinds of characters follow each other,
how words repeat and which hashes its words have. A small network turns passages into vectors, weighs them with gated
attention (a tanh branch times a sigmoid gate) and scores the weighted mean. The
attention is learned from the document labels alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table

#: Bytes in a passage.
PASSAGE = 1024
#: What the model is fitted on at most: labelled documents, passages of one of them, spread evenly
#: over its text, and passages in all (some 50 MB in the driver).
TRAINING_DOCUMENTS = 6000
DOCUMENT_PASSAGES = 256
TRAINING_PASSAGES = 100_000
#: Passages encoded at once, which bounds the memory for a text of any length.
AT_ONCE = 4096
#: Documents scoring below this are rejected.
ACCEPTED = 0.3

#: Kinds of characters; those named in no group are control characters (0) or symbols (7).
KINDS = 9
_KIND = np.full(256, 7, np.int64)
_KIND[:32] = 0
_KIND[128:] = 8
for _kind, _characters in enumerate(
    ["\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:'\"()-", "!?"]
):
    _KIND[list(_characters.encode())] = _kind
_SCRAMBLED = np.random.default_rng(3).integers(-(2**63), 2**63, 256)
#: Kinds of words, told by a hash.
WORDS = 32
FEATURES = KINDS * KINDS + 4 + WORDS


def _encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of the passages ``data[start:end]``, which lie one after the other."""
    out = np.zeros((starts.size, FEATURES), np.float32)
    length = ends - starts
    if not data.size:
        return out
    owner = np.repeat(np.arange(starts.size), length)
    kind = _KIND[data]
    pair = kind[:-1] * KINDS + kind[1:]
    same = owner[1:] == owner[:-1]
    counts = np.bincount((owner[:-1] * (KINDS * KINDS) + pair)[same], minlength=starts.size * KINDS * KINDS)
    out[:, : KINDS * KINDS] = np.log1p(100.0 * counts.reshape(starts.size, -1) / np.maximum(length, 1)[:, None])
    # Features of words come last. A word's sign sums a random number per byte, times its place: no word is built.
    blank = (kind == 4) | (kind == 0)
    begins = ~blank & np.r_[True, blank[:-1] | ~same]
    first = np.flatnonzero(begins)
    if first.size:
        place = np.arange(data.size) - first[np.maximum(np.cumsum(begins) - 1, 0)]
        sign = np.add.reduceat(np.where(blank, 0, _SCRAMBLED[data] * (2 * place + 1)), first)
        word_owner = owner[first]
        words = np.maximum(np.bincount(word_owner, minlength=starts.size), 1)
        for back in (1, 2, 3):
            again = (sign[back:] == sign[:-back]) & (word_owner[back:] == word_owner[:-back])
            out[:, KINDS * KINDS + back - 1] = 3.0 * np.bincount(word_owner[back:][again], minlength=starts.size) / words
        kinds = word_owner * WORDS + (sign >> 40) % WORDS
        out[:, -WORDS:] = 3.0 * np.bincount(kinds, minlength=starts.size * WORDS).reshape(-1, WORDS) / words[:, None]
    out[:, -WORDS - 1] = np.log1p(length) / np.log1p(PASSAGE)
    return out


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``texts`` and the number of passages of each text.

    An empty or NULL text has one empty passage; no part of a text is left out.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.diff(bounds)
    count = np.maximum(-(-size // PASSAGE), 1)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(bounds[:-1], count) + nth * PASSAGE
    ends = np.minimum(starts + PASSAGE, np.repeat(bounds[1:], count))
    blocks = [
        _encode(data[starts[i] : ends[min(i + AT_ONCE, ends.size) - 1]], starts[i : i + AT_ONCE], ends[i : i + AT_ONCE])
        for i in range(0, starts.size, AT_ONCE)
    ]
    return np.concatenate(blocks or [np.zeros((0, FEATURES), np.float32)]), count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: dict, x: np.ndarray, count: np.ndarray) -> dict:
    """Every layer's values for documents whose passages lie one after the other in ``x``."""
    first = np.cumsum(count) - count
    h = np.tanh(((x - m["mean"]) / m["spread"]) @ m["W"] + m["b"])
    t, g = np.tanh(h @ m["V"]), _sigmoid(h @ m["U"])
    e = (t * g) @ m["w"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), count))
    a = e / np.repeat(np.add.reduceat(e, first), count)
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ m["c"] + m["d"])}


def _slopes(m: dict, x: np.ndarray, n: np.ndarray, label: np.ndarray) -> dict:
    """How the mean log loss of documents with ``n`` passages each changes with every learned number."""
    v = _forward(m, x, n)
    out = (v["score"] - label) / n.size
    dz = np.repeat(out[:, None] * m["c"], n, axis=0)
    da = (dz * v["h"]).sum(1)
    de = v["a"] * (da - np.repeat(np.add.reduceat(v["a"] * da, np.cumsum(n) - n), n))
    dt = de[:, None] * m["w"] * v["g"] * (1 - v["t"] ** 2)
    dg = de[:, None] * m["w"] * v["t"] * v["g"] * (1 - v["g"])
    dh = (v["a"][:, None] * dz + dt @ m["V"].T + dg @ m["U"].T) * (1 - v["h"] ** 2)
    return {
        "c": v["z"].T @ out, "d": out.sum(keepdims=True), "w": (v["t"] * v["g"]).T @ de,
        "V": v["h"].T @ dt, "U": v["h"].T @ dg, "b": dh.sum(0),
        "W": ((x - m["mean"]) / m["spread"]).T @ dh,
    }


def fit(x: np.ndarray, count: np.ndarray, label: np.ndarray, rounds: int = 60, hidden: int = 24, gate: int = 12) -> dict:
    """Network fitted to document labels by Adam on batches of documents; the same input gives the same network."""
    rng = np.random.default_rng(11)
    m = {
        "mean": x.mean(0), "spread": x.std(0) + 0.05,
        "W": rng.normal(0, FEATURES**-0.5, (FEATURES, hidden)), "b": np.zeros(hidden),
        "V": rng.normal(0, hidden**-0.5, (hidden, gate)), "U": rng.normal(0, hidden**-0.5, (hidden, gate)),
        "w": rng.normal(0, gate**-0.5, gate), "c": rng.normal(0, hidden**-0.5, hidden), "d": np.zeros(1),
    }
    learned = ["W", "b", "V", "U", "w", "c", "d"]
    speed, power, step = {k: 0.0 for k in learned}, {k: 0.0 for k in learned}, 0
    begin = np.cumsum(count) - count
    for _ in range(rounds):
        order = rng.permutation(count.size)
        for docs in np.array_split(order, max(1, count.size // 128)):
            n = count[docs]
            rows = np.repeat(begin[docs], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            slope = _slopes(m, x[rows], n, label[docs])
            step += 1
            for k in learned:
                s = slope[k] + 1e-4 * m[k]
                speed[k] = 0.9 * speed[k] + 0.1 * s
                power[k] = 0.999 * power[k] + 0.001 * s * s
                m[k] = m[k] - 0.004 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.999**step)) + 1e-8)
    return m


def scorer(model: dict):
    """Function from a text column to its score: 0 to 1, higher for better documents."""

    def score(texts: pa.Array) -> pa.Array:
        x, count = passages(texts)
        return pa.array(_forward(model, x, count)["score"] if count.size else [], pa.float64())

    return lambda text: F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def held_out(id_: Column) -> Column:
    """One document in five, told by its id; never used for fitting."""
    return F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = TRAINING_DOCUMENTS) -> dict | None:
    """Model fitted on at most ``most`` labelled documents, drawn evenly by a hash of their id.

    Documents of any length take part, a long one with passages spread over its text, until
    TRAINING_PASSAGES are reached. Held-out documents are not drawn. Labels without a document
    or without a value are ignored. None if nothing is left to learn from.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    drawn = usable.select(id_col, F.col("quality").cast("double").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(most)

    def encode(texts: pa.Array) -> pa.Array:
        x, count = passages(texts)
        begins = np.cumsum(count) - count
        spread = [a + np.arange(m := min(n, DOCUMENT_PASSAGES)) * n // m for a, n in zip(begins, count)]
        return pa.array([x[s].tobytes() for s in spread], pa.binary())

    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.select(F.col(id_col), text.alias("_text")).join(F.broadcast(drawn), id_col)
    taken = F.least(F.ceil(F.octet_length("_text") / PASSAGE), F.lit(DOCUMENT_PASSAGES))
    sizes = known.select(id_col, taken.alias("_n")).groupBy(id_col).agg(F.sum("_n").alias("_n"))  # at most `most` rows
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy(F.xxhash64(id_col), id_col).rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.withColumn("_before", before).where(F.coalesce("_before", F.lit(0)) < TRAINING_PASSAGES).select(id_col)
    known = known.join(F.broadcast(first), id_col)
    rows = known.select(id_col, "_label", F.arrow_udf(encode, "binary")("_text").alias("_x")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values([id_col, "_label"], kind="stable")
    x = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["_x"]]
    return fit(np.concatenate(x), np.array([len(v) for v in x]), rows["_label"].to_numpy())


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column; without any usable label every score is 1."""
    model = train(docs, labels, id_col, text_col)
    return docs.withColumn("score", F.lit(1.0) if model is None else scorer(model)(F.col(text_col)))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """``docs`` without the documents that score below ``accepted``; all columns stay as they were."""
    model = train(docs, labels, id_col, text_col)
    return docs if model is None else docs.where(scorer(model)(F.col(text_col)) >= accepted)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
