"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dockyard.llm import collocations as co


def expected(docs, least, listed):
    groups = {}
    for lang, text in docs:
        count = groups.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                for size in range(1, min(5, len(words) - i) + 1):
                    count[tuple(words[i : i + size])] += 1
    out = []
    for lang, count in groups.items():
        total = sum(n for p, n in count.items() if len(p) == 1)
        frequent = {p: n for p, n in count.items() if n >= least and len(p) > 1}
        gone = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and n >= count[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((1000 * a * total // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]], total))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(3)
    word = ["the", "The", "of", "new", "york", "city", "état", "x", "\x1c", "a-b", "Ä"]
    phrase = ["new york city hall", "once upon a time there", "état of the", "ab"]
    glue = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "!"]
    for i in range(150):
        parts = [rng.choice(phrase if rng.random() < 0.3 else word) + rng.choice(glue) for _ in range(rng.randint(0, 60))]
        yield rng.choice(["en", "fr", None]), "".join(parts)


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(co, "AT_ONCE", 500)
    texts = [*made_up_texts(), ("en", None), ("en", ""), ("de", "!?"), ("fr", "x" * 3000), ("fr", "no end " * 400)]
    docs = spark.createDataFrame([(*t, "kept") for t in texts], "lang string, text string, phrase string")
    got = co.top_collocations(co.collocations(docs, least=5), 30)
    rows = sorted(tuple(r) for r in got.select("group", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert rows == expected(texts, 5, 30)


def test_words_that_name_other_groups(spark):
    texts = [("es", "a de b de la"), ("de", "a es b es la"), ("de", "de es"), ("es", "es de"), (None, "de und la"), ("de", "und de la")] * 6
    docs = spark.createDataFrame(texts, "lang string, text string")
    got = co.top_collocations(co.collocations(docs, least=5), 30)
    rows = sorted(tuple(r) for r in got.select("group", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert rows == expected(texts, 5, 30)


def test_scores_beyond_64_bits(spark):
    cases = [(3 * 10**12, 10**13 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3), (100, 10**13, 100, 100), (10**14, 10**15, 10**14, 10**14)]
    table = spark.createDataFrame(cases, "a long, n long, l long, r long")
    got = [r[0] for r in table.select(co.exact_score(*[F.col(c) for c in "anlr"])).collect()]
    assert got == [1000 * a * n // (l * r) for a, n, l, r in cases]


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
