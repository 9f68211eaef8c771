import os
import random
from types import SimpleNamespace

import pytest

from dockyard.llm import token_counts as tc

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def counter():
    return tc.Counter(RANKS)


def test_edits_give_the_counts_of_the_whole_text(counter, monkeypatch):
    monkeypatch.setattr(tc, "LEAF", 4)
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", "'", "re", "ll", "s", "x", "9", "42", "!", "...", "é", "漢", "word", "ing"]

    def text(n):
        return "".join(rng.choice(parts) for _ in range(n))

    for _ in range(400):
        now = text(rng.randint(0, 150))
        tree = SimpleNamespace(**dict(zip(("chars", "tokens"), map(tc.grow, counter.leaves(now)))))
        for _ in range(6):
            start = rng.randint(0, len(now))
            end = min(len(now), start + rng.choice([0, 0, 1, 2, 5, 60]))
            put = text(rng.choice([0, 1, 2, 5, 80]))
            want = now[:start] + put + now[end:]
            now, _ = tc.edit(counter, now, tree, start, end, put)
            assert now == want
            assert tree.chars[1] == len(now)
            assert tree.tokens[1] == len(counter.encoding.encode_ordinary(now)), repr(now)
            assert all(tree.tokens[i] == tree.tokens[2 * i] + tree.tokens[2 * i + 1] for i in range(1, len(tree.tokens) // 2))


def test_a_small_edit_leaves_a_long_text_alone(counter):
    text = "some more words here, " * 20_000
    tree = SimpleNamespace(**dict(zip(("chars", "tokens"), map(tc.grow, counter.leaves(text)))))
    _, encoded = tc.edit(counter, text, tree, 200_000, 200_003, "new")
    assert encoded < 2000


def test_documents_with_edits(spark):
    rows = [(1, "one two three", [(3, 7, " and a half"), (0, 0, None)]), (2, None, None), (3, "", [(5, 9, "x y")]), (4, "a", [None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,end:long,put:string>>")
    got = tc.with_edits(tc.with_count_tree(docs, ranks_file=RANKS), ranks_file=RANKS)
    rows = {r.doc_id: (r.edited.text, r.edited.tree.tokens[1]) for r in got.collect()}
    assert {i: t for i, (t, _) in rows.items()} == {1: "one and a half three", 2: "", 3: "x y", 4: "a"}
    assert [rows[i][1] for i in (1, 2, 3, 4)] == [5, 0, 2, 1]
    assert tc.with_count_tree(docs.limit(0), ranks_file=RANKS).count() == 0
