"""Operators that keep the columns of their input keep them whatever they are called."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import dockyard.llm
from dockyard.llm import archives, exact_duplicates, mixing, near_duplicates, pieces, quality, token_counts

#: Every name in quotes in the package: what its own columns are called, among other words.
NAMES = sorted(
    {n for f in Path(dockyard.llm.__file__).parent.glob("*.py") for n in re.findall(r'"(_?[a-z][a-z_0-9]*)"', f.read_text())}
    - {"doc_id", "text", "source"}
)


@pytest.fixture(scope="module")
def docs(spark):
    text = "one two three four five six"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (None, "seven " * 50, "x"), (3, "", "y"), (4, text.upper(), "y"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.select("*", *[F.lit(f"own {n}").alias(n) for n in NAMES])


def encoded(docs):
    return pieces.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int")
    return quality.score_documents(docs, labels)


@pytest.mark.parametrize(
    "operator, made, count",
    [
        (near_duplicates.drop_near_duplicates, [], 3),
        (exact_duplicates.drop_exact_duplicates, [], 3),
        (mixing.mix_documents, [], None),
        (scored, ["score"], 7),
        (token_counts.with_count_tree, ["tree"], 7),
        (encoded, ["pieces", "n_pieces", "round_trip"], 7),
        (lambda d: archives.with_revisits(d, "doc_id", "text"), ["refers_to"], 7),
    ],
)
def test_other_columns_stay_as_they_were(docs, operator, made, count):
    found = operator(docs)
    assert len(set(found.columns)) == len(found.columns) and set(made) <= set(found.columns)
    kept = [n for n in NAMES if n not in made]
    rows = found.select(*kept).collect()
    assert rows and count in (None, len(rows))
    assert set(rows) == {tuple(f"own {n}" for n in kept)}
    assert operator(docs.limit(0)).count() == 0
