from dockyard.llm import exact_duplicates as exact

LONG = "same start and then some more words " * 200  # made up for the test
ROWS = [
    (1, "Alpha beta", "x"),
    (2, "alpha BETA", "y"),
    (3, None, "x"),
    (4, "", None),
    (5, LONG + "a", "x"),
    (6, LONG + "A", "x"),
    (7, LONG + "b", "x"),
    (8, LONG, "x"),
    (9, "É accent", "x"),
    (10, "é accent", "x"),
    (10, "é accent", "x"),
]


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, _group string")
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect())
    lowered = [(i, "".join(c.lower() if c.isascii() else c for c in t or "")) for i, t, _ in ROWS]
    want = []
    for i, t in lowered:
        same = [j for j, u in lowered if u == t]
        want.append((i, max(same), len(same), i == max(same)))
    assert got == sorted(want)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, _group string")
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 7, 8, 9, 10]


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    assert [r.kept for r in exact.exact_duplicates(docs).collect()] == [True] * 3
    assert exact.drop_exact_duplicates(docs).count() == 2
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_documents_equal_their_sql(spark, small, duck):
    got = sorted(map(tuple, exact.exact_duplicate_documents(spark, small).collect()))
    assert got == sorted(duck.execute(exact.EXACT_DUPLICATES_DUCKDB).fetchall())
