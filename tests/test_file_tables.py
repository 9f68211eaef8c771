"""Jobs over files as they landed give what the same rows give as Parquet tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockyard.plans import availability, text, trips
from dockyard.sources import tables
from dockyard.sources.files import read_landed_lines
from dockyard.sources.landing import landed_dataset
from helpers import rows, write_tables


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The tables' lines and envelopes written out as the files they came from."""
    root = str(tmp_path_factory.mktemp("landed"))
    texts = defaultdict(list)
    for name in ("csv_lines", "corpus_lines"):
        for r in tables.read_table(spark, sf0001, name).orderBy("path", "line_no").collect():
            texts[r.path].append(r.line + "\n")
    for r in tables.apt_envelopes(spark, sf0001).collect():
        texts[r.path].append(r.body)
    for path, parts in texts.items():
        file = os.path.join(root, path)
        os.makedirs(os.path.dirname(file), exist_ok=True)
        with open(file, "w", encoding="utf-8", newline="") as f:
            f.write("".join(parts))
    return root


@pytest.fixture(scope="module")
def paths(landed):
    csv = {"stations": "stations", "station_status": "status", "trips": "trips", "weather": "weather"}
    found = {t: f"{landed}/landing/{d}/*" for t, d in csv.items()}
    return found | {"csv_lines": landed, "corpus_lines": f"{landed}/corpus/*", "apt_envelopes": f"{landed}/feeds/apt/*/*"}


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The landed CSV lines as Parquet tables."""
    lines = tables.csv_lines(spark, sf0001)
    names = {"stations": "stations", "station_status": "status", "trips": "trips", "weather": "weather"}
    frames = {t: landed_dataset(lines, d, keep=()) for t, d in names.items()}
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), **frames)


@pytest.mark.parametrize(
    "job",
    [availability.hourly_availability, availability.hourly_availability_sql, availability.station_readings,
     trips.top_round_trips, trips.trips_by_start_hour],
)
def test_reports_from_csv_files(spark, paths, folder, job):
    assert rows(job(spark, paths).collect()) == rows(job(spark, folder).collect())


@pytest.mark.parametrize("job", [text.word_counts])
def test_text_and_envelope_jobs_from_files(spark, paths, sf0001, job):
    got, want = job(spark, paths), job(spark, sf0001)
    cols = [c for c in want.columns if c != "path"]
    assert rows(got.select(cols).collect()) == rows(want.select(cols).collect())


def test_lines_are_numbered_across_blocks(spark, scratch):
    for name, count in (("a b/one.txt", 3000), ("two.txt", 1), ("none.txt", 0)):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as f:
            f.write("".join(f"line {i}\n" for i in range(1, count + 1)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_landed_lines(spark, scratch)
        assert got.where(F.concat(F.lit("line "), "line_no") != F.col("line")).count() == 0
        assert sorted(map(tuple, got.groupBy("path").count().collect())) == [("a%20b/one.txt", 3000), ("two.txt", 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_table_without_a_file_form_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="topic_messages"):
        tables.read_table(spark, {"topic_messages": scratch}, "topic_messages")


def test_parquet_paths_in_a_mapping(spark, folder):
    given = {"trips": f"{folder}/trips.parquet"}
    assert rows(tables.trips(spark, given).collect()) == rows(tables.trips(spark, folder).collect())
