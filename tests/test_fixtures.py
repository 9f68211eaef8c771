"""Small hand-built tables with answers derived by hand (NULLs, bounds, ties, dirt, Unicode)."""

import datetime as dt
import json

from helpers import write_tables
from dockyard.plans import availability, text, trips

UTC = dt.timezone.utc


def t(s):
    return None if s is None else dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


STATIONS = [
    (1, "Alder", 37.33, -121.90, 20, "San Jose", "8/6/2013"),
    (2, "Birch", 37.34, -121.89, 15, "San Jose", "8/5/2013"),
    (3, "Cedar", 37.79, -122.40, 19, "San Francisco", "8/20/2013"),
    (4, "Alder", 37.35, -121.88, 11, "San Jose", "4/9/2014"),
    (5, "Elm", 37.36, -121.87, 15, "San Jose", "4/9/2014"),
    (6, "Fir", 37.37, -121.86, 15, "san jose", "4/9/2014"),
]
STATUS = [
    (1, 4, 16, "2015-02-22 01:00:00"),
    (1, 8, 12, "2015-02-22 13:00:00"),
    (4, 9, 2, "2015-02-23 01:30:00"),
    (1, 2, 18, "2015-02-22 00:00:00"),
    (2, 10, 5, "2015-02-28 23:59:59"),
    (2, None, 15, "2015-02-25 11:00:00"),
    (2, None, 15, "2015-02-25 05:00:00"),
    (1, 20, 0, "2015-02-21 23:59:59"),
    (1, 20, 0, "2015-03-01 00:00:00"),
    (1, 20, 0, "2014-02-22 01:00:00"),
    (1, 20, 0, None),  # a slash-formatted time that failed to parse
    (3, 19, 0, "2015-02-22 01:00:00"),
    (6, 15, 0, "2015-02-22 01:00:00"),
    (99, 1, 1, "2015-02-22 01:00:00"),
    (None, 1, 1, "2015-02-22 01:00:00"),
]
STATIONS_DDL = "station_id int, name string, lat double, long double, dockcount int, landmark string, installation string"
STATUS_DDL = "station_id int, bikes_available int, docks_available int, time timestamp"


def bike_tables(spark, folder):
    st = spark.createDataFrame(STATIONS, STATIONS_DDL)
    status = spark.createDataFrame([(a, b, c, t(d)) for a, b, c, d in STATUS], STATUS_DDL)
    return write_tables(spark, folder, stations=st, station_status=status)


def test_hourly_availability_fixture(spark, scratch):
    d = bike_tables(spark, scratch)
    expected = [("Birch", "11", 10.0), ("Alder", "01", 7.0), ("Alder", "12", 2.0), ("Birch", "05", None)]
    assert [tuple(r) for r in availability.hourly_availability(spark, d).collect()] == expected
    assert [tuple(r) for r in availability.hourly_availability_sql(spark, d).collect()] == expected


def test_landmark_period_and_joins_fixture(spark, scratch):
    d = bike_tables(spark, scratch)
    assert sorted(r.station_id for r in availability.stations_in_landmark(spark, d).collect()) == [1, 2, 4, 5]
    assert sorted(r.station_id for r in availability.stations_in_landmark_sql(spark, d).collect()) == [1, 2, 4, 5]
    assert availability.status_in_period(spark, d).count() == 11
    assert availability.status_in_period_sql(spark, d).count() == 11
    assert availability.station_readings(spark, d).count() == 13
    assert availability.station_readings_filtered(spark, d).count() == 7
    st = spark.read.parquet(f"{d}/stations.parquet").select("station_id")
    status = spark.read.parquet(f"{d}/station_status.parquet").select("station_id")
    counts = {r.join_type: r.rows for r in availability.join_type_counts(st, status, "station_id").collect()}
    assert counts == {"inner": 13, "left": 14, "right": 15, "full": 16, "semi": 5, "anti": 1}
    for how in ["inner", "left", "right", "full", "semi", "anti"]:
        assert st.join(status, "station_id", how).count() == counts[how]


def test_hour_labels_midnight_and_noon(spark, scratch):
    d = bike_tables(spark, scratch)
    parts = {r.time.hour: (r.hh12, r.hh24) for r in availability.calendar_parts(spark, d).collect()}
    assert parts[0] == ("12", "00") and parts[13] == ("01", "13") and parts[23] == ("11", "23")


def test_round_trips_fixture(spark, scratch):
    rows = [
        (1, 600, "2/22/2015 9:00", "Alder", 1, "2/22/2015 9:10", "Alder", 1, 11, "Customer", 95110),
        (2, 300, "2/22/2015 9:05", "Alder", 1, "2/22/2015 9:10", "Alder", 4, 12, "Customer", None),
        (3, 120, "2/22/2015 9:06", "Birch", 2, "2/22/2015 9:08", "Birch", 2, 13, "Customer", 95112),
        (4, 120, "2/22/2015 9:07", "Cedar", 3, "2/22/2015 9:09", "Cedar", 3, 14, "Customer", 94107),
        (5, 120, "2/22/2015 9:08", "Birch", 2, "2/22/2015 9:10", "Birch", 2, 15, "Subscriber", 95112),
        (6, 120, "2/22/2015 9:09", "Alder", 1, "2/22/2015 9:11", "Birch", 2, 16, "Customer", 95110),
        (7, 120, "2/22/2015 9:10", None, 1, "2/22/2015 9:12", None, 1, 17, "Customer", 95110),
    ]
    ddl = (
        "trip_id bigint, duration int, start_date string, start_station string, start_terminal int, "
        "end_date string, end_station string, end_terminal int, bike int, subscription string, zip_code int"
    )
    d = write_tables(spark, scratch, trips=spark.createDataFrame(rows, ddl))
    assert [tuple(r) for r in trips.top_round_trips(spark, d).collect()] == [("Alder", 2), ("Birch", 1), ("Cedar", 1)]
    assert [tuple(r) for r in trips.top_round_trips_sql(spark, d).collect()] == [("Alder", 2), ("Birch", 1), ("Cedar", 1)]
    assert [tuple(r) for r in trips.top_round_trips(spark, d, k=2).collect()] == [("Alder", 2), ("Birch", 1)]


def test_words_fixture(spark, scratch):
    lines = ["The dock, the BIKE; the dock.", "", "Won't go_2 Größe 서울 x²", "?!"]
    df = spark.createDataFrame(
        [("corpus/a.txt", i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"
    )
    d = write_tables(spark, scratch, corpus_lines=df)
    counts = {r.word: r["count"] for r in text.word_counts(spark, d).collect()}
    assert counts == {"the": 3, "dock": 2, "bike": 1, "go_2": 1, "größe": 1, "t": 1, "won": 1, "x²": 1, "서울": 1}
    assert [tuple(r) for r in text.top_words(spark, d).collect()] == [(3, "the"), (2, "dock"), (1, "bike")]


def test_unicode_case_rules(spark, scratch):
    # Made-up line exercising dotted capital I, final sigma and superscripts.
    df = spark.createDataFrame([("c/a.txt", 1, "İSTANBUL ΟΔΟΣ Ⅻ ½ e-bike 😀")], "path string, line_no bigint, line string")
    d = write_tables(spark, scratch, corpus_lines=df)
    words = {r.word for r in text.word_counts(spark, d).collect()}
    assert words == {"i̇stanbul", "οδος", "ⅻ", "½", "e", "bike"}


def test_text_round_trip_keeps_blank_but_not_empty_lines(spark, scratch):
    lines = ["a b", "", "   ", "\t", "x\ry", "서울 😀"]
    df = spark.createDataFrame([("c/a.txt", i, s) for i, s in enumerate(lines)], "path string, line_no bigint, line string")
    d = write_tables(spark, scratch, corpus_lines=df)
    got = sorted(r.line for r in text.text_roundtrip(spark, d).collect())
    assert got == sorted(["a b", "   ", "\t", "x\ry", "서울 😀"])
