"""Empty stations on small invented readings."""

import datetime as dt

from helpers import write_tables

from dockyard.plans import stockouts

STATUS = "station_id int, bikes_available int, docks_available int, time timestamp"


def at(day, hour, minute=0):
    return dt.datetime(2015, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_long_silence_counts_in_every_hour_of_day(spark, scratch):
    status = [(1, 0, 9, at(1, 10, 30)), (1, 0, 9, at(1, 10, 30)), (1, 5, 4, at(3, 11)), (1, 5, 4, at(3, 12)), (2, 0, 1, at(1, 1)), (None, 0, 0, at(1, 1))]
    trips = [(1, 1, "1/3/2015 11:00"), (2, 1, "1/3/2015 11:59"), (2, 1, "1/3/2015 11:59"), (3, 1, "1/3/2015 12:00"), (4, 1, "1/2/2015 9:00"), (5, 1, "soon"), (6, None, "1/3/2015 11:00")]
    tables = {
        "station_status": spark.createDataFrame(status, STATUS),
        "trips": spark.createDataFrame(trips, "trip_id int, start_terminal int, start_date string"),
    }
    got = {r.hour: tuple(r)[2:] for r in stockouts.lost_departures(spark, write_tables(spark, scratch, **tables)).collect()}
    assert sorted(got) == list(range(24))
    assert got[10] == (2.5, 0, 0, None) and got[9] == (2, 0, 0, None)
    assert got[11] == (2, 1, 2, 4)


def test_nearest_station_with_bikes(spark, scratch):
    places = [(1, 0.5, 0.0), (2, 0.5, 1.0), (3, 0.5, -1.0), (4, 0.5, 0.1), (5, 0.0, 0.0), (6, None, 1.0), (7, 0.5, 0.01)]
    # 4 is near but empty, 5 and 6 have no position, 7 reports too late; 2 and 3 are equally near.
    status = [(1, 2, 0, at(1, 5)), (1, 0, 2, at(9, 5)), (1, 0, 2, at(9, 6)), (2, 3, 0, at(1, 1)), (3, 4, 0, at(9, 5)), (4, 0, 1, at(9, 4)),
              (5, 9, 0, at(1, 1)), (6, 1, 0, at(1, 1)), (6, 0, 0, at(9, 7)), (7, 8, 0, at(9, 5, 1)), (8, 0, 1, at(1, 1))]
    tables = {
        "station_status": spark.createDataFrame(status, STATUS),
        "stations": spark.createDataFrame(places, "station_id int, lat double, long double"),
    }
    got = {(r.station_id, r.start_time.day): (r.alternative, r.bikes) for r in stockouts.stockout_alternatives(spark, write_tables(spark, scratch, **tables)).collect()}
    assert got == {(1, 9): (2, 3), (4, 9): (1, 2), (6, 9): (None, None)}


def test_no_readings(spark, scratch):
    tables = {
        "station_status": spark.createDataFrame([], STATUS),
        "stations": spark.createDataFrame([(1, 0.5, 0.5)], "station_id int, lat double, long double"),
        "trips": spark.createDataFrame([], "trip_id int, start_terminal int, start_date string"),
    }
    folder = write_tables(spark, scratch, **tables)
    assert stockouts.stockout_alternatives(spark, folder).count() == stockouts.lost_departures(spark, folder).count() == 0
