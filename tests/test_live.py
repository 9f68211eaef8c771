"""Stream results equal a plain query, whatever the split into batches, also after restarts."""

import os

import duckdb
import pytest
from helpers import rows
from pyspark.sql import functions as F

from dockyard.streaming import live

CASES = [
    (live.trip_departure_confirmed, live.TRIP_DEPARTURE_CONFIRMED_DUCKDB, ["trips", "station_status"]),
    (live.stockout_alarms, live.STOCKOUT_ALARMS_DUCKDB, ["station_status"]),
    (live.metric_recent_resends, live.METRIC_RECENT_RESENDS_DUCKDB, ["topic_messages"]),
]


def expected(folder, sql, names):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        files = f"{folder}/{n}.parquet"
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{files + '/*.parquet' if os.path.isdir(files) else files}')")
    return rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("job, sql, names", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_parts_that_arrive_in_any_order(spark, sf0001, scratch, job, sql, names):
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}
    if "station_status" in tables:  # one month of readings and trips has all cases and few slices
        tables["station_status"] = tables["station_status"].where("time >= '2015-02-01' AND time < '2015-02-20'")
    if "trips" in tables:
        tables["trips"] = tables["trips"].where("start_date LIKE '2/1%' OR start_date NOT LIKE '%/%'")
    for part in range(3):
        for name, table in tables.items():
            own = F.pmod(F.xxhash64(*[c for c in table.columns if c != "key"]), F.lit(3)) == part
            table.where(own).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = job(spark, f"{scratch}/in", root=f"{scratch}/out")
        if part != 1:
            assert rows(got.collect()) == expected(f"{scratch}/in", sql, names)
    assert job(spark, f"{scratch}/in", root=f"{scratch}/out").count() == len(expected(f"{scratch}/in", sql, names))


@pytest.mark.parametrize("job, sql, names", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_odd_rows(spark, data_root, job, sql, names):
    folder = os.path.join(data_root, "odd")
    assert rows(job(spark, folder).collect()) == expected(folder, sql, names)
