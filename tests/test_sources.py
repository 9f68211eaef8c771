"""File readers and generated sources."""

import json
import os
import time

from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.plans import sampling
from dockyard.sources import files


def test_positional_csv_files_permissive(spark, scratch):
    path = os.path.join(scratch, "status.csv")
    with open(path, "w") as f:
        f.write("station_id,bikes_available,docks_available,time\n1,nil,3,2015-02-22 01:00:00\n2,007\n"
                "3,4,5,2015-02-22 01:00:00,extra\n")
    got = sorted(tuple(r) for r in files.read_positional_csv(spark, path, schemas.STATUS).collect()
                 if r.station_id is not None)
    assert [g[:3] for g in got] == [(1, None, 3), (2, 7, None), (3, 4, 5)]
    assert files.read_positional_csv(spark, path, schemas.STATUS).count() == 4


def test_id_range_hit_rate_near_pi(spark):
    ids = files.id_range(spark, 100_000, 2)
    assert ids.rdd.getNumPartitions() == 2
    pts = sampling.uniform_points(ids, "id")
    est = sampling.hit_rate_frame(pts, sampling.unit_disc(F.col("x"), F.col("y")), 4.0).first()
    assert est.n == 200_000 and abs(est.estimate - 3.14159) < 0.02
