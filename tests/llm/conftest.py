import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def small(data_root):
    """Folder of the smallest tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small):
    con = duckdb.connect()
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small}/{f}')")
    return con
