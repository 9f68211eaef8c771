"""Landed CSV parsing, strict ingestion, history merge and the report, against plain Python."""

import collections
import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from helpers import rows
from dockyard import schemas
from dockyard.sources import landing as parse
from dockyard.sources import tables

INT = re.compile(r"[+-]?[0-9]+")
UINT = re.compile(r"[0-9]+")
DBL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?")


def to_int(x, pattern=INT):
    if x is None or not pattern.fullmatch(x):
        return None
    v = int(x)
    return v if -(2**31) <= v < 2**31 else None


def to_double(x):
    return float(x) if x is not None and DBL.fullmatch(x) else None


def to_ts(x):
    m = TS.fullmatch(x) if x is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int(round(float("0" + frac) * 1_000_000)) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    except ValueError:
        return None


def fields(line, width):
    vals = next(csv.reader(io.StringIO(line))) if line else []
    vals = [None if v == "" else v for v in vals]
    return (vals + [None] * width)[:width]


def typed(vals, schema):
    out = []
    for v, f in zip(vals, schema.fields):
        t = f.dataType.simpleString()
        out.append(to_int(v) if t == "int" else to_int(v) if t == "bigint" else to_double(v) if t == "double"
                   else to_ts(v) if t == "timestamp" else v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def landed(folder, dataset):
    out = []
    for r in pq.read_table(os.path.join(folder, "csv_lines.parquet")).to_pylist():
        if not r["path"].startswith(parse.PREFIXES[dataset]):
            continue
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line.strip() == "":
            continue
        out.append((r["path"], r["line_no"], line))
    return out


@pytest.mark.parametrize("dataset", ["stations", "status", "trips", "weather"])
def test_positional_parsing_matches_python_csv(spark, folder, dataset):
    schema = schemas.DATASETS[dataset]
    exp = [(p, n) + typed(fields(line, len(schema.fields)), schema) for p, n, line in landed(folder, dataset)]
    got = parse.landed_dataset(tables.csv_lines(spark, folder), dataset).collect()
    assert rows(got) == rows(exp)


def strict_expected(folder):
    out = []
    for p, n, line in landed(folder, "status"):
        unquoted = re.sub(r'"(?:[^"]|"")*"', "", line)
        f = fields(line, 4)
        if f[0] == "station_id":
            continue
        vals = (to_int(f[0], UINT), to_int(f[1], UINT), to_int(f[2], UINT), to_ts(f[3]))
        ok = unquoted.count(",") == 3 and all(v is not None for v in vals)
        out.append((p, n) + (vals if ok else (None, None, None, None)) + (ok,))
    return out
