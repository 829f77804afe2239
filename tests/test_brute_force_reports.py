"""Reports without a SQL statement, checked against direct Python versions."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterline.plans import table_jobs
from tests.csv_by_hand import parse_file

# Python's str.isspace() is exactly the White_Space property plus U+001C..U+001F.


def _ws_kinds(v):
    kinds = set()
    if v and v[0].isspace():
        kinds.add("leading")
    if v and v[-1].isspace():
        kinds.add("trailing")
    if any(a.isspace() and b.isspace() for a, b in zip(v, v[1:])):
        kinds.add("repeated")
    if any(c.isspace() and c != " " for c in v):
        kinds.add("other_space")
    return kinds


def _base(scale):
    from tests.conftest import data_root

    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whitespace_anomalies(spark, scale):
    base = _base(scale)
    want = Counter()
    for r in pq.read_table(f"{base}/person_rows.parquet", columns=["first_name", "last_name"]).to_pylist():
        for c in ("first_name", "last_name"):
            if r[c] is not None:
                for k in _ws_kinds(r[c]):
                    want[(c, k)] += 1
    got = {(r.column_name, r.kind): r.rows for r in table_jobs.whitespace_anomalies(spark, base).collect()}
    assert got == dict(want)


def _landing_area(base):
    latest = {}
    for r in pq.read_table(f"{base}/drop_files.parquet").to_pylist():
        if r["file_name"].lower().endswith(".csv"):
            if r["file_name"] not in latest or r["landed_at"] > latest[r["file_name"]]["landed_at"]:
                latest[r["file_name"]] = r
    return latest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_drift(spark, scale):
    base = _base(scale)
    known = ["id", "first_name", "last_name", "email", "phone", "address", "gender", "country"]
    want = {}
    for name, r in _landing_area(base).items():
        header, recs = parse_file(r["content"])
        want[name] = (header, [c for c in ["first_name", "last_name", "email"] if c not in header],
                      [h for h in header if h not in known], len(recs))
    got = {r.file_name: (r.header_columns, r.missing_required, r.unknown, r.records)
           for r in table_jobs.csv_header_drift(spark, base).collect()}
    assert got == want


def _first_landings(base):
    first = {}
    for r in pq.read_table(f"{base}/drop_files.parquet").to_pylist():
        if r["file_name"].lower().endswith(".csv"):
            if r["file_name"] not in first or r["landed_at"] < first[r["file_name"]]["landed_at"]:
                first[r["file_name"]] = r
    return first
