"""The landing-area CSV reader against a character-by-character reader."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from rosterline.sources import landing
from tests.csv_by_hand import parse_file, scan_rows

T0 = dt.datetime(2025, 1, 1)

# Made-up drops covering the CSV rules: BOM, CRLF, quoting, stray quotes,
# short and long records, blank lines, a header-only and an empty file.
ODD_FILES = {
    "a.csv": "﻿first_name, Last_Name ,EMAIL\r\nJan,Novák,jan@x.test\r\n\r\n\"Ann, \"\"A\"\"\" ,Holý,\"\"\r\n",
    "b.CSV": 'id,first_name,last_name,email,gender,country\n1,Eva,"multi\nline",e@x.test,F\n2,O"Neil,Z,,M,CZ,extra\n3,,NA, ,x,y',
    "c.csv": "first_name,last_name,email\n",
    "d.csv": "",
    "e.csv": 'email,first_name\n"unclosed,x\nmore',
    "f.csv.part": "first_name\nX\n",
    "g.csv": "First_Name,Nickname,email,last_name\nA,B,c@x.test,D\n",
}


@pytest.fixture(scope="module")
def odd_files(spark):
    rows = [(name, T0, T0, text) for name, text in ODD_FILES.items()]
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


def _sorted(rows):
    return sorted(rows, key=lambda r: (r["file_name"], r["record_no"]))


def test_csv_scan_matches_hand_reader_on_odd_files(odd_files):
    area = landing.landing_area(odd_files)
    got = _sorted([r.asDict() for r in landing.csv_scan(area).collect()])
    want = []
    for name, text in ODD_FILES.items():
        if name.lower().endswith(".csv"):
            want += scan_rows(name, text)
    assert got == _sorted(want)


def test_odd_file_values(odd_files):
    rows = {(r.file_name, r.record_no): r for r in landing.csv_scan(landing.landing_area(odd_files)).collect()}
    assert rows[("a.csv", 2)].first_name == 'Ann, "A"'
    assert rows[("a.csv", 2)].email == ""
    assert rows[("b.CSV", 1)].last_name == "multi\nline"
    assert rows[("b.CSV", 2)].first_name == 'O"Neil' and rows[("b.CSV", 2)].email is None
    assert rows[("b.CSV", 3)].first_name is None and rows[("b.CSV", 3)].last_name == "NA"
    assert rows[("b.CSV", 3)].email == " " and rows[("b.CSV", 3)].country == "y"
    assert ("c.csv", 1) not in rows


def test_bad_records_and_drift(odd_files):
    area = landing.landing_area(odd_files)
    bad = {(r.file_name, r.record_no): (r.fields, r.expected, r.raw) for r in landing.csv_scan_bad_records(area).collect()}
    assert bad[("b.CSV", 1)] == (5, 6, '1,Eva,"multi\nline",e@x.test,F')
    assert bad[("b.CSV", 2)] == (7, 6, '2,O"Neil,Z,,M,CZ,extra')
    assert ("b.CSV", 3) not in bad
    drift = {r.file_name: r for r in landing.csv_header_drift(area).collect()}
    assert drift["a.csv"].header_columns == ["first_name", "last_name", "email"]
    assert drift["d.csv"].header_columns == [] and drift["d.csv"].records == 0
    assert drift["e.csv"].missing_required == ["last_name"]
    assert drift["b.CSV"].unknown == []
    assert drift["g.csv"].unknown == ["nickname"] and drift["g.csv"].missing_required == []
    assert "f.csv.part" not in drift


def test_csv_scan_matches_hand_reader_on_landed_files(spark, sf01):
    table = pq.read_table(f"{sf01}/drop_files.parquet").to_pylist()
    latest = {}
    for r in table:
        if r["file_name"].lower().endswith(".csv"):
            if r["file_name"] not in latest or r["landed_at"] > latest[r["file_name"]]["landed_at"]:
                latest[r["file_name"]] = r
    want = []
    for name, r in latest.items():
        want += scan_rows(name, r["content"])
    files = spark.read.parquet(f"{sf01}/drop_files.parquet")
    got = [r.asDict() for r in landing.csv_scan(landing.landing_area(files)).collect()]
    assert len(got) == len(want)
    assert _sorted(got) == _sorted(want)


def test_bad_record_counts_match_hand_reader(spark, sf01):
    files = landing.landing_area(spark.read.parquet(f"{sf01}/drop_files.parquet"))
    got = landing.csv_scan_bad_records(files).count()
    want = 0
    for r in files.collect():
        header, recs = parse_file(r.content)
        want += sum(1 for _, _, v in recs if len(v) != len(header))
    assert got == want


def test_archive_manifest_checksum(odd_files):
    import hashlib

    got = {r.source_name: r for r in landing.archive_manifest(landing.landing_area(odd_files), dt.datetime(2025, 3, 4, 5, 6, 7)).collect()}
    assert got["b.CSV"].archive_name == "archive/b_20250304_050607.csv"
    assert got["a.csv"].sha256 == hashlib.sha256(ODD_FILES["a.csv"].encode()).hexdigest()
    assert got["a.csv"].length == len(ODD_FILES["a.csv"].encode())
