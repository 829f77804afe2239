"""Jobs whose results depend on a run time or a cut-off, checked directly."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterline.operators import freshness, merge
from rosterline.plans import load_jobs, table_jobs

RUN = dt.datetime(2026, 1, 12, 6, 0, 0)


@pytest.fixture(scope="module")
def base():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.01")


def _stored(base):
    return pq.read_table(f"{base}/stored_users.parquet").to_pylist()


def test_spec_validation_counts(spark, base):
    stored = _stored(base)
    got = {(r.column_name, r.rule): (r.rows_checked, r.rows_failed, r.passed)
           for r in table_jobs.spec_validation(spark, base).collect()}
    specs = [r for r in pq.read_table(f"{base}/table_specs.parquet").to_pylist() if r["table_name"] == "users"]
    want = {}
    for s in specs:
        c = s["column_name"]
        values = [u[c] for u in stored]
        if s["required"]:
            n = sum(v is None for v in values)
            want[(c, "required")] = (len(stored), n, n == 0)
        if s["max_length"] is not None:
            n = sum(v is not None and len(v.rstrip(" ")) > s["max_length"] for v in values)
            want[(c, "max_length")] = (len(stored), n, n == 0)
        if s["unique_key"]:
            counts = Counter(v for v in values if v is not None)
            n = sum(1 for v in values if v is not None and counts[v] > 1)
            want[(c, "unique")] = (len(stored), n, n == 0)
    assert got == want


def test_preview_rows_order(spark, base):
    rows = table_jobs.preview_rows(spark, base, RUN, n=20, show=False).collect()
    everything = table_jobs.transform_users(spark, base, RUN).collect()

    def key(r):
        return [(v is None, v or "") for v in (r.username, r.email, r.first_name, r.last_name)]

    assert [key(r) for r in rows] == sorted(key(r) for r in everything)[:20]


def test_filter_since_date_and_freshness(spark, base):
    stored = _stored(base)
    cut = dt.datetime(2024, 6, 1)
    got = table_jobs.filter_since_date(spark, base, as_of=cut).count()
    assert got == sum(u["created_at"] is not None and u["created_at"] >= cut for u in stored)
    users = spark.read.parquet(f"{base}/stored_users.parquet")
    assert freshness.has_data(users, dt.date(2024, 12, 31)).first().has_data == 1
    assert freshness.has_data(users, dt.date(2025, 1, 1)).first().has_data == 0
    with pytest.raises(Exception):
        freshness.has_data(users, dt.date(2025, 1, 1), fail=True).collect()


def test_apply_defaults_fills_only_omitted_columns(spark):
    df = spark.createDataFrame([("a", None), ("b", "ops")], "username string, owner string")
    got = merge.apply_defaults(df, RUN).orderBy("username").collect()
    assert [(r.owner, r.sensitivity_level, r.retention_period, r.created_at) for r in got] == [
        (None, "low", "1 year", RUN), ("ops", "low", "1 year", RUN)]


def test_seed_default_users_on_the_tables(spark, base, scratch):
    seeds = pq.read_table(f"{base}/initial_accounts.parquet").to_pylist()
    stored = _stored(base)
    users = {u["username"] for u in stored}
    emails = {u["email"] for u in stored}
    expected_new = []
    for set_name in ("init_a", "init_b"):
        rows = [s for s in seeds if s["set_name"] == set_name and s["username"] not in users]
        kept = {}
        for s in sorted(rows, key=lambda s: (s["email"], s["first_name"] or "", s["last_name"] or "")):
            kept.setdefault(s["username"], s)
        mails = Counter(s["email"] for s in kept.values())
        if any(s["email"] in emails or mails[s["email"]] > 1 for s in kept.values()):
            break
        for name in sorted(kept):
            expected_new.append(name)
            users.add(name)
            emails.add(kept[name]["email"])
    got = load_jobs.seed_default_users(spark, base, RUN, work_dir=scratch)
    new = sorted(r.username for r in got.collect() if r.created_at == RUN)
    assert new == sorted(expected_new)
    assert got.count() == len(stored) + len(expected_new)


def test_cut_to_limits_only_cuts_trailing_spaces(spark):
    df = spark.createDataFrame([("a" * 50 + "   ",), ("b" * 51,), ("c",), (None,)], "username string")
    got = [r.username for r in merge.cut_to_limits(df).collect()]
    assert got == ["a" * 50, "b" * 51, "c", None]
