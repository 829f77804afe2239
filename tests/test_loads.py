"""Loads, merges and table publishing against brute-force Python versions."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline.functions.text import make_username
from rosterline.operators import ids, merge
from rosterline.plans import load_jobs, loads
from rosterline.sources import landing
from rosterline.tables.store import VersionedTable

RUN = dt.datetime(2026, 1, 12, 6, 0, 0)
USER_COLS = ["id", "username", "email", "first_name", "last_name", "created_at", "updated_at", "owner",
             "sensitivity_level", "retention_period"]


def _nk(v):
    return (v is None, v if v is not None else "")


def _rows(df):
    return sorted((tuple(r) for r in df.select(*USER_COLS).collect()), key=repr)


def _stored(base):
    return pq.read_table(f"{base}/stored_users.parquet").to_pylist()


def _people(spark, base):
    df = spark.read.parquet(f"{base}/person_rows.parquet").withColumn("username", make_username("first_name", "last_name"))
    return [r.asDict() for r in df.collect()]


def _user(id_, u, e, f, l, run=RUN):
    return (id_, u, e, f, l, run, run, "data_team", "low", "1 year")


@pytest.fixture(scope="module")
def sf01_base():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.01")


def test_load_clean_rows_matches_brute_force(spark, sf01_base, scratch):
    stored = _stored(sf01_base)
    people = _people(spark, sf01_base)
    su = {s["username"] for s in stored}
    se = {s["email"] for s in stored}
    from collections import Counter

    cu = Counter(p["username"] for p in people if p["username"] is not None)
    ce = Counter(p["email"] for p in people if p["email"] is not None)

    def ln(v):
        return len(v.rstrip(" ")) if v is not None else 0

    valid = [
        p for p in people
        if p["email"] is not None and p["username"] is not None and ln(p["username"]) <= 50 and ln(p["email"]) <= 100
        and ln(p["first_name"]) <= 50 and ln(p["last_name"]) <= 50 and cu[p["username"]] == 1 and ce[p["email"]] == 1
        and p["username"] not in su and p["email"] not in se
    ]
    valid.sort(key=lambda p: (_nk(p["username"]), _nk(p["email"]), _nk(p["first_name"]), _nk(p["last_name"])))
    start = max(s["id"] for s in stored)

    def cut(v, n):
        return v[:n] if v is not None and len(v) > n else v

    want = [tuple(s[c] for c in USER_COLS) for s in stored] + [
        _user(start + i + 1, cut(p["username"], 50), cut(p["email"], 100), cut(p["first_name"], 50),
              cut(p["last_name"], 50))
        for i, p in enumerate(valid)
    ]
    got = _rows(load_jobs.load_clean_rows(spark, sf01_base, RUN, work_dir=scratch))
    assert got == sorted(want, key=repr)
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == len(people) - len(valid)


def test_update_with_touch_matches_brute_force(spark, sf01_base, scratch):
    stored = {s["username"]: dict(s) for s in _stored(sf01_base)}
    updates = sorted(pq.read_table(f"{sf01_base}/profile_updates.parquet").to_pylist(),
                     key=lambda u: (u["requested_at"], u["update_id"]))
    for u in updates:
        s = stored.get(u["username"])
        if s is None:
            continue
        for c in merge.UPDATABLE:
            if u[c] is not None:
                s[c] = u[c]
        s["updated_at"] = RUN
    want = sorted((tuple(s[c] for c in USER_COLS) for s in stored.values()), key=repr)
    assert _rows(load_jobs.update_with_touch(spark, sf01_base, RUN, work_dir=scratch)) == want


def test_upsert_users_matches_brute_force(spark, sf01_base, scratch):
    stored = {s["username"]: dict(s) for s in _stored(sf01_base)}
    start = max(s["id"] for s in stored.values())
    first = {}
    for p in _people(spark, sf01_base):
        k = (_nk(p["email"]), _nk(p["first_name"]), _nk(p["last_name"]))
        if p["username"] not in first or k < first[p["username"]][0]:
            first[p["username"]] = (k, p)
    new = []
    for u, (_, p) in first.items():
        if u in stored:
            s = stored[u]
            for c in ["email", "first_name", "last_name"]:
                if p[c] is not None:
                    s[c] = p[c]
            s["updated_at"] = RUN
        else:
            new.append(p)
    new.sort(key=lambda p: p["username"])
    rows = [tuple(s[c] for c in USER_COLS) for s in stored.values()]
    rows += [_user(start + i + 1, p["username"], p["email"], p["first_name"], p["last_name"]) for i, p in enumerate(new)]
    assert _rows(load_jobs.upsert_users(spark, sf01_base, RUN, work_dir=scratch)) == sorted(rows, key=repr)


# People, emails and CSV drops below are made up for the tests.
BATCH_SCHEMA = "first_name string, last_name string, email string"


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA).withColumn("username", make_username("first_name", "last_name"))


def _users(spark, rows):
    return spark.createDataFrame(
        [_user(*r, run=dt.datetime(2024, 1, 1)) for r in rows],
        "id bigint, username string, email string, first_name string, last_name string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, owner string, sensitivity_level string, retention_period string",
    )


def test_insert_if_absent_skips_taken_and_is_idempotent(spark, scratch):
    users = _users(spark, [(5, "jan_novak", "jan@x", "Jan", "Novák")])
    batch = _batch(spark, [("Jan", "Novák", "other@x"), ("Eva", "Malá", "eva@x"), ("Eva", "Malá", "eva2@x"),
                           ("Ota", "Bílý", "ota@x")])
    table = VersionedTable(spark, f"{scratch}/users")
    table.create(users)
    table.append(merge.insert_if_absent(batch, table.read(), RUN))
    got = {r.username: (r.id, r.email) for r in table.read().collect()}
    assert got == {"jan_novak": (5, "jan@x"), "eva_mala": (6, "eva2@x"), "ota_bily": (7, "ota@x")}
    again = merge.insert_if_absent(batch, table.read(), RUN)
    assert again.count() == 0


def test_insert_if_absent_fails_whole_on_email_clash(spark):
    users = _users(spark, [(1, "a_b", "shared@x", "A", "B")])
    batch = _batch(spark, [("C", "D", "shared@x"), ("E", "F", "e@x")])
    with pytest.raises(merge.BatchRejected):
        merge.insert_if_absent(batch, users, RUN)


def test_seed_accounts_sets_in_order(spark):
    users = _users(spark, [(1, "svc", "svc@x", "S", "V")])
    seeds = spark.createDataFrame(
        [("svc", "svc@x", "S", "V", "a"), ("qa", "qa@x", "Q", "A", "a"), ("qa", "qa@x", "Q", "A", "a"),
         ("demo", "demo@x", "D", "E", "b"), ("clash", "qa@x", "C", "L", "b"), ("late", "late@x", "L", "A", "c")],
        "username string, email string, first_name string, last_name string, set_name string",
    )
    out = merge.seed_accounts(users, seeds, RUN, set_order=("a", "b", "c"))
    assert sorted((r.id, r.username) for r in out.collect()) == [(1, "svc"), (2, "qa")]


def test_number_rows_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    want = None
    for parts in (1, 3, 17):
        got = sorted(
            (r.k, r.n) for r in ids.number_rows(df.repartition(parts), [F.col("k")], start=10, name="n", partitions=parts).collect()
        )
        assert [n for _, n in got] == list(range(10, 5010))
        want = want or got
        assert got == want


def test_versioned_table_keeps_old_version_on_failed_write(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.create(spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([(1,)], "x int").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        table.append(bad)
    assert [r.x for r in table.read().collect()] == [1]
    table.replace(table.read().select((F.col("x") + 1).alias("x")))
    assert [r.x for r in table.read().collect()] == [2]


LANDED = dt.datetime(2025, 3, 1, 8, 0, 0)


def _landing(spark, files):
    rows = [(name, LANDED + dt.timedelta(hours=i), LANDED, text) for i, (name, text) in enumerate(files)]
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


def test_daily_load_publishes_checks_and_archives(spark, scratch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "svc", "svc@x", "S", "V")]))
    files = _landing(spark, [("a.csv", "first_name,last_name,email\nJan,Novák,jan@x\n"),
                             ("b.CSV", "﻿email,first_name,last_name\r\neva@x,Eva,Malá  \r\n"),
                             ("c.csv.part", "first_name,last_name,email\nX,Y,z@x\n")])
    result = loads.daily_user_load(spark, files, users, RUN, f"{scratch}/audit", f"{scratch}/archive")
    assert result.status == "success"
    got = sorted((r.id, r.username, r.email, r.last_name) for r in users.read().collect())
    assert got == [(1, "svc", "svc@x", "V"), (2, "eva_mala_", "eva@x", "Malá  "), (3, "jan_novak", "jan@x", "Novák")]
    steps = [(r.task_id, r.status, r.records_processed) for r in result.metrics.orderBy("id").collect()]
    assert steps == [("check_input", "success", 2), ("read_input", "success", 2), ("transform", "success", 2),
                     ("validate", "success", 2), ("load", "success", 2), ("check_freshness", "success", 1),
                     ("archive_input", "success", 2)]
    archive = spark.read.parquet(f"{scratch}/archive")
    assert sorted(r.archive_name for r in archive.collect()) == ["archive/a_20260112_060000.csv", "archive/b_20260112_060000.csv"]
    quality = spark.read.parquet(f"{scratch}/audit/data_quality_results")
    assert quality.where(~F.col("passed")).count() == 0


def test_daily_load_rejects_whole_batch_and_logs(spark, scratch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "svc", "svc@x", "S", "V")]))
    files = _landing(spark, [("a.csv", "first_name,last_name,email\nJan,Novák,jan@x\nEva,Malá,jan@x\n")])
    result = loads.daily_user_load(spark, files, users, RUN, f"{scratch}/audit", f"{scratch}/archive",
                                   raise_on_failure=False)
    assert result.status == "failed"
    assert [r.username for r in users.read().collect()] == ["svc"]
    steps = [(r.task_id, r.status) for r in spark.read.parquet(f"{scratch}/audit/etl_metrics").orderBy("id").collect()]
    assert steps[-1] == ("validate", "failed") and len(steps) == 4
    failed = {r.check_name for r in spark.read.parquet(f"{scratch}/audit/data_quality_results").where(~F.col("passed")).collect()}
    assert "unique_email" in failed


def test_daily_load_skip_conflicts_drops_taken_usernames(spark, scratch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "jan_novak", "old@x", "Jan", "Novák")]))
    files = _landing(spark, [("a.csv", "first_name,last_name,email\nJan,Novák,jan@x\nEva,Malá,eva@x\nEva,Malá,eva2@x\n")])
    result = loads.daily_user_load(spark, files, users, RUN, f"{scratch}/audit", f"{scratch}/archive",
                                   skip_username_conflicts=True)
    assert result.status == "success"
    assert sorted((r.id, r.username, r.email) for r in users.read().collect()) == [
        (1, "jan_novak", "old@x"), (2, "eva_mala", "eva2@x")]
    skipped = [r.records_processed for r in result.metrics.collect() if r.task_id == "skip_username_conflicts"]
    assert skipped == [2]


def _counted(spark, df):
    """``df`` with usernames that count in the accumulator how often one is derived."""
    derived = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def same(name):
        derived.add(1)
        return name

    return df.withColumn("username", same("username")), derived


def test_clean_load_derives_usernames_once(spark, scratch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "svc", "svc@x", "S", "V")]))
    rows = spark.range(50).selectExpr("concat('u', id) username", "concat(id, '@x') email", "'A' first_name", "'B' last_name")
    batch, derived = _counted(spark, rows)
    assert loads.load_clean_rows(spark, batch, users, RUN, f"{scratch}/quarantine").count() == 51
    assert derived.value == 50


def test_daily_load_derives_usernames_once(spark, scratch, monkeypatch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "svc", "svc@x", "S", "V")]))
    files = _landing(spark, [("a.csv", "first_name,last_name,email\nJan,Novák,jan@x\nEva,Malá,eva@x\n")])
    transform, counts = loads.transform_users, []

    def counted(records, run_ts):
        rows, derived = _counted(spark, transform(records, run_ts))
        counts.append(derived)
        return rows

    monkeypatch.setattr(loads, "transform_users", counted)
    result = loads.daily_user_load(spark, files, users, RUN, f"{scratch}/audit", f"{scratch}/archive",
                                   skip_username_conflicts=True)
    assert result.status == "success"
    assert [c.value for c in counts] == [2]


def test_daily_load_fails_without_input(spark, scratch):
    users = VersionedTable(spark, f"{scratch}/users")
    users.create(_users(spark, [(1, "svc", "svc@x", "S", "V")]))
    files = _landing(spark, [("a.csv.part", "first_name\nX\n")])
    with pytest.raises(RuntimeError):
        loads.daily_user_load(spark, files, users, RUN, f"{scratch}/audit", f"{scratch}/archive")
    steps = [(r.task_id, r.status) for r in spark.read.parquet(f"{scratch}/audit/etl_metrics").collect()]
    assert steps == [("check_input", "failed")]


def test_resolve_arguments_order():
    env = {"INPUT_PATH": "/env/in", "OUTPUT_TABLE": "env_table"}
    assert loads.resolve_arguments(["/arg/in"], env) == ("/arg/in", "env_table")
    assert loads.resolve_arguments([], env) == ("/env/in", "env_table")
    assert loads.resolve_arguments([], {}) == (loads.DEFAULT_INPUT, loads.DEFAULT_TABLE)
