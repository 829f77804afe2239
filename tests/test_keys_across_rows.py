"""Suffixing and identity clusters against brute-force Python versions."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rosterline.functions.text import make_username
from rosterline.operators import clusters, suffix
from rosterline.plans import table_jobs

ORDER = ["email", "first_name", "last_name", "drop_name", "line_no", "landed_at"]
KEEP = ["drop_name", "line_no", "landed_at"]


def _key(v):
    return (v is None, v if v is not None else "")


def brute_suffix(rows, stored):
    taken = set(stored)
    out = []
    for r in sorted(rows, key=lambda r: [_key(r["base"])] + [_key(r[c]) for c in ORDER]):
        name, n = r["base"], 2
        while name in taken:
            name = f"{r['base']}{n}"
            n += 1
        taken.add(name)
        out.append((r["drop_name"], r["line_no"], r["landed_at"], r["base"], name))
    return sorted(out, key=repr)


def brute_clusters(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    owner = {}
    for i, r in enumerate(rows):
        for key in ([("e", r["email"])] if r["email"] is not None else []) + (
            [("u", r["username"])] if r["username"] else []
        ):
            if key in owner:
                parent[find(i)] = find(owner[key])
            else:
                owner[key] = i
    groups = {}
    for i, r in enumerate(rows):
        linked = r["email"] is not None or bool(r["username"])
        groups.setdefault(find(i) if linked else ("alone", i), []).append(i)
    out = []
    for members in groups.values():
        rep = min((rows[i]["drop_name"], rows[i]["line_no"], rows[i]["landed_at"]) for i in members)
        for i in members:
            out.append((rows[i]["drop_name"], rows[i]["line_no"], rows[i]["landed_at"], *rep, len(members)))
    return sorted(out, key=repr)


T = dt.datetime(2025, 1, 1)
# Made-up names: bases that extend others by digits, stored names that are
# candidates of several bases, repeats, NULLs and the empty base.
TRICKY = [
    ("d1", 1, "Ann", None, "a@x"), ("d1", 2, "Ann", None, "b@x"), ("d1", 3, "Ann", None, "c@x"),
    ("d1", 4, "Ann2", None, "d@x"), ("d1", 5, "Ann2", None, "e@x"), ("d1", 6, "Ann1", None, None),
    ("d1", 7, "Ann12", None, "f@x"), ("d1", 8, None, None, None), ("d1", 9, None, None, None),
    ("d1", 9, None, None, None), ("d2", 1, "Bo", "", "g@x"), ("d2", 2, "Bo", "", "g@x"), ("d2", 3, "7", None, "h@x"),
]
STORED = ["ann", "ann3", "ann22", "bo_", "2", "ann12"]


@pytest.fixture(scope="module")
def tricky(spark):
    df = spark.createDataFrame(
        [(d, n, T, f, l, e) for d, n, f, l, e in TRICKY],
        "drop_name string, line_no bigint, landed_at timestamp_ntz, first_name string, last_name string, email string",
    )
    return df.withColumn("base", make_username("first_name", "last_name"))


def test_suffix_on_tricky_rows(spark, tricky):
    stored = spark.createDataFrame([(s,) for s in STORED], "username string")
    got = sorted(map(tuple, suffix.suffix_colliding_usernames(tricky, stored, ORDER, KEEP).collect()), key=repr)
    assert got == brute_suffix([r.asDict() for r in tricky.collect()], STORED)
    names = [g[4] for g in got]
    assert len(set(names)) == len(names) and not set(names) & set(STORED)


def test_clusters_on_tricky_rows(spark, tricky):
    rows = tricky.withColumnRenamed("base", "username")
    got = sorted(map(tuple, clusters.identity_clusters(rows).collect()), key=repr)
    assert got == brute_clusters([r.asDict() for r in rows.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suffix_and_clusters_on_tables(spark, scale):
    from tests.conftest import data_root

    base = os.path.join(data_root(), scale)
    people = table_jobs.person_rows(spark, base).withColumn("username", make_username("first_name", "last_name"))
    rows = [r.asDict() for r in people.collect()]
    stored = [u["username"] for u in pq.read_table(f"{base}/stored_users.parquet", columns=["username"]).to_pylist()]
    got = sorted(map(tuple, table_jobs.suffix_colliding_usernames(spark, base).collect()), key=repr)
    want = brute_suffix([{**r, "base": r["username"]} for r in rows], stored)
    assert got == want
    got_c = sorted(map(tuple, table_jobs.identity_clusters(spark, base).collect()), key=repr)
    assert got_c == brute_clusters(rows)


def test_short_chains_take_no_rounds_over_the_cluster(spark):
    # Made-up people: each shares a username with the one before and an email with the next.
    people = [("d", i, f"m{i // 2}", f"u{(i + 1) // 2}") for i in range(40)]
    rows = spark.createDataFrame(people, "drop_name string, line_no bigint, email string, username string")
    spark.sparkContext.setJobGroup("chain", "chain")
    try:
        found = clusters.identity_clusters(rows.selectExpr("*", "timestamp_ntz'2026-01-01' AS landed_at")).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.rep_line_no, r.cluster_rows) for r in found} == {(0, 40)} and len(found) == 40
    assert len(jobs) < 40, len(jobs)
