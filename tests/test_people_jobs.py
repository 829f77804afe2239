"""Jobs over the history of people and users against plain Python versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterline.functions.text import make_username
from rosterline.operators import near_keys, people, retention
from rosterline.operators.history import user_versions
from rosterline.operators.merge import UPDATABLE, update_with_touch
from rosterline.plans import table_jobs

RUN = dt.datetime(2026, 1, 12, 6)


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def rows(df):
    return [r.asDict() for r in df.collect()]


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def test_keys_one_apart(spark):
    keys = ["", "a", "b", "aa", "ab", "ba", "aab", "aba", "abc", "acb", "abcd", "šimon", "simon", "simo", "😀a", "😀", "aaaa", "aaa"]
    left, right = (spark.createDataFrame([(k,) for k in keys], f"{c} string") for c in "lr")
    found = sorted(map(tuple, near_keys.one_apart(left, "l", right, "r").collect()))
    assert found == sorted((a, b) for a in keys for b in keys if one_apart(a, b))


def test_forms_of_keys_are_not_broadcast(spark, capsys):
    left, right = (spark.sql(f"SELECT string(id) AS {c} FROM range(100)") for c in "lr")  # known to be small
    near_keys.one_apart(left, "l", right, "r").explain()
    assert "Broadcast" not in capsys.readouterr().out


def versions_by_hand(users, updates):
    found = {}
    requests = {}
    for u in updates:
        requests.setdefault(u["username"], {})[u["update_id"]] = u
    for user in users:
        values = {c: user[c] for c in UPDATABLE}
        versions, moments = [[dict(values), None, None]], {}
        for u in requests.get(user["username"], {}).values():
            moments.setdefault(u["requested_at"], []).append(u)
        for moment in sorted(moments):
            for u in sorted(moments[moment], key=lambda u: u["update_id"]):
                values.update({c: u[c] for c in UPDATABLE if u[c] is not None})
            if values != versions[-1][0]:
                versions[-1][2] = moment
                versions.append([dict(values), moment, None])
        for number, (kept, start, end) in enumerate(versions, 1):
            found[user["id"], number] = (user["username"], *kept.values(), start, end)
    return found


def test_versions_follow_the_requests(spark, base):
    users, updates = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("stored_users", "profile_updates"))
    found = user_versions(users, updates)
    columns = ["username", *UPDATABLE, "valid_from", "valid_to"]
    by_key = {(r["id"], r["version"]): tuple(r[c] for c in columns) for r in found.collect()}
    assert by_key == versions_by_hand(rows(users), rows(updates))
    assert len(by_key) > users.count()
    last = found.where("valid_to IS NULL").select("id", *UPDATABLE)
    after = update_with_touch(users, updates, RUN).select("id", *UPDATABLE)
    assert last.exceptAll(after).isEmpty() and after.exceptAll(last).isEmpty()


def test_periods_by_the_calendar(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    cases = [
        ("2023-01-31 10:00", "1 month", "2023-02-28 10:00"),
        ("2024-02-29 00:00", " 1  YEAR ", "2025-02-28 00:00"),
        ("2024-02-28 23:59", "2 Days", "2024-03-01 23:59"),
        ("2024-01-01 00:00", "0 days", "2024-01-01 00:00"),
        ("2024-01-01 00:00", "99999999999999999999 years", None),
        *[("2024-01-01 00:00", text, None) for text in (None, "", "1year", "-1 year", "1.5 years", "one year", "1 week", "٣ days")],
    ]
    table = spark.createDataFrame([(day(a), p) for a, p, _ in cases], "start timestamp_ntz, period string")
    found = [r[0] for r in table.select(retention.expired_at(F.col("start"), F.col("period"))).collect()]
    assert found == [e and day(e) for _, _, e in cases]


def test_freshness_is_recorded(spark, base, scratch):
    for year, flag, status in ((2024, 1, "success"), (2035, 0, "failed")):
        work = f"{scratch}/{year}"
        found = table_jobs.validate_imported_data(spark, base, dt.datetime(year, 7, 1), RUN, work).collect()
        assert [tuple(r) for r in found] == [(flag,)]
        assert [r["status"] for r in spark.read.parquet(f"{work}/audit/etl_metrics").collect()] == [status]
        quality = spark.read.parquet(f"{work}/audit/data_quality_results").collect()
        assert [(r["check_name"], r["passed"]) for r in quality] == [("has_data", flag == 1)]
    assert table_jobs.filter_since_date(spark, base).count() > 0


def test_erasure_leaves_whole_rows_in_place(spark, scratch, capsys):
    """Over several files and blocks of rows, with removed users too many to broadcast."""
    n = 3 * people.BLOCK
    staged = spark.range(0, n, 1, 2).selectExpr(
        "concat('u', id) AS username", "concat(' U', id, '@x.example ') AS email", "id",
        "if(id % 5 = 0, TIMESTAMP_NTZ'2025-03-01', TIMESTAMP_NTZ'2024-03-01') AS landed_at",
    )
    staged.write.parquet(f"{scratch}/staged")
    removed = spark.range(n).where("id % 7 = 0 OR id % 11 = 0").selectExpr(
        "if(id % 7 = 0, concat('u', id), '') AS username", "if(id % 11 = 0, concat('u', id, '@X.example'), '') AS email"
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = people.with_erasure(spark.read.parquet(f"{scratch}/staged"), removed, dt.datetime(2025, 1, 1))
        found = {r["id"] for r in judged.where("erased").collect()}
        judged.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {i for i in range(n) if i % 5 and (i % 7 == 0 or i % 11 == 0)}
    assert judged.count() == n
    assert "hashpartitioning" not in capsys.readouterr().out


def test_profile_of_no_rows(spark):
    empty = spark.createDataFrame([], "a string, b string")
    nothing = (0, 0, 0, 0, None, None, None, 0)
    assert sorted(map(tuple, people.profile_columns(empty, ["a", "b"]).collect())) == [("a", *nothing), ("b", *nothing)]
