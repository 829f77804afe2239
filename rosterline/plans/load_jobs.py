"""Load jobs over the stored tables, each a function of ``(spark, base, ...)``.

Each job starts a users table from ``<base>/stored_users.parquet`` without
copying it (see :class:`rosterline.tables.store.VersionedTable`), runs the load
into a fresh run folder and returns the users table afterwards. The run folder
is ``work_dir`` when given, else a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterline.functions.text import MAKE_USERNAME_SQL, make_username_lower_first
from rosterline.operators import merge
from rosterline.operators.audit import RunLog
from rosterline.operators.ids import assign_ids
from rosterline.operators.users import first_row_per_username, preview_rows, transform_users, with_username
from rosterline.plans import loads
from rosterline.plans.runclock import run_clock
from rosterline.session import new_work_dir
from rosterline.sources import jdbc, landing
from rosterline.sources.parquet import read_table, table_path
from rosterline.tables import catalog
from rosterline.tables.spec import specs_from_frame
from rosterline.tables.store import VersionedTable
from rosterline.operators.materialize import materialize


def users_from_stored(spark: SparkSession, base: str, work_dir: str) -> VersionedTable:
    """A users table in ``work_dir`` whose first version is the stored users."""
    table = VersionedTable(spark, f"{work_dir}/users")
    table.adopt([table_path(base, "stored_users")], operation="start from stored users")
    return table


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir or new_work_dir(spark, label)


def daily_user_load(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                    work_dir: str | None = None, skip_username_conflicts: bool = False) -> DataFrame:
    """The scheduled load of all landed drops; returns users after the run.

    A rejected batch leaves users unchanged; the failure is recorded in the
    run metrics and quality results in the run folder.
    """
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "daily-user-load")
    table = users_from_stored(spark, base, work)
    result = loads.daily_user_load(
        spark,
        read_table(spark, base, "drop_files"),
        table,
        run_ts,
        audit_dir=f"{work}/audit",
        archive_root=f"{work}/archive",
        skip_username_conflicts=skip_username_conflicts,
        dag_id="people_daily_load_skip_conflicts" if skip_username_conflicts else "people_daily_load",
        raise_on_failure=False,
    )
    return result.users


def daily_user_load_skip_conflicts(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                                   work_dir: str | None = None) -> DataFrame:
    """The scheduled load, skipping rows whose username is already taken."""
    return daily_user_load(spark, base, run_ts, work_dir, skip_username_conflicts=True)


def run_metrics(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                work_dir: str | None = None) -> DataFrame:
    """The run-metrics rows that one scheduled load appends."""
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "run-metrics")
    table = users_from_stored(spark, base, work)
    result = loads.daily_user_load(
        spark, read_table(spark, base, "drop_files"), table, run_ts,
        audit_dir=f"{work}/audit", archive_root=f"{work}/archive", raise_on_failure=False,
    )
    return spark.read.parquet(f"{work}/audit/etl_metrics")


def staged_rows(spark: SparkSession, base: str) -> DataFrame:
    return with_username(read_table(spark, base, "person_rows"))


@contextmanager
def _recorded(spark: SparkSession, dag_id: str, run_ts: dt.datetime, work: str, raise_on_failure: bool):
    """Record a load in the run log under ``work``; a rejected batch raises only if asked to."""
    log = RunLog(dag_id, run_ts)
    try:
        with log.step("load"):
            yield
    except merge.BatchRejected:
        if raise_on_failure:
            raise
    finally:
        log.append_to(spark, f"{work}/audit/etl_metrics")


def atomic_load(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                work_dir: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Append every staged row all-or-nothing; returns users afterwards.

    A rejected batch leaves users as they are and a failed run in the run log.
    """
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "atomic-load")
    table = users_from_stored(spark, base, work)
    with _recorded(spark, "people_atomic_load", run_ts, work, raise_on_failure):
        loads.load_batch_all_or_nothing(staged_rows(spark, base), table, run_ts)
    return table.read()


def insert_if_absent(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                     work_dir: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Insert staged rows whose username is free; returns users afterwards.

    A rejected batch leaves users as they are and a failed run in the run log.
    """
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "insert-if-absent")
    table = users_from_stored(spark, base, work)
    with _recorded(spark, "people_insert_if_absent", run_ts, work, raise_on_failure):
        rows = merge.insert_if_absent(staged_rows(spark, base), table.read(), run_ts)
        table.append(materialize(rows), operation="insert if absent")
    return table.read()


def load_clean_rows(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Load valid staged rows, quarantine the rest; returns users afterwards."""
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "load-clean-rows")
    table = users_from_stored(spark, base, work)
    return loads.load_clean_rows(spark, staged_rows(spark, base), table, run_ts,
                                 quarantine_path=f"{work}/quarantine", audit_dir=f"{work}/audit")


def update_with_touch(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Apply profile updates with a fresh updated_at; replaces users in one step."""
    run_ts = run_clock(spark, run_ts)
    table = users_from_stored(spark, base, _work(spark, work_dir, "update-with-touch"))
    updated = merge.update_with_touch(table.read(), read_table(spark, base, "profile_updates"), run_ts)
    table.replace(updated, operation="update with touch")
    return table.read()


def update_email_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Users whose email would equal another user's after profile updates."""
    stored = read_table(spark, base, "stored_users")
    updated = merge.update_with_touch(stored, read_table(spark, base, "profile_updates"), dt.datetime(1970, 1, 1))
    return merge.email_clashes_after_update(stored, updated)


def upsert_users(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                 work_dir: str | None = None) -> DataFrame:
    """Merge one staged row per username into users; returns users afterwards."""
    run_ts = run_clock(spark, run_ts)
    table = users_from_stored(spark, base, _work(spark, work_dir, "upsert-users"))
    batch = first_row_per_username(transform_users(read_table(spark, base, "person_rows"), run_ts))
    merged = merge.upsert_users(table.read(), batch, run_ts)
    table.replace(merged, operation="upsert")
    return table.read()


def seed_default_users(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Insert the initial accounts set by set, skipping taken usernames."""
    run_ts = run_clock(spark, run_ts)
    table = users_from_stored(spark, base, _work(spark, work_dir, "seed-default-users"))
    seeded = merge.seed_accounts(table.read(), read_table(spark, base, "initial_accounts"), run_ts)
    table.replace(seeded, operation="seed accounts")
    return table.read()


def assign_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Ids for every staged row, continuing after the largest stored id."""
    batch = staged_rows(spark, base).select("username", "email", "first_name", "last_name")
    return assign_ids(batch, read_table(spark, base, "stored_users")).select(
        "id", "username", "email", "first_name", "last_name"
    )


def apply_defaults_job(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged rows with the users table's defaults filled in for omitted columns."""
    run_ts = run_clock(spark, run_ts)
    batch = staged_rows(spark, base).select("first_name", "last_name", "email", "username")
    return merge.apply_defaults(batch, run_ts)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL stating what the jobs above return where no run time enters the
# result, over views named like the tables.

ASSIGN_IDS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_users)
       + row_number() OVER (ORDER BY username NULLS LAST, email NULLS LAST, first_name NULLS LAST,
                            last_name NULLS LAST) AS id,
       username, email, first_name, last_name
FROM (SELECT *, {MAKE_USERNAME_SQL} AS username FROM person_rows)
"""

UPDATE_EMAIL_CLASHES_SQL = """
WITH latest AS (
  SELECT username,
         arg_max(email, (requested_at, update_id)) FILTER (WHERE email IS NOT NULL) AS email
  FROM profile_updates WHERE username IS NOT NULL GROUP BY username),
after AS (
  SELECT s.id, s.username, coalesce(l.email, s.email) AS email, s.email AS old_email
  FROM stored_users s LEFT JOIN latest l ON s.username = l.username),
holders AS (SELECT email, count(*) AS holders FROM after WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
SELECT a.id, a.username, a.email, a.email IS DISTINCT FROM a.old_email AS changed, h.holders
FROM after a JOIN holders h ON a.email = h.email
"""


# ---------------------------------------------------------------- local loads


def local_user_load(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                    work_dir: str | None = None, show: bool = True) -> DataFrame:
    """Local variant: all landed records, transformed, previewed and appended unchecked.

    The preview and the append use the same ``run_ts``. users_transformed is
    created by the first append and has no keys or limits.
    """
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "local-user-load")
    records = landing.csv_scan(landing.landing_area(read_table(spark, base, "drop_files")))
    rows = materialize(transform_users(records, run_ts))
    preview_rows(rows, 20, show=show)
    table = VersionedTable(spark, f"{work}/users_transformed")
    table.append(rows, operation="local load")
    return table.read()


def lower_first_user_load(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """All landed records with lower-first usernames, inserted in one commit, read back.

    Rows are written in parallel to a fresh folder and published with one
    commit, so either all rows are in users_transformed or none are; errors
    raise.
    """
    run_ts = run_clock(spark, run_ts)
    work = _work(spark, work_dir, "lower-first-load")
    records = landing.csv_scan(landing.landing_area(read_table(spark, base, "drop_files")))
    rows = transform_users(records, run_ts, rule=make_username_lower_first)
    table = VersionedTable(spark, f"{work}/users_transformed")
    table.append(rows, operation="lower-first load")
    return table.read()


def jdbc_write(spark: SparkSession, base: str, run_ts: dt.datetime | None = None, url: str | None = None,
               table: str | None = None, mode: str = "append") -> DataFrame:
    """Write transformed staged rows to a database table by column name; read it back.

    The URL comes from the argument or ``rosterline.jdbc.url``; without
    either, an in-memory Derby database private to this JVM is used.
    """
    run_ts = run_clock(spark, run_ts)
    url = url or spark.conf.get(jdbc.JDBC_URL_CONF, None) or "jdbc:derby:memory:rosterline;create=true"
    table = table or f"USERS_TRANSFORMED_{uuid.uuid4().hex[:8].upper()}"
    rows = transform_users(read_table(spark, base, "person_rows"), run_ts)
    jdbc.write_table(rows, url, table, mode=mode)
    return jdbc.read_table(spark, url, table)


# ---------------------------------------------------------------- set-up


def init_target_tables(spark: SparkSession, base: str, database: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Create the declared target tables when absent; describe their columns.

    Specs come from ``<base>/table_specs.parquet``. The database is created at
    ``location`` (default: a new folder under the shared checkpoint folder).
    """
    specs = specs_from_frame(read_table(spark, base, "table_specs"))
    database = database or f"rosterline_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, database, location or new_work_dir(spark, database))
    catalog.ensure_tables(spark, specs, database)
    return catalog.describe_columns(spark, specs, database)
