"""Jobs over the stored tables, each a function of ``(spark, base, ...)``.

``base`` is the folder holding the tables as ``<name>.parquet``. Each job reads
what it needs, applies the operators and returns a lazy DataFrame; nothing is
collected. Parameters such as ``run_ts`` and ``as_of`` default as documented in
:mod:`rosterline.plans.runclock`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.functions.stamps import day_start, ntz_lit
from rosterline.operators import analysis, audit, checks, clusters, freshness, runlog, suffix, users
from rosterline.operators.materialize import materialize
from rosterline.plans import loads
from rosterline.plans.runclock import run_clock
from rosterline.session import new_work_dir
from rosterline.sources import landing
from rosterline.sources.parquet import read_table
from rosterline.tables.spec import specs_from_frame


#: The day from which the freshness jobs look for new users unless told otherwise.
FRESH_SINCE = dt.datetime(2024, 7, 1)


def person_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "person_rows")


def stored_users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_users")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text")


# ---------------------------------------------------------------- transforms


def transform_users(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged people rows to user rows: names, email, username, two stamps."""
    return users.transform_users(person_rows(spark, base), run_clock(spark, run_ts))


def select_user_columns(spark: SparkSession, base: str) -> DataFrame:
    """Staged people rows reduced to first name, last name and email."""
    return users.select_user_columns(person_rows(spark, base))


def add_audit_timestamps(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged people rows with the run's load time as created_at and updated_at."""
    return users.add_audit_timestamps(person_rows(spark, base), run_clock(spark, run_ts))


def join_name_parts(spark: SparkSession, base: str) -> DataFrame:
    """First and last name joined by an underscore, skipping missing parts."""
    return person_rows(spark, base).select(
        "first_name", "last_name", text.join_name_parts("first_name", "last_name").alias("joined")
    )


def make_username(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled username rule over every staged row."""
    return person_rows(spark, base).select(
        "first_name", "last_name", text.make_username("first_name", "last_name").alias("username")
    )


def make_username_lower_first(spark: SparkSession, base: str) -> DataFrame:
    """The lower-first username rule over every staged row."""
    return person_rows(spark, base).select(
        "first_name", "last_name", text.make_username_lower_first("first_name", "last_name").alias("username")
    )


def fold_accents(spark: SparkSession, base: str) -> DataFrame:
    """Accent folding of the scheduled rule over whole document texts."""
    return documents(spark, base).select("doc_id", text.fold_accents("text").alias("folded"))


def fold_accents_lower_first(spark: SparkSession, base: str) -> DataFrame:
    """Accent folding of the lower-first rule over whole document texts."""
    return documents(spark, base).select("doc_id", text.fold_accents_lower_first("text").alias("folded"))


def lowercase(spark: SparkSession, base: str) -> DataFrame:
    """Unicode lower-casing of whole document texts."""
    return documents(spark, base).select("doc_id", text.lowercase("text").alias("lowered"))


def collapse_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Runs of ASCII white space in whole document texts replaced by ``_``."""
    return documents(spark, base).select("doc_id", text.collapse_whitespace("text").alias("collapsed"))


def preview_rows(spark: SparkSession, base: str, run_ts: dt.datetime | None = None, n: int = 20,
                 show: bool = True) -> DataFrame:
    """The first ``n`` transformed rows in a repeatable order, printed untruncated."""
    return users.preview_rows(transform_users(spark, base, run_ts), n, show=show)


def first_row_per_username(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One transformed row per username, chosen by a fixed ordering."""
    return users.first_row_per_username(transform_users(spark, base, run_ts))


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """The number of staged rows, as one row (0 for an empty batch)."""
    return person_rows(spark, base).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- batch checks


def staged_batch(spark: SparkSession, base: str) -> DataFrame:
    """Staged people rows with the scheduled username rule applied."""
    return users.with_username(person_rows(spark, base))


def filter_since_date(spark: SparkSession, base: str, as_of: dt.datetime = FRESH_SINCE) -> DataFrame:
    """Stored users created at or after ``as_of``, all columns unchanged."""
    return freshness.filter_since(stored_users(spark, base), as_of)


def validate_imported_data(spark: SparkSession, base: str, as_of: dt.datetime = FRESH_SINCE,
                           run_ts: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """``has_data`` is 1 when a stored user was created on or after the day ``as_of``, else 0.

    The check goes to the quality results and the run to the run log, both under
    ``<work_dir>/audit``; a run that finds nothing counts as failed.
    """
    run_ts = run_clock(spark, run_ts)
    work = work_dir or new_work_dir(spark, "validate-imported-data")
    result = materialize(checks.freshness_counts(stored_users(spark, base), day_start(as_of)))
    audit.append_rows(spark, checks.as_quality_results(result, run_ts), f"{work}/audit/data_quality_results")
    log = audit.RunLog("people_freshness_check", run_ts)
    try:
        with log.step("check_freshness"):
            if not result.first()["passed"]:
                raise freshness.NothingNew(f"no user row created since {as_of}")
    except freshness.NothingNew:
        pass  # the run log tells; the row is still the result
    log.append_to(spark, f"{work}/audit/etl_metrics")
    return result.select(F.col("passed").cast("int").alias("has_data"))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows with NULL in a required users column."""
    return checks.check_not_null(staged_batch(spark, base))


def check_max_length(spark: SparkSession, base: str) -> DataFrame:
    """Staged values longer than the users table allows."""
    return checks.check_max_length(staged_batch(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Username and email values repeated within the staged batch."""
    return checks.check_unique(staged_batch(spark, base))


def check_unique_against_stored(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows whose username or email a stored user already holds."""
    return checks.check_unique_against_stored(staged_batch(spark, base), stored_users(spark, base))


def quarantine_invalid_rows(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Every staged row marked valid or invalid, naming each broken rule.

    Valid rows are written to ``<work_dir>/valid``, the others with their reasons
    to ``<work_dir>/quarantine`` (default: a new folder under the shared one).
    """
    work = work_dir or new_work_dir(spark, "quarantine")
    marked = checks.quarantine_invalid_rows(staged_batch(spark, base), stored_users(spark, base))
    marked = materialize(marked)
    marked.where("valid").drop("reasons", "valid").write.parquet(f"{work}/valid")
    marked.where("NOT valid").drop("valid").write.parquet(f"{work}/quarantine")
    return marked


def reject_reasons_by_drop(spark: SparkSession, base: str) -> DataFrame:
    """Per drop and rule, the staged rows that would be quarantined."""
    annotated = checks.annotate_rules(staged_batch(spark, base), stored_users(spark, base))
    return checks.reject_reasons_by_drop(annotated)


def sender_rejection_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per sender and drop date, the share of staged rows that would be quarantined, to spot senders that get worse."""
    marked = checks.annotate_rules(staged_batch(spark, base), stored_users(spark, base))
    return analysis.sender_rejection_trend(marked, read_table(spark, base, "drop_senders"))


def quality_report(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                   as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """One audit row per load check of the staged batch, appended to the quality results table.

    ``target`` is the quality results table's folder (default: a new folder
    under the shared checkpoint folder). Returns this run's rows.
    """
    run_ts = run_clock(spark, run_ts)
    as_of = day_start(as_of or run_ts.date())
    stored = stored_users(spark, base)
    report = checks.quality_report(checks.annotate_rules(staged_batch(spark, base), stored), stored, as_of, run_ts)
    target = target or new_work_dir(spark, "data-quality-results")
    audit.append_rows(spark, report, target)
    return spark.read.parquet(target).where(F.col("execution_date") == ntz_lit(run_ts))


def spec_validation(spark: SparkSession, base: str) -> DataFrame:
    """Stored users checked against the declared rules of the users table."""
    specs = specs_from_frame(read_table(spark, base, "table_specs"))
    return checks.spec_validation(stored_users(spark, base), specs["users"])


# ---------------------------------------------------------------- analysis


def username_collision_groups(spark: SparkSession, base: str) -> DataFrame:
    """Usernames that different staged people would share."""
    return analysis.username_collision_groups(staged_batch(spark, base))


def username_rule_diff(spark: SparkSession, base: str) -> DataFrame:
    """Name pairs on which the two username rules disagree."""
    return analysis.username_rule_diff(person_rows(spark, base))


def email_conflicts_with_stored(spark: SparkSession, base: str) -> DataFrame:
    """Staged emails held by a stored user under another username."""
    return analysis.email_conflicts_with_stored(staged_batch(spark, base), stored_users(spark, base))


def unfolded_letters(spark: SparkSession, base: str) -> DataFrame:
    """Non-ASCII characters the scheduled rule leaves in usernames."""
    return analysis.unfolded_letters(staged_batch(spark, base))


def whitespace_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Staged names whose white space changes usernames, by kind."""
    return analysis.whitespace_anomalies(person_rows(spark, base))


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per drop, estimated distinct usernames and emails."""
    return analysis.approx_distinct_keys(staged_batch(spark, base))


def redelivered_drops(spark: SparkSession, base: str) -> DataFrame:
    """Drops that arrived more than once."""
    return analysis.redelivered_drops(person_rows(spark, base))


def case_only_key_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Usernames and emails that differ only in letter case."""
    return analysis.case_only_key_clashes(staged_batch(spark, base), stored_users(spark, base))


def task_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Run-log totals per job and step."""
    return runlog.task_run_summary(read_table(spark, base, "etl_runs"))


def latest_task_status(spark: SparkSession, base: str) -> DataFrame:
    """The last attempt per job, step and scheduled day."""
    return runlog.latest_task_status(read_table(spark, base, "etl_runs"))


def run_outcomes_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per job and scheduled day, the run's outcome after retries."""
    return runlog.run_outcomes_by_day(read_table(spark, base, "etl_runs"))


def shared_email_people(spark: SparkSession, base: str) -> DataFrame:
    """Emails that several different staged people carry."""
    return analysis.shared_email_people(person_rows(spark, base))


def stored_username_rule_splits(spark: SparkSession, base: str) -> DataFrame:
    """Stored users likely split into several usernames by the scheduled rule."""
    return analysis.stored_username_rule_splits(stored_users(spark, base))


# ---------------------------------------------------------------- landing area


def landing_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "drop_files")


def check_data_availability(spark: SparkSession, base: str) -> DataFrame:
    """The landing area's input files; fails when there are none."""
    return landing.check_data_availability(landing_files(spark, base), fail=True)


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every landed drop, as text columns bound by header name."""
    return landing.csv_scan(landing.landing_area(landing_files(spark, base)))


def csv_scan_bad_records(spark: SparkSession, base: str, side_output: str | None = None) -> DataFrame:
    """Records whose field count differs from their header's, written to a side output.

    The report is written to ``side_output`` (default: a new folder under the
    shared checkpoint folder) and returned as read back from there.
    """
    target = side_output or new_work_dir(spark, "csv-bad-records")
    landing.csv_scan_bad_records(landing.landing_area(landing_files(spark, base))).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def csv_header_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per landed drop: its header, missing required and unknown columns."""
    return landing.csv_header_drift(landing.landing_area(landing_files(spark, base)))


def duplicate_drop_content(spark: SparkSession, base: str) -> DataFrame:
    """Landed drops that are byte-identical copies under different names."""
    return landing.duplicate_drop_content(landing.landing_area(landing_files(spark, base)))


def archive_processed_input(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                            archive_root: str | None = None) -> DataFrame:
    """Copy every landed file to the archive with a checksum; returns the manifest."""
    target = archive_root or new_work_dir(spark, "archive")
    return loads.archive_inputs(spark, landing.landing_area(landing_files(spark, base)), run_clock(spark, run_ts), target)


# ---------------------------------------------------------------- keys across rows


def suffix_colliding_usernames(spark: SparkSession, base: str) -> DataFrame:
    """Staged usernames made unique against stored users and each other by numeric suffixes."""
    rows = person_rows(spark, base).withColumn("base", text.make_username("first_name", "last_name"))
    order = ["email", "first_name", "last_name", "drop_name", "line_no", "landed_at"]
    return suffix.suffix_colliding_usernames(rows, stored_users(spark, base), order, ["drop_name", "line_no", "landed_at"])


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows grouped through shared emails or usernames, transitively."""
    return clusters.identity_clusters(staged_batch(spark, base))

RUN_OUTCOMES_BY_DAY_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, execution_date
                                              ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM etl_runs)
  WHERE rn = 1),
per_day AS (
  SELECT dag_id, execution_date, count(*) AS steps,
         count(*) FILTER (WHERE lower(trim(status)) = 'success') AS steps_succeeded,
         list_sort(coalesce(list(task_id) FILTER (WHERE NOT coalesce(lower(trim(status)) = 'success', false)),
                            []::VARCHAR[])) AS failed_steps
  FROM last GROUP BY dag_id, execution_date),
attempts AS (SELECT dag_id, execution_date, count(*) AS attempts FROM etl_runs GROUP BY dag_id, execution_date)
SELECT p.dag_id, p.execution_date, p.steps, p.steps_succeeded, p.failed_steps,
       CASE WHEN p.steps_succeeded = p.steps THEN 'success' ELSE 'failed' END AS outcome, a.attempts
FROM per_day p LEFT JOIN attempts a
  ON p.dag_id IS NOT DISTINCT FROM a.dag_id AND p.execution_date IS NOT DISTINCT FROM a.execution_date
"""

STORED_USERNAME_RULE_SPLITS_SQL = f"""
SELECT username_lower_first, list_sort(list(DISTINCT username)) AS usernames, count(*) AS users
FROM (SELECT {text.MAKE_USERNAME_LOWER_FIRST_SQL} AS username_lower_first, username FROM stored_users)
WHERE username_lower_first IS NOT NULL
GROUP BY username_lower_first HAVING count(DISTINCT username) >= 2
"""


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL stating what the jobs above return, over views named like the
# tables. Used to check the Spark plans against an independent engine.

_U = text.MAKE_USERNAME_SQL
_B = f"(SELECT *, {_U} AS username FROM person_rows)"

SELECT_USER_COLUMNS_SQL = "SELECT first_name, last_name, email FROM person_rows"

JOIN_NAME_PARTS_SQL = "SELECT first_name, last_name, concat_ws('_', first_name, last_name) AS joined FROM person_rows"

MAKE_USERNAME_SQL = f"SELECT first_name, last_name, {_U} AS username FROM person_rows"

MAKE_USERNAME_LOWER_FIRST_SQL = (
    f"SELECT first_name, last_name, {text.MAKE_USERNAME_LOWER_FIRST_SQL} AS username FROM person_rows"
)

FOLD_ACCENTS_SQL = (
    f"SELECT doc_id, lower(translate(text, '{text.FOLD_FROM_24}', '{text.FOLD_TO_24}')) AS folded FROM documents"
)

FOLD_ACCENTS_LOWER_FIRST_SQL = (
    f"SELECT doc_id, translate(lower(text), '{text.FOLD_FROM_15}', '{text.FOLD_TO_15}') AS folded FROM documents"
)

LOWERCASE_SQL = "SELECT doc_id, lower(text) AS lowered FROM documents"

COLLAPSE_WHITESPACE_SQL = "SELECT doc_id, regexp_replace(text, '[ \\t\\n\\x0b\\f\\r]+', '_', 'g') AS collapsed FROM documents"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM person_rows"

CHECK_NOT_NULL_SQL = f"""
SELECT drop_name, line_no, landed_at, 'username' AS column_name FROM {_B} WHERE username IS NULL
UNION ALL
SELECT drop_name, line_no, landed_at, 'email' AS column_name FROM {_B} WHERE email IS NULL
"""

CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT drop_name, line_no, landed_at, '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length "
    f"FROM {_B} WHERE length(rtrim({c}, ' ')) > {n}"
    for c, n in [("username", 50), ("email", 100), ("first_name", 50), ("last_name", 50)]
)

CHECK_UNIQUE_SQL = f"""
SELECT 'username' AS column_name, username AS value, count(*) AS occurrences FROM {_B}
WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL
SELECT 'email', email, count(*) FROM {_B} WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_UNIQUE_AGAINST_STORED_SQL = f"""
SELECT b.drop_name, b.line_no, b.landed_at, 'username' AS column_name, b.username AS value, s.id AS stored_id
FROM {_B} b JOIN stored_users s ON b.username = s.username
UNION ALL
SELECT b.drop_name, b.line_no, b.landed_at, 'email', b.email, s.id
FROM {_B} b JOIN stored_users s ON b.email = s.email
"""

_FLAGGED = f"""
(SELECT b.*,
   b.username IS NOT NULL AND count(*) OVER (PARTITION BY b.username) > 1 AS u_rep,
   b.email IS NOT NULL AND count(*) OVER (PARTITION BY b.email) > 1 AS e_rep,
   EXISTS (SELECT 1 FROM stored_users s WHERE s.username = b.username) AS u_taken,
   EXISTS (SELECT 1 FROM stored_users s WHERE s.email = b.email) AS e_taken
 FROM {_B} b)
"""

_REASONS = """list_filter([
   CASE WHEN email IS NULL THEN 'email_null' END,
   CASE WHEN e_rep THEN 'email_repeated' END,
   CASE WHEN e_taken THEN 'email_taken' END,
   CASE WHEN length(rtrim(email, ' ')) > 100 THEN 'email_too_long' END,
   CASE WHEN length(rtrim(first_name, ' ')) > 50 THEN 'first_name_too_long' END,
   CASE WHEN length(rtrim(last_name, ' ')) > 50 THEN 'last_name_too_long' END,
   CASE WHEN username IS NULL THEN 'username_null' END,
   CASE WHEN u_rep THEN 'username_repeated' END,
   CASE WHEN u_taken THEN 'username_taken' END,
   CASE WHEN length(rtrim(username, ' ')) > 50 THEN 'username_too_long' END
 ], lambda x: x IS NOT NULL)"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT drop_name, line_no, landed_at, username, email, reasons, len(reasons) = 0 AS valid
FROM (SELECT *, {_REASONS} AS reasons FROM {_FLAGGED})
"""

REJECT_REASONS_BY_DROP_SQL = f"""
SELECT drop_name, rule, count(*) AS rows
FROM (SELECT drop_name, unnest({_REASONS}) AS rule FROM {_FLAGGED})
GROUP BY drop_name, rule
"""

USERNAME_COLLISION_GROUPS_SQL = f"""
SELECT username, count(DISTINCT (first_name, last_name, email)) AS people, count(*) AS rows
FROM {_B} GROUP BY username HAVING count(DISTINCT (first_name, last_name, email)) >= 2
"""

USERNAME_RULE_DIFF_SQL = f"""
SELECT first_name, last_name, {_U} AS username, {text.MAKE_USERNAME_LOWER_FIRST_SQL} AS username_lower_first,
       count(*) AS rows
FROM person_rows GROUP BY first_name, last_name
HAVING {_U} IS DISTINCT FROM {text.MAKE_USERNAME_LOWER_FIRST_SQL}
"""

EMAIL_CONFLICTS_WITH_STORED_SQL = f"""
SELECT b.email, b.username, s.id AS stored_id, s.username AS stored_username, count(*) AS rows
FROM {_B} b JOIN stored_users s ON b.email = s.email
WHERE b.username IS DISTINCT FROM s.username
GROUP BY b.email, b.username, s.id, s.username
"""

UNFOLDED_LETTERS_SQL = f"""
SELECT letter, unicode(letter) AS code_point, count(*) AS rows
FROM (SELECT unnest(list_distinct(regexp_extract_all(username, '[^\\x00-\\x7f]'))) AS letter FROM {_B})
GROUP BY letter
"""

REDELIVERED_DROPS_SQL = """
WITH d AS (SELECT drop_name, landed_at, count(*) AS n FROM person_rows GROUP BY drop_name, landed_at)
SELECT drop_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_min(n, landed_at) AS rows_first, sum(n) - arg_min(n, landed_at) AS rows_later
FROM d GROUP BY drop_name HAVING count(*) >= 2
"""

CASE_ONLY_KEY_CLASHES_SQL = f"""
WITH kv AS (
  SELECT 'username' AS column_name, username AS value, 1 AS b, 0 AS s FROM {_B}
  UNION ALL SELECT 'email', email, 1, 0 FROM person_rows
  UNION ALL SELECT 'username', username, 0, 1 FROM stored_users
  UNION ALL SELECT 'email', email, 0, 1 FROM stored_users
)
SELECT column_name, lower(value) AS folded, list_sort(list(DISTINCT value)) AS variants,
       sum(b) AS batch_rows, sum(s) AS stored_rows
FROM kv WHERE value IS NOT NULL GROUP BY column_name, lower(value)
HAVING count(DISTINCT value) >= 2
"""

TASK_RUN_SUMMARY_SQL = """
SELECT dag_id, task_id, count(*) AS runs,
       count(*) FILTER (WHERE lower(trim(status)) = 'success') AS succeeded,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
       sum(records_processed) AS records,
       CAST(sum(execution_time_seconds) AS DECIMAL(30,6)) AS total_seconds,
       max(execution_time_seconds) AS max_seconds,
       max(execution_date) AS last_execution_date
FROM etl_runs GROUP BY dag_id, task_id
"""

LATEST_TASK_STATUS_SQL = """
SELECT dag_id, task_id, execution_date, id, status, records_processed, error_message
FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, execution_date
                                   ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM etl_runs)
WHERE rn = 1
"""

CHECK_DATA_AVAILABILITY_SQL = """
SELECT file_name AS path, strlen(content) AS length, modified_at AS modification_time
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn
      FROM drop_files WHERE lower(file_name) LIKE '%.csv')
WHERE rn = 1
"""

DUPLICATE_DROP_CONTENT_SQL = """
WITH area AS (
  SELECT file_name, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn
    FROM drop_files WHERE lower(file_name) LIKE '%.csv') WHERE rn = 1)
SELECT sha256(content) AS sha256, list_sort(list(file_name)) AS file_names, count(*) AS copies
FROM area GROUP BY sha256(content) HAVING count(*) >= 2
"""

SHARED_EMAIL_PEOPLE_SQL = """
WITH people AS (
  SELECT email, first_name, last_name, count(*) AS n FROM person_rows WHERE email IS NOT NULL
  GROUP BY email, first_name, last_name)
SELECT p.email, count(*) AS people, sum(p.n) AS rows,
       (SELECT count(DISTINCT drop_name) FROM person_rows r WHERE r.email = p.email) AS drops
FROM people p GROUP BY p.email HAVING count(*) >= 2
"""
