"""End-to-end loads of landed people drops into the users table.

:func:`daily_user_load` is the scheduled job: check the landing area, read all
drops, derive usernames, stamp, validate the whole batch against users,
publish all rows or none, confirm freshness, archive the inputs and log the
run. Each step is recorded in the run metrics, also when it fails, and no step
runs after a failed one.

Intermediate results that several steps read are written once to the shared
checkpoint folder, so a lost executor never forces a re-parse of the drops and
every step sees the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.stamps import day_start
from rosterline.operators import checks, freshness, merge, people, retention
from rosterline.operators.audit import RunLog, append_rows
from rosterline.operators.users import transform_users, with_username
from rosterline.plans.runclock import run_clock
from rosterline.session import build_session
from rosterline.sources import landing
from rosterline.tables.store import VersionedTable
from rosterline.operators.materialize import materialize, written

DEFAULT_INPUT = "landing/drop_files"
DEFAULT_TABLE = "warehouse/users"


@dataclass
class LoadResult:
    status: str
    error: str | None
    users: DataFrame
    metrics: DataFrame
    quality: DataFrame | None = None


def resolve_arguments(argv: list[str] | None = None, env=None) -> tuple[str, str]:
    """Input path and target table: arguments, then environment, then defaults."""
    env = os.environ if env is None else env
    argv = argv or []
    input_path = argv[0] if len(argv) > 0 else env.get("INPUT_PATH", DEFAULT_INPUT)
    table = argv[1] if len(argv) > 1 else env.get("OUTPUT_TABLE", DEFAULT_TABLE)
    return input_path, table


def archive_inputs(spark: SparkSession, area: DataFrame, run_ts: dt.datetime, archive_root: str) -> DataFrame:
    """Copy each landed file into the archive table and prove each copy.

    The archive is a Parquet table partitioned by run stamp; each row holds
    the file's exact bytes under its archive name. The copies are read back and
    their SHA-256 compared with the source's; a mismatch or a missing copy
    fails the step. Originals are never touched. Returns the manifest.
    """
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    manifest = landing.archive_manifest(area, run_ts)
    copies = area.select(
        F.col("file_name").alias("source_name"), F.encode("content", "UTF-8").alias("content")
    ).join(manifest, "source_name")
    copies.withColumn("run_stamp", F.lit(stamp)).write.mode("append").partitionBy("run_stamp").parquet(archive_root)
    stored = spark.read.parquet(archive_root).where(F.col("run_stamp") == stamp)
    proved = stored.where(F.sha2("content", 256) == F.col("sha256")).select("source_name", "archive_name", "length", "sha256")
    expected = manifest.count()
    if proved.select("source_name").distinct().count() != expected:
        raise OSError("archive copy could not be verified")
    return proved


def daily_user_load(
    spark: SparkSession,
    files: DataFrame,
    users_table: VersionedTable,
    run_ts: dt.datetime,
    audit_dir: str,
    archive_root: str,
    skip_username_conflicts: bool = False,
    dag_id: str = "people_daily_load",
    raise_on_failure: bool = True,
) -> LoadResult:
    """Run the scheduled load of every drop in the landing table ``files``.

    The batch passes only if no username or email is NULL, none is over its
    length limit (trailing spaces do not count and are cut) and no username
    or email repeats in the batch or equals a stored one. With
    ``skip_username_conflicts`` rows whose username is stored or on an earlier
    batch row (username, email, first, last order) are dropped first and
    counted in the run log; the other rules still apply to the kept rows.
    """
    log = RunLog(dag_id, run_ts)
    quality = None
    annotated = None
    error = None
    try:
        with log.step("check_input") as rec:
            n_files = files.where(landing.is_landed_csv(F.col("file_name"))).select("file_name").distinct().count()
            rec.set(n_files)
            if n_files == 0:
                raise FileNotFoundError("no input file in the landing area")
        area = landing.landing_area(files)
        with log.step("read_input") as rec:
            records = written(landing.csv_scan(area))
            n_records = records.count()
            rec.set(n_records)
        with log.step("transform") as rec:
            # Usernames are costly to derive and read often, so they are written once.
            # Cut first, so that keys are judged as they will be stored.
            batch = merge.cut_to_limits(written(transform_users(records, run_ts)))
            rec.set(n_records)
        users = users_table.read()
        if skip_username_conflicts:
            with log.step("skip_username_conflicts") as rec:
                kept = written(merge.rows_to_insert_if_absent(batch, users))
                rec.set(n_records - kept.count())
            batch = kept
        with log.step("validate") as rec:
            annotated = written(checks.annotate_rules(batch, users))
            rec.set(annotated.count())
            broken = annotated.where(~F.col("valid")).count()
            if broken:
                raise merge.BatchRejected(f"{broken} rows break users rules")
        with log.step("load") as rec:
            # Ids come from a checkpointed numbering; the rest is a projection.
            # The row count is observed on the write itself.
            appended = Observation("rows written")
            new_rows = merge.new_user_rows(batch, users, run_ts).observe(appended, F.count(F.lit(1)).alias("rows"))
            users_table.append(new_rows, operation=f"{dag_id} {run_ts.isoformat()}")
            rec.set(appended.get["rows"])
        with log.step("check_freshness") as rec:
            flag = freshness.has_data(users_table.read(), run_ts.date()).first()["has_data"]
            rec.set(flag)
            if flag == 0:
                raise RuntimeError("no user row created since the run day")
        with log.step("archive_input") as rec:
            rec.set(archive_inputs(spark, area, run_ts, archive_root).count())
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    finally:
        if annotated is not None:
            # Checked after publishing, so has_data reflects the loaded table.
            quality = checks.quality_report(annotated, users_table.read(), day_start(run_ts), run_ts)
            append_rows(spark, quality, f"{audit_dir}/data_quality_results")
        log.append_to(spark, f"{audit_dir}/etl_metrics")
    result = LoadResult(
        "failed" if error else "success", error, users_table.read(), log.frame(spark), quality
    )
    if error and raise_on_failure:
        raise RuntimeError(f"{dag_id} failed: {error}")
    return result


def load_batch_all_or_nothing(
    batch: DataFrame, users_table: VersionedTable, run_ts: dt.datetime
) -> DataFrame:
    """Validate a transformed batch against users and publish it whole, or raise.

    The batch is staged in the checkpoint folder, checked with every users
    rule, numbered and appended in one commit. On any failure the table is
    unchanged.
    """
    users = users_table.read()
    staged = materialize(merge.cut_to_limits(batch))
    annotated = checks.annotate_rules(staged, users)
    if not annotated.where(~F.col("valid")).isEmpty():
        raise merge.BatchRejected("batch breaks users rules")
    users_table.append(merge.new_user_rows(staged, users, run_ts), operation="atomic load")
    return users_table.read()


def load_clean_rows(
    spark: SparkSession,
    batch: DataFrame,
    users_table: VersionedTable,
    run_ts: dt.datetime,
    quarantine_path: str,
    audit_dir: str | None = None,
    dag_id: str = "people_clean_load",
) -> DataFrame:
    """Append the valid rows of a batch and set the invalid ones aside.

    Invalid rows go to ``quarantine_path`` with their reasons; valid rows are
    stamped, defaulted, cut to their limits and appended in one commit, so
    the table keeps every users rule.
    """
    log = RunLog(dag_id, run_ts)
    users = users_table.read()
    try:
        with log.step("validate") as rec:
            # Usernames are costly to derive and read often, so the batch is written once.
            annotated = written(checks.annotate_rules(merge.cut_to_limits(written(batch)), users))
            rec.set(annotated.count())
            if audit_dir:
                report = checks.quality_report(annotated, users, day_start(run_ts), run_ts)
                append_rows(spark, report, f"{audit_dir}/data_quality_results")
        with log.step("quarantine") as rec:
            set_aside = Observation("rows quarantined")
            bad = annotated.where(~F.col("valid")).drop(*checks.RULES, "valid")
            bad.observe(set_aside, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(quarantine_path)
            rec.set(set_aside.get["rows"])
        with log.step("load") as rec:
            good = annotated.where(F.col("valid"))
            appended = Observation("rows written")
            new_rows = merge.new_user_rows(good, users, run_ts).observe(appended, F.count(F.lit(1)).alias("rows"))
            users_table.append(new_rows, operation=f"{dag_id} {run_ts.isoformat()}")
            rec.set(appended.get["rows"])
    finally:
        if audit_dir:
            log.append_to(spark, f"{audit_dir}/etl_metrics")
    return users_table.read()


def backfill_users(
    spark: SparkSession,
    records: DataFrame,
    users_table: VersionedTable,
    run_ts: dt.datetime,
    set_aside_path: str,
    audit_dir: str,
) -> DataFrame:
    """Publish all merged records that can become users at once; returns users afterwards.

    ``records`` has one row per username. The others go to ``set_aside_path`` with the
    rules they break. Loaded people have their username taken, so a second run adds
    nothing.
    """
    log = RunLog("people_backfill", run_ts)
    users = users_table.read()
    try:
        with log.step("validate") as rec:
            fields = ["username", "email", "first_name", "last_name"]
            judged = materialize(people.judge_records(materialize(records.select(fields)), users))
            rec.set(judged.count())
            append_rows(spark, checks.quality_report(judged, users, day_start(run_ts), run_ts), f"{audit_dir}/data_quality_results")
        with log.step("set_aside") as rec:
            others = judged.where("NOT valid").select(*fields, "reasons")
            others.write.mode("append").parquet(set_aside_path)
            rec.set(others.count())
        with log.step("load") as rec:
            new_rows = materialize(merge.new_user_rows(judged.where("valid"), users, run_ts, order=("username",)))
            rec.set(new_rows.count())
            if not new_rows.isEmpty():
                users_table.append(new_rows, operation=f"backfill {run_ts.isoformat()}")
    finally:
        log.append_to(spark, f"{audit_dir}/etl_metrics")
    return users_table.read()


def retention_sweep(users_table: VersionedTable, as_of: dt.datetime, removals_path: str, unreadable_path: str) -> DataFrame:
    """Replace users by those whose retention period still runs at ``as_of``; returns the removals.

    The removals are logged before the users go, one folder for each ``as_of``, so a run
    repeated after a failure logs them once.
    """
    judged = retention.with_expiry(users_table.read(), as_of)
    removed = judged.where("expired").select("id", "owner", "retention_period", "expired_at")
    removed = materialize(removed)
    unreadable = judged.where(~retention.is_period(F.col("retention_period"))).select("id", "owner", "retention_period")
    unreadable.write.mode("overwrite").parquet(f"{unreadable_path}/as_of={as_of:%Y%m%dT%H%M%S}")
    if not removed.isEmpty():
        removed.write.mode("overwrite").parquet(f"{removals_path}/as_of={as_of:%Y%m%dT%H%M%S}")
        users_table.replace(judged.where("NOT expired").drop("expired", "expired_at"), operation=f"retention sweep {as_of}")
    return removed


def erase_removed_people(staged_table: VersionedTable, users: DataFrame, as_of: dt.datetime, log_path: str) -> DataFrame:
    """Replace the staged rows by those that name no user whose retention ended by ``as_of``.

    How many rows of each drop go is logged first, without anything about the people. A
    run that finds nothing to erase changes neither the table nor the log.
    """
    staged = staged_table.read()
    removed = retention.with_expiry(users, as_of).where("expired")
    judged = people.with_erasure(with_username(staged), removed, as_of)
    erased = materialize(judged.where("erased").groupBy("drop_name").agg(F.count("*").alias("erased_rows")))
    if not erased.isEmpty():
        erased.write.mode("overwrite").parquet(f"{log_path}/as_of={as_of:%Y%m%dT%H%M%S}")
        staged_table.replace(judged.where("NOT erased").select(staged.columns), operation=f"erasure {as_of}")
    return staged_table.read()


def main(argv: list[str] | None = None) -> int:
    """Run the daily load from the command line.

    ``python -m rosterline.plans.loads [input] [table]``: ``input`` is a
    landing table (Parquet with the landing layout) or a folder of CSV drops,
    ``table`` the users table's folder; both fall back to ``INPUT_PATH`` and
    ``OUTPUT_TABLE``, then to defaults. Audit tables and the archive go beside
    the users table. Exits with 1 on failure.
    """
    input_path, table_root = resolve_arguments(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    try:
        try:
            files = spark.read.parquet(input_path).select("file_name", "landed_at", "modified_at", "content")
        except Exception:
            # Not a landing table: treat the input as a folder of CSV drops.
            files = landing.landing_from_folder(spark, input_path)
        parent = table_root.rstrip("/").rsplit("/", 1)[0] if "/" in table_root else "."
        result = daily_user_load(
            spark, files, VersionedTable(spark, table_root), run_clock(spark),
            audit_dir=f"{parent}/audit", archive_root=f"{parent}/archive", raise_on_failure=False,
        )
        print(f"{result.status}: {result.error or 'all rows published'}")
        return 0 if result.status == "success" else 1
    finally:
        spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
