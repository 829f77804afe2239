"""What jobs write beside their results, and tables stored as folders of part files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterline.operators import analysis, merge
from rosterline.plans import load_jobs, loads, table_jobs
from rosterline.sources import landing
from rosterline.tables.store import VersionedTable

RUN = dt.datetime(2026, 1, 12, 6)
USERS = (
    "id bigint, username string, email string, first_name string, last_name string, created_at timestamp_ntz,"
    " updated_at timestamp_ntz, owner string, sensitivity_level string, retention_period string"
)


def users_table(spark, root):
    table = VersionedTable(spark, root)
    table.create(spark.createDataFrame([(1, "svc", "svc@x.cz", None, None, RUN, RUN, "o", "low", "1 year")], USERS))
    return table


@pytest.fixture
def parts(spark, sf001, scratch):
    """The small tables, each stored as a folder of several part files."""
    for name in ("drop_files", "person_rows", "stored_users"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def landed(spark, folder, name, person):
    # An invented person: nobody has this name and address.
    content = f"first_name,last_name,email\n{person},Testova,{person}@example.com\n".lower()
    rows = [(name, RUN, RUN, content)]
    kinds = "file_name string, landed_at timestamp_ntz, modified_at timestamp_ntz, content string"
    files = spark.createDataFrame(rows, kinds)
    files.coalesce(1).write.mode("append").parquet(folder)
    return files.schema


def test_emails_are_judged_as_they_are_stored(spark, scratch):
    email = "a" * 90 + "@x.example"
    rows = [("a_b", email + " " * 5, "a", "b"), ("c_d", email + " " * 9, "c", "d"), ("e_f", "e@x.cz", "e", "f")]
    batch = spark.createDataFrame(rows, "username string, email string, first_name string, last_name string")
    table = users_table(spark, f"{scratch}/users")
    after = loads.load_clean_rows(spark, batch, table, RUN, f"{scratch}/quarantine")
    assert {r["username"] for r in after.collect()} == {"svc", "e_f"}
    with pytest.raises(merge.BatchRejected):
        loads.load_batch_all_or_nothing(batch.where("username != 'e_f'"), table, RUN)


def test_rejected_loads_are_recorded(spark, sf001, scratch):
    for job in (load_jobs.atomic_load, load_jobs.insert_if_absent):
        before = spark.read.parquet(f"{sf001}/stored_users.parquet").count()
        assert job(spark, sf001, RUN, f"{scratch}/{job.__name__}").count() == before
        log = spark.read.parquet(f"{scratch}/{job.__name__}/audit/etl_metrics").collect()
        assert [r["status"] for r in log] == ["failed"]
        with pytest.raises(merge.BatchRejected):
            job(spark, sf001, RUN, f"{scratch}/{job.__name__}-raised", raise_on_failure=True)


def test_valid_and_quarantined_rows_are_written_apart(spark, sf001, scratch):
    marked = table_jobs.quarantine_invalid_rows(spark, sf001, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/valid").count() == marked.where("valid").count()
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantined.count() == marked.where("NOT valid").count()
    assert quarantined.where(F.size("reasons") == 0).isEmpty()


def test_an_empty_username_is_a_value(spark):
    rows = [("d", "", "x"), ("d", "a", "x"), ("d", "b", None)]
    row = analysis.approx_distinct_keys(spark.createDataFrame(rows, "drop_name string, username string, email string")).first()
    assert (round(row["usernames"]), round(row["emails"])) == (3, 1)


def test_a_blank_header_name_hides_no_missing_column(spark):
    files = spark.createDataFrame(
        [("a.csv", RUN, RUN, "first_name,last_name,\nEva,Testova,\n")],
        "file_name string, landed_at timestamp_ntz, modified_at timestamp_ntz, content string",
    )
    assert landing.csv_header_drift(files).first()["missing_required"] == ["email"]
