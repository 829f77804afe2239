"""Reports over the run log (the ``etl_metrics`` layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_status(col: str = "status"):
    """Status compared ignoring case and surrounding spaces."""
    return F.lower(F.trim(F.col(col)))


def task_run_summary(runs: DataFrame) -> DataFrame:
    """Per job and step: runs, successes, failures, rows handled and time spent.

    NULL job or step names form their own group. Sums and maxima ignore NULLs.
    """
    status = normalized_status()
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "success").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.sum("records_processed").alias("records"),
        F.sum("execution_time_seconds").cast("decimal(30,6)").alias("total_seconds"),
        F.max("execution_time_seconds").alias("max_seconds"),
        F.max("execution_date").alias("last_execution_date"),
    )


def latest_task_status(runs: DataFrame) -> DataFrame:
    """The last attempt per job, step and scheduled day.

    Attempts order by ``created_at`` (NULL first) and then ``id``, so a retry
    replaces earlier failures. ``max`` over a struct picks the last attempt
    with a map-side combine; no window or sort is needed.
    """
    key = F.struct(
        F.col("created_at").isNotNull().alias("has_ts"),
        F.col("created_at").alias("created_at"),
        F.col("id").alias("id"),
        F.col("status").alias("status"),
        F.col("records_processed").alias("records_processed"),
        F.col("error_message").alias("error_message"),
    )
    last = runs.groupBy("dag_id", "task_id", "execution_date").agg(F.max(key).alias("last"))
    return last.select(
        "dag_id",
        "task_id",
        "execution_date",
        "last.id",
        "last.status",
        "last.records_processed",
        "last.error_message",
    )



def run_outcomes_by_day(runs: DataFrame) -> DataFrame:
    """Per job and scheduled day: how its steps ended after retries.

    Each step counts by its last attempt (see :func:`latest_task_status`).
    ``outcome`` is ``success`` when every step's last attempt succeeded, else
    ``failed``; ``failed_steps`` lists the other steps in name order;
    ``attempts`` counts all run-log rows of the day.
    """
    last = latest_task_status(runs).withColumn("ok", F.lower(F.trim(F.col("status"))) == "success")
    attempts = runs.groupBy("dag_id", "execution_date").agg(F.count(F.lit(1)).alias("attempts")).select(
        F.col("dag_id").alias("a_dag"), F.col("execution_date").alias("a_day"), "attempts"
    )
    per_day = last.groupBy("dag_id", "execution_date").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if("ok").alias("steps_succeeded"),
        F.array_sort(F.collect_list(F.when(~F.coalesce(F.col("ok"), F.lit(False)), F.col("task_id")))).alias("failed_steps"),
    )
    # NULL job names and days are groups of their own, so match them NULL-safely.
    same_day = per_day["dag_id"].eqNullSafe(attempts["a_dag"]) & per_day["execution_date"].eqNullSafe(attempts["a_day"])
    return per_day.join(attempts, same_day, "left").select(
        "dag_id",
        "execution_date",
        "steps",
        "steps_succeeded",
        "failed_steps",
        F.when(F.col("steps_succeeded") == F.col("steps"), F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        "attempts",
    )
