"""Row transforms of staged people: projection, usernames and audit stamps.

All functions here are narrow (no shuffle) except :func:`preview_rows`, which is
a top-k, and :func:`first_row_per_username`, a map-side-combined aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit
from rosterline.functions.text import make_username

PERSON_COLUMNS = ["first_name", "last_name", "email"]
TRANSFORM_COLUMNS = ["first_name", "last_name", "email", "username", "created_at", "updated_at"]

UsernameRule = Callable[[Column, Column], Column]


def select_user_columns(df: DataFrame) -> DataFrame:
    """Keep ``first_name``, ``last_name`` and ``email`` exactly as they are."""
    return df.select(*PERSON_COLUMNS)


def add_audit_timestamps(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``created_at`` and ``updated_at``, both the run's single load time."""
    stamp = ntz_lit(run_ts)
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


def with_username(df: DataFrame, rule: UsernameRule = make_username, name: str = "username") -> DataFrame:
    """Add a username column derived from ``first_name`` and ``last_name``."""
    return df.withColumn(name, rule(F.col("first_name"), F.col("last_name")))


def transform_users(df: DataFrame, run_ts: dt.datetime, rule: UsernameRule = make_username) -> DataFrame:
    """The load transform: names and email unchanged, a username, two stamps.

    One output row per input row, in one projection: no filtering, no
    deduplication and no shuffle.
    """
    stamp = ntz_lit(run_ts)
    return df.select(
        "first_name",
        "last_name",
        "email",
        rule(F.col("first_name"), F.col("last_name")).alias("username"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def preview_order(*names: str) -> list[Column]:
    """Ascending code-point order with NULLs last, one entry per column."""
    return [F.col(n).asc_nulls_last() for n in names]


def preview_rows(transformed: DataFrame, n: int = 20, show: bool = False) -> DataFrame:
    """The first ``n`` transformed rows by username, email, first and last name.

    Spark plans ``orderBy(...).limit(n)`` as a top-k (each task keeps ``n``
    rows), so no full sort is needed. With ``show`` the rows are printed
    untruncated.
    """
    top = transformed.orderBy(*preview_order("username", "email", "first_name", "last_name")).limit(n)
    if show:
        # At most n rows: print them and hand back the very same rows.
        rows = top.collect()
        top = transformed.sparkSession.createDataFrame(rows, transformed.schema)
        top.show(n, truncate=False)
    return top


def _nulls_last_key(*names: str) -> Column:
    """A struct that orders rows by ``names`` ascending with NULLs last."""
    parts = []
    for n in names:
        parts.append(F.col(n).isNull().alias(f"{n}__null"))
        parts.append(F.col(n).alias(n))
    return F.struct(*parts)


def first_row_per_username(transformed: DataFrame) -> DataFrame:
    """One row per username: the smallest by email, first and last name.

    The choice is a ``min`` over a struct key, which Spark combines map-side, so
    a username carried by a large share of the rows never gathers its rows in
    one task.
    """
    key_cols = ["email", "first_name", "last_name"]
    rest = [c for c in transformed.columns if c not in key_cols + ["username"]]
    best = transformed.groupBy("username").agg(
        F.min(F.struct(_nulls_last_key(*key_cols).alias("k"), *[F.col(c) for c in rest])).alias("best")
    )
    return best.select(
        F.col("best.k.first_name").alias("first_name"),
        F.col("best.k.last_name").alias("last_name"),
        F.col("best.k.email").alias("email"),
        "username",
        *[F.col(f"best.{c}").alias(c) for c in rest],
    ).select(*transformed.columns)
