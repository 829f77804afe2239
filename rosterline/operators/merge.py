"""Changes to the users table as joins: defaults, inserts, updates and upserts.

Parquet tables have no MERGE, UPDATE, defaults or identity columns. Each
operation here computes the whole next state of the table (or the rows to
append) as a DataFrame; :class:`rosterline.tables.store.VersionedTable`
publishes it in one step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit
from rosterline.functions.text import trimmed_length
from rosterline.operators.ids import assign_ids, max_id, number_rows, user_order
from rosterline.tables.spec import USERS, USERS_COLUMNS, TableSpec
from rosterline.operators.materialize import materialize


class BatchRejected(RuntimeError):
    """A batch broke a table rule; nothing of it was written."""


def default_value(spec_default: str | None, run_ts: dt.datetime) -> Column | None:
    """The column expression for a declared default, or None."""
    if spec_default is None or spec_default == "next id":
        return None
    if spec_default == "current_timestamp":
        return ntz_lit(run_ts)
    if spec_default == "current_user":
        return F.expr("current_user()")
    if spec_default.startswith("'") and spec_default.endswith("'"):
        return F.lit(spec_default[1:-1].replace("''", "'"))
    raise ValueError(f"unknown default {spec_default!r}")


def apply_defaults(df: DataFrame, run_ts: dt.datetime, spec: TableSpec = USERS) -> DataFrame:
    """Add the columns ``df`` omits, filled with their declared defaults.

    Columns present in ``df`` keep their values, NULLs included: defaults fill
    omitted columns, never NULL values.
    """
    added = {}
    for c in spec.columns:
        if c.name in df.columns:
            continue
        value = default_value(c.default, run_ts)
        if value is not None:
            added[c.name] = value.cast(c.data_type)
    return df.withColumns(added)


def cut_to_limits(df: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Cut values longer than their limit only by trailing spaces to the limit.

    Values whose content itself is too long are left as they are; the load
    checks reject those.
    """
    cut = {}
    for c, n in spec.max_lengths.items():
        if c in df.columns:
            only_spaces = (F.char_length(c) > n) & (trimmed_length(c) <= n)
            cut[c] = F.when(only_spaces, F.substring(c, 1, n)).otherwise(F.col(c))
    return df.withColumns(cut)


def as_users_rows(df: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Select the table's columns in order with their declared types."""
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def new_user_rows(batch: DataFrame, users: DataFrame, run_ts: dt.datetime,
                  order=("username", "email", "first_name", "last_name"), cut: bool = True) -> DataFrame:
    """Batch rows made ready to append: stamps, defaults, lengths cut, ids."""
    stamped = batch.select("username", "email", "first_name", "last_name").withColumns(
        {"created_at": ntz_lit(run_ts), "updated_at": ntz_lit(run_ts)}
    )
    ready = apply_defaults(stamped, run_ts)
    if cut:
        ready = cut_to_limits(ready)
    return as_users_rows(assign_ids(ready, users, order))


def first_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The first row per ``key`` (one column or several) in ``order`` (ascending, NULLs last).

    A ``min`` over a struct that puts a NULL flag before each ordering column;
    combined map-side, so a hot key is reduced before the shuffle.
    """
    parts = []
    for n in order:
        parts += [F.col(n).isNull().alias(f"_{n}_null"), F.col(n).alias(f"_{n}")]
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(keys).agg(F.min(F.struct(F.struct(*parts).alias("k"), *[F.col(c) for c in others])).alias("b"))
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in others]).select(*df.columns)


def rows_to_insert_if_absent(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Batch rows whose username is neither stored nor on an earlier batch row."""
    first = first_per_key(batch.where(F.col("username").isNotNull()), "username", ["email", "first_name", "last_name"])
    return first.join(users.select("username"), "username", "left_anti")


def email_violations(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Kept rows whose email is NULL, already stored, or on another kept row."""
    counts = kept.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    stored = users.where(F.col("email").isNotNull()).select("email").distinct().withColumn("stored", F.lit(True))
    flagged = kept.join(counts, "email", "left").join(stored, "email", "left")
    return flagged.where(
        F.col("email").isNull() | (F.col("n") > 1) | F.coalesce(F.col("stored"), F.lit(False))
    )


def insert_if_absent(batch: DataFrame, users: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows to append: first batch row per username not yet taken.

    Raises :class:`BatchRejected` when a kept row has a NULL email or one that
    is stored or repeated among kept rows; a clash on email alone is an error.
    """
    kept = materialize(rows_to_insert_if_absent(batch, users))
    if not email_violations(kept, users).isEmpty():
        raise BatchRejected("email clash among rows to insert")
    return new_user_rows(kept, users, run_ts)


UPDATABLE = ["first_name", "last_name", "email", "owner", "sensitivity_level", "retention_period"]


def latest_values(updates: DataFrame, columns=UPDATABLE) -> DataFrame:
    """Per username, each column's latest non-NULL requested value.

    Requests apply in ``requested_at`` then ``update_id`` order, so each
    column ends with its latest supplied value. One aggregate, combined
    map-side: ``max`` over a struct whose order key leads, NULL values skipped.
    """
    aggs = []
    for c in columns:
        aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct("requested_at", "update_id", F.col(c).alias("v")))).alias(c)
        )
    return (
        updates.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(*aggs)
        .select("username", *[F.col(f"{c}.v").alias(c) for c in columns])
    )


def update_with_touch(users: DataFrame, updates: DataFrame, run_ts: dt.datetime, columns=UPDATABLE) -> DataFrame:
    """The users table after applying requested changes.

    Matched rows (exact username) take each column's latest non-NULL value and
    ``updated_at = run_ts``, even if nothing changed; a supplied stamp is
    ignored. id, username and created_at never change; unmatched rows stay.
    """
    latest = latest_values(updates, columns).withColumn("_matched", F.lit(True))
    joined = users.join(latest.select("username", "_matched", *[F.col(c).alias(f"_new_{c}") for c in columns]), "username", "left")
    out = {}
    for c in columns:
        out[c] = F.coalesce(F.col(f"_new_{c}"), F.col(c))
    out["updated_at"] = F.when(F.col("_matched"), ntz_lit(run_ts)).otherwise(F.col("updated_at"))
    return joined.withColumns(out).select(*users.columns)


def upsert_users(users: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge one row per username: update existing usernames, insert new ones.

    ``batch`` must hold one row per username. Existing rows take the batch's
    non-NULL email, first and last names and ``updated_at = run_ts``; new
    usernames are inserted with defaults, stamps and ids in username order.
    """
    cols = ["email", "first_name", "last_name"]
    b = batch.select("username", *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    updated = users.join(b, "username", "left").withColumns(
        {
            **{c: F.coalesce(F.col(f"_b_{c}"), F.col(c)) for c in cols},
            "updated_at": F.when(F.col("_matched"), ntz_lit(run_ts)).otherwise(F.col("updated_at")),
        }
    ).select(*users.columns)
    new = batch.join(users.select("username"), "username", "left_anti")
    inserted = new_user_rows(new, users, run_ts, order=("username",), cut=False)
    return updated.unionByName(inserted.select(*users.columns))


def seed_accounts(users: DataFrame, seeds: DataFrame, run_ts: dt.datetime, set_order=("init_a", "init_b")) -> DataFrame:
    """Apply seed sets in order, skipping usernames that already exist.

    Within a set a repeated username is inserted once. If a remaining seed's
    email is already stored or repeats within the set, that set adds nothing
    and later sets are not applied. Returns the users table afterwards.
    """
    current = users
    for name in set_order:
        rows = seeds.where(F.col("set_name") == name).select("username", "email", "first_name", "last_name")
        kept = rows_to_insert_if_absent(rows, current)
        if not email_violations(kept, current).isEmpty():
            break
        start = max_id(current) + 1
        stamped = apply_defaults(
            kept.withColumns({"created_at": ntz_lit(run_ts), "updated_at": ntz_lit(run_ts)}), run_ts
        )
        numbered = number_rows(stamped, user_order("username"), start=start, name="id")
        current = materialize(current.unionByName(as_users_rows(numbered)))
    return current


def email_clashes_after_update(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Users whose email would equal another user's once updates apply."""
    holders = updated.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("holders"))
    clashing = updated.join(holders.where(F.col("holders") > 1), "email", "inner")
    before = stored.select("id", F.col("email").alias("_old_email"))
    return clashing.join(before, "id", "left").select(
        "id",
        "username",
        "email",
        (~F.col("email").eqNullSafe(F.col("_old_email"))).alias("changed"),
        "holders",
    )


__all__ = [
    "BatchRejected",
    "USERS_COLUMNS",
    "apply_defaults",
    "cut_to_limits",
    "email_clashes_after_update",
    "first_per_key",
    "insert_if_absent",
    "latest_values",
    "new_user_rows",
    "seed_accounts",
    "update_with_touch",
    "upsert_users",
]
