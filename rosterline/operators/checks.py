"""Table rules applied to whole batches: required, length and unique keys.

A relational database checks these row by row on insert. Here each rule is a
set operation on the whole batch, so a load can report every violation at once
and reject or quarantine before anything is written.

Uniqueness is computed from per-key counts, which Spark combines map-side, and
joined back to the rows. A key carried by a large share of the rows (a
placeholder email, say) therefore never gathers its rows in one task; adaptive
execution splits the skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit
from rosterline.functions.text import trimmed_length
from rosterline.operators.materialize import written
from rosterline.tables.spec import USERS, TableSpec

ROW_KEYS = ["drop_name", "line_no", "landed_at"]


def _present(df: DataFrame, names) -> list[str]:
    return [n for n in names if n in df.columns]


def _explode_flags(flags: list[tuple[str, Column]]) -> Column:
    """One array element per true flag, holding its name."""
    return F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])))


def check_not_null(batch: DataFrame, spec: TableSpec = USERS, row_keys=ROW_KEYS) -> DataFrame:
    """One row per batch row and required column holding NULL.

    The empty string and the text ``NA`` are values, not NULL, and pass.
    """
    cols = _present(batch, spec.required)
    return batch.select(
        *row_keys, _explode_flags([(c, F.col(c).isNull()) for c in cols]).alias("column_name")
    )


def check_max_length(batch: DataFrame, spec: TableSpec = USERS, row_keys=ROW_KEYS) -> DataFrame:
    """One row per batch value longer than its column allows.

    Length counts code points after trailing spaces are removed, since those
    are cut on load. NULL never fails.
    """
    limits = {c: n for c, n in spec.max_lengths.items() if c in batch.columns}
    rows = batch.select(
        *row_keys,
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            trimmed_length(c) > n,
                            F.struct(F.lit(c).alias("column_name"), trimmed_length(c).cast("int").alias("length")),
                        )
                        for c, n in limits.items()
                    ]
                )
            )
        ).alias("v"),
    )
    return rows.select(*row_keys, "v.column_name", "v.length")


def _key_values(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot key columns to ``(column_name, value)`` rows, NULL values dropped."""
    extra = extra or []
    return (
        df.select(
            *extra,
            F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("value")) for k in keys])).alias("kv"),
        )
        .select(*extra, "kv.column_name", "kv.value")
        .where(F.col("value").isNotNull())
    )


def check_unique(batch: DataFrame, keys=("username", "email")) -> DataFrame:
    """Key values carried by more than one batch row, each key on its own.

    Comparison is exact and case-sensitive. ``occurrences`` counts rows,
    exact repeats included.
    """
    return (
        _key_values(batch, list(keys))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_against_stored(
    batch: DataFrame, stored: DataFrame, keys=("username", "email"), row_keys=ROW_KEYS, id_col: str = "id"
) -> DataFrame:
    """Batch rows whose key value already belongs to a stored row.

    One output row per batch row and key, with the id of the stored holder.
    """
    b = _key_values(batch, list(keys), row_keys)
    s = _key_values(stored, list(keys), [id_col]).withColumnRenamed(id_col, "stored_id")
    return b.join(s, ["column_name", "value"], "inner").select(*row_keys, "column_name", "value", "stored_id")


def key_flags(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Per distinct non-NULL key value of the batch: repeated and taken flags.

    ``repeated`` means more than one batch row carries it; ``taken`` that a
    stored row does.
    """
    counts = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    flags = counts.select(key, (F.col("n") > 1).alias(f"{key}_repeated"))
    if stored is None:
        return flags.withColumn(f"{key}_taken", F.lit(False))
    taken = stored.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"{key}_taken", F.lit(True))
    return flags.join(taken, key, "left").fillna(False, subset=[f"{key}_taken"])


# Per-row rule names in ascending order, as reported in ``reasons``.
RULES = sorted(
    [
        "email_null",
        "username_null",
        "username_too_long",
        "first_name_too_long",
        "last_name_too_long",
        "email_too_long",
        "username_repeated",
        "email_repeated",
        "username_taken",
        "email_taken",
    ]
)


def row_rule_flags(spec: TableSpec = USERS, columns=None) -> dict[str, Column]:
    """Per-row rules that need no other rows: NULL required keys and lengths."""
    flags: dict[str, Column] = {}
    for c in spec.required:
        if columns is None or c in columns:
            flags[f"{c}_null"] = F.col(c).isNull()
    for c, n in spec.max_lengths.items():
        if columns is None or c in columns:
            flags[f"{c}_too_long"] = F.coalesce(trimmed_length(c) > n, F.lit(False))
    return flags


def reasons_column(flags: dict[str, Column]) -> Column:
    """The names of the true flags, ascending, as an array (empty when none)."""
    return F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in sorted(flags)]))


def annotate_rules(
    batch: DataFrame, stored: DataFrame | None, spec: TableSpec = USERS, keys=("username", "email")
) -> DataFrame:
    """Add one boolean column per rule, plus ``reasons`` and ``valid``.

    Rules: NULL required keys, values over their length limit, key values on
    more than one batch row (every such row fails, repeats included) and key
    values already stored. ``reasons`` lists broken rule names ascending.
    """
    out = batch
    for k in keys:
        # With the flags written first, a join on a very common key can be split.
        out = out.join(written(key_flags(batch, stored, k)), k, "left")
    flags = row_rule_flags(spec, batch.columns)
    for k in keys:
        flags[f"{k}_repeated"] = F.coalesce(F.col(f"{k}_repeated"), F.lit(False))
        flags[f"{k}_taken"] = F.coalesce(F.col(f"{k}_taken"), F.lit(False))
    out = out.withColumns({name: cond for name, cond in flags.items()})
    return out.withColumn("reasons", reasons_column({n: F.col(n) for n in flags})).withColumn(
        "valid", F.size("reasons") == 0
    )


def quarantine_invalid_rows(batch: DataFrame, stored: DataFrame, spec: TableSpec = USERS, row_keys=ROW_KEYS) -> DataFrame:
    """Every batch row marked valid or invalid, with the rules it breaks."""
    return annotate_rules(batch, stored, spec).select(*row_keys, "username", "email", "reasons", "valid")


def reject_reasons_by_drop(annotated: DataFrame) -> DataFrame:
    """Per drop and broken rule, the number of rows that break it."""
    return (
        annotated.where(~F.col("valid"))
        .select("drop_name", F.explode("reasons").alias("rule"))
        .groupBy("drop_name", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Load checks of the quality report, in report order.
QUALITY_CHECKS = [
    "not_null_username",
    "not_null_email",
    "max_length_username",
    "max_length_email",
    "max_length_first_name",
    "max_length_last_name",
    "unique_username",
    "unique_email",
    "has_data",
]


def quality_report(
    annotated: DataFrame,
    stored: DataFrame,
    as_of: dt.datetime,
    run_ts: dt.datetime,
    table_name: str = "users",
    user: Column | None = None,
) -> DataFrame:
    """One audit row per load check, in the layout of the quality results table.

    ``annotated`` comes from :func:`annotate_rules`. One aggregate computes all
    batch counts; ``has_data`` counts stored rows created since ``as_of``.
    """
    failed = {
        "not_null_username": F.col("username_null"),
        "not_null_email": F.col("email_null"),
        "max_length_username": F.col("username_too_long"),
        "max_length_email": F.col("email_too_long"),
        "max_length_first_name": F.col("first_name_too_long"),
        "max_length_last_name": F.col("last_name_too_long"),
        "unique_username": F.col("username_repeated") | F.col("username_taken"),
        "unique_email": F.col("email_repeated") | F.col("email_taken"),
    }
    batch_totals = annotated.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(cond).alias(name) for name, cond in failed.items()],
    )
    batch_rows = batch_totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("bigint").alias("id"),
                        F.lit(name).alias("check_name"),
                        F.col("checked").alias("records_checked"),
                        F.col(name).alias("records_failed"),
                    )
                    for i, name in enumerate(QUALITY_CHECKS[:-1])
                ]
            )
        )
    ).withColumn("passed", F.col("records_failed") == 0)
    fresh = freshness_counts(stored, as_of, len(QUALITY_CHECKS))
    return as_quality_results(batch_rows.unionByName(fresh), run_ts, table_name, user)


def freshness_counts(stored: DataFrame, as_of: dt.datetime, number: int = 1) -> DataFrame:
    """The has_data check as one row of counts, with the id ``number``."""
    return stored.agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if(F.col("created_at") >= ntz_lit(as_of)).alias("fresh"),
    ).select(
        F.lit(number).cast("bigint").alias("id"),
        F.lit("has_data").alias("check_name"),
        "records_checked",
        F.lit(None).cast("bigint").alias("records_failed"),
        (F.col("fresh") > 0).alias("passed"),
    )


def as_quality_results(counts: DataFrame, run_ts: dt.datetime, table_name: str = "users",
                       user: Column | None = None) -> DataFrame:
    """Counts of checks in the layout of the quality results table."""
    user = user if user is not None else F.expr("current_user()")
    return counts.select(
        "id",
        F.lit(table_name).alias("table_name"),
        "check_name",
        "passed",
        "records_checked",
        "records_failed",
        ntz_lit(run_ts).alias("execution_date"),
        user.cast("string").alias("execution_by"),
    )


def spec_validation(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Check a stored table against every rule its spec declares.

    One row per (column, rule) for ``required``, ``max_length`` and
    ``unique`` declarations; all counts come from one scan plus one aggregate
    per unique column.
    """
    rules: list[tuple[str, str, Column | None]] = []
    for c in spec.columns:
        if c.name not in table.columns:
            continue
        if c.required:
            rules.append((c.name, "required", F.col(c.name).isNull()))
        if c.max_length is not None:
            rules.append((c.name, "max_length", F.coalesce(trimmed_length(c.name) > c.max_length, F.lit(False))))
        if c.unique:
            rules.append((c.name, "unique", None))
    annotated = table
    for name, rule, _ in rules:
        if rule == "unique":
            annotated = annotated.join(key_flags(table, None, name), name, "left")
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    for i, (name, rule, cond) in enumerate(rules):
        if rule == "unique":
            cond = F.coalesce(F.col(f"{name}_repeated"), F.lit(False))
        aggs.append(F.count_if(cond).alias(f"r{i}"))
    totals = annotated.agg(*aggs)
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col("rows_checked"),
                        F.col(f"r{i}").alias("rows_failed"),
                    )
                    for i, (name, rule, _) in enumerate(rules)
                ]
            )
        )
    ).withColumn("passed", F.col("rows_failed") == 0)
