"""Declared table rules: columns, types, limits, required and unique keys, defaults.

One :class:`TableSpec` drives table creation, default filling and every load
check, so the rules live in one place. Specs can be read from a table with the
layout of ``table_specs`` (see :func:`specs_from_frame`) or taken from the
built-in :data:`USERS`, :data:`DATA_QUALITY_RESULTS`, :data:`ETL_METRICS` and
:data:`USERS_TRANSFORMED`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    # 'next id', 'current_timestamp', 'current_user', a quoted literal, or None.
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    comment: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        """Required columns other than the generated id."""
        return [c.name for c in self.columns if c.required and c.default != "next id"]

    @property
    def unique_keys(self) -> list[str]:
        """Unique columns other than the generated id."""
        return [c.name for c in self.columns if c.unique and c.default != "next id"]

    @property
    def id_column(self) -> str | None:
        for c in self.columns:
            if c.default == "next id":
                return c.name
        return None

    @property
    def max_lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def ddl_type(self, name: str) -> str:
        return self.column(name).data_type


def _c(*args, **kwargs) -> ColumnSpec:
    return ColumnSpec(*args, **kwargs)


# The users table: id, two unique required keys, names, stamps and three
# governance tags with their declared defaults.
USERS = TableSpec(
    "users",
    (
        _c("id", "bigint", None, True, True, "next id", "row identifier"),
        _c("username", "string", 50, True, True, None, "login name derived from the person's names"),
        _c("email", "string", 100, True, True, None, "contact address"),
        _c("first_name", "string", 50),
        _c("last_name", "string", 50),
        _c("created_at", "timestamp_ntz", None, False, False, "current_timestamp", "load time"),
        _c("updated_at", "timestamp_ntz", None, False, False, "current_timestamp", "reset on every update"),
        _c("owner", "string", 50, False, False, "'data_team'", "governance owner"),
        _c("sensitivity_level", "string", 20, False, False, "'low'"),
        _c("retention_period", "string", 20, False, False, "'1 year'", "free text, not interpreted"),
    ),
    comment="users loaded from landed people drops",
)

# One row per load check.
DATA_QUALITY_RESULTS = TableSpec(
    "data_quality_results",
    (
        _c("id", "bigint", None, True, True, "next id"),
        _c("table_name", "string", 100, True),
        _c("check_name", "string", 100, True),
        _c("passed", "boolean", None, True),
        _c("records_checked", "bigint"),
        _c("records_failed", "bigint"),
        _c("execution_date", "timestamp_ntz", None, False, False, "current_timestamp"),
        _c("execution_by", "string", 50, False, False, "current_user"),
    ),
    comment="results of data quality checks",
)

# One row per pipeline step run.
ETL_METRICS = TableSpec(
    "etl_metrics",
    (
        _c("id", "bigint", None, True, True, "next id"),
        _c("dag_id", "string", 100, comment="job name"),
        _c("task_id", "string", 100, comment="step name"),
        _c("execution_date", "timestamp_ntz"),
        _c("records_processed", "bigint"),
        _c("execution_time_seconds", "decimal(20,6)"),
        _c("status", "string", 20),
        _c("error_message", "string"),
        _c("created_at", "timestamp_ntz", None, False, False, "current_timestamp"),
    ),
    comment="run metrics of load steps",
)

# The unconstrained output of the local and lower-first loads.
USERS_TRANSFORMED = TableSpec(
    "users_transformed",
    (
        _c("first_name", "string"),
        _c("last_name", "string"),
        _c("email", "string"),
        _c("username", "string"),
        _c("created_at", "timestamp_ntz"),
        _c("updated_at", "timestamp_ntz"),
    ),
    comment="transformed people rows without constraints",
)

BUILT_IN = {s.name: s for s in (USERS, DATA_QUALITY_RESULTS, ETL_METRICS, USERS_TRANSFORMED)}

USERS_COLUMNS = USERS.column_names


def specs_from_frame(specs: DataFrame) -> dict[str, TableSpec]:
    """Build table specs from a frame with the ``table_specs`` layout.

    The spec table is configuration with one row per declared column, so it
    is small by nature and read to the driver.
    """
    rows = (
        specs.dropDuplicates(["table_name", "column_name"])
        .select(
            "table_name", "column_name", "ordinal", "data_type", "max_length",
            "required", "unique_key", "default_value", "comment",
        )
        .collect()
    )
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    out = {}
    for table, cols in by_table.items():
        cols.sort(key=lambda r: r["ordinal"])
        out[table] = TableSpec(
            table,
            tuple(
                ColumnSpec(
                    r["column_name"],
                    r["data_type"],
                    r["max_length"],
                    bool(r["required"]),
                    bool(r["unique_key"]),
                    r["default_value"],
                    r["comment"],
                )
                for r in cols
            ),
            comment=BUILT_IN[table].comment if table in BUILT_IN else None,
        )
    return out
