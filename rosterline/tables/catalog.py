"""Creating the target tables in Spark's catalog from their specs.

``CREATE TABLE IF NOT EXISTS`` leaves existing tables and their rows alone, so
running set-up twice equals running it once. Each table gets a comment,
column types, comments and defaults, and its rules as table properties
(``rosterline.required``, ``rosterline.unique``, ``rosterline.max_length.<col>``,
``rosterline.default.<col>``) so load checks can rebuild the spec from the
catalog with :func:`spec_from_catalog`. Parquet tables accept but do not
enforce NOT NULL, lengths or uniqueness; the load checks do that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.tables.spec import ColumnSpec, TableSpec

PROP = "rosterline"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _default_sql(c: ColumnSpec) -> str | None:
    if c.default is None or c.default == "next id":
        return None
    if c.default == "current_timestamp":
        return "CAST(current_timestamp() AS TIMESTAMP_NTZ)" if c.data_type == "timestamp_ntz" else "current_timestamp()"
    if c.default == "current_user":
        return "current_user()"
    return c.default


def create_table_sql(spec: TableSpec, database: str) -> str:
    cols = []
    for c in spec.columns:
        part = f"`{c.name}` {c.data_type.upper()}"
        if c.required:
            part += " NOT NULL"
        default = _default_sql(c)
        if default:
            part += f" DEFAULT {default}"
        if c.comment:
            part += f" COMMENT {_quote(c.comment)}"
        cols.append(part)
    props = {
        f"{PROP}.required": ",".join(c.name for c in spec.columns if c.required),
        f"{PROP}.unique": ",".join(c.name for c in spec.columns if c.unique),
    }
    for c in spec.columns:
        if c.max_length is not None:
            props[f"{PROP}.max_length.{c.name}"] = str(c.max_length)
        if c.default is not None:
            props[f"{PROP}.default.{c.name}"] = c.default
    props_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    comment = f" COMMENT {_quote(spec.comment)}" if spec.comment else ""
    return (
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({', '.join(cols)}) USING parquet"
        f"{comment} TBLPROPERTIES ({props_sql})"
    )


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, at ``location`` (a shared folder) when given."""
    loc = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def ensure_tables(spark: SparkSession, specs: dict[str, TableSpec], database: str) -> None:
    """Create every table in ``specs`` that does not exist yet."""
    for spec in specs.values():
        spark.sql(create_table_sql(spec, database))


def describe_columns(spark: SparkSession, specs: dict[str, TableSpec], database: str) -> DataFrame:
    """One row per column of the tables as the catalog describes them.

    ``max_length`` and ``required`` come from each table's recorded rules.
    """
    rows = []
    for name in sorted(specs):
        spec = spec_from_catalog(spark, database, name)
        for i, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            c = spec.column(col.name)
            rows.append((name, col.name, i, col.dataType, c.max_length, c.required))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, ordinal int, data_type string, max_length int, required boolean",
    )


def spec_from_catalog(spark: SparkSession, database: str, table: str) -> TableSpec:
    """Rebuild a table's spec from its catalog columns and recorded rules."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table}`").collect()}
    required = set(filter(None, props.get(f"{PROP}.required", "").split(",")))
    unique = set(filter(None, props.get(f"{PROP}.unique", "").split(",")))
    cols = []
    for col in spark.catalog.listColumns(f"`{database}`.`{table}`"):
        length = props.get(f"{PROP}.max_length.{col.name}")
        cols.append(
            ColumnSpec(
                col.name,
                col.dataType,
                int(length) if length else None,
                col.name in required,
                col.name in unique,
                props.get(f"{PROP}.default.{col.name}"),
                col.description,
            )
        )
    return TableSpec(table, tuple(cols))
