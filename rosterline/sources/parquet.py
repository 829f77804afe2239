"""Reading the stored tables.

Each table is a Parquet dataset ``<base>/<name>.parquet``. Reads are lazy, so
later projections and filters are pruned and pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
