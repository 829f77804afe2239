"""Freshness: did the load leave rows created on or after the run day?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import day_start, ntz_lit


class NothingNew(RuntimeError):
    """No user row was created since the day that a check looks at."""


def filter_since(df: DataFrame, as_of: dt.datetime, ts_col: str = "created_at") -> DataFrame:
    """Rows stamped at or after ``as_of``; NULL stamps drop out.

    The column is compared bare, so the predicate reaches the Parquet scan.
    """
    return df.where(F.col(ts_col) >= ntz_lit(as_of))


def has_data(users: DataFrame, as_of: dt.date | dt.datetime, ts_col: str = "created_at", fail: bool = False) -> DataFrame:
    """One row: ``has_data`` is 1 if any row was created at or after midnight of ``as_of``.

    With ``fail`` the row raises an error when evaluated and the value is 0.
    """
    flag = F.when(F.count(F.lit(1)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    out = filter_since(users.select(ts_col), day_start(as_of), ts_col).agg(flag.alias("has_data"))
    if fail:
        out = out.select(
            F.when(F.col("has_data") == 0, F.raise_error(F.lit(f"no user row created since {as_of}")))
            .otherwise(F.col("has_data"))
            .cast("int")
            .alias("has_data")
        )
    return out
