"""Retention periods as people write them, and when they run out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit

#: A whole number and a unit, apart by spaces.
PERIOD = "(?i)^ *([0-9]+) +(day|month|year)s? *$"
#: Periods of more than these many units end beyond any date in use, so never.
LONGEST = {"day": 3_000_000, "month": 96_000, "year": 8_000}


def is_period(text: Column) -> Column:
    """Whether ``text`` can be read as a period; false for NULL."""
    return F.coalesce(text.rlike(PERIOD), F.lit(False))


def expired_at(start: Column, period: Column) -> Column:
    """``start`` plus ``period`` by the calendar, at the same time of day.

    Where the month reached lacks the day, its last day counts. NULL if there is no
    start, the period cannot be read, or it never ends.
    """
    unit = F.lower(F.regexp_extract(period, PERIOD, 2))
    digits = F.when(is_period(period), F.regexp_extract(period, PERIOD, 1))
    count = F.coalesce(digits.try_cast("bigint"), F.lit(2**62))
    units = lambda name: F.when((unit == name) & (count <= LONGEST[name]), count.cast("int"))
    return F.coalesce(
        start + F.make_dt_interval(units("day")),
        start + F.make_ym_interval(F.lit(0), units("month")),
        start + F.make_ym_interval(units("year"), F.lit(0)),
    )


def with_expiry(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``users`` with expired_at, and expired: whether that is at or before ``as_of``."""
    ends = users.withColumn("expired_at", expired_at(F.col("created_at"), F.col("retention_period")))
    return ends.withColumn("expired", F.coalesce(F.col("expired_at") <= ntz_lit(as_of), F.lit(False)))
