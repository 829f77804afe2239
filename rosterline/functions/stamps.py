"""Literal run stamps as ``timestamp_ntz`` columns.

A load takes one ``run_ts`` for the whole run, so every stamped row carries the
same value regardless of when its task runs. Literals are built from text, which
makes them independent of the session and Python time zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A constant ``timestamp_ntz`` column for a naive datetime, date or text."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_start(value: dt.datetime | dt.date) -> dt.datetime:
    """Midnight starting the day of ``value``."""
    if isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime(value.year, value.month, value.day)


def now_naive() -> dt.datetime:
    """The current UTC time without zone, to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
