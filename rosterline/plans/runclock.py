"""The single load time of a run.

A run takes one ``run_ts`` and stamps every row with it. Callers pass it
explicitly; otherwise it comes from the session setting ``rosterline.run_ts``
(``YYYY-MM-DD HH:MM:SS[.ffffff]``, e.g. given with ``--conf`` on submit), and
otherwise it is the current UTC time, read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rosterline.functions.stamps import now_naive

RUN_TS_CONF = "rosterline.run_ts"


def parse_stamp(text: str) -> dt.datetime:
    text = text.strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {text!r}")


def configured_run_ts(spark: SparkSession) -> dt.datetime | None:
    """The load time that the session names, if any."""
    configured = spark.conf.get(RUN_TS_CONF, None)
    return parse_stamp(configured) if configured else None


def run_clock(spark: SparkSession, run_ts: dt.datetime | str | None = None) -> dt.datetime:
    """Resolve the run's load time: argument, then session setting, then now."""
    if isinstance(run_ts, dt.datetime):
        return run_ts
    if isinstance(run_ts, str):
        return parse_stamp(run_ts)
    return configured_run_ts(spark) or now_naive()
