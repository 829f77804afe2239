"""Reading corpus tables, staging intermediate ones and naming their rows."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import new_work_dir

#: Two columns that name a row by its id and text; equal rows share them.
ROW_KEY = ["_row_id", "_row_hash"]


_held: dict = {}


def held(key: Hashable, make: Callable[[], Any] = dict) -> Any:
    """A large table that a Python worker keeps between tasks, made once.

    A worker keeps one at a time: asking for another frees the last, so that the steps
    of a long job do not add up in workers that Spark uses again.
    """
    if key not in _held:
        _held.clear()
        gc.collect()
        _held[key] = make()
    return _held[key]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    What a Python worker makes of a batch of texts takes several times their room, and
    all workers of an executor do so at once.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``, one file or many."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps, and retries after a lost executor, read the files instead of
    computing the rows again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEY`, never NULL, so that rows without an id can be joined too."""
    return docs.withColumns(
        {
            "_row_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))),
            "_row_hash": F.xxhash64("text"),
        }
    )


def join_by_key(rows: DataFrame, values: DataFrame, keys: list[str], weight: str, how: str = "inner") -> DataFrame:
    """``rows`` with the ``values`` of their key, however many rows share one.

    ``values`` has one row for each key and in ``weight`` how many of ``rows`` have
    it. Keys with over a thousandth of all rows, fewer than 1,000 by that, are
    broadcast, so that their rows stay where they are; the others are shuffled.
    ``how`` is "inner" or "left". Both tables are read twice, so stage them first.
    """
    limit = (values.agg(F.sum(weight)).first()[0] or 0) / 1000
    frequent = values.where(F.col(weight) > limit).drop(weight)
    others = values.where(F.col(weight) <= limit).drop(weight)
    there = rows.join(F.broadcast(frequent), keys)
    rest = rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti")
    return there.unionByName(rest.join(others, keys, how))
