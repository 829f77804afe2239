"""Cutting lineage at a step whose result several later steps read.

``DataFrame.checkpoint`` writes the rows to the session's checkpoint folder
(shared by all executors), so later steps and retries after a lost executor
read them back instead of recomputing. An eager checkpoint runs its plan twice
(one job to count, one to write), so the rows are persisted first and the
write reads them from the cache; the cache is dropped once the checkpoint
exists.

A checkpoint keeps partitions and their order, but writes row by row, and Spark
does not know how small it is. :func:`written` is quicker where order does not
matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from rosterline.session import new_work_dir, shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once."""
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back, in any order."""
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
