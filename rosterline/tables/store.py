"""Tables published all-or-nothing as versions of Parquet folders.

Plain Parquet folders have no transactions: a failed parallel write can leave
part of a batch behind, and a job that rewrites a table it is reading destroys
its own input. A :class:`VersionedTable` avoids both with two rules:

* data is only ever written to a fresh folder, never over published data;
* a version becomes visible when one small commit row naming its folders is
  appended to ``<root>/_commits`` (a single-file job commit).

Readers take the highest committed version, so they see the whole old table or
the whole new one. An append publishes the old folders plus one new folder, so
stored rows are never copied; a rewrite publishes only its new folder. The
table assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version bigint, paths array<string>, operation string, committed_at timestamp_ntz, rows bigint"


class TableMissing(RuntimeError):
    pass


class VersionedTable:
    """A table whose published state is the highest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def head(self):
        """The latest commit row, or None when the table does not exist."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.orderBy(F.col("version").desc()).limit(1).collect()[0] if not commits.isEmpty() else None

    def operation_starting(self, prefix: str) -> str | None:
        """The operation text of the commit that starts with ``prefix``, if any."""
        commits = self._commits()
        row = None if commits is None else commits.where(F.col("operation").startswith(prefix)).first()
        return row and row["operation"]

    def exists(self) -> bool:
        return self.head() is not None

    def read(self) -> DataFrame:
        head = self.head()
        if head is None:
            raise TableMissing(self.root)
        return self.spark.read.parquet(*head["paths"])

    def _new_folder(self, version: int) -> str:
        return f"{self.root}/data/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, version: int, paths: list[str], operation: str, rows: int | None) -> None:
        row = [(version, paths, operation, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def create(self, df: DataFrame, operation: str = "create") -> None:
        """Publish ``df`` as the first version; fails if the table exists."""
        if self.exists():
            raise FileExistsError(self.root)
        self._write_version(df, 1, [], operation)

    def adopt(self, paths: list[str], operation: str = "adopt") -> None:
        """Start the table from existing Parquet data without copying it."""
        if self.exists():
            raise FileExistsError(self.root)
        self._commit(1, list(paths), operation, None)

    def _write_version(self, df: DataFrame, version: int, keep: list[str], operation: str) -> int:
        folder = self._new_folder(version)
        df.write.mode("errorifexists").parquet(folder)
        self._commit(version, keep + [folder], operation, None)
        return version

    def append(self, df: DataFrame, operation: str = "append") -> int:
        """Publish the current rows plus ``df`` as the next version."""
        head = self.head()
        if head is None:
            return self._write_version(df, 1, [], operation)
        return self._write_version(df, head["version"] + 1, list(head["paths"]), operation)

    def replace(self, df: DataFrame, operation: str = "replace") -> int:
        """Publish ``df`` as the whole next version.

        ``df`` may read the current version: the new rows go to a fresh
        folder, and the old folders stay until a later cleanup.
        """
        head = self.head()
        version = 1 if head is None else head["version"] + 1
        return self._write_version(df, version, [], operation)

    def versions(self) -> DataFrame:
        commits = self._commits()
        if commits is None:
            raise TableMissing(self.root)
        return commits
