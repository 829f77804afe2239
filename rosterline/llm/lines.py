"""Removing lines that many sites share.

A line's spread is the number of different sites (sources) it stands on. A
HyperLogLog sketch for each line gathers them in little room, however common the
line is; lines whose estimate lies near the limit are counted exactly. Of a line
that spreads too far only the first occurrence stays.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterline.llm.tables import ROW_KEY, read_corpus, stage, with_row_key

#: Sites from which on a line counts as boilerplate.
SITES = 5
#: Size of a sketch as a power of two: 1.04 / 2**(LG_K / 2) is its standard error.
LG_K = 10


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Lines on at least ``sites`` sites with their first place: line, sites, first.

    ``lines`` has a row for each line of each document: :data:`ROW_KEY`, at, line
    and site (both hashes).
    """
    spread = stage(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("estimate"),
            F.min(F.struct(*ROW_KEY, "at")).alias("first"),
        ),
        "line-spread",
    )
    margin = 1 + 4 * sites * 1.04 / 2 ** (LG_K / 2)
    near = spread.where(F.abs(F.col("estimate") - sites) <= margin).select("line")
    exact = lines.select("line", "site").distinct().join(near, "line", "left_semi").groupBy("line").agg(
        F.count("*").alias("exact")
    )
    return (
        spread.where(F.col("estimate") >= sites - margin)
        .join(exact, "line", "left")
        .select("line", F.coalesce("exact", "estimate").alias("sites"), "first")
        .where(F.col("sites") >= sites)
    )


@F.arrow_udf(StringType())
def without_lines(text: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at its places; NULL without places."""

    def cut(text, places):
        gone = set(places)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    rows = zip(text.to_pylist(), places.to_pylist(), strict=True)
    return pa.array([None if p is None else cut(t, p) for t, p in rows], pa.string())


# Spark repeats a deterministic function in filters on its result, each time in workers of its own.
without_lines = without_lines.asNondeterministic()


def remove_shared_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` without repeated lines that stand on at least ``sites`` sites.

    Lines are compared without surrounding spaces; empty ones always stay. The
    first occurrence, in order of doc_id, stays too. Rows without a source count
    as one site, and equal rows as one document. A NULL text stays NULL. All rows
    and columns are returned, with removed_lines, which replaces a column of that
    name.
    """
    keyed = with_row_key(docs)
    lines = stage(
        keyed.select(*ROW_KEY, F.xxhash64("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
        .where(F.trim("text") != "")
        .select(*ROW_KEY, "site", "at", F.xxhash64(F.trim("text")).alias("line")),
        "lines",
    )
    shared = stage(shared_lines(lines, sites), "shared-lines")
    removed = (
        lines.join(shared, "line")
        .where(F.struct(*ROW_KEY, "at") != F.col("first"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("at").alias("_places"))
    )
    joined = keyed.join(stage(removed, "removed-lines"), ROW_KEY, "left")
    cut = without_lines(F.when(F.col("_places").isNotNull(), F.col("text")), F.col("_places"))
    return joined.withColumns(
        {"text": F.coalesce(cut, "text"), "removed_lines": F.coalesce(F.size("_places"), F.lit(0)).cast("bigint")}
    ).drop(*ROW_KEY, "_places")


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that five sites or more share."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs)
