"""Consecutive ids in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` alone leaves gaps that depend on the
partitioning. :func:`number_rows` combines the two safely:

1. range-partition the rows on the ordering and sort within partitions;
2. checkpoint, which fixes the sampled range bounds and the row order in the
   shared checkpoint folder, so retries and later jobs see identical
   partitions;
3. count rows per partition (one small row per partition) and turn the counts
   into running offsets;
4. number each row as offset of its partition plus its position in it.

Every step is parallel; only the per-partition counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.operators.materialize import materialize

_POS_BITS = 33


def number_rows(
    df: DataFrame,
    order: list[Column],
    start: int = 1,
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties in any order).

    The result is independent of the input partitioning: each row gets its
    rank in ``order`` (ties broken arbitrarily) plus ``start - 1``.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(max(1, partitions), *order).sortWithinPartitions(*order)
    fixed = materialize(ordered)
    located = fixed.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright("_mid", _POS_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["n"]
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("bigint"))
    # One row per partition: a bounded broadcast.
    offset_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    numbered = located.join(F.broadcast(offset_df), "_part", "inner").withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_pos", "_offset")


def user_order(*names: str) -> list[Column]:
    """Ascending code-point order with NULLs last over ``names``."""
    return [F.col(n).asc_nulls_last() for n in names]


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest id in ``df``, 0 when empty."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(
    batch: DataFrame,
    stored: DataFrame | None,
    order=("username", "email", "first_name", "last_name"),
    id_col: str = "id",
) -> DataFrame:
    """Ids continuing after the largest stored id, without gaps, in ``order``."""
    start = (max_id(stored, id_col) if stored is not None else 0) + 1
    return number_rows(batch, user_order(*order), start=start, name=id_col)
