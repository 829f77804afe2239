"""Who held which values when: requested changes replayed into versions of each user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.operators.merge import UPDATABLE


def user_versions(users: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each user, with the time from and until which it holds.

    Version 1 is the stored row, valid from ever (NULL). Requests match by username and
    apply in the order of requested_at and update_id; those of one moment count as one
    change, and NULL leaves a value as it is. A moment that changes nothing makes no
    version. The last version, valid until NULL, has the values that applying all
    requests gives.

    Requests are reduced to one row per user and moment before they are shuffled. A
    user's moments then pass through one task in order, one at a time.
    """
    requested = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("update_id", F.col(c).alias("value")))).alias(c) for c in UPDATABLE
    ]
    moments = updates.where("username IS NOT NULL").groupBy("username", F.col("requested_at").alias("valid_from")).agg(*requested)
    stored = users.select("id", "username", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("replay"), *UPDATABLE)
    changes = users.select("id", "username").join(moments, "username").select(
        "id", "username", "valid_from", F.lit(1).alias("replay"), *[F.col(f"{c}.value").alias(c) for c in UPDATABLE]
    )
    in_order = Window.partitionBy("id").orderBy("replay", "valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = stored.unionByName(changes).withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in UPDATABLE})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in UPDATABLE])
    versions = values.withColumn("same", same).where("replay = 0 OR NOT same")
    return versions.select(
        "id",
        "username",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        *UPDATABLE,
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )
