"""Unique usernames by numeric suffixes, computed without a sequential scan.

Rows are taken in a fixed order. Each takes its base username if free, else
the base followed by the smallest integer n from 2 that is free; a name is
free if no stored username and no earlier row's result equals it.

Read literally this is a loop over all rows. It decomposes as follows:

* The candidates of base ``b`` are ``b, b2, b3, ...``. A result of another
  base ``p`` can only be a candidate of ``b`` when ``b`` extends ``p`` by
  digits (``ann`` and ``ann2``), and then ``p`` sorts first. So bases depend
  only on their digit-prefix bases, and bases of equal prefix depth are
  independent: a few rounds (one per depth) settle everything.
* Within a round, the rows of base ``b`` get the first ``k`` free candidate
  numbers, in rank order. With taken numbers ``t_1 < t_2 < ...`` and
  ``g_j = t_j - j`` (free numbers before ``t_j``), rank ``r`` gets
  ``r + #{j : g_j < r}``. The taken numbers split the ranks into gaps with a
  constant offset; a bucketed range join assigns each row its gap.

Ranks come from :func:`rosterline.operators.ids.number_rows`, so no window or
task ever holds all rows of one base, however many rows share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.ids import number_rows, user_order
from rosterline.operators.materialize import materialize

BUCKET = 4096
MAX_SUFFIX_DIGITS = 18


def _rank_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Rank rows 1..k within each ``key`` in ``order``, via one global numbering."""
    numbered = number_rows(df, user_order(key, *order), start=1, name="_g")
    first = numbered.groupBy(key).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_k"))
    return numbered.join(first, key).withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")


def candidate_decompositions(names: DataFrame, col: str = "username") -> DataFrame:
    """Every (base, number) that a name could be a candidate of.

    ``name`` is candidate 1 of itself, and ``p + str(n)`` is candidate ``n`` of
    ``p`` when ``n >= 2`` is written without a leading zero.
    """
    digits = F.regexp_extract(F.col(col), "([0-9]+)$", 1)
    lengths = F.sequence(F.lit(1), F.least(F.length(digits), F.lit(MAX_SUFFIX_DIGITS)))
    splits = names.select(
        F.col(col).alias("name"),
        F.explode_outer(F.when(F.length(digits) > 0, lengths)).alias("L"),
    )
    as_suffix = splits.where(F.col("L").isNotNull()).select(
        F.expr("substring(name, 1, length(name) - L)").alias("base"),
        F.expr("substring(name, length(name) - L + 1, L)").alias("suffix"),
    ).where(~F.col("suffix").startswith("0")).select(
        "base", F.col("suffix").cast("bigint").alias("idx")
    ).where(F.col("idx") >= 2)
    as_self = names.select(F.col(col).alias("base"), F.lit(1).cast("bigint").alias("idx"))
    return as_self.unionByName(as_suffix)


def _prefix_depth(bases: DataFrame) -> DataFrame:
    """Per base, how many other bases it extends by digits only."""
    digits = F.regexp_extract(F.col("base"), "([0-9]+)$", 1)
    prefixes = bases.select(
        "base",
        F.explode_outer(
            F.when(F.length(digits) > 0, F.sequence(F.lit(1), F.length(digits)))
        ).alias("L"),
    ).where(F.col("L").isNotNull()).select("base", F.expr("substring(base, 1, length(base) - L)").alias("prefix"))
    found = prefixes.join(bases.select(F.col("base").alias("prefix")), "prefix", "left_semi")
    depth = found.groupBy("base").agg(F.count(F.lit(1)).alias("depth"))
    return bases.join(depth, "base", "left").fillna(0, subset=["depth"])


def _assign_round(rows: DataFrame, bases: DataFrame, taken_names: DataFrame) -> DataFrame:
    """Usernames for one round's rows (columns ``base``, ``r``) given the taken names."""
    taken = (
        candidate_decompositions(taken_names)
        .join(bases.select("base"), "base", "left_semi")
        .distinct()
    )
    taken = _rank_within(taken, "base", ["idx"], "j").drop("_k").withColumn("g", F.col("idx") - F.col("j"))
    nxt = taken.select("base", (F.col("j") - 1).alias("j"), F.col("g").alias("g_next"))
    gaps_after = (
        taken.join(nxt, ["base", "j"], "left")
        .join(bases.select("base", "k"), "base")
        .select(
            "base",
            (F.col("g") + 1).alias("lo"),
            F.least(F.coalesce(F.col("g_next"), F.col("k")), F.col("k")).alias("hi"),
            F.col("j").alias("offset"),
        )
    )
    first_taken = taken.where(F.col("j") == 1).select("base", F.col("g").alias("g1"))
    gap_zero = bases.join(first_taken, "base", "left").select(
        "base",
        F.lit(1).cast("bigint").alias("lo"),
        F.least(F.coalesce(F.col("g1"), F.col("k")), F.col("k")).alias("hi"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    gaps = gaps_after.unionByName(gap_zero).where(F.col("lo") <= F.col("hi"))
    bucketed = gaps.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor((F.col("lo") - 1) / BUCKET), F.floor((F.col("hi") - 1) / BUCKET))),
    )
    keyed = rows.withColumn("bucket", F.floor((F.col("r") - 1) / BUCKET))
    matched = keyed.join(bucketed, ["base", "bucket"]).where((F.col("r") >= F.col("lo")) & (F.col("r") <= F.col("hi")))
    idx = F.col("r") + F.col("offset")
    return matched.drop("bucket", "lo", "hi").withColumn(
        "username", F.when(idx == 1, F.col("base")).otherwise(F.concat(F.col("base"), idx.cast("string")))
    ).drop("offset")


def suffix_colliding_usernames(
    rows: DataFrame, stored: DataFrame, order: list[str], keep: list[str]
) -> DataFrame:
    """Unique usernames for ``rows`` (column ``base``), free of ``stored.username``.

    ``order`` lists the tie-breaking columns after ``base``; ``keep`` the
    columns carried to the output with ``base`` and ``username``.
    """
    ranked = _rank_within(rows.select("base", *order, *[c for c in keep if c not in order]), "base", order, "r")
    bases = ranked.select("base", F.col("_k").alias("k")).distinct()
    bases = materialize(_prefix_depth(bases))
    ranked = materialize(ranked.drop("_k").join(bases.select("base", "depth"), "base"))
    max_depth = bases.agg(F.max("depth")).first()[0]
    taken = materialize(stored.select("username").where(F.col("username").isNotNull()).distinct())
    results = []
    for depth in range(0, (max_depth or 0) + 1):
        round_rows = ranked.where(F.col("depth") == depth)
        round_bases = bases.where(F.col("depth") == depth)
        assigned = materialize(_assign_round(round_rows, round_bases, taken))
        results.append(assigned)
        taken = materialize(taken.unionByName(assigned.select("username")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*keep, "base", "username")
