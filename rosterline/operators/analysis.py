"""Reports that size load problems before they happen.

Each report pre-aggregates on its grouping key before any join, so the data
moved by a shuffle is one row per key rather than one per staged row, and
hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.text import (
    UNICODE_WHITESPACE_CHAR,
    make_username,
    make_username_lower_first,
)


def username_collision_groups(batch: DataFrame) -> DataFrame:
    """Usernames that two or more different people in the batch would share.

    People are distinct ``(first_name, last_name, email)`` triples, NULL equal
    to NULL. ``rows`` counts every row carrying the username.
    """
    per_person = batch.groupBy("username", "first_name", "last_name", "email").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_person.groupBy("username")
        .agg(F.count(F.lit(1)).alias("people"), F.sum("n").alias("rows"))
        .where(F.col("people") >= 2)
    )


def username_rule_diff(people: DataFrame) -> DataFrame:
    """Distinct name pairs on which the two username rules disagree.

    Both rules run once per distinct pair, after the rows are counted.
    """
    pairs = people.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("rows"))
    both = pairs.select(
        "first_name",
        "last_name",
        make_username("first_name", "last_name").alias("username"),
        make_username_lower_first("first_name", "last_name").alias("username_lower_first"),
        "rows",
    )
    return both.where(~F.col("username").eqNullSafe(F.col("username_lower_first")))


def email_conflicts_with_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch (email, username) pairs whose email a stored user holds under another username."""
    pairs = batch.where(F.col("email").isNotNull()).groupBy("email", "username").agg(F.count(F.lit(1)).alias("rows"))
    holders = stored.where(F.col("email").isNotNull()).select(
        "email", F.col("id").alias("stored_id"), F.col("username").alias("stored_username")
    )
    return (
        pairs.join(holders, "email", "inner")
        .where(~F.col("username").eqNullSafe(F.col("stored_username")))
        .select("email", "username", "stored_id", "stored_username", "rows")
    )


def unfolded_letters(batch: DataFrame) -> DataFrame:
    """Non-ASCII code points left in usernames, with the rows containing each."""
    letters = batch.select(
        F.explode(F.array_distinct(F.regexp_extract_all("username", F.lit("([^\\x{0}-\\x{7F}])"), 1))).alias("letter")
    )
    return letters.groupBy("letter").agg(F.count(F.lit(1)).alias("rows")).select(
        "letter", F.ascii("letter").alias("code_point"), "rows"
    )


def whitespace_anomalies(people: DataFrame, columns=("first_name", "last_name")) -> DataFrame:
    """Counts of names with leading, trailing, repeated or non-space white space."""
    ws = UNICODE_WHITESPACE_CHAR
    kinds = {
        "leading": f"^{ws}",
        "trailing": f"{ws}$",
        "repeated": f"{ws}{ws}",
        "other_space": "[\\p{IsWhite_Space}\\x{1C}-\\x{1F}&&[^ ]]",
    }
    flags = []
    for c in columns:
        for kind, pattern in kinds.items():
            flags.append(
                F.when(F.col(c).rlike(pattern), F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind")))
            )
    found = people.select(F.explode(F.array_compact(F.array(*flags))).alias("f")).select("f.*")
    return found.groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_keys(batch: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per drop: exact rows and HyperLogLog estimates of distinct usernames and emails.

    Each group keeps one compact sketch (Apache DataSketches HLL with 2^lg_k
    buckets, about 1.04 / sqrt(2^lg_k) relative error: 0.4% at the default),
    merged map-side, so memory and shuffle do not grow with the number of
    distinct values. Small groups are counted exactly by the sketch.
    """
    # Sketches ignore empty strings, so every value gets a character before it.
    filled = lambda name: F.concat(F.lit("."), F.col(name))
    return batch.groupBy("drop_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(filled("username"), lg_k)).cast("double").alias("usernames"),
        F.hll_sketch_estimate(F.hll_sketch_agg(filled("email"), lg_k)).cast("double").alias("emails"),
    )


def redelivered_drops(people: DataFrame) -> DataFrame:
    """Drops that arrived more than once, with rows of the first and later deliveries."""
    deliveries = people.groupBy("drop_name", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        deliveries.groupBy("drop_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min_by("n", "landed_at").alias("rows_first"),
            F.sum("n").alias("total"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "drop_name",
            "deliveries",
            "first_landed_at",
            "last_landed_at",
            "rows_first",
            (F.col("total") - F.col("rows_first")).alias("rows_later"),
        )
    )


def case_only_key_clashes(batch: DataFrame, stored: DataFrame, keys=("username", "email")) -> DataFrame:
    """Key values that differ only in letter case, across batch and stored rows.

    Batch and stored key values are tagged, unioned and grouped once by their
    lower-cased form. ``collect_set`` combines map-side, so a folded value on a
    large share of rows contributes only its distinct variants to the shuffle.
    """

    def tagged(df: DataFrame, batch_flag: int) -> DataFrame:
        kv = df.select(
            F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("value")) for k in keys])).alias("kv")
        ).select("kv.*")
        return kv.where(F.col("value").isNotNull()).select(
            "column_name", "value", F.lit(batch_flag).alias("b"), F.lit(1 - batch_flag).alias("s")
        )

    both = tagged(batch, 1).unionByName(tagged(stored, 0))
    return (
        both.groupBy("column_name", F.lower("value").alias("folded"))
        .agg(
            F.array_sort(F.collect_set("value")).alias("variants"),
            F.sum("b").cast("bigint").alias("batch_rows"),
            F.sum("s").cast("bigint").alias("stored_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def stored_username_rule_splits(stored: DataFrame) -> DataFrame:
    """Stored users whose names give one lower-first username but who hold several usernames.

    Such groups are likely the same person stored more than once, split by
    the scheduled rule keeping accents on capitals or by white space. Users
    with a missing name are left out (the lower-first rule gives NULL).
    """
    keyed = stored.select(
        make_username_lower_first("first_name", "last_name").alias("username_lower_first"), "username"
    ).where(F.col("username_lower_first").isNotNull())
    return (
        keyed.groupBy("username_lower_first")
        .agg(F.array_sort(F.collect_set("username")).alias("usernames"), F.count(F.lit(1)).alias("users"))
        .where(F.size("usernames") >= 2)
    )


def shared_email_people(batch: DataFrame) -> DataFrame:
    """Emails carried by two or more different people in the batch.

    People are distinct (first_name, last_name) pairs, NULL equal to NULL.
    ``rows`` counts all rows with the email and ``drops`` the distinct drops
    they came in. Such emails (placeholders, shared family addresses) fail the
    email uniqueness rule for every row carrying them.
    """
    per_person = (
        batch.where(F.col("email").isNotNull())
        .groupBy("email", "first_name", "last_name", "drop_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    people = per_person.groupBy("email", "first_name", "last_name").agg(F.sum("n").alias("n"))
    per_email = people.groupBy("email").agg(F.count(F.lit(1)).alias("people"), F.sum("n").alias("rows"))
    drops = per_person.select("email", "drop_name").distinct().groupBy("email").agg(F.count(F.lit(1)).alias("drops"))
    return per_email.where(F.col("people") >= 2).join(drops, "email").select("email", "people", "rows", "drops")


def sender_rejection_trend(marked: DataFrame, senders: DataFrame) -> DataFrame:
    """Per sender and drop date: the share of rejected rows beside the sender's earlier share.

    ``marked`` has drop_name and valid per row, ``senders`` names who delivered a
    drop. The date is the first eight digits of the drop's name. Rows are counted
    per drop before any join, so a large drop or sender is no burden.
    """
    per_drop = marked.groupBy("drop_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((~F.col("valid")).cast("bigint")).alias("rejected")
    )
    listed = senders.groupBy("drop_name").agg(F.min(F.nullif(F.lower(F.trim("sender")), F.lit(""))).alias("sender"))
    date = F.try_to_timestamp(F.regexp_extract("drop_name", "[0-9]{8}", 0), F.lit("yyyyMMdd")).cast("date")
    per_date = (
        per_drop.join(listed, "drop_name", "left")
        .groupBy("sender", date.alias("drop_date"))
        .agg(F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"))
    )
    earlier = Window.partitionBy("sender").orderBy(F.col("drop_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("rejected").over(earlier) / F.sum("rows").over(earlier)
    return per_date.select(
        "sender",
        "drop_date",
        "rows",
        "rejected",
        (F.col("rejected") / F.col("rows")).alias("rejected_share"),
        F.when(F.col("drop_date").isNotNull(), share).alias("earlier_share"),
    )
