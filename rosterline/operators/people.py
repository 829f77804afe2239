"""One record per person from everything ever delivered, and who of them can become a user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit
from rosterline.operators import checks
from rosterline.operators.materialize import written
from rosterline.operators.merge import cut_to_limits

#: What a person's record is made of.
FIELDS = ["source_id", "first_name", "last_name", "email", "phone", "address", "gender", "country"]
#: The email that stands for an unknown one.
PLACEHOLDER_EMAIL = "unknown@placeholder.invalid"
#: Rows of a file that share one bitmap: as many as ``bitmap_construct_agg`` takes.
BLOCK = 32_768


def _filled(name: str) -> Column:
    """Whether a field says anything: not NULL, blank, ``NA`` or the placeholder email."""
    value = F.col(name)
    if name == "source_id":
        return value.isNotNull()
    nothing = ["", "NA"] + ([PLACEHOLDER_EMAIL] if name == "email" else [])
    return value.isNotNull() & (F.trim(value) != "") & ~value.isin(nothing)


def merged_person_records(staged: DataFrame) -> DataFrame:
    """One record per non-empty username, each field from the latest row that fills it.

    ``staged`` has the staged rows with their username. Later means landed later, then
    by drop_name and line_no. Values stay as they were sent; drops counts the different
    drops that name the person. Rows are reduced within each drop first, so a person on
    very many rows costs no more than their drops.
    """
    place = ["landed_at", "drop_name", "line_no"]
    latest = [F.max(F.when(_filled(c), F.struct(*place, F.col(c).alias("value")))).alias(c) for c in FIELDS]
    landed = [F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")]
    by_drop = staged.where("username != ''").groupBy("username", "drop_name").agg(*latest, *landed)
    merged = by_drop.groupBy("username").agg(
        *[F.max(c).alias(c) for c in FIELDS],
        F.count("*").alias("drops"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return merged.select("username", *[F.col(f"{c}.value").alias(c) for c in FIELDS], *merged.columns[-3:])


def judge_records(records: DataFrame, users: DataFrame) -> DataFrame:
    """``records`` (one per username) with the rules that keep each from becoming a user.

    The rules are those of :func:`checks.annotate_rules`, except that of records that
    differ in nothing but their claim on one email, the one with the smallest username
    gets it; ``email_claimed`` is the reason of the others. Returns the records cut to
    their limits with the flags of the rules, reasons and valid.
    """
    judged = checks.annotate_rules(cut_to_limits(records), users).withColumn(
        "reasons", F.array_except("reasons", F.array(F.lit("email_repeated"), F.lit("username_repeated")))
    )
    winners = judged.where(F.size("reasons") == 0).groupBy("email").agg(F.min("username").alias("_winner"))
    claimed = (F.size("reasons") == 0) & (F.col("username") != F.col("_winner"))
    return (
        judged.join(winners, "email", "left")
        .withColumn("reasons", F.when(claimed, F.array(F.lit("email_claimed"))).otherwise(F.col("reasons")))
        .withColumn("valid", F.size("reasons") == 0)
        .drop("_winner")
    )


def compare_with_users(records: DataFrame, users: DataFrame) -> DataFrame:
    """How the merged ``records`` and ``users`` agree: one row per username of either side.

    status is not_loaded, not_delivered, differs or same. differing names the fields whose
    sent value is not the stored one; trailing spaces do not count, and a field that no
    drop fills agrees with anything.
    """
    fields = ["email", "first_name", "last_name"]
    stored = users.select("username", F.col("id").alias("stored_id"), F.struct(*fields).alias("stored"))
    sent = records.select("username", "last_landed_at", F.struct(*fields).alias("sent"))
    differs = lambda c: F.col(f"sent.{c}").isNotNull() & ~F.rtrim(F.col(f"sent.{c}")).eqNullSafe(F.rtrim(F.col(f"stored.{c}")))
    found = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in fields]))
    status = (
        F.when(F.col("stored").isNull(), "not_loaded")
        .when(F.col("sent").isNull(), "not_delivered")
        .when(F.size("differing") > 0, "differs")
        .otherwise("same")
    )
    on_both = F.col("stored").isNotNull() & F.col("sent").isNotNull()
    both = sent.join(stored, "username", "full").withColumn(
        "differing", F.when(on_both, found).otherwise(F.array().cast("array<string>"))
    )
    return both.select("username", status.alias("status"), "differing", "stored_id", "last_landed_at")


def profile_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each text column: gaps, different values, lengths and the commonest value.

    Of equally common values the smallest by code point is named. Values are counted
    before they are compared, so one that fills most rows costs no more than a rare one.
    Without rows every column still has its line.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counted = rows.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    given, size = F.col("value").isNotNull(), F.char_length("value").cast("bigint")
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~given, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(size).alias("min_length"),
        F.max(size).alias("max_length"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("fewer"), "value"))).alias("top"),
    )
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return names.join(found, "column_name", "left").select(
        "column_name", *map(count, ["rows", "nulls", "blanks", "distinct_values"]), "min_length", "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.fewer"), F.lit(0)).alias("top_rows"),
    )


def with_erasure(staged: DataFrame, removed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``staged`` with erased: whether a row from before ``as_of`` names one of the ``removed`` users.

    ``staged`` is read from Parquet files and has usernames. A row names a user by exactly
    the username, or by the email in any case and with any spaces around it. Empty
    usernames, blank emails and the placeholder email name nobody.

    Only the keys and places of rows are shuffled. The places to erase come back as one
    bit for each row of a file, small enough to broadcast, so that whole rows stay where they are.
    """
    mailbox = lambda column: F.lower(F.trim(column))
    names = removed.where("username != ''").select("username")
    emails = removed.select(mailbox("email").alias("_mailbox")).where(~F.col("_mailbox").isin("", PLACEHOLDER_EMAIL))
    placed = staged.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    placed = placed.withColumns({"_block": F.expr(f"_row DIV {BLOCK}"), "_place": F.col("_row") % BLOCK})
    old = placed.where(F.col("landed_at") < ntz_lit(as_of)).withColumn("_mailbox", mailbox("email"))
    place = ["_file", "_block", "_place"]
    by_name = old.select("username", *place).join(names, "username", "left_semi").select(place)
    by_email = old.select("_mailbox", *place).join(emails, "_mailbox", "left_semi").select(place)
    blocks = by_name.union(by_email).repartition("_file", "_block").groupBy("_file", "_block")
    found = written(blocks.agg(F.bitmap_construct_agg("_place").alias("_erased")))
    byte = F.conv(F.hex(F.expr("substring(_erased, int(_place DIV 8) + 1, 1)")), 16, 10).cast("int")
    erased = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False))
    matched = placed.join(F.broadcast(found), ["_file", "_block"], "left")
    return matched.withColumn("erased", erased).select(*staged.columns, "erased")
