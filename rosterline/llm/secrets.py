"""Secrets in texts, alone or in parts that belong together.

A credential often comes in parts: an identifier, a secret and the endpoint they
open. Some parts are plain on their own (a named password, an access key id, a
long hex string). Others, such as a bare random string or a user name, say
nothing alone and are reported only when a complementary part stands nearby. The
parts of all texts are laid out as intervals and joined on the stretches of text
they touch, so no text is compared part by part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import ROW_KEY, read_corpus, stage, with_row_key

#: Kinds of parts: pattern, the group whose length counts, its least length, and
#: the role. The order here orders spans that start at one place.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PARTS = {
    "assign": (ASSIGN, 2, 6, "secret"),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20, "identifier"),
    "hex": ("[0-9a-f]{24,}", 0, 24, "secret"),
    "user": (
        r"""(?i:user_?name|user_?id|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.+-]{3,})""",
        1,
        3,
        "identifier",
    ),
    "key": (r"(?<![A-Za-z0-9+/])(?=[a-z+/]*+[A-Z0-9])[A-Za-z0-9+/]{32,}+={0,2}", 0, 32, "secret"),
    "endpoint": (r"""[a-z][a-z0-9+]{1,12}://[^\s"'<>]{4,}""", 0, 8, "endpoint"),
}
#: Kinds reported on their own; the others need a complementary part.
PLAIN = ["assign", "access", "hex"]
#: Code points between two parts of one credential at most.
REACH = 200


def located(text: Column, kind: str) -> Column:
    """The spans of ``kind`` in ``text``: leftmost matches that do not overlap, in code points."""
    pattern, group, least, role = PARTS[kind]
    pieces = F.zip_with(
        F.transform(F.split(text, pattern, -1), F.char_length),
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
        ),
        lambda gap, match: F.struct(
            gap.cast("bigint").alias("gap"),
            F.char_length(match["whole"]).cast("bigint").alias("size"),
            F.char_length(match["counted"]).alias("counted"),
        ),
    )
    span = "struct<start:bigint,rank:int,kind:string,end:bigint,role:string>"
    walked = F.aggregate(
        F.filter(pieces, lambda p: p["size"].isNotNull()),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("found")),
        lambda state, p: F.struct(
            (state["at"] + p["gap"] + p["size"]).alias("at"),
            F.when(
                p["counted"] >= least,
                F.concat(
                    state["found"],
                    F.array(
                        F.struct(
                            (state["at"] + p["gap"]).alias("start"),
                            F.lit(list(PARTS).index(kind)).alias("rank"),
                            F.lit(kind).alias("kind"),
                            (state["at"] + p["gap"] + p["size"]).alias("end"),
                            F.lit(role).alias("role"),
                        ).cast(span)
                    ),
                ),
            )
            .otherwise(state["found"])
            .alias("found"),
        ),
        lambda state: state["found"],
    )
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """The secrets of every whole text: doc_id and spans, one row per input row.

    spans is an array of (start, rank, kind, end, role) by start and kind, in code
    points, end exclusive. A weak part is kept if a part of a complementary role
    lies within ``reach`` code points: an identifier or endpoint for a secret, a
    secret for the others. A NULL or empty text has no spans; other columns are
    left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = stage(
        with_row_key(docs.select("doc_id", "text")).select(
            "doc_id", *ROW_KEY, F.concat(*[located(text, kind) for kind in PARTS]).alias("parts")
        ),
        "secret-parts",
    )
    plain = F.filter("parts", lambda p: p["kind"].isin(PLAIN))
    weak = F.filter("parts", lambda p: ~p["kind"].isin(PLAIN))
    roles = F.array_distinct(F.transform("parts", lambda p: p["role"]))
    mixed = parts.where((F.size(roles) > 1) & (F.size(weak) > 0)).dropDuplicates(ROW_KEY)

    def laid_out(spans: Column, name: str, margin: int) -> DataFrame:
        """A row for each stretch of ``reach`` code points that a span touches."""
        return mixed.select(*ROW_KEY, F.explode(spans).alias(name)).withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    F.floor((F.col(name)["start"] - margin) / reach), F.floor((F.col(name)["end"] + margin) / reach)
                )
            ),
        )

    near = (F.col("other")["start"] <= F.col("part")["end"] + reach) & (
        F.col("other")["end"] >= F.col("part")["start"] - reach
    )
    complementary = (F.col("part")["role"] == "secret") != (F.col("other")["role"] == "secret")
    linked = (
        laid_out(weak, "part", reach)
        .join(laid_out(F.col("parts"), "other", 0), [*ROW_KEY, "stretch"])
        .where(near & complementary)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("part").alias("linked"))
    )
    spans = F.array_sort(F.concat(plain, F.coalesce("linked", F.array())))
    return parts.join(linked, ROW_KEY, "left").select("doc_id", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plain ones, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(read_corpus(spark, base, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PLAIN],
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(PLAIN))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
