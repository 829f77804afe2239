"""How document filters interact: what each removes in every order of applying them.

The sets of filters applied so far form a lattice, and every order is a path through
it from none to all. Which documents a filter removes depends only on the set before
it, so it is counted once for each edge of the lattice. Counting the paths that reach
an edge from the start and those that leave it towards the end tells in how many
orders it is taken. That weighs its removals in the filter's Shapley value, and the
steps of each single order are read from the same edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import join_by_key, read_corpus, stage


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one text alone.

    Words are parted by ASCII white space. A: under 200 words. B: fewer different
    words than half of all. C: over 3% capitals from A to Z. D: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def edges(filters: str) -> list[tuple[int, int, int]]:
    """All edges of the lattice: filters applied (as bits), next filter, orders over it."""
    states = range(2 ** len(filters))
    without = lambda state: [state & ~(1 << f) for f in range(len(filters)) if state >> f & 1]
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states[1:]:
        reaching[state] = sum(reaching[before] for before in without(state))
    for state in reversed(states):
        for before in without(state):
            leaving[before] += leaving[state]
    return [(before, before ^ state, reaching[before] * leaving[state]) for state in states for before in without(state)]


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``counts`` has rows with part, failed (bits of the filters that documents fail, in
    the order of ``filters``), n, good and toxic (numbers of such documents). Returns a
    row for each part, filter_order and step, with the counts within the part: kept,
    removed, redundant (failing the filter but removed before), unique_fails (failing
    no other), good_lost, toxic_lost and shapley (removed, summed over all orders).
    """
    spark = counts.sparkSession
    lattice = F.array(*[F.struct(*map(F.lit, edge)) for edge in edges(filters)])
    each = counts.select("*", F.inline(lattice).alias("state", "filter", "orders"))
    failed, here = F.col("failed"), F.col("filter")
    fails, still = failed.bitwiseAND(here) != 0, failed.bitwiseAND(F.col("state")) == 0
    total = lambda where, what="n": F.sum(F.when(where, F.col(what)).otherwise(0))
    taken = each.groupBy("part", "state", "filter", "orders").agg(
        total(still & ~fails).alias("kept"),
        total(still & fails).alias("removed"),
        total(~still & fails).alias("redundant"),
        total(failed == here).alias("unique_fails"),
        total(still & fails, "good").alias("good_lost"),
        total(still & fails, "toxic").alias("toxic_lost"),
    )
    shapley = taken.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = []
    for order in permutations(range(len(filters))):
        name = "".join(filters[f] for f in order)
        steps += [(name, i + 1, sum(1 << g for g in order[:i]), 1 << f) for i, f in enumerate(order)]
    orders = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (
        taken.drop("orders")
        .join(shapley, ["part", "filter"])
        .join(F.broadcast(orders), ["state", "filter"])
        .select("part", "filter_order", "step", *taken.columns[4:], "shapley")
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` for the filters of :func:`text_filters` and E, by language.

    E fails documents whose text a document with a smaller id has too, whatever its
    language. A NULL text counts as empty, as does a NULL language; documents without
    an id come first. Documents without labels are neither good nor toxic. Without
    documents there are no parts, hence no rows.
    """
    text = F.coalesce("text", F.lit(""))
    failed = reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_filters(text).values())])
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))]
    )
    judged = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed.alias("failed"),
        F.xxhash64(text).alias("text_a"),
        F.xxhash64(F.lit(1), text).alias("text_b"),
    )
    rows = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = stage(rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63)))), "judged-documents")
    same = rows.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = join_by_key(rows, stage(same, "repeated-texts"), ["text_a", "text_b"], "n", "left")
    repeated = F.when(F.col("doc_id") > F.col("first"), 16).otherwise(0)
    counts = rows.groupBy("part", (F.col("failed") + repeated).alias("failed")).agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    return audit_filters(counts, "ABCDE")


def filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """What five filters do to the documents of each language, in all 120 orders."""
    return filter_interactions(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
