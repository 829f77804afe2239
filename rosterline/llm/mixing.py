"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are laid side by side in
order of size, each as long as its expected number of copies, and a document is
taken once for every whole number, shifted by one offset per source, that its
stretch covers. Documents of a size are thus taken evenly, so the words taken
come close to the target and no document is taken much more often than expected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import ROW_KEY, read_corpus, stage, with_row_key
from rosterline.operators.ids import number_rows

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Times its words that a source gives at most.
MOST = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Target words of each source: source, source_size, target.

    ``sizes`` has a row per source. The targets share all words by weight; one
    that would pass ``most`` times its source's size stops there, and the excess
    is shared again by weight until none passes.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], start=0, name="rank")
    weighted = stage(
        ranked.select(
            "source",
            "source_size",
            (F.col("source_size") * most).alias("top"),
            F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"),
        ),
        "source-weights",
    )
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:  # each pass fills at least one more source
        full = F.col("top") <= F.col("weight") * level
        taken, weight = weighted.agg(F.sum(F.when(full, F.col("top"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (total - (taken or 0)) / weight <= level:
            break
        level = (total - (taken or 0)) / weight
    target = F.least(F.col("top").cast("double"), F.col("weight") * F.lit(level))
    return weighted.select("source", "source_size", target.alias("target"))


def sample_copies(docs: DataFrame, seed: int = 7, most: int = MOST) -> DataFrame:
    """How often to take each document so that its source meets its target.

    Returns doc_id, the row key, size, source_size, target and copies, one row per
    input row. A NULL text has size 0, documents without a source form one, and
    equal rows may get different copies. The same rows give the same copies.
    """
    rows = stage(
        with_row_key(docs.select("doc_id", "text", "source")).select(
            "doc_id", *ROW_KEY, "source", word_count(F.col("text")).alias("size")
        ),
        "document-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), *ROW_KEY), *map(F.col, ROW_KEY)]
    numbered = number_rows(rows, order, name="place")
    firsts = numbered.groupBy("source").agg(F.min("place").alias("first"))
    targets = source_targets(sizes.drop("n"), most=most)
    sources = stage(
        targets.alias("t")
        .join(firsts.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source")))
        .select("t.source", "source_size", "target", "first"),
        "source-targets",
    )
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 2**-20, so that whole numbers of copies stay whole.
    offset = F.pmod(F.xxhash64(F.lit(seed), "s.source"), F.lit(1 << 20)) / F.lit(1 << 20)
    place = F.col("place") - F.col("first")
    copies = F.floor(each * (place + 1) + offset) - F.floor(each * place + offset)
    return (
        numbered.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", *ROW_KEY, "size", "source_size", "target", copies.cast("bigint").alias("copies"))
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return sample_copies(read_corpus(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
