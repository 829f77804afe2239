"""From raw documents to the token ids of a training mix.

The stages drop toxic documents, take out lines that many sites share, keep one
document of each group of near copies, mix the sources to their target weights and
encode what is left. Each stage reads what the one before has written.
"""

from __future__ import annotations

from os import environ

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.lines import remove_shared_lines
from rosterline.llm.mixing import sample_copies
from rosterline.llm.near_copies import near_copies
from rosterline.llm.pieces import encode_pieces
from rosterline.llm.tables import ROW_KEY, read_corpus, stage, with_row_key
from rosterline.llm.toxicity import fit_toxicity, with_toxicity


def _different_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs`` joined with their ``decisions``, repeated ones once.

    ``decisions`` has a row for each :data:`ROW_KEY`, and in repeats how many rows share it.
    """
    joined = with_row_key(docs).join(decisions, ROW_KEY)
    if decisions.where("_repeats > 1").isEmpty():
        return joined
    return joined.where("_repeats = 1").union(joined.where("_repeats > 1").dropDuplicates(ROW_KEY))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    index = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return with_toxicity(docs, index).where("toxicity.score < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those with nothing else are dropped."""
    cut = remove_shared_lines(docs).where(r"removed_lines = 0 OR text RLIKE '[^ \\n]'")
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_copies(docs).where("kept").select(*ROW_KEY, F.col("copies").alias("_repeats"))
    return _different_rows(docs, stage(kept, "kept-documents")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = sample_copies(docs).groupBy(*ROW_KEY).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_repeats"))
    taken = _different_rows(docs, stage(copies.where("_copies > 0"), "taken-documents"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_pieces(docs, f"{environ['TOKENIZER_DIR']}/piece_bpe_32k.model").select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
