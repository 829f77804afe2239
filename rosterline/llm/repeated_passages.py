"""Removing passages that an earlier document holds already.

A passage is a window of 50 words. To find the repeated ones without hashing every
window of every text, runs of 20 words are hashed only where their place modulo 31
lies in a difference cover: any two places, moved on together by 0 to 30 words, both
come to lie in it at once. So two equal windows always share such an anchor, at the
same distance from their starts.

Anchors that different documents share are extended. Mostly all the words around an
anchor, as far as windows over it reach, are those of an earlier document too, which
one more hash tells. Only where the surroundings differ, as they do at both ends of a
passage, the windows over the anchor are compared one by one.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterline.llm.hashing import mix, prefix_hashes, run_hashes, word_hashes
from rosterline.llm.tables import ROW_KEY, join_by_key, read_corpus, stage, with_row_key

#: Words of a window.
WINDOW = 50
#: The differences of these numbers are all numbers modulo the period.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Words of an anchor: what is left of a window after the longest way to a place in the cover.
ANCHOR = WINDOW - PERIOD + 1


def reach(at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the windows that hold the anchors ``at`` these places."""
    return np.maximum(at - PERIOD + 1, 0), np.minimum(at, words - WINDOW)


def _anchors(batches):
    """The anchors of each text: place, hash, and hash of all windows over it."""
    for batch in batches:
        columns = [[], [], [], []]
        for row, text in enumerate(batch["text"].to_pylist()):
            words = word_hashes(text or "")
            if len(words) < WINDOW:
                continue
            at = np.arange(len(words) - ANCHOR + 1)
            at = at[np.isin(at % PERIOD, COVER)]
            first, last = reach(at, len(words))
            prefixes = prefix_hashes(words)
            around = run_hashes(prefixes, first, last + WINDOW)
            where = ((at - first) * WINDOW + last - first).astype(np.uint64)
            found = np.full(len(at), row), at, run_hashes(prefixes, at, at + ANCHOR), mix(around + where)
            for column, values in zip(columns, found, strict=True):
                column.append(values)
        if columns[0]:
            rows, at, anchors, around = map(np.concatenate, columns)
            keys = batch.select(ROW_KEY).take(pa.array(rows))
            numbers = [pa.array(at.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(around.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*keys.columns, *numbers], [*ROW_KEY, "at", "anchor", "around"])


def _windows(batches):
    """Two hashes of each window over the anchors at ``places``."""
    for batch in batches:
        columns = [[], [], [], []]
        for row, (text, places) in enumerate(zip(batch["text"].to_pylist(), batch["places"], strict=True)):
            words = word_hashes(text)
            first, last = reach(places.values.to_numpy(), len(words))
            steps = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + 1, minlength=len(words) + 1)
            starts = np.flatnonzero(np.cumsum(steps))
            hashes = [run_hashes(prefix_hashes(w), starts, starts + WINDOW) for w in (words, mix(words + np.uint64(1)))]
            for column, values in zip(columns, (np.full(len(starts), row), starts, *hashes), strict=True):
                column.append(values)
        if columns[0]:
            rows, starts, window, check = map(np.concatenate, columns)
            keys = batch.select(ROW_KEY).take(pa.array(rows))
            numbers = [pa.array(starts.astype(np.int32)), pa.array(window.view(np.int64)), pa.array(check.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*keys.columns, *numbers], [*ROW_KEY, "start", "window", "check"])


def _earliest(rows: DataFrame, keys: list[str], *more) -> DataFrame:
    """The first document of each key that several have, and the number of its rows."""
    found = rows.groupBy(keys).agg(F.min("_row_id").alias("first"), F.max("_row_id").alias("last"), F.count("*").alias("n"), *more)
    return found.where("first < last").drop("last")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where each document repeats an earlier one: a row for each that does so.

    Returns :data:`ROW_KEY`, _anchors (places of anchors all of whose windows are
    repeated) and _starts (of further repeated windows).
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    anchors = stage(
        keyed.select(*ROW_KEY, "text").mapInArrow(
            _anchors, "_row_id bigint, _row_hash bigint, at int, anchor bigint, around bigint"
        ),
        "anchors",
    )
    one_kind = (F.min("around") == F.max("around")).alias("one_kind")
    shared = stage(_earliest(anchors, ["anchor"], one_kind), "shared-anchors")
    found = stage(join_by_key(anchors, shared, ["anchor"], "n"), "found-anchors")
    several = found.where("NOT one_kind").drop("first")
    kinds = several.groupBy("anchor", "around").agg(F.min("_row_id").alias("first"), F.count("*").alias("n"))
    several = stage(join_by_key(several, stage(kinds, "surroundings"), ["anchor", "around"], "n"), "differing-anchors")
    whole = found.where("one_kind AND _row_id > first").unionByName(several.where("_row_id > first"))
    places = several.where("_row_id = first").groupBy(ROW_KEY).agg(F.collect_list("at").alias("places"))
    windows = stage(
        keyed.join(stage(places, "places"), ROW_KEY)
        .select(*ROW_KEY, "text", "places")
        .mapInArrow(_windows, "_row_id bigint, _row_hash bigint, start int, window bigint, check bigint"),
        "windows",
    )
    repeated = stage(_earliest(windows, ["window", "check"]), "repeated-windows")
    again = join_by_key(windows, repeated, ["window", "check"], "n").where("_row_id > first")
    nothing = F.lit(None).cast("int")
    both = whole.select(*ROW_KEY, "at", nothing.alias("start")).union(again.select(*ROW_KEY, nothing, "start"))
    return both.groupBy(ROW_KEY).agg(F.collect_set("at").alias("_anchors"), F.collect_set("start").alias("_starts"))


@F.pandas_udf(StructType().add("text", "string").add("words", "long").add("removed", "long"))
def _without_windows(text: pd.Series, anchors: pd.Series, starts: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, at, start in zip(text, anchors, starts, strict=True):
        words = (whole or "").encode().split()
        kept = len(words)
        if at is not None:
            first, last = reach(np.asarray(at, np.int64), len(words))
            first, last = np.append(first, start).astype(np.int64), np.append(last, start).astype(np.int64)
            size = len(words) + 1
            keep = np.cumsum(np.bincount(first, minlength=size) - np.bincount(last + WINDOW, minlength=size))[:-1] == 0
            words, kept = list(compress(words, keep)), int(keep.sum())
            rows.append((b" ".join(words).decode(), len(keep), len(keep) - kept))
        else:
            rows.append((b" ".join(words).decode(), kept, 0))
    return pd.DataFrame(rows, columns=["text", "words", "removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without words in windows that also start in a document with a smaller id.

    Words are parted by ASCII white space and compared as they are. Windows are judged
    on the texts given, not on what is left. The words kept are joined by one space; a
    NULL text has none and becomes empty. Documents without an id count as the
    earliest; rows that share an id repeat nothing from each other. All rows and
    columns are returned, with n_words and n_removed, which replace columns of that name.
    """
    found = stage(repeated_windows(docs), "repeated-passages")
    joined = with_row_key(docs).join(found, ROW_KEY, "left")
    cut = joined.withColumn("_cut", _without_windows("text", "_anchors", "_starts"))
    new = {"text": F.col("_cut.text"), "n_words": F.col("_cut.words"), "n_removed": F.col("_cut.removed")}
    return cut.withColumns(new).select(*[F.col(c) for c in dict.fromkeys([*docs.columns, "n_words", "n_removed"])])


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Size and digest of every document without the passages of earlier ones."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
