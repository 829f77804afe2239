"""Groups of documents that are copies of each other but for small edits.

Texts are compared as sequences of words: the similarity of two is the number of
words that an alignment matches, over those of both without the matched ones counted
twice. Candidates come from Order MinHash over runs of five words (shingles): several
times the three with the smallest hashes are taken and kept in the order of the text,
repeated ones being told apart by their number. Texts that are mostly alike in content
and order agree in one of these samples almost surely. The samples only bring texts
together; as one changed word changes five shingles, shingles would judge them harshly.

In a bucket of equal samples with few texts all are aligned with each other. In a
larger one every text is aligned with one leader only, which joins most copies. Where
such a bucket still holds several groups, its texts are compared in blocks: how many words
two of them share is counted at once for many, and only those of different groups that
share enough are aligned. So no two texts of a bucket stay uncompared, and yet no table of
their pairs is made, however many are loosely alike.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.components import connected
from rosterline.llm.tables import ROW_KEY, held, join_by_key, read_corpus, small_batches, stage, with_row_key

#: Words of a shingle, and least similarity in words: about one word in twelve may differ.
WORDS, SIMILAR = 5, 0.85
#: Samples of a text and shingles of a sample. If one word in twenty differs, one pair of
#: texts in 100 has no sample in common.
SAMPLES, SAMPLED = 16, 3
#: Texts of a bucket that are aligned each with each: no more than 31 for any text.
FEW = 32
#: Words of a block of texts, and how many a text counts for at least. A task holds two blocks.
BLOCK_WORDS, LEAST_WORDS = 250_000, 250
_DRAW = np.random.default_rng(2014)
_ODD = lambda size: _DRAW.integers(0, 2**63, size, np.uint64) << np.uint64(1) | np.uint64(1)
_BYTES, _PLACES, _SEEDS = _ODD(256), _ODD(WORDS), _ODD(SAMPLES)[:, None]
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_BASE = 0x5851F42D4C957F2D


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2**bits powers of the base and of its inverse, modulo 2**64."""
    bases = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    steps = np.repeat(bases, 2**bits, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of ``text``: runs of letters and digits in lower case."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    powers, inverse = _powers(max(17, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverse[starts])


def _told_apart(found: np.ndarray) -> np.ndarray:
    """The same hashes, but others for the second, third and later times that one comes."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    places = np.arange(len(found))
    firsts = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), places, 0))
    again = firsts != places
    found = found.copy()
    found[order[again]] = _mix(ranked[again] + (places - firsts)[again].astype(np.uint64) * np.uint64(_BASE))
    return found


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words, each told apart from its earlier repeats.

    A shorter text is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    size = min(WORDS, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    return _told_apart(_mix(sum(words[i : i + count] * _PLACES[i] for i in range(size))))


def samples(found: np.ndarray) -> np.ndarray:
    """Order MinHash: a row for each sample with its shingles in the order of the text."""
    if len(found) > SAMPLED:
        places = np.sort(np.argpartition(found * _SEEDS, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
        chosen = found[places]
    else:
        chosen = np.repeat(found[None], SAMPLES, axis=0)
    return _mix(chosen + _SEEDS)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share in any order, repeated ones as often as in both."""
    both = np.sort(np.concatenate([a, b]))
    kinds, firsts = np.unique(both, return_index=True)
    in_a = np.searchsorted(np.sort(a), kinds, "right") - np.searchsorted(np.sort(a), kinds)
    counts = np.diff(np.append(firsts, len(both)))
    return int(np.minimum(in_a, counts - in_a).sum())


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Similarity of two word sequences by banded alignment; 0 if below ``least``.

    Texts similar enough match so many words that none is moved further than the
    band. A row of the alignment is one integer with a bit for each place in the band.
    """
    total = len(a) + len(b)
    enough = least * total / (1 + least)
    if not total or min(len(a), len(b)) < enough - 1e-9 or _common(a, b) < enough - 1e-9:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    differ = np.flatnonzero(a[::-1][: short - head] != b[::-1][: short - head])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    matched, band = head + tail, int(total - 2 * enough) + 1
    places = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    low, high = 0, min(band, len(b))
    row = (1 << high) - 1  # a cleared bit: one more match than up to the place before
    for i, word in enumerate(a):
        if i > band and low < len(b):
            matched += ~row & 1 if high > low else 0
            row >>= 1
            low += 1
        if high < len(b) and high <= i + band:
            row |= 1 << high - low
            high += 1
        here = places.get(word)
        if here:
            here >>= low
            row = (row + (row & here) | row & ~here) & (1 << high - low) - 1
    matched += high - low - row.bit_count()
    share = matched / (total - matched)
    return share if share >= least - 1e-9 else 0.0


def _sketch(batches):
    held("near copies")  # frees what earlier steps have left
    for batch in small_batches(batches):
        found = [shingles(t or "") for t in batch["text"].to_pylist()]
        drawn = [samples(f) for f in found]
        buckets = [_mix((d * _PLACES[: d.shape[1]]).sum(1, dtype=np.uint64)).view(np.int64) for d in drawn]
        whole = [
            int((f * _powers(max(17, len(f).bit_length()))[0][: len(f)]).sum(dtype=np.uint64).view(np.int64)) if len(f) else None
            for f in found
        ]
        columns = [
            *[batch[k] for k in ROW_KEY],
            pa.array(whole, pa.int64()),
            pa.array([len(f) for f in found], pa.int64()),
            pa.array([b if len(f) else None for b, f in zip(buckets, found, strict=True)], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, [*ROW_KEY, "whole", "size", "buckets"])


def _near(batches):
    """The pairs of texts that are near copies."""
    words = lru_cache(2048)(word_hashes)  # leaders come again and again
    for batch in small_batches(batches):
        texts = zip(batch["text"].to_pylist(), batch["leader_text"].to_pylist(), strict=True)
        near = pa.array([similarity(words(text), words(leader)) > 0 for text, leader in texts], pa.bool_())
        yield batch.select(["whole", "leader"]).filter(near)


def _joined_groups(block: pa.Table) -> pa.Table:
    """Pairs of groups that near copies among the texts of ``block`` join."""
    words = sorted(zip(map(word_hashes, block["text"].to_pylist()), block["own"].to_pylist(), strict=True), key=lambda w: len(w[0]))
    words, own = [w for w, _ in words], np.array([o for _, o in words])
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    kinds, found = np.unique(np.concatenate([_told_apart(w) for w in words]), return_inverse=True)
    label, links, here = own.copy(), [], np.zeros(len(kinds), bool)
    groups, counts = np.unique(own, return_counts=True)
    # Of two texts in different groups, one at least is outside the largest.
    for i in np.flatnonzero(own != groups[counts.argmax()]):
        low, high = np.searchsorted(sizes, [SIMILAR * sizes[i] - 1e-6, sizes[i] / SIMILAR + 1e-6])
        others = label[low:high] != label[i]
        if not others.any():
            continue
        start, own_words = ends[low] - sizes[low], found[ends[i] - sizes[i] : ends[i]]
        here[own_words] = True
        common = np.add.reduceat(here[found[start : ends[high - 1]]], ends[low:high] - sizes[low:high] - start, dtype=np.int64)
        here[own_words] = False
        enough = common >= SIMILAR * (sizes[low:high] + sizes[i]) / (1 + SIMILAR) - 1e-9
        for j in low + np.flatnonzero(others & enough):
            if label[j] != label[i] and similarity(words[i], words[j]) > 0:
                links.append((own[i], own[j]))
                label[label == label[j]] = label[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _compared_in_blocks(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs of groups (a and b) that near copies within a bucket join.

    ``members`` has bucket, whole, own (the group so far) and size. The texts of a large
    bucket are dealt to blocks, and every two blocks meet in one task.
    """
    weight = F.sum(F.greatest("size", F.lit(LEAST_WORDS)))
    owners = members.groupBy("bucket").agg(
        F.min("own").alias("a"), F.max("own").alias("b"), F.ceil(weight / BLOCK_WORDS).cast("int").alias("blocks"), F.count("*").alias("n")
    )
    several = stage(owners.where("a < b").drop("a", "b"), "open-buckets")
    dealt = join_by_key(members, several, ["bucket"], "n").withColumn("block", F.expr("pmod(xxhash64(whole), blocks)"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 OR block != other")
    met = met.select("whole", "own", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return met.join(contents, "whole").groupBy("bucket", "low", "high").applyInArrow(_joined_groups, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of every document: one row per different row of ``docs``.

    Returns :data:`ROW_KEY`, doc_id, group_id (the smallest doc_id of the group),
    kept (whether the row is its group's first, by doc_id) and copies (how often
    the row is repeated). Texts with the same words are copies, as are those linked
    over others. Texts without words, NULL ones too, are copies only if they are
    equal. Documents without an id come first. Other columns are left out.
    """
    # The key comes from the text as it is, so that it names the row of ``docs``.
    keyed = with_row_key(docs.select("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")))
    sketched = keyed.select(*ROW_KEY, "text").mapInArrow(
        _sketch, "_row_id bigint, _row_hash bigint, whole bigint, size bigint, buckets array<bigint>"
    )
    no_text, empty = F.xxhash64(F.lit(None).cast("string")), F.xxhash64(F.lit(""))
    wordless = F.when(F.col("_row_hash") == no_text, empty).otherwise(F.col("_row_hash"))
    rows = stage(sketched.withColumn("whole", F.coalesce("whole", wordless)), "sketches")
    first = F.min(F.struct(*ROW_KEY)).alias("first")
    texts = rows.groupBy("whole").agg(first, F.min("size").alias("size"), F.min("buckets").alias("buckets"))
    texts = stage(texts, "different-texts")
    members = texts.select("whole", "size", F.explode("buckets").alias("bucket"))
    leader = F.min(F.struct(F.xxhash64("whole").alias("hash"), "whole"))["whole"].alias("leader")
    shared = members.groupBy("bucket").agg(leader, F.count("*").alias("n")).where("n > 1").withColumn("large", F.col("n") > FEW)
    members = stage(join_by_key(members, stage(shared, "shared-buckets"), ["bucket"], "n"), "bucket-members")
    involved = members.select("whole").distinct().join(texts, "whole").select("whole", "first.*")
    contents = stage(involved.join(keyed, ROW_KEY).dropDuplicates(["whole"]).select("whole", "text"), "candidate-texts")

    few, large = members.where("NOT large").select("bucket", "whole"), members.where("large")
    small = few.join(few.withColumnRenamed("whole", "leader"), "bucket").where("whole < leader")
    pairs = large.where("whole != leader").select("whole", "leader").union(small.select("whole", "leader")).distinct()
    leader_texts = contents.select(F.col("whole").alias("leader"), F.col("text").alias("leader_text"))
    # Comparing is much work for little data, so it is spread by hand over all cores.
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    both = pairs.join(contents, "whole").join(leader_texts, "leader").repartition(tasks)
    near = stage(both.mapInArrow(_near, "whole bigint, leader bigint"), "near-pairs")
    groups = connected(near.toDF("a", "b")).toDF("whole", "label")
    own = F.coalesce("label", "whole").alias("own")
    grouped = stage(large.join(groups, "whole", "left").select("bucket", "whole", "size", own), "large-buckets")
    later = connected(stage(_compared_in_blocks(grouped, contents), "joined-groups")).toDF("own", "later")
    grouped = rows.join(groups, "whole", "left").select(*ROW_KEY, own).join(later, "own", "left")
    grouped = grouped.withColumn("own", F.coalesce("later", "own"))
    each = grouped.groupBy(*ROW_KEY).agg(F.min("own").alias("own"), F.count("*").alias("copies"))
    each = stage(each, "document-groups")
    firsts = stage(each.groupBy("own").agg(F.min(F.struct(*ROW_KEY)).alias("first")), "group-firsts")
    real = lambda key: F.when(key != -(2**63), key)
    return each.join(firsts, "own").select(
        *ROW_KEY,
        real(F.col("_row_id")).alias("doc_id"),
        real(F.col("first._row_id")).alias("group_id"),
        (F.struct(*ROW_KEY) == F.col("first")).alias("kept"),
        "copies",
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one to keep."""
    return near_copies(read_corpus(spark, base, "documents")).select("doc_id", "group_id", "kept", "copies")
