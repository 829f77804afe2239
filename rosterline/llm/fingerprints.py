"""Fingerprints of texts from prefix polynomial hashes.

One pass over a text gives the hash of each of its prefixes, modulo two primes.
From these the hash of any span follows at once, so spans can be compared and the
longest stretch that two texts share from given places found by binary search. A
text's fingerprint is the hash of the whole and the smallest hashes of its spans
of a fixed size, which show how much two texts have in common.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import read_corpus

#: Code points of a span, and spans kept in a fingerprint.
SPAN, KEPT = 24, 64
#: Code points of the spans that texts below a length have besides, as an edit leaves few long ones.
SHORT_SPAN, SHORT_TEXT = 3, 4 * SPAN

_PRIMES = ((2147483647, 1000003), (2147483629, 998244353))


class _Powers:
    """Powers of a base and of its inverse modulo a prime, as many as were needed so far."""

    def __init__(self, prime: int, base: int):
        self.prime = np.uint64(prime)
        self.bases = (base, pow(base, -1, prime))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, size: int) -> list[np.ndarray]:
        while len(self.tables[0]) <= size:
            n = len(self.tables[0])
            steps = [np.uint64(pow(base, n, int(self.prime))) for base in self.bases]
            self.tables = [
                np.concatenate([t, t * step % self.prime]) for t, step in zip(self.tables, steps, strict=True)
            ]
        return self.tables


_POWERS = [_Powers(*p) for p in _PRIMES]


class PrefixHashes:
    """Hashes of all prefixes of a text, and through them of all its spans."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(self.codes)
        self.prefixes = []
        for powers in _POWERS:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(self.codes * powers.upto(self.size)[0][: self.size] % powers.prime, out=sums[1:])
            self.prefixes.append(sums % powers.prime)

    def spans(self, starts, ends) -> np.ndarray:
        """Hashes of the spans from ``starts`` to ``ends`` (slices or places), whatever their place."""
        found = []
        for powers, prefix in zip(_POWERS, self.prefixes, strict=True):
            inverse = powers.upto(self.size)[1][: self.size + 1]
            found.append((prefix[ends] + powers.prime - prefix[starts]) % powers.prime * inverse[starts] % powers.prime)
        return found[0] << np.uint64(31) | found[1]

    def windows(self, size: int = SPAN) -> np.ndarray:
        """Hashes of all spans of ``size`` code points."""
        return self.spans(slice(0, max(0, self.size - size + 1)), slice(size, self.size + 1))

    def short_windows(self) -> np.ndarray | None:
        """Hashes of all short spans of a short text; None for others."""
        return self.windows(SHORT_SPAN) if self.size < SHORT_TEXT else None

    def common(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Code points that both texts share from the given places on, by binary search."""
        least, most = 0, min(self.size - start, other.size - other_start)
        while least < most:
            size = (least + most + 1) // 2
            if self.spans(start, start + size) == other.spans(other_start, other_start + size):
                least = size
            else:
                most = size - 1
        return least


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The :data:`KEPT` smallest different hashes after mixing, in order."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    few = 4 * KEPT
    if len(mixed) > few:
        found = np.unique(np.partition(mixed, few)[:few])
        if len(found) >= KEPT:
            return found[:KEPT]
    return np.unique(mixed)[:KEPT]


def fingerprint(whole: int, windows: np.ndarray, short: np.ndarray | None = None) -> str:
    """Hash of the whole text, then its kept spans, in hexadecimal digits; short ones after a dash."""
    digits = lambda hashes: "".join([f"{h:08x}" for h in smallest(hashes).tolist()])
    return f"{whole:016x}" + digits(windows) + ("" if short is None else "-" + digits(short))


def likeness(a: str, b: str) -> float:
    """Estimated share of spans in common, from 0 to 1, of the texts of two fingerprints.

    Two short texts are compared by their short spans. A text below :data:`SPAN` has
    no others, so it has nothing in common with one that is not short.
    """
    if a[:16] == b[:16]:
        return 1.0
    parts = [f[16:].partition("-") for f in (a, b)]
    size = 2 if all(p[1] for p in parts) else 0
    own, other = ({p[size][i : i + 8] for i in range(0, len(p[size]), 8)} for p in parts)
    union = sorted(own | other)[:KEPT]
    both = sum(h in own and h in other for h in union)
    return 2 * both / (len(union) + both) if union else 0.0


class _Document:
    """A text with its hashes and fingerprint."""

    def __init__(self, doc_id: int | None, text: str):
        self.doc_id, self.text = doc_id, text
        self.hashes = PrefixHashes(text)
        self.windows = self.hashes.windows()
        self.print = fingerprint(int(self.hashes.spans(0, self.hashes.size)), self.windows, self.hashes.short_windows())

    def edited(self, following: _Document) -> tuple[str, str]:
        """The text whose last half is replaced by the start of the next, and its fingerprint.

        Spans within either part are known; only those across the joint are hashed.
        """
        half = len(self.text) // 2
        kept = len(self.text) - half
        text = self.text[:kept] + following.text[:half]
        joint = PrefixHashes(self.text[max(0, kept - SPAN + 1) : kept] + following.text[: min(half, SPAN - 1)])
        windows = [
            self.windows[: max(0, kept - SPAN + 1)],
            joint.windows(),
            following.windows[: max(0, min(half, len(following.text)) - SPAN + 1)],
        ]
        whole = []
        for powers, own, other in zip(_POWERS, self.hashes.prefixes, following.hashes.prefixes, strict=True):
            moved = int(other[min(half, len(following.text))]) * int(powers.upto(kept)[0][kept])
            whole.append((int(own[kept]) + moved) % int(powers.prime))
        short = PrefixHashes(text).short_windows() if len(text) < SHORT_TEXT else None
        return text, fingerprint(whole[0] << 31 | whole[1], np.concatenate(windows), short)


def _cut_places(keys: DataFrame, parts: int) -> list[int]:
    """The smallest key of each of about ``parts`` even ranges: one number per range."""
    places = [i / parts for i in range(1, parts)]
    cuts = keys.agg(F.percentile_approx("key", places, 100 * parts) if places else F.array()).first()[0] or []
    ranges = keys.groupBy(_range_of(F.col("key"), sorted({int(c) for c in cuts})))
    return sorted(r[0] for r in ranges.agg(F.min("key").alias("first")).select("first").collect())


def _range_of(key: Column, firsts: list[int]) -> Column:
    """How many of the sorted ``firsts`` are at most ``key``, by binary search."""
    bits = len(firsts).bit_length()
    padded = F.lit([*firsts, *[2**63 - 1] * (2**bits - len(firsts))]).cast("array<bigint>")
    steps = F.lit([1 << i for i in reversed(range(bits))] or [0]).cast("array<int>")
    known = lambda at, step: (at + step <= len(firsts)) & (F.element_at(padded, F.greatest(at + step, F.lit(1))) <= key)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(known(at, step), at + step).otherwise(at))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text, of its edited text and their likeness.

    The edited text has the start of the next document, in order of doc_id, in
    place of its last half; the first document follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next and shared_start, the code points shared with the next document
    from the start on. A NULL text counts as empty. Documents without an id come
    first, those with equal ids follow in the order of their texts. Other columns
    are left out.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    firsts = _cut_places(docs.select(key.alias("key")), parts)
    own = _range_of(F.col("key"), firsts)
    # The first document of a range also goes to the end of the range before.
    before = F.when(F.col("range") == 1, F.lit(len(firsts))).otherwise(F.col("range") - 1)
    places = lambda follows, at: F.struct(at.alias("range"), F.lit(follows).alias("follows"))
    rows = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
        .withColumn("range", own)
        .withColumn("first", F.element_at(F.lit(firsts or [0]).cast("array<bigint>"), F.col("range")) == F.col("key"))
        .withColumn(
            "at",
            F.explode(
                F.when(F.col("first"), F.array(places(False, F.col("range")), places(True, before))).otherwise(
                    F.array(places(False, F.col("range")))
                )
            ),
        )
        .select("doc_id", "text", "key", "at.*")
        .repartition(parts, "range")
        .sortWithinPartitions("range", "follows", "key", "text")
    )
    fields = [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("shared_start", pa.int64()),
    ]

    def compare(batches):
        last, last_at = None, None
        for batch in batches:
            out = []
            columns = [batch[c].to_pylist() for c in ("doc_id", "text", "range", "follows")]
            for doc_id, text, at, follows in zip(*columns, strict=True):
                if follows and last is None:
                    continue
                document = _Document(doc_id, text)
                if last is not None and at == last_at:
                    edited, edited_print = last.edited(document)
                    out.append(
                        (
                            last.doc_id,
                            len(last.text),
                            sha256(edited.encode()).hexdigest(),
                            last.print,
                            edited_print,
                            likeness(last.print, edited_print),
                            likeness(last.print, document.print),
                            last.hashes.common(0, document.hashes, 0),
                        )
                    )
                last, last_at = (None if follows else document), at
            columns = zip(*out, strict=True) if out else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
            )

    return rows.mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double, shared_start bigint",
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and how they change when half a text is replaced."""
    return compare_fingerprints(read_corpus(spark, base, "documents"))
