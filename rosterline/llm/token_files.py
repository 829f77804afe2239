"""Token ids of a corpus in compact binary blocks with Elias-Fano boundaries.

A written corpus is a table of blocks that any store can hold. A block has the
ids of consecutive documents in one binary value, two bytes an id, and the ends
of its documents as an Elias-Fano sequence: the low bits of each end packed side
by side, the high bits in unary, and a count of ends before each stretch of the
unary part, so that one document's range is found without reading the others.
That takes about two bits a document more than the low bits, not 64.
"""

from __future__ import annotations

import re
from os import environ

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterline.llm.tables import held, read_corpus
from rosterline.session import new_work_dir

#: Ids after which a block is closed; a longer document has a block to itself.
BLOCK_IDS = 1 << 21
#: Bits of the unary part between two counts.
STRETCH = 512
#: Words kept in a worker's table, and the longest ones worth keeping.
KEPT_WORDS, KEPT_CHARS = 800_000, 48

BLOCKS = (
    "part int, block int, doc_ids array<bigint>, n_ids bigint, ids binary,"
    " low_bits int, low binary, high binary, counts binary"
)


class EliasFano:
    """A rising sequence of integers in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, counts: bytes):
        self.size, self.low_bits, self.low, self.high, self.counts = size, low_bits, low, high, counts

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        size = len(values)
        low_bits = max(0, int(values[-1] // size).bit_length() - 1) if size else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros((int(ones[-1]) // STRETCH + 1) * STRETCH if size else 0, np.uint8)
        high[ones] = 1
        counts = np.concatenate([[0], np.cumsum(high.reshape(-1, STRETCH).sum(1, dtype=np.int64))]).astype("<u4")
        return cls(size, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), counts.tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[begin // 8 : (end + 7) // 8], np.uint8), bitorder="little")
        rows = bits[begin % 8 : begin % 8 + end - begin].reshape(last - first, self.low_bits).astype(np.int64)
        return rows @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The value at ``i``, from one stretch of the unary part."""
        counts = np.frombuffer(self.counts, "<u4")
        stretch = int(np.searchsorted(counts, i, side="right")) - 1
        held = np.frombuffer(self.high, np.uint8, STRETCH // 8, stretch * STRETCH // 8)
        one = stretch * STRETCH + int(np.flatnonzero(np.unpackbits(held, bitorder="little"))[i - int(counts[stretch])])
        return (one - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.size) << self.low_bits) + self._low(0, self.size)


class WordTokenizer:
    """Encodes texts with the tokenizers library, each word once while it is remembered.

    Only for tokenizers that ignore case and whose tokens never reach across a space,
    a line break, or from a letter to a punctuation mark.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer take more than two bytes")
        self.words: dict[bytes, bytes] = {}
        self.split = re.compile(b"[ \n]+").split

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u2").tobytes() for f in found]

    @staticmethod
    def _parts(word: bytes) -> tuple[bytes, ...]:
        """A word and the marks behind it."""
        stem = word.rstrip(b".,;:!?")
        return (stem, word[len(stem) :]) if len(stem) < len(word) and stem[-1:].isalpha() else (word,)

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # special tokens are told apart by case
            return self._ids([text])[0]
        known = self.words
        words = self.split(text.encode().lower())  # of bytes, only ASCII letters change
        parts = {word: self._parts(word) for word in dict.fromkeys(words) if word not in known}
        new = [part for part in dict.fromkeys(p for ps in parts.values() for p in ps) if part not in known]
        if known and len(known) + len(new) > KEPT_WORDS:
            known.clear()
            return self.encode(text)
        known.update(zip(new, self._ids([part.decode() for part in new]), strict=True))
        own = {word: b"".join([known[p] for p in ps]) for word, ps in parts.items()}
        ids = b"".join([own[w] if w in own else known[w] for w in words])
        for part in new:
            if len(part) > KEPT_CHARS:
                del known[part]
        return ids


def tokenizer(file: str) -> WordTokenizer:
    """The worker's tokenizer for a file; tasks run side by side, so it needs no threads of its own."""
    environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return held(("words", file), lambda: WordTokenizer(file))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every whole text and write the ids under ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a NULL or empty text has that id alone.
    Documents without an id come first; those with equal ids follow in the order
    of their texts. Other columns are left out.
    """
    spark = docs.sparkSession

    def close(block: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ends = EliasFano.of(np.cumsum([len(t) // 2 for t in texts]))
        values = {
            "part": TaskContext.get().partitionId(),
            "block": block,
            "doc_ids": doc_ids,
            "n_ids": sum(map(len, texts)) // 2,
            "ids": b"".join(texts),
            "low_bits": ends.low_bits,
            "low": ends.low,
            "high": ends.high,
            "counts": ends.counts,
        }
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], kind) for v, kind in zip(values.values(), kinds, strict=True)], list(values)
        )

    def encode(batches):
        own, end = tokenizer(tokenizer_file), np.array([end_id], "<u2").tobytes()
        block, held, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = (own.encode(text) if text else b"") + end
                if texts and held + len(ids) > 2 * BLOCK_IDS:
                    yield close(block, doc_ids, texts)
                    block, held, doc_ids, texts = block + 1, 0, [], []
                held += len(ids)
                doc_ids.append(doc_id)
                texts.append(ids)
        if texts:
            yield close(block, doc_ids, texts)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start, n_tokens and ids.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit integers in one binary value.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One small row per part and block, not per document.
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["counts"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], "<u2").astype("<u4")
                for i in range(0, len(ends), 1024):
                    own = slice(i, i + 1024)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][own], pa.int64()),
                            pa.array(starts[own] + row["first"], pa.int64()),
                            pa.array(ends[own] - starts[own], pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts[own], ends[own], strict=True)], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents, read them back and return each one's range and checksum."""
    path = new_work_dir(spark, "token-files")
    file = f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    write_token_files(read_corpus(spark, base, "documents"), file, path, end_id=1)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
