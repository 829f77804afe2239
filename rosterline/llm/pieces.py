"""Exact SentencePiece encoding of merge-type models by backtracking.

A merge-type (BPE) model joins the best-scored neighbouring symbols until none
can be joined. The same tokens are found without a merge queue per text:

* an Aho-Corasick automaton gives the longest piece that starts at each position;
* a piece may follow another only if merging their joined text again gives
  exactly these two pieces, which the symbols at their common border decide;
* if no piece fits, the last one is taken back and a shorter one tried, and a
  bitfield remembers positions from which no encoding goes on.

No piece reaches across a space, nor from a letter to most punctuation marks. The
parts between are encoded alone, and the tokens of words and parts seen before
are kept in bounded tables.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from math import inf
from os import environ
from string import punctuation

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterline.llm.tables import held, read_corpus, small_batches

SPACE = "▁"
_WORDS = re.compile(" ( *[^ ]*)")
#: Words kept in a worker's table, and the longest ones worth keeping.
KEPT_WORDS, KEPT_CHARS = 150_000, 48


class Recent(dict):
    """Values of short texts asked for lately, in bounded room.

    When it is full, it starts anew, and what was known before stays at hand until
    it is full again.
    """

    def __init__(self):
        super().__init__()
        self.before: dict = {}

    def keep(self, text: str, value):
        if len(text) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.before = dict(self)
                self.clear()
            self[text] = value
        return value

    def again(self, text: str):
        """The value known before the last new start, or None."""
        value = self.before.get(text)
        return value and self.keep(text, value)


class PieceEncoder:
    """Encodes and decodes like the SentencePiece library with the same model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.bytes = [0] * 256
        self.texts: list[str | int] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(int(piece[3:5], 16))
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(" ⁇ " if model.is_unknown(i) else "")
            else:
                self.ids[piece] = i
                self.score[piece] = model.get_score(i)
                self.texts.append(piece.replace(SPACE, " "))
        #: Each piece's first and last symbol over the merges, with the score that ends it.
        self.first: dict[str, list[tuple[str, float]]] = {}
        self.last: dict[str, list[tuple[str, float]]] = {}
        self.longest = ahocorasick.Automaton()
        whole = {piece for piece in self.ids if self.merge(piece) == [piece]}
        for piece in whole:
            self.longest.add_word(piece, len(piece))
        self.longest.make_automaton()
        self.shorter = {
            piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in whole), 1)
            for piece in whole
            if len(piece) > 1
        }
        behind = {pair[1] for piece in self.ids for pair in re.findall(r"(?=([^\W\d_].))", piece)}
        marks = re.escape("".join(c for c in punctuation if c not in behind))
        newline = "" if any("\n" in piece for piece in self.ids) else "|(?=\n)|(?<=\n)"
        self.cut = re.compile(f"(?<=[^\\W\\d_])(?=[{marks}]){newline}")
        self.words, self.parts = Recent(), Recent()
        self.fits_known = lru_cache(2 * KEPT_WORDS)(self.fits)

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none can be joined."""
        parts = list(text)
        first, last = [], []
        while len(parts) > 1:
            pairs = [self.score.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((s for s in pairs if s is not None), default=None)
            if best is None:
                break
            i = pairs.index(best)
            if i == 0:
                first.append((parts[0], best))
            if i + 2 == len(parts):
                last.append((parts[-1], best))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if parts == [text]:
            self.first[text] = [*first, (text, -inf)]
            self.last[text] = [*last, (text, -inf)]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text again gives just these two pieces.

        It does unless symbols that meet at the border at some time are joined
        before either of them grows away from the other.
        """
        if left[-1] == right[0] == SPACE:  # runs of spaces have equal scores, so their order counts
            return self.merge(left + right) == [left, right]
        ends, starts = self.last.get(left) or [(left, -inf)], self.first.get(right) or [(right, -inf)]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            score = self.score.get(a + b)
            if score is not None and score > a_ends and score >= b_ends:
                return False
            if a_ends == b_ends == -inf:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``, whose spaces are written as :data:`SPACE`."""
        sizes = [1] * len(text)
        for end, size in self.longest.iter(text):
            sizes[end - size + 1] = size  # ends rise, so the last match from a start is the longest
        if sizes[:1] == [len(text)]:
            return [text]
        sizes.append(0)
        fits, shorter, last = self.fits_known, self.shorter, len(text)
        found: list[str] = []
        failed = at = 0
        size = sizes[0]
        while at < last:
            piece = text[at : at + size]
            if not (failed and failed >> (at + size) & 1) and (not found or fits(found[-1], piece)):
                found.append(piece)
                at += size
                size = sizes[at]
                continue
            size = shorter.get(piece, 0)
            while not size:
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                size = shorter.get(piece, 0)
        return found

    def part(self, text: str) -> bytes:
        """Ids of a part that no piece reaches across, as 32-bit integers."""
        if known := self.parts.again(text):
            return known
        ids = array("i")
        for piece in self.pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend([self.bytes[b] for b in piece.encode()])
        return self.parts.keep(text, ids.tobytes())

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids and decoded text of a space followed by ``word``."""
        if known := self.words.again(word):
            return known
        text = SPACE + word.replace(" ", SPACE)
        parts = self.cut.split(text)
        ids = b"".join([self.parts.get(part) or self.part(part) for part in parts])
        return self.words.keep(word, (ids, self.decode(array("i", ids))))

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of ``text`` as 32-bit integers, and the text that they decode to."""
        if not text:
            return b"", ""
        spaced = " " + text.replace(SPACE, " ")
        words = _WORDS.findall(spaced) if "  " in spaced else spaced[1:].split(" ")
        known = self.words
        found = [known.get(w) or self.word(w) for w in words]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])[1:]

    def decode(self, ids) -> str:
        """The text of ``ids``, with its leading space; bytes that are no UTF-8 become U+FFFD."""
        texts = [self.texts[i] for i in ids]
        if int not in map(type, texts):
            return "".join(texts)
        out, run = [], bytearray()
        for text in texts:
            if isinstance(text, int):
                run.append(text)
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            out.append(text)
        return "".join(out) + run.decode(errors="replace")


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model."""
    return held(("pieces", model_file), lambda: PieceEncoder(model_file))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    Returns doc_id, ids (array of int) and decoded. A NULL or empty text has no
    ids and decodes to an empty text; repeated rows are encoded each; other
    columns are left out. ``model_file`` must be readable on every worker.
    """

    def encode(batches):
        own = encoder(model_file)
        for batch in small_batches(batches):
            found = [own.encode(text or "") for text in batch["text"].to_pylist()]
            ends = array("i", [0])
            for ids, _ in found:
                ends.append(ends[-1] + len(ids) // 4)
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(f[0] for f in found))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                    pa.array([f[1] for f in found], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    coded = encode_pieces(read_corpus(spark, base, "documents"), f"{environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
