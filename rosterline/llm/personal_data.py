"""Personal data in texts, plain or disguised, at its place in the source.

E-mail addresses, IP addresses, payment cards and phone numbers are found twice:
in the text as it is, and in a copy in which look-alike letters, spelled digits
and written-out "at" and "dot" are put back. The copy keeps the place that each
of its characters came from, so what is found there is reported where it stands
in the source. Before a name with real dots only, "at" counts if the word before it
has a digit or a mark as mailboxes do: "eva at example.com" reads like "look at
example.com" and is not reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import read_corpus

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]\.[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like Latin ones, pair by pair.
LOOKALIKES = (
    "аa еe оo рp сc уy хx іi јj ѕs ԁd һh ӏl ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT ХX ІI "
    "αa οo ρp νv ιi κk υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ﹫@ ۔. 。. ․. ‐- ‑- –-"
)
#: Characters that take no room.
INVISIBLE = "­​‌‍⁠﻿"
DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]

_PLAIN = {pair[0]: pair[1] for pair in LOOKALIKES.split()}
_PLAIN |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}  # full-width forms
_PLAIN |= {chr(zero + i): str(i) for zero in (0x0660, 0x06F0, 0x0966) for i in range(10)}
_ODD = re.compile(f"[{re.escape(''.join(_PLAIN) + INVISIBLE)}]")
_DIGIT = "|".join(DIGITS)
_DISGUISE = re.compile(
    rf"""(?P<at>\s?[\[({{<]\s?(?:at|@)\s?[\])}}>]\s?|(?<=\w)\sat\s(?=[\w-]+(?:\.[\w-]+)*(?:\s?[\[({{<]\s?dot|\sdot\s)))
    |(?P<named>(?<=\w)\sat\s(?=[a-z0-9-]+\.[a-z]))
    |(?P<dot>\s?[\[({{<]\s?(?:dot|\.)\s?[\])}}>]\s?|(?<=\w)\sdot\s(?=\w))
    |(?P<digits>(?:\bplus[\s-]+)?\b(?:{_DIGIT})(?:[\s-]+(?:{_DIGIT}))+\b)""",
    re.IGNORECASE | re.VERBOSE,
)
#: The end of a text whose last word is a mailbox rather than a plain word: jan.novak, eva_k, eva77.
_MAILBOX = re.compile(r"(?<![\w.+%-])[a-z][\w.+%-]*(?:[._+%][\w+%-]*\w|[0-9])$", re.IGNORECASE)
_AT_NAME = re.compile(r"\w at [a-z0-9-]+\.[a-z]", re.IGNORECASE)
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers that stand in ``text`` as they are."""
    found = []
    taken = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        before = text[max(taken, text.rfind("@", 0, m.start()) + 1) : m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            found.append((m.start() - size, 0, taken := m.end()))
    if _DOTTED.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _rewrite(m: re.Match) -> str:
    if m["digits"] is None:
        return "@" if m["at"] or m["named"] else "."
    words = re.split(r"[\s-]+", m[0].lower())
    return "".join("+" if w == "plus" else str(DIGITS.index(w)) for w in words)


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """``text`` with disguises undone, and matching places: of the copy, of the source.

    From each place on, characters of both stand side by side until the next one.
    """
    changes = []
    if not text.isascii():
        changes = [(m.start(), m.end(), _PLAIN.get(m[0], "")) for m in _ODD.finditer(text)]
    seen = text.translate({ord(a): b for a, b in _PLAIN.items()}) if changes else text
    lower = seen.lower() if len(seen.lower()) == len(seen) else seen
    spelled = sum(word in lower for word in DIGITS) > 1 or any(f"{w} {w}" in lower for w in DIGITS)
    if spelled or " dot " in lower or _BRACKETED.search(seen) or (" at " in lower and _AT_NAME.search(seen)):
        mailbox = lambda end: _MAILBOX.search(seen[max(0, end - 64) : end])
        written = [(m.start(), m.end(), _rewrite(m)) for m in _DISGUISE.finditer(seen) if not m["named"] or mailbox(m.start())]
        starts = [w[0] for w in written]
        inside = lambda at: (i := bisect_right(starts, at)) and at < written[i - 1][1]
        changes = sorted([c for c in changes if not inside(c[0])] + written)
    out, copied, source = [], [0], [0]
    at = size = 0
    for start, end, new in changes:
        out += [text[at:start], new]
        size += start - at
        if len(new) != end - start or len(new) != 1:
            copied += [size, size + len(new)]
            source += [start, end]
        size += len(new)
        at = end
    return "".join([*out, text[at:]]), copied, source


def find_personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, disguised) of all identifiers, by start and kind."""
    plain = find_plain(text)
    copy, copied, source = undisguise(text)
    found = [(*span, False) for span in plain]
    if copy == text:
        return found

    def place(at: int, end: bool) -> int:
        i = bisect_right(copied, at - end) - 1
        limit = source[i + 1] if i + 1 < len(source) else len(text)
        whole = end and i + 1 < len(copied) and at == copied[i + 1]
        return limit if whole else min(source[i] + at - copied[i], limit)

    for start, kind, end in find_plain(copy):
        start, end = place(start, False), place(end, True)
        if not any(k == kind and a < end and start < b for a, k, b in plain):
            found.append((start, kind, end, True))
    return sorted(found)


@cache
def span_type() -> pa.DataType:
    return pa.list_(
        pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("disguised", pa.bool_())])
    )


def detect_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers of every whole text: doc_id and spans, one row per input row.

    spans is an array of (start, kind, end, disguised) in code points, end
    exclusive. A NULL or empty text has none; other columns are left out.
    """

    def detect(batches):
        for batch in batches:
            spans = [
                [{"start": a, "kind": KINDS[k], "end": b, "disguised": d} for a, k, b, d in find_personal_data(t or "")]
                for t in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, span_type())], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        detect, "doc_id bigint, spans array<struct<start:bigint,kind:string,end:bigint,disguised:boolean>>"
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and digest of what stands in plain, and all spans."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint")
    return detect_personal_data(read_corpus(spark, base, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(plain), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
