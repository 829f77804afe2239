from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterline.llm.fingerprints import SPAN, PrefixHashes, compare_fingerprints, fingerprint, likeness


@given(st.text("ab", max_size=80), st.text("ab", max_size=80), st.integers(0, 80), st.integers(0, 80))
def test_spans_and_common_stretches(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    expected = next((n for n, (x, y) in enumerate(zip(a[i:], b[j:], strict=False)) if x != y), min(len(a) - i, len(b) - j))
    own, other = PrefixHashes(a), PrefixHashes(b)
    assert own.common(i, other, j) == expected
    assert (own.spans(i, len(a)) == other.spans(j, len(b))) == (a[i:] == b[j:])


def whole_print(text):
    hashes = PrefixHashes(text)
    return fingerprint(int(hashes.spans(0, len(text))), hashes.windows(), hashes.short_windows())


def check(docs):
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    texts = [r["text"] or "" for r in rows]
    expected = []
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        prints = whole_print(text), whole_print(edited)
        near = likeness(*prints), likeness(prints[0], whole_print(following))
        expected.append((row["doc_id"], len(text), sha256(edited.encode()).hexdigest(), *prints, *near))
    found = [tuple(r)[:7] for r in compare_fingerprints(docs).collect()]
    order = lambda r: (r[0] is not None, *map(str, r))
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_whole_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_few_rows(spark, no_docs):
    assert compare_fingerprints(no_docs).count() == 0
    check(spark.createDataFrame([(2**62 + 1, "only one text that follows itself")], "doc_id bigint, text string"))


def test_likeness_follows_the_share_in_common(spark, sf001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if len(r["text"]) > 50 * SPAN]
    for a, b in zip(texts[:40:2], texts[1:40:2], strict=True):
        half = min(len(a), len(b)) // 2
        assert likeness(whole_print(a[: 2 * half]), whole_print(a[:half] + b[:half])) == pytest.approx(0.5, abs=0.3)


def test_short_texts_are_alike_if_most_is_unchanged():
    assert likeness(whole_print("a red house"), whole_print("a red horse")) > 0.5
    text = "the quick brown fox jumps over the dog"
    assert likeness(whole_print(text), whole_print(text[:19] + "0123456789" * 2)) == pytest.approx(0.5, abs=0.1)
