import re
from collections import defaultdict

import pytest

from rosterline.llm.mixing import sample_copies


def by_hand(sizes):
    """Targets of named sources, None last, sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return {s: 3.0 * sizes[s] for s in full} | share
        full |= over


def check(docs):
    texts = docs.select("source", "text").collect()
    sizes, largest = defaultdict(int), defaultdict(int)
    for row in texts:
        n = len(re.findall("[^\x20\x09-\x0d]+", row["text"] or ""))
        sizes[row["source"]] += n
        largest[row["source"]] = max(n, largest[row["source"]])
    targets = by_hand(sizes)
    rows = sample_copies(docs).collect()
    assert len(rows) == len(texts)
    taken = defaultdict(int)
    for row in rows:
        assert 0 <= row["copies"] <= 3
        taken[row["source_size"], round(row["target"], 3)] += row["size"] * row["copies"]
    for source, size in sizes.items():
        same = [s for s in sizes if (sizes[s], round(targets[s], 3)) == (size, round(targets[source], 3))]
        near = taken[size, round(targets[source], 3)]
        assert near == pytest.approx(targets[source] * len(same), abs=2 * len(same) * largest[source] + 1)


def test_targets_and_copies(spark, sf01):
    check(spark.read.parquet(f"{sf01}/documents.parquet"))


def test_small_sources_are_full(spark):
    rows = [(i, "w " * (i % 7), "big") for i in range(900)] + [(1000 + i, "a b", s) for i, s in enumerate("xyz")]
    docs = spark.createDataFrame([*rows, (2000, None, None)], "doc_id bigint, text string, source string")
    check(docs)
    small = [r for r in sample_copies(docs).collect() if 1000 <= r["doc_id"] < 1003]
    assert [r["copies"] for r in small] == [3, 3, 3]


def test_reruns_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    again = docs.repartition(7, "text")
    assert sorted(sample_copies(docs).collect()) == sorted(sample_copies(again).collect())


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    check(odd_docs)
    assert sample_copies(no_docs).count() == 0
