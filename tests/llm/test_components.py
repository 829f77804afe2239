"""Connected items against a plain union of sets."""

import random

import pytest

from rosterline.llm import components
from rosterline.llm.components import connected


def by_hand(links):
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


CHAIN = [(i, i + 1) for i in range(60)]
STAR = [(7, i) for i in range(100, 160)]
DRAWN = random.Random(5)
LOOSE = [(DRAWN.randrange(1000, 1200), DRAWN.randrange(1000, 1200)) for _ in range(110)]


@pytest.mark.parametrize("few", [0, 40, components.FEW_LINKS])
@pytest.mark.parametrize("links", [CHAIN + STAR + LOOSE + STAR[:5], [(-3, 9)], []])
def test_labels_are_components(spark, monkeypatch, links, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = [(a, b) for a, b in links if a != b]
    rows = links + [(5000, 5000), (None, 1), (2, None)]
    found = {}
    for node, label in connected(spark.createDataFrame(rows, "a bigint, b bigint")).collect():
        found.setdefault(label, []).append(node)
    assert all(label in nodes for label, nodes in found.items())
    assert {frozenset(nodes) for nodes in found.values()} == by_hand(links)
    assert sum(map(len, found.values())) == len({n for link in links for n in link})
