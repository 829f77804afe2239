import numpy as np
import pyarrow as pa

from rosterline.llm import near_vectors
from rosterline.llm.near_vectors import link_vectors


def by_hand(rows):
    """Links and components from all pairs."""
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) for _, v in rows]
    linked = np.array(unit) @ np.array(unit).T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.array([i for i, _ in rows])
    while True:
        new = np.minimum(label, np.where(linked, label[None], label.max()).min(1))
        if (new == label).all():
            return {i: (int(n), int(c), i == c) for (i, _), n, c in zip(rows, linked.sum(1), label, strict=True)}
        label = new


def test_groups_pairs_and_chains(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 24))
    sizes = [1400, 90, *[2] * 40, *[5] * 18]
    vectors = [c + draw.normal(size=24) * s for c, n in zip(centres, sizes, strict=True) for s in [0.15 if n > 2 else 0.1] for _ in range(n)]
    vectors += list(draw.normal(size=(1500, 24)))
    vectors += vectors[:20]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    expected = by_hand(rows)
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    assert got.keys() == expected.keys()
    assert sum(r[0] for r in got.values()) >= 0.99 * sum(r[0] for r in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert np.mean([got[i] == expected[i] for i in got]) > 0.98


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [2.0, 0.0], None, [0.0, 0.0], [nan, 1.0], [inf, 0.0], [None, 1.0], [], [1.0, 0.0, 0.0], [1.0, 0.0]]
    rows = [*enumerate(vectors), (0, [1.0, 0.0]), (None, [1.0, 0.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert links == {None: (0, None)} | {i: (0, i) for i in range(2, 9)} | {i: (2, 0) for i in (0, 1, 9)}
    assert len(found) == 11


def test_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_a_chain_in_one_group_stays_connected():
    turns = {1: 0, 4: 20, 3: 40, 2: 60, 9: 180}  # degrees; up to 25 apart are linked
    vectors = [[np.cos(np.radians(t)), np.sin(np.radians(t))] for t in turns.values()]
    group = pa.RecordBatch.from_pydict({"group": [7] * 5, "id": list(turns), "component": list(turns), "embedding": vectors})
    found = pa.Table.from_batches(near_vectors._nearest(iter([group]))).to_pylist()
    links = {tuple(sorted((r["id"], r["linked"]))) for r in found if r["linked"] is not None}
    assert links == {(1, 4), (3, 4), (2, 3)}


def pairs_around(draw, count, size):
    """``count`` random directions, each twice and almost the same."""
    centres = draw.normal(size=(count, size))
    return np.repeat(centres, 2, axis=0) + draw.normal(size=(2 * count, size)) * 0.05


def test_a_large_group_does_not_hide_missing_links(spark):
    draw = np.random.default_rng(5)
    vectors = [*(np.ones(24) + draw.normal(size=(300, 24)) * 0.05), *pairs_around(draw, 10, 24)]
    rows = [(i, 0 if i < 300 else i, v.tolist()) for i, v in enumerate(vectors)]
    recall, missing = near_vectors._audit(spark.createDataFrame(rows, "id bigint, component bigint, embedding array<double>"), 1)
    assert recall == 0
    assert {tuple(sorted(r)) for r in missing.collect()} == {(i, i + 1) for i in range(300, 320, 2)}


def test_all_vectors_are_compared_if_the_search_fails(spark, monkeypatch):
    alone = lambda vectors, *_: vectors.select("id", vectors["id"].alias("side"))
    monkeypatch.setattr(near_vectors, "_sides", alone)
    monkeypatch.setattr(near_vectors, "PASSES", 1)
    rows = [(i, v.tolist()) for i, v in enumerate(pairs_around(np.random.default_rng(6), 1000, 24))]
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == by_hand(rows)


def test_links_between_dense_groups(spark):
    draw = np.random.default_rng(7)
    vectors = list(draw.normal(size=(3000, 32)))
    for _ in range(60):
        a, b = np.linalg.qr(draw.normal(size=(32, 2)))[0].T
        # Two groups 28 degrees apart, linked only by one vector of each that is nearer.
        for turn in [0] * 12 + [1.5, 26.5] + [28] * 12:
            vectors.append(a * np.cos(np.radians(turn)) + b * np.sin(np.radians(turn)) + draw.normal(size=32) * 0.0005)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    expected = by_hand(rows)
    wrong = [r["vec_id"] for r in found if (r["n_links"], r["component_id"], r["kept"]) != expected[r["vec_id"]]]
    assert not wrong
