import numpy as np

from rosterline.llm.toxicity import ExampleIndex, fit_toxicity, held_out, with_toxicity


def test_nearest_examples_match_brute_force():
    draw = np.random.default_rng(1)
    counts = [{int(t): int(draw.integers(1, 9)) for t in draw.integers(0, 30, draw.integers(0, 6))} for _ in range(3000)]
    index = ExampleIndex([f"t{i}" for i in range(30)], list(draw.random(30) + 1), [(i, i % 2, c) for i, c in enumerate(counts)])
    vectors = np.zeros((len(counts), 30))
    for i, c in enumerate(counts):
        for term, weight in index.weights(c):
            vectors[i, term] = weight
    for i in range(0, 3000, 60):
        cosines = np.sort(vectors @ vectors[i])[::-1][:25]
        np.testing.assert_allclose(index.nearest(counts[i])[1], cosines[cosines > 0], atol=1e-12)


def test_held_out_documents_are_told_apart(spark, sf01):
    base = sf01.replace("sf0.01", "sf0.1")  # enough labels to learn from in each language
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_toxicity(docs, fit_toxicity(docs, labels)).join(labels, "doc_id").where(held_out(docs["doc_id"]))
    rows = scored.select("toxic", "toxicity.score").where("toxic IS NOT NULL").collect()
    flagged = {y: np.mean([r["score"] >= 0.5 for r in rows if r["toxic"] == y]) for y in (0, 1)}
    assert flagged[0] < 0.01
    assert flagged[1] > 0.75
    assert min(r["score"] for r in rows) >= 0
    assert max(r["score"] for r in rows) <= 1


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (5, 0)], "doc_id bigint, toxic int")
    index = fit_toxicity(odd_docs, labels)
    scores = [r[0] for r in with_toxicity(odd_docs, index).select("toxicity.score").collect()]
    assert len(scores) == odd_docs.count()
    assert all(0 <= s <= 1 for s in scores)
    nothing = fit_toxicity(no_docs, labels.limit(0))
    assert with_toxicity(no_docs, nothing).count() == 0
