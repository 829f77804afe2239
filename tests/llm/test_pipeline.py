from corpus_pipeline import STAGES, drop_near_copies, run


def test_stages_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    kept = {}
    for name, step in STAGES[:-1]:
        after = step(spark, docs, sf01)
        assert after.columns == docs.columns
        kept[name] = {r["doc_id"] for r in after.collect()}
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    everything = {r["doc_id"] for r in docs.collect()}
    assert len(toxic & kept["toxicity"]) < 0.5 * len(toxic)  # few labels to learn from here
    assert len(kept["toxicity"]) > 0.8 * len(everything)
    assert len(kept["line dedup"]) > 0.9 * len(everything)
    assert 0.8 * len(everything) < len(kept["near copies"]) < len(everything)


def test_run(spark, sf001):
    assert run(spark, sf001).where("size(ids) > 0").count() > 100


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs, sf001):
    for docs in (odd_docs.withColumn("n_chars", odd_docs["n_tokens"]), no_docs):
        for _, step in STAGES:
            docs = step(spark, docs, sf001)
        docs.collect()


def test_one_document_without_text_stays(spark, sf001):
    rows = [(1, None), (2, ""), (3, None), (4, "a text with a few words")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), sf001)
    assert sorted(map(tuple, kept.collect())) == [(1, None), (4, "a text with a few words")]
