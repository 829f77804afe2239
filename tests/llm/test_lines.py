from collections import defaultdict

from rosterline.llm.lines import remove_shared_lines


def by_hand(rows, sites):
    """Texts without shared lines, from all sites of every line."""
    spread, first = defaultdict(set), {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        for at, line in enumerate((row["text"] or "").split("\n")):
            spread[line.strip(" ")].add(row["source"])
            first.setdefault(line.strip(" "), (row["doc_id"], at))
    kept = {}
    for row in rows:
        lines = enumerate((row["text"] or "").split("\n"))
        stays = lambda at, s: not s or len(spread[s]) < sites or first[s] == (row["doc_id"], at)
        kept[row["doc_id"]] = "\n".join(line for at, line in lines if stays(at, line.strip(" ")))
    return kept


def test_whole_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = docs.collect()
    for sites in (2, 5, 12):
        found = remove_shared_lines(docs, sites)
        assert set(found.columns) == {*docs.columns, "removed_lines"}
        assert {r["doc_id"]: r["text"] for r in found.collect()} == by_hand(rows, sites)


def test_many_sites_are_told_from_few(spark):
    rows = [(i, f"on {n} sites\nown {i} {n}", f"site{i % n}") for n in (59, 60, 61, 400) for i in range(n * 1000, n * 1001)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = remove_shared_lines(docs, 60).groupBy("removed_lines").count().collect()
    assert dict(map(tuple, found)) == {0: 59 + 3, 1: 59 + 60 + 399}


def test_a_filter_on_the_texts_does_not_cut_them_again(spark, sf001):
    found = remove_shared_lines(spark.read.parquet(f"{sf001}/documents.parquet")).where("text != ''").selectExpr("length(text)")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("EvalPython") == 1


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    found = remove_shared_lines(odd_docs, 2)
    assert found.count() == odd_docs.count()
    assert found.where("text IS NULL").count() == 1
    assert remove_shared_lines(no_docs).count() == 0
