import re
from itertools import permutations

from rosterline.llm.filter_audit import filter_interactions


def audit_by_hand(docs, labels):
    """Apply the five filters to each language's documents in every order."""
    good = {doc for doc, quality, _ in labels if quality == 1}
    bad = {doc for doc, _, toxic in labels if toxic == 1}
    low = lambda doc: -1 if doc is None else doc
    first, parts = {}, {}
    for doc, _, text in docs:
        first[text or ""] = min(first.get(text or "", low(doc)), low(doc))
    for doc, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words)}
        fails |= {"C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        fails["E"] = first[text] < low(doc)
        failed = "".join(f for f, bad in fails.items() if bad)
        parts.setdefault(lang or "", []).append((failed, doc in good, doc in bad))
    rows, removals = {}, {}
    for part, everything in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = everything
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removals[part, f] = removals.get((part, f), 0) + len(gone)
                failing = sum(f in d[0] for d in everything)
                alone = sum(d[0] == f for d in everything)
                lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
                rows[part, order, step] = (len(left), len(gone), failing - len(gone), alone, *lost)
    return {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def check(docs, labels):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(docs, labels).collect()}
    rows = [[tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "lang", "text"), labels.select("doc_id", "quality", "toxic"))]
    assert found == audit_by_hand(*rows)


def test_whole_documents(spark, sf01):
    check(spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet"))


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, None), (5, None, 1)], "doc_id bigint, quality int, toxic int")
    docs = odd_docs.selectExpr("* EXCEPT (lang)", "nullif(source, 's1') AS lang", "1 AS failed", "2 AS good")
    check(docs, labels)
    check(docs, labels.limit(0))
    assert filter_interactions(no_docs, labels).count() == 0
