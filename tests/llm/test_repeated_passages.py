import random

from rosterline.llm.repeated_passages import COVER, PERIOD, WINDOW, remove_repeated_passages


def removed_by_hand(docs):
    """Each document's words in windows that also start in one with a smaller id, left out."""
    first, rows = {}, []
    low = lambda doc: -1 if doc is None else doc
    split = [(doc, (text or "").encode().split()) for doc, text in docs]
    for doc, words in split:
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            first[window] = min(first.get(window, low(doc)), low(doc))
    for doc, words in split:
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < low(doc):
                gone.update(range(at, at + WINDOW))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        rows.append((doc, len(words), len(gone), kept))
    return sorted(rows, key=str)


def check(docs, rows):
    found = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, found), key=str) == removed_by_hand(rows)


def test_any_two_places_meet_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_made_up_passages(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abčd") for _ in range(6))
    new = lambda size: [word() for _ in range(size)]
    passages = [new(size) for size in (49, 50, 51, 70, 400)]
    texts = [[], new(49), ["a"] * 200, ["a"] * 60, ["a", "b"] * 60]
    for _ in range(120):
        pieces = [draw.choice(passages) if draw.random() < 0.5 else new(draw.randrange(40)) for _ in range(draw.randrange(1, 6))]
        texts.append(sum(pieces, []))
    texts += [draw.choice(texts) for _ in range(40)]
    for text in draw.sample(texts, 40):  # near copies
        texts.append([word() if draw.random() < 0.01 else w for w in text])
    docs = [(i, draw.choice([" ", "\n", " \t"]).join(words)) for i, words in enumerate(texts)]
    draw.shuffle(docs)
    check(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), docs)


def test_whole_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "1 AS anchors", "2 AS starts", "3 AS n_words")
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert remove_repeated_passages(docs).columns == [*docs.columns, "n_removed"]
    assert remove_repeated_passages(no_docs).count() == 0
