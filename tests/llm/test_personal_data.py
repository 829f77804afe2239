import re

from rosterline.llm.personal_data import KINDS, detect_personal_data, find_personal_data, luhn

# Invented people and numbers: nobody can be reached with them.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def by_hand(text):
    return sorted(
        (m.start(), KINDS.index(kind), m.end())
        for kind, (pattern, holds) in PLAIN.items()
        for m in re.finditer(pattern, text)
        if holds(m[0])
    )


def test_plain_identifiers_match_simple_patterns():
    texts = [
        "a@b.c@d.e @a.b@c.d x@y z@a-b.co.uk. q@@r.st",
        "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4 1.2.3 9.9.9.9999",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 1 2 3",
        "+420 (123) 456-789 +1 +44.20.7946.0958. ++420123456789",
        "😀 ján@x.cz 42.144.35.254 4041894974608795",
        "9" * 3000 + ".1.1.1",
    ]
    for text in texts:
        assert [s[:3] for s in find_personal_data(text) if not s[3]] == by_hand(text), text


def disguised(text):
    return [(KINDS[k], text[a:b]) for a, k, b, hidden in find_personal_data(text) if hidden]


def test_disguised_identifiers_are_found_where_they_stand():
    assert disguised("😀 write jan.novak (at) example [dot] com now") == [("email", "jan.novak (at) example [dot] com")]
    assert disguised("to eva at example dot com.") == [("email", "eva at example dot com")]
    assert disguised("to eva at mail.example dot com.") == [("email", "eva at mail.example dot com")]
    assert disguised("to jan.novak at example.com or eva77 at example.org") == [
        ("email", "jan.novak at example.com"),
        ("email", "eva77 at example.org"),
    ]
    assert disguised("look at example.com, version 2.0 at example.com") == []
    assert disguised("mаil: pеtr@ехample.com!") == [("email", "pеtr@ехample.com")]
    assert disguised("call plus four two zero one two three four five six seven eight nine ok") == [
        ("phone", "plus four two zero one two three four five six seven eight nine")
    ]
    assert disguised("ip １０．0．0．１ x") == [("ip", "１０．0．0．１")]
    assert disguised("an​na@exa­mple.org") == [("email", "an​na@exa­mple.org")]


def test_clean_texts_have_none():
    for text in ["we met at noon, dot com was new", "one two three", "Élan à Paris", "look at one dot", ""]:
        assert find_personal_data(text) == []


def test_whole_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in detect_personal_data(docs).collect():
        plain = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in row["spans"] if not s["disguised"]]
        assert plain == by_hand(texts[row["doc_id"]])


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    assert detect_personal_data(odd_docs).count() == odd_docs.count()
    assert detect_personal_data(no_docs).count() == 0
