import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rosterline.llm.near_copies import SIMILAR, near_copies, shingles, similarity, word_hashes


def matched(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


@given(st.integers(5, 120), st.integers(2, 300), st.lists(st.tuples(st.integers(0, 119), st.sampled_from("dis")), max_size=14), st.integers(0, 9))
def test_alignment_matches_the_full_table(size, kinds, edits, shift):
    a = [i * i % kinds for i in range(1, size + 1)]  # words repeat if there are few kinds
    b = list(range(200, 200 + shift)) + a
    for k, (at, kind) in enumerate(edits):
        at = min(at, len(b) - 1)
        b[at : at + (kind != "i")] = [] if kind == "d" and len(b) > 1 else [300 + k]
    if len(b) > 9:
        b[2], b[7] = b[7], b[2]
    n = matched(a, b)
    share = n / (len(a) + len(b) - n)
    expected = share if share >= SIMILAR - 1e-9 else 0.0
    assert similarity(np.array(a, np.uint64), np.array(b, np.uint64)) == expected


def test_repeated_shingles_leave_the_others_alone():
    once, twice = shingles("a b c d e f"), shingles("a b c d e f a b c d e")
    assert set(once.tolist()) < set(twice.tolist()) and len(set(twice.tolist())) == len(twice)


def groups_by_hand(texts):
    """The smallest place of each text's group, from all pairs."""
    found = [word_hashes(t or "") for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(found):
        for j in range(i):
            alike = similarity(a, found[j]) > 0 if len(a) or len(found[j]) else (texts[i] or "") == (texts[j] or "")
            if alike and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if own == old else own for own in label]
    return label


def found_groups(spark, texts):
    rows = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in rows)
    return [r["group_id"] for r in sorted(rows)]


def test_made_up_groups(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    shared = " ".join(word() for _ in range(60))
    texts = [None, "", "!", "!!", "one two", "One, two!", "one three"]
    for size in (30, 120, 400):
        for copies in (1, 2, 40):
            words = [word() for _ in range(size)]
            for k in range(copies):
                own = list(words)
                own[draw.randrange(size)] = word()
                if k % 3 == 0 and size > 100:
                    own.insert(draw.randrange(size), word())
                texts.append(" ".join(own))
    texts += [shared + " " + " ".join(word() for _ in range(draw.choice([8, 20, 60]))) for _ in range(60)]
    assert found_groups(spark, texts) == groups_by_hand(texts)


def test_loosely_alike_texts_take_no_further_rounds(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    family = [[word() for _ in range(150)]]
    while len(family) < 400:  # each is one of the first hundred with a stretch of other words
        words = list(draw.choice(family[:100]))
        at, size = draw.randrange(120), draw.randrange(5, 30)
        family.append(words[:at] + [word() for _ in range(size)] + words[at + size :])
    texts = [" ".join(words) for words in family]
    jobs = []
    for some in (texts[:40], texts):
        spark.sparkContext.setJobGroup(f"family of {len(some)}", "near copies")
        assert found_groups(spark, some) == groups_by_hand(some)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"family of {len(some)}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < 1.5 * jobs[0], jobs


def test_whole_documents(spark, sf01):
    texts = [r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id").limit(400).collect()]
    assert found_groups(spark, texts) == groups_by_hand(texts)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    rows = near_copies(odd_docs).collect()
    assert sum(r["copies"] for r in rows) == odd_docs.count()
    assert near_copies(no_docs).count() == 0
