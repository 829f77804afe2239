import os
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterline.llm.token_files import EliasFano, WordTokenizer, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 100_000), min_size=1, max_size=3000))
def test_rising_sequences_come_back(steps):
    values = list(accumulate(steps))
    kept = EliasFano.of(np.array(values))
    assert kept.values().tolist() == values
    assert [kept.select(i) for i in range(0, len(values), 37)] == values[::37]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.full(100_000, 500))
    kept = EliasFano.of(ends)
    assert len(kept.low) + len(kept.high) + len(kept.counts) < 100_000 * (9 + 3) / 8


def expected(docs):
    tokenizer = Tokenizer.from_file(FILE)
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    start = 0
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        yield row["doc_id"], start, ids
        start += len(ids)


def found(spark, docs, path):
    write_token_files(docs, FILE, path, end_id=1)
    rows = read_token_files(spark, path).collect()
    assert all(4 * r["n_tokens"] == len(r["ids"]) for r in rows)
    return sorted(((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows), key=lambda r: r[1])


def test_words_are_encoded_as_in_their_texts():
    own, library = WordTokenizer(FILE), Tokenizer.from_file(FILE)
    for text in [
        "It's HIS, isn't it?! a.b c,d ...x 12.5, \u00c5ngstr\u00f6m; A\u030a. \u03a3\u03a3. \u0130 \u212a!",
        "<|endoftext|> <|ENDOFTEXT|> word. Word WORD, word\tWORD.\r\n",
        " . , ..\n\n!",
    ]:
        for _ in range(2):
            assert np.frombuffer(own.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows_come_back_in_order(spark, odd_docs, scratch):
    assert found(spark, odd_docs, f"{scratch}/odd") == list(expected(odd_docs))


def test_whole_documents_come_back(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(spark, docs, f"{scratch}/docs") == list(expected(docs))


def test_no_rows(spark, no_docs, scratch):
    assert found(spark, no_docs, f"{scratch}/none") == []
