import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rosterline.llm.pieces import PieceEncoder, encode_pieces
from rosterline.llm.tables import small_batches

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_random_texts_encode_as_the_library_does(library):
    own, draw = PieceEncoder(MODEL), random.Random(3)
    letters = ["ab ", "aeiou nrst", "  \n", "▁ a", "0123456789", "aaaa", "é漢字😀 x", "().,- \t_²"]
    for i in range(4000):
        chosen = draw.choice(letters) if i % 3 else "".join(letters)
        text = "".join(draw.choice(chosen) for _ in range(draw.randint(0, 60 if i % 50 else 900)))
        ids, decoded = own.encode(text)
        expected = library.encode(text)
        assert list(memoryview(ids).cast("i")) == expected
        assert decoded == library.decode(expected)


def test_odd_rows(odd_docs, library):
    found = encode_pieces(odd_docs, MODEL).collect()
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert sorted((r["ids"], r["decoded"]) for r in found) == sorted(
        (library.encode(t), library.decode(library.encode(t))) for t in texts
    )


def test_no_rows(no_docs):
    assert encode_pieces(no_docs, MODEL).count() == 0


def test_whole_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in encode_pieces(docs, MODEL).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]])


def test_large_batches_are_encoded_in_parts():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(1200)]})
    parts = list(small_batches([batch, batch.slice(0, 0)]))
    assert max(p.num_rows for p in parts) == 500
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist()
