"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors. Their terms are short
runs of letters, or starts of words, that tell toxic from clean examples, so
inflected and compound words count too. The examples lie in an inverted index cut into blocks; the
largest weight of each term in a block bounds what the block can hold, and blocks
that cannot change the result are not opened. Near examples vote with more weight
than far ones, which gives a score and the examples behind it.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import held, read_corpus

#: Labelled examples in the index, and those of each label studied for terms, at most.
EXAMPLES, STUDIED = 20_000, 1_500
#: Lengths of terms (the space before a word counts), terms at most, and the least chi-square of a term.
TERM_SIZES, TERMS, LEAST_CHI2 = (4, 5, 6, 8), 512, 40.0
#: Neighbours that vote, and examples in a block.
NEIGHBOURS, BLOCK = 25, 128


def spaced(text: str) -> str:
    """``text`` in lower case with a space before every word."""
    return " " + text.lower().replace("\n", " ").replace("\t", " ")


class ExampleIndex:
    """Labelled TF-IDF vectors in a block-max inverted index."""

    def __init__(self, terms: list[str], idf: list[float], examples: list[tuple[int, int, dict[int, int]]]):
        self.terms, self.idf = terms, np.array(idf)
        examples = sorted(examples, key=lambda e: (sorted(e[2].items()), e[0]))  # like next to like
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], np.float64)
        blocks = -(-len(examples) // BLOCK)
        self.most = np.zeros((len(terms), blocks))
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for i, (_, _, counts) in enumerate(examples):
            for term, weight in self.weights(counts):
                self.most[term, i // BLOCK] = max(weight, self.most[term, i // BLOCK])
                places, weights = self.postings.setdefault((term, i // BLOCK), ([], []))
                places.append(i % BLOCK)
                weights.append(weight)
        self.postings = {k: (np.array(p), np.array(w)) for k, (p, w) in self.postings.items()}
        self.rate = self.labels.mean() if examples else 0.0
        plain = np.array([not e[2] for e in examples], bool)
        self.plain = (self.labels[plain].sum() + self.rate) / (plain.sum() + 1)
        self.prepare()

    def prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            self.automaton.add_word(term, i)
        self.automaton.make_automaton()
        self.known = lru_cache(50_000)(self.vote)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "known")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.prepare()

    def count(self, text: str) -> Counter:
        """How often each term stands in ``text``."""
        return Counter(term for _, term in self.automaton.iter(spaced(text))) if self.terms else Counter()

    def weights(self, counts: dict[int, int]) -> list[tuple[int, float]]:
        """TF-IDF weights of length 1."""
        raw = [(term, (1 + log(n)) * self.idf[term]) for term, n in sorted(counts.items())]
        length = sum(w * w for _, w in raw) ** 0.5
        return [(term, w / length) for term, w in raw if length]

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first."""
        query = self.weights(counts)
        bounds = sum((weight * self.most[term] for term, weight in query), np.zeros(self.most.shape[1]))
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(cosines) == k and bounds[block] <= cosines[-1]:
                break
            found = np.zeros(BLOCK)
            for term, weight in query:
                if (term, block) in self.postings:
                    own, weights = self.postings[term, block]
                    found[own] += weight * weights
            hits = np.flatnonzero(found)
            places = np.concatenate([places, hits + block * BLOCK])
            cosines = np.concatenate([cosines, found[hits]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, counts: bytes) -> tuple[float, list[int]]:
        """Score and the three nearest examples for the counts of a text's terms, packed as integers."""
        places, cosines = self.nearest(dict(np.frombuffer(counts, np.int32).reshape(-1, 2).tolist()))
        if not len(places):
            return float(self.plain), []
        weights = 1 / (1.1 - np.minimum(cosines, 1))
        score = (weights @ self.labels[places] + self.rate) / (weights.sum() + 1)
        return float(score), self.ids[places[:3]].tolist()

    def score(self, text: str) -> tuple[float, list[int]]:
        return self.known(np.array(sorted(self.count(text).items()), np.int32).tobytes())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _count_runs(batches):
    """Of each run of letters: toxic and clean examples that have it."""
    held("toxicity")  # frees what earlier steps have left
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            runs = set()
            for word in set(spaced(text).split(" ")):
                word = f" {word}"
                runs.update(word[i : i + n] for n in TERM_SIZES for i in range(len(word) - n + 1))
            counts[toxic].update(runs)
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), *[pa.array([counts[y][r] for r in found], pa.int64()) for y in (1, 0)]],
            ["run", "toxic", "clean"],
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Learn terms and examples from labelled documents that are not held out.

    At most :data:`EXAMPLES` examples, chosen by a hash of their id, are kept; how
    many documents have a term is counted over all of ``docs``. Repeated labels of
    a document count as toxic if one of them does; NULL labels are left out.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    each = usable.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")).where("toxic IN (0, 1)")
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = each.orderBy(order, "doc_id").limit(EXAMPLES)
    studied = each.where("toxic = 1").orderBy(order, "doc_id").limit(STUDIED)
    studied = studied.union(each.where("toxic = 0").orderBy(order, "doc_id").limit(STUDIED))
    # Both lists are short, so they are sent to the documents.
    toxic_n, clean_n = studied.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    runs = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(studied), "doc_id")
        .select("text", "toxic")
        .mapInArrow(_count_runs, "run string, toxic bigint, clean bigint")
        .groupBy("run")
        .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    )
    n, both = toxic_n + clean_n, F.col("a") + F.col("b")
    gap = F.col("a") * clean_n - F.col("b") * toxic_n
    chi2 = gap.cast("double") * gap * n / (F.lit(float(max(1, toxic_n * clean_n))) * both * F.greatest(n - both, F.lit(1)))
    found = runs.withColumn("chi2", chi2).where(F.col("chi2") >= LEAST_CHI2)
    terms = [r["run"] for r in found.orderBy(F.desc("chi2"), "run").limit(TERMS).collect()]
    counter = ExampleIndex(terms, [1.0] * len(terms), [])

    def count_documents(batches):
        for batch in batches:
            held = Counter(term for text in batch["text"].to_pylist() for term in counter.count(text or "").keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *held], pa.int32()), pa.array([batch.num_rows, *held.values()], pa.int64())], ["term", "n"]
            )

    def count_terms(batches):
        for batch in batches:
            counts = [list(counter.count(text).items()) for text in batch["text"].to_pylist()]
            kind = pa.map_(pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(counts, kind)], ["doc_id", "toxic", "counts"]
            )

    held = docs.select("text").mapInArrow(count_documents, "term int, n bigint").groupBy("term").agg(F.sum("n"))
    documents = dict(map(tuple, held.collect()))
    idf = [log((1 + documents.get(-1, 0)) / (1 + documents.get(i, 0))) + 1 for i in range(len(terms))]
    examples = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(count_terms, "doc_id bigint, toxic int, counts map<int,int>")
    )
    return ExampleIndex(terms, idf, [(r["doc_id"], r["toxic"], r["counts"]) for r in examples.collect()])


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` with toxicity, a struct of score (0 to 1) and evidence (ids of the nearest examples).

    Only the text counts. NULL and empty texts have no terms, and score as
    examples without terms do. A column named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<bigint>")
    def judge(text: pa.Array) -> pa.Array:
        found = [shared.value.score(t or "") for t in text.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))],
            ["score", "evidence"],
        )

    return docs.withColumn("toxicity", judge(F.col("text").cast("string")))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, with the examples behind it."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    index = fit_toxicity(docs, read_corpus(spark, base, "labels"))
    return with_toxicity(docs, index).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.evidence").alias("evidence"),
    )
