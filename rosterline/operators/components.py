"""Which items links join, directly or over others."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.materialize import written

#: So few links are quicker joined by one task than by further rounds over the cluster.
FEW_LINKS = 10_000


def _join_few(batches):
    """``node`` and ``label`` of at most :data:`FEW_LINKS` links."""
    parents = {}

    def first(node):
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = sorted((first(a), first(b)))
            parents[b] = a
    nodes = list(parents)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(first, nodes), pa.int64())], ["node", "label"])


def connected(links: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """``node`` and ``label`` for both ends of all ``links`` (bigint columns a and b).

    Nodes have the same label if and only if links connect them; the label is one of them.
    A link with a NULL end, or from a node to itself, counts for nothing.

    Randomised contraction: every node joins the neighbour, or itself, that comes first
    in an order drawn anew for each round, and links then lead between those. Whatever
    the shape of the graph, a constant share of the nodes is expected to go each round,
    and groups around a common centre go in one or two. One task joins the last ``few_links``.
    """
    links, steps = written(links.select("a", "b").where("a != b").distinct()), []
    while links.count() > few_links:
        place = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node).alias("hash"), F.col(node).alias("node"))
        ends = links.union(links.select("b", "a"))
        joined = ends.select("a", place("b").alias("near")).groupBy("a").agg(F.min("near").alias("near"))
        steps.append(written(joined.select(F.col("a").alias("node"), F.least(place("a"), "near")["node"].alias("label"))))
        a, b = (steps[-1].select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in "ab")
        left = links.join(a, "a").join(b, "b").where("a_label != b_label")
        left = left.select(F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b"))
        links = written(left.distinct())
    labels, *later = [*steps, written(links.coalesce(1).mapInArrow(_join_few, "node bigint, label bigint"))]
    for step in later:
        again = step.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = labels.join(again, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    return written(labels) if later else labels
