"""Identity clusters: rows linked through a shared email or username.

Two rows are linked when they share a non-NULL email or a non-empty username.
Clusters are the connected components. The graph is built on keys, not rows:
each row joins its email key and its username key, so edges are the distinct
(email, username) pairs and a key held by many rows (a placeholder email) is
one node, not a clique.

Keys get numbers first, and :func:`rosterline.operators.components.connected`
joins those: its links grow fewer each round, and no group's pairs are ever
formed. The cluster's representative is then the smallest member row per
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.components import connected
from rosterline.operators.materialize import materialize, written

ROW_KEY = ["drop_name", "line_no", "landed_at"]


def _keys(rows: DataFrame) -> DataFrame:
    return rows.select(
        *ROW_KEY,
        F.struct(*ROW_KEY).alias("m"),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.col("email"))).alias("ek"),
        F.when(F.col("username").isNotNull() & (F.col("username") != ""), F.concat(F.lit("u:"), F.col("username"))).alias("uk"),
    )


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    return (
        edges.select("u", "v")
        .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(d: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node of its neighbourhood."""
    mins = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return d.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(d: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lower = d.where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(mins, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(mins.select("u", F.col("m").alias("v")))


def component_labels(keyed: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Per key: the smallest key of its component, by alternating star contractions.

    Large-star and small-star steps (Kiveris et al., 2014) rewire edges towards
    smaller nodes while keeping components; the edge set settles into one star
    per component around its smallest key, typically in a logarithmic number
    of rounds. Every step is a map-side-combined ``min`` and a join, and the
    edge count never grows beyond the input's.
    """
    edges = keyed.where(F.col("ek").isNotNull() & F.col("uk").isNotNull()).select(
        F.col("ek").alias("u"), F.col("uk").alias("v")
    )
    d = materialize(_symmetric(edges))
    for _ in range(max_rounds):
        # Each node's centre is the smallest of itself and its neighbours. Once
        # both ends of every edge share a centre, the centre of each component
        # is its smallest key, because that key is its own centre.
        centre = materialize(
            d.groupBy("u").agg(F.min("v").alias("mv")).select(F.col("u").alias("key"), F.least("u", "mv").alias("lab"))
        )
        disagree = (
            d.join(centre.select(F.col("key").alias("u"), F.col("lab").alias("cu")), "u")
            .join(centre.select(F.col("key").alias("v"), F.col("lab").alias("cv")), "v")
            .where(F.col("cu") != F.col("cv"))
        )
        if disagree.isEmpty():
            break
        d = materialize(_symmetric(_small_star(_symmetric(_large_star(d)))))
    else:
        raise RuntimeError("identity clusters did not settle")
    keys = keyed.select(F.col("ek").alias("key")).unionByName(keyed.select(F.col("uk").alias("key")))
    alone = keys.where(F.col("key").isNotNull()).distinct().join(centre, "key", "left_anti").withColumn("lab", F.col("key"))
    return materialize(centre.unionByName(alone))


def _with_component(keyed: DataFrame) -> DataFrame:
    """Add comp, the same number for rows of one component, NULL for rows without keys."""
    keys = keyed.select(F.explode(F.array("ek", "uk")).alias("key")).where("key IS NOT NULL").distinct()
    # Written out, because numbering the keys again could give them other numbers.
    numbers = written(keys.withColumn("number", F.monotonically_increasing_id()))
    number = lambda key, name: numbers.select(F.col("key").alias(key), F.col("number").alias(name))
    numbered = written(keyed.join(number("ek", "e"), "ek", "left").join(number("uk", "u"), "uk", "left").drop("ek", "uk"))
    joined = connected(numbered.select(F.col("e").alias("a"), F.col("u").alias("b")))
    # Both keys of a row are in one component, so either leads to it.
    rows = numbered.withColumn("node", F.coalesce("e", "u")).join(joined, "node", "left")
    return written(rows.withColumn("comp", F.coalesce("label", "node")).drop("e", "u", "node", "label"))


def identity_clusters(rows: DataFrame) -> DataFrame:
    """Per input row: its cluster's smallest member and the cluster's row count.

    ``rows`` needs ``drop_name``, ``line_no``, ``landed_at``, ``email`` and
    ``username``. A row without keys is a cluster of one, even when repeated.
    """
    with_comp = _with_component(_keys(rows))
    per_comp = (
        with_comp.where(F.col("comp").isNotNull())
        .groupBy("comp")
        .agg(F.min("m").alias("rep"), F.count(F.lit(1)).alias("cluster_rows"))
    )
    out = with_comp.join(per_comp, "comp", "left").select(
        *ROW_KEY,
        F.coalesce(F.col("rep"), F.col("m")).alias("r"),
        F.coalesce(F.col("cluster_rows"), F.lit(1)).cast("bigint").alias("cluster_rows"),
    )
    return out.select(
        *ROW_KEY,
        F.col("r.drop_name").alias("rep_drop_name"),
        F.col("r.line_no").alias("rep_line_no"),
        F.col("r.landed_at").alias("rep_landed_at"),
        "cluster_rows",
    )
