"""Links between embeddings that point almost the same way, by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from
groups of vectors on the same side of random planes and are refined by comparing
the neighbours of each vector with one another. A list that fills up with links goes
on with the nearest vectors outside the component found so far, so that links between
dense groups are seen. Vectors connected over any links are afterwards compared in
full, block by block, which gives each vector all its links in its component. A sample
compared with all vectors audits the recall; while it is too low or lists are still
full, more planes are drawn and the lists refined again. If that does not end, all
vectors are compared with one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.tables import read_corpus, stage
from rosterline.operators.clusters import component_labels

#: Least cosine of a link, and neighbours in a list.
LINKED, NEIGHBOURS = 0.9, 8
#: Least sets of random planes a pass, refinements a pass, and vectors compared at once.
PLANES, REFINED, BLOCK = 4, 2, 512
#: Vectors of each size of component in the audit, the recall asked for, and passes
#: before all vectors are compared.
AUDITED, RECALL, PASSES = 400, 0.97, 4

NEAR = "id bigint, linked bigint, near array<struct<cosine:double,id:bigint,outside:boolean>>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each group, from batches sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch["group"].to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and b > a and held[0]["group"][0].as_py() != groups[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _by_group(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """``compare`` applied to the rows of each group; groups are bounded."""
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, schema)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the row it hangs from, or -1.

    These links alone connect all that the matrix connects.
    """
    above = np.full(len(linked), -1)
    left = linked.any(1)
    while left.any():
        reached = np.flatnonzero(left)[:1]
        left[reached] = False
        while len(reached):
            open_rows = np.flatnonzero(left)
            meets = linked[np.ix_(reached, open_rows)]
            met = meets.any(0)
            above[open_rows[met]] = reached[meets.argmax(0)[met]]
            reached = open_rows[met]
            left[reached] = False
    return above


def _nearest(batches):
    """The nearest members of each group's members, and links that connect all linked ones."""
    kind = pa.list_(pa.struct([("cosine", pa.float64()), ("id", pa.int64()), ("outside", pa.bool_())]))
    out = [[], [], []]

    def written():
        rows = [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], kind)]
        return pa.RecordBatch.from_arrays(rows, ["id", "linked", "near"])

    for group in _groups(batches):
        ids = group["id"].to_numpy()
        if len(ids) < 2:
            continue
        rows = _matrix(group["embedding"].combine_chunks())
        cosines = rows @ rows.T
        np.fill_diagonal(cosines, -2)
        above = _forest(cosines >= LINKED)
        components = group["component"].to_numpy()
        outside = components[:, None] != components
        k = min(NEIGHBOURS, len(ids) - 1)
        chosen = np.zeros(cosines.shape, bool)
        for seen in [cosines] if outside.sum() == outside.size - len(ids) else [cosines, np.where(outside, cosines, -2)]:
            np.put_along_axis(chosen, np.argpartition(-seen, k - 1, axis=1)[:, :k], True, axis=1)
        np.fill_diagonal(chosen, False)
        for i, row in enumerate(chosen):
            near = np.flatnonzero(row)
            out[0].append(ids[i])
            out[1].append(ids[above[i]] if above[i] >= 0 else None)
            listed = zip(cosines[i, near].round(9).tolist(), ids[near].tolist(), outside[i, near].tolist(), strict=True)
            out[2].append([{"cosine": c, "id": n, "outside": o} for c, n, o in listed])
        if len(out[0]) > 5000:
            yield written()
            out = [[], [], []]
    yield written()


def _full(near: str) -> Column:
    """Whether links outside the vector's component fill its list, so that more may follow."""
    return F.size(F.filter(near, lambda n: n["outside"] & (n["cosine"] >= LINKED))) >= NEIGHBOURS


def _nearest_of_all(listed: DataFrame) -> DataFrame:
    """One list for each vector from those of its groups.

    A list full of links goes on with the nearest vectors outside the component.
    """
    ranked = listed.groupBy("id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False).alias("all"))
    nearest, outside = F.slice("all", 1, NEIGHBOURS), F.slice(F.filter("all", lambda n: n["outside"]), 1, NEIGHBOURS)
    full = F.size(F.filter(nearest, lambda n: n["cosine"] >= LINKED)) >= NEIGHBOURS
    return ranked.select("id", F.when(full, F.array_union(nearest, outside)).otherwise(nearest).alias("near"))


def _count_links(batches):
    """Links between the two blocks of each group, counted for the vectors of both."""
    for group in _groups(batches):
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        first = group["block"].to_numpy() == group["a"].to_numpy()
        rows = _matrix(group["embedding"].combine_chunks())
        linked = rows @ rows.T >= LINKED
        np.fill_diagonal(linked, False)
        if not first.all():  # links within a block are counted where it meets itself
            linked &= first[:, None] != first[None]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ copies)], ["id", "n"])


def _sides(vectors: DataFrame, seed: int, sets: int, bits: int) -> DataFrame:
    """Each vector's group for each set of random planes."""

    def sides(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            size = len(batch["embedding"][0])
            planes = np.random.default_rng([seed, size]).normal(size=(size, sets * bits))
            above = (_matrix(batch["embedding"]) @ planes > 0).reshape(-1, sets, bits)
            codes = above @ (1 << np.arange(bits, dtype=np.int64)) * sets + np.arange(sets)
            ends = pa.array(np.arange(batch.num_rows + 1) * sets, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))], ["id", "sides"])

    return vectors.select("id", "embedding").mapInArrow(sides, "id bigint, sides array<bigint>").select(
        "id", F.explode("sides").alias("side")
    )


def _with_components(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """``vectors`` with the component that ``edges`` put them in: the smallest id, their own if alone."""
    labels = component_labels(edges.select(F.col("id").alias("ek"), F.col("linked").alias("uk")))
    joined = vectors.drop("component").join(labels.select(F.col("key").alias("id"), F.col("lab").alias("component")), "id", "left")
    return stage(joined.withColumn("component", F.coalesce("component", "id")), "vector-components")


def _links_of(vectors: DataFrame, few: pa.Table) -> DataFrame:
    """All links of a ``few`` vectors, counted by the component they lead to.

    Returns id, linked (one vector of that component), n (links) and known (whether
    it is the component of the vector itself).
    """
    ids, own, sample = few["id"].to_numpy(), few["component"].to_numpy(), _matrix(few["embedding"].combine_chunks())

    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                others, components = rows["id"].to_numpy(), rows["component"].to_numpy()
                linked = (_matrix(rows["embedding"]) @ sample.T >= LINKED) & (others[:, None] != ids)
                a, b = np.nonzero(linked)
                different, place = np.unique(components, return_inverse=True)
                _, first, n = np.unique(b * len(different) + place[a], return_index=True, return_counts=True)
                a, b = a[first], b[first]
                columns = [pa.array(ids[b]), pa.array(others[a]), pa.array(n, pa.int64()), pa.array(components[a] == own[b])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "linked", "n", "known"])

    return vectors.select("id", "component", "embedding").mapInArrow(compare, "id bigint, linked bigint, n bigint, known boolean")


def _audit(vectors: DataFrame, seed: int) -> tuple[float, DataFrame]:
    """Recall of the links, and the links that are missing, of vectors chosen by a hash.

    Every vector counts alike, however many links it has. Vectors of small, middling
    and large components are audited apart; the recall is that of the worst of them.
    """
    members = vectors.groupBy("component").agg(F.count("*").alias("members"))
    crowd = F.when(F.col("members") <= NEIGHBOURS, 0).when(F.col("members") <= BLOCK, 1).otherwise(2)
    sized = vectors.join(members, "component").select("id", "component", "embedding", crowd.alias("crowd"))
    few = [sized.where(F.col("crowd") == c).orderBy(F.xxhash64(F.lit(seed), "id")).limit(AUDITED).toArrow() for c in range(3)]
    links = stage(_links_of(vectors, pa.concat_tables(few)), "audited-links")
    shares = links.groupBy("id").agg((F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share"))
    share = {r["id"]: r["share"] for r in shares.collect()}
    found = [[share[i] for i in f["id"].to_pylist() if i in share] for f in few]
    return min((sum(f) / len(f) for f in found if f), default=1.0), links.where("NOT known").select("id", "linked")


def _missing_links(vectors: DataFrame) -> DataFrame:
    """Links between different components, from comparing all vectors block by block."""
    parts = ceil(vectors.count() / (16 * BLOCK))
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    found = None
    for i in range(parts):
        few = vectors.where(part == i).select("id", "component", "embedding").toArrow()
        if few.num_rows:
            # Each pair once: with the vectors of this part and of those after it.
            links = stage(_links_of(vectors.where(part >= i), few).where("NOT known").select("id", "linked"), "missing-links")
            found = links if found is None else found.union(links)
    return found


def _link_one_length(vectors: DataFrame) -> DataFrame:
    """Links of different vectors of one length: id, n (links) and component."""
    count = vectors.count()
    bits = max(1, ceil(log2(max(2, count / (BLOCK / 4)))))
    # So many sets of planes that a pair at the least cosine shares a side as surely as the recall asks.
    planes = max(PLANES, ceil(log(1 - RECALL) / log(1 - (1 - acos(LINKED) / pi) ** bits)))
    vectors = vectors.withColumn("component", F.col("id"))
    near, edges, done = None, None, 0
    while True:
        sides = stage(_sides(vectors, done, planes, bits), "vector-sides")
        crowded = sides.groupBy("side").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        # Crowded sides are dealt out over blocks by a hash.
        groups = sides.join(crowded, "side").select("id", F.xxhash64("side", F.pmod(F.xxhash64("id", "side"), "blocks")).alias("group"))
        for refined in range(REFINED + 1):
            if near is not None:
                pairs = near.select(F.col("id").alias("group"), F.explode("near.id").alias("id"))
                back = pairs.select(F.col("id").alias("group"), F.col("group").alias("id"))
                own = near.select(F.col("id").alias("group"), "id")
                few = F.pmod(F.xxhash64("id", "group"), F.greatest(F.lit(1), F.floor(F.col("n") / NEIGHBOURS))) == 0
                popular = back.groupBy("group").agg(F.count("*").alias("n"))
                listed = pairs.union(own).union(back.join(popular, "group").where(few).select("group", "id")).distinct()
                groups = listed if refined else groups.union(listed.select("id", F.xxhash64("group", F.lit("list"))))
            compared = groups.join(vectors, "id").select("group", "id", "component", "embedding")
            found = stage(_by_group(compared, _nearest, NEAR), "near-vectors")
            links = found.where("linked IS NOT NULL").select("id", "linked").distinct()
            edges = links if edges is None else edges.union(links)
            # Neighbours of an earlier pass are compared again, with the components known now.
            listed = found.select("id", "near").union(near) if refined else found.select("id", "near")
            near = stage(_nearest_of_all(listed), "nearest-vectors")
        done += 1
        vectors = _with_components(vectors, edges)
        recall, missing = _audit(vectors, done)
        edges = edges.union(missing)
        whole = recall >= RECALL and near.where(_full("near")).isEmpty()
        if whole or done == PASSES:
            break
    if not missing.isEmpty():
        vectors = _with_components(vectors, edges)
    if not whole:
        vectors = _with_components(vectors, edges.union(_missing_links(vectors)))
    several = vectors.groupBy("component").agg(F.count("*").alias("members")).where("members > 1").select("component")
    members = stage(vectors.join(several, "component"), "linked-vectors")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"a": F.least("block", "other"), "b": F.greatest("block", "other")}
    )
    counted = _by_group(
        meets.select(F.xxhash64("component", "a", "b").alias("group"), "id", "copies", "block", "a", "embedding"),
        _count_links,
        "id bigint, n bigint",
    )
    totals = counted.groupBy("id").agg(F.sum("n").alias("n"))
    return totals.join(members.select("id", "component"), "id")


def link_vectors(table: DataFrame) -> DataFrame:
    """Links of all vectors with a cosine of :data:`LINKED` or more.

    ``table`` has vec_id and embedding. Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable over links) and
    kept (whether that is the vector itself), one row per different row. Vectors
    that are NULL, zero or hold NULL or non-finite numbers link with nothing, and
    only vectors of one length link. Other columns are left out.
    """
    infinite = F.lit(float("inf")).cast("double")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinite))
    usable = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").distinct().withColumn("usable", usable)
    rows = stage(rows, "vectors")
    different = rows.where("usable AND vec_id IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    different = stage(different, "different-vectors")
    found = None
    for size in [r[0] for r in different.select(F.size("embedding")).distinct().collect()]:
        links = _link_one_length(different.where(F.size("embedding") == size))
        found = links if found is None else found.union(links)
    known = different.select("id", "copies", "embedding")
    linked = known.join(found, "id", "left") if found is not None else known.withColumns({"n": F.lit(0), "component": F.col("id")})
    linked = linked.select("embedding", "copies", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("component", "id").alias("component"))
    return rows.join(linked.withColumn("usable", F.lit(True)), ["usable", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_corpus(spark, base, "embeddings"))
