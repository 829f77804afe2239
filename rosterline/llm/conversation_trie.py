"""The prefix trie of conversations: what beginnings they share, and what sharing saves.

Conversations are sorted by their turns and cut into blocks. Each block stores its
trie as balanced parentheses, one pair for each node, with the sizes of the turns and
the ids of the conversations. Where a node closes is found through the least depth of
stretches of the sequence, and everything a subtree holds is a difference of running
totals between its two parentheses.

Only the nodes on the way to a block's first and last conversation can go on in the
neighbouring blocks. What a block says about those is summed over all blocks, so
neither a common beginning nor a frequent conversation ever has to fit in one.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.llm.hashing import mix, prefix_hashes
from rosterline.llm.tables import join_by_key, read_corpus, stage

#: Turns of a block, but for the conversation that passes it.
BLOCK = 2**17
#: Parentheses of a stretch whose least depth is stored.
STRETCH = 64

_IDS = pa.list_(pa.int64())
_BLOCK = {
    **{"part": pa.int32(), "number": pa.int32(), "first": _IDS, "last": _IDS, "before": pa.int32(), "after": pa.int32()},
    **{"parentheses": pa.binary(), "turns": _IDS, "sizes": _IDS, "opened": _IDS, "ids": _IDS},
}
_BLOCK_TYPE = (
    "part int, number int, first array<bigint>, last array<bigint>, before int, after int,"
    "parentheses binary, turns array<bigint>, sizes array<bigint>, opened array<bigint>, ids array<bigint>"
)
_NODE_TYPE = (
    "key bigint, depth int, parent_key bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint,"
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends array<bigint>"
)


def rebuilt_turns(turns: DataFrame, shared: Callable, head: Callable) -> DataFrame:
    """Conversations that begin with turns of another one: conv_id, path and sizes.

    ``head`` names, by conv_id, the conversation whose first turns come first, and
    ``shared`` how many; they replace as many turns of the conversation itself. Turns
    are ordered by turn, NULL first, then role and text; a NULL role or text counts as
    empty, and rows without a conv_id are left out. A path holds a hash for each turn,
    sizes the bytes of its text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    numbered = filled.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("at"),
            F.xxhash64("role", "text").alias("turn"),
            F.octet_length("text").cast("bigint").alias("size"),
        ).alias("turn"),
    )
    own = stage(numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("own")), "conversations")
    conv = F.col("conv_id")
    wanted = own.select("conv_id", "own", head(conv).alias("head"), shared(conv).cast("int").alias("shared"))
    longest = own.join(wanted.groupBy(F.col("head").alias("conv_id")).agg(F.max("shared").alias("most")), "conv_id")
    heads = longest.select(F.col("conv_id").alias("head"), F.expr("slice(own, 1, most)").alias("start"))
    both = F.concat(
        F.coalesce(F.expr("slice(start, 1, shared)"), F.expr("slice(own, 1, 0)")), F.expr("slice(own, shared + 1, size(own))")
    )
    joined = wanted.join(heads, "head", "left").select("conv_id", both.alias("turns"))
    return joined.select("conv_id", F.col("turns.turn").alias("path"), F.col("turns.size").alias("sizes"))


def _common(a, b) -> int:
    """Turns that two paths begin with in common."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.asarray(a[:size]) != np.asarray(b[:size]))
    return int(differ[0]) if len(differ) else size


def encode(lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> tuple:
    """The trie of sorted paths: parentheses, and turn, size and first path of each node.

    The paths lie one after another in ``turns``. The root comes first.
    """
    starts = np.cumsum(lengths) - lengths
    path = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(turns)) - starts[path]
    before = np.where(path > 0, path - 1, 0)
    other = np.minimum(starts[before] + depth, max(len(turns) - 1, 0))
    new = (path == 0) | (depth >= lengths[before]) | (turns != turns[other])
    kept = lengths.copy()
    np.minimum.at(kept, path[new], depth[new])
    new = depth >= kept[path]
    closing = np.append(0, lengths[:-1]) - kept
    closing[0] = 0
    opening = lengths - kept
    opening[0] += 1
    runs = np.append(np.stack([closing, opening], axis=1).ravel(), lengths[-1] + 1)
    parentheses = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    root = np.zeros(1, np.int64)
    return parentheses, np.append(root, turns[new]), np.append(root, sizes[new]), np.append(root, path[new])


def find_close(parentheses: np.ndarray) -> np.ndarray:
    """The place of the closing parenthesis of each opening one, in their order.

    The wanted one is the next place less deep than the opening. A tree over the least
    depths of stretches leads to the stretch that holds it.
    """
    depth = np.cumsum(np.where(parentheses, 1, -1))
    opens = np.flatnonzero(parentheses)
    wanted = depth[opens] - 1
    stretches = 1 << max(0, (-(-len(depth) // STRETCH) - 1).bit_length())
    padded = np.full(stretches * STRETCH, len(depth) + 1)
    padded[: len(depth)] = depth
    table = padded.reshape(stretches, STRETCH)
    least = np.full(2 * stretches, len(depth) + 1)
    least[stretches:] = table.min(axis=1)
    for level in range(stretches.bit_length() - 2, -1, -1):
        nodes = np.arange(1 << level, 2 << level)
        least[nodes] = np.minimum(least[2 * nodes], least[2 * nodes + 1])

    def within(stretch, after, target):
        """First place from ``after`` on in each stretch that is as low as its target."""
        found = np.full(len(stretch), -1)
        for at in range(STRETCH - 1, -1, -1):
            found = np.where((at >= after) & (table[stretch, at] <= target), at, found)
        return found

    stretch = opens // STRETCH
    found = within(stretch, opens % STRETCH + 1, wanted)
    closes = stretch * STRETCH + found
    open_ones = np.flatnonzero(found < 0)
    node, target = stretch[open_ones] + stretches, wanted[open_ones]
    climbing = np.full(len(node), True)
    while climbing.any():  # up until a later part is low enough
        node = np.where(climbing & (node % 2 == 1), node >> 1, node)
        right = climbing & (node % 2 == 0)
        hit = right & (least[node + right] <= target)
        node = np.where(hit, node + 1, np.where(right, node >> 1, node))
        climbing &= ~hit
    while (node < stretches).any():  # down to the first stretch low enough
        inner = node < stretches
        left = np.where(inner, 2 * node, node)
        node = np.where(inner & (least[left] > target), left + 1, left)
    closes[open_ones] = (node - stretches) * STRETCH + within(node - stretches, np.zeros(len(node), int), target)
    return closes


def _blocks(limit: int):
    """Cut a sorted stream of paths into encoded blocks."""

    def build(part, number, before, rows):
        ids, lengths, turns, sizes = [np.concatenate(c) for c in zip(*rows, strict=True)]
        parentheses, node_turns, node_sizes, opened = encode(lengths, turns, sizes)
        first, last = turns[: lengths[0]], turns[len(turns) - lengths[-1] :]
        return {
            **{"part": part, "number": number, "first": first, "last": last, "after": None},
            "before": None if before is None else _common(before, first),
            **{"parentheses": np.packbits(parentheses).tobytes(), "turns": node_turns, "sizes": node_sizes},
            **{"opened": opened, "ids": ids},
        }

    def written(block):
        return pa.RecordBatch.from_pydict({c: pa.array([block[c]], kind) for c, kind in _BLOCK.items()})

    def cut(batches):
        waiting, rows, turns, number, last, part = None, [], 0, 0, None, None
        for batch in batches:
            if not len(batch):
                continue
            part, ids = batch["part"][0].as_py(), batch["conv_id"].to_numpy()
            lengths = batch["path"].value_lengths().to_numpy().astype(np.int64)
            path, sizes = batch["path"].flatten().to_numpy(), batch["sizes"].flatten().to_numpy()
            starts = np.append(0, np.cumsum(lengths))
            at = 0
            while at < len(ids):
                to = min(len(ids), at + 1 + int(np.searchsorted(starts[at + 1 :], starts[at] + limit - turns)))
                here = slice(starts[at], starts[to])
                rows.append((ids[at:to], lengths[at:to], path[here], sizes[here]))
                turns += int(starts[to] - starts[at])
                at = to
                if waiting:
                    waiting["after"] = _common(waiting["last"], rows[0][2][: rows[0][1][0]])
                    yield written(waiting)
                    waiting = None
                if turns >= limit:
                    waiting = build(part, number, last, rows)
                    rows, turns, number, last = [], 0, number + 1, waiting["last"]
        if rows:
            waiting = build(part, number, last, rows)
        if waiting:
            yield written(waiting)

    return cut


def _digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def describe(parentheses, turns, sizes, opened, ids, before: int, after: int) -> dict[str, np.ndarray]:
    """What a block says about each of its nodes.

    ``before`` and ``after`` are the depths down to which the first and last path are
    shared with the neighbouring blocks, -1 where there is none. Numbers of nodes that
    go on in other blocks are shares, which add up to the whole.
    """
    nodes, rows = len(turns), len(ids)
    opens, closes = np.flatnonzero(parentheses), find_close(parentheses)
    opened_up_to = np.cumsum(parentheses)
    depth = 2 * opened_up_to[opens] - opens - 2
    until = opened_up_to[closes]  # the node after the subtree
    end = np.append(opened, rows)[until]
    leaf = ~parentheses[opens + 1]
    places = np.sort(depth * nodes + np.arange(nodes))
    parent = places[np.searchsorted(places, (depth - 1) * nodes + np.arange(nodes)) - 1] % nodes
    parent[0] = -1

    going_on = np.zeros(nodes, bool)
    going_on[: before + 1] = True
    unfinished = (end == rows) & (depth <= after)
    new = ~going_on
    change = np.zeros(len(parentheses), np.int64)
    change[opens], change[closes] = sizes, -sizes
    bytes_down_to = np.cumsum(change)[opens]
    ends_at = np.searchsorted(opened, np.arange(rows), side="right") - 1
    running = lambda values: np.append(0, np.cumsum(values))
    within = lambda totals: totals[until] - totals[np.arange(nodes)]
    spoken = running(bytes_down_to[ends_at])
    n_convs = end - opened
    stored = within(running(np.where(new, sizes, 0)))
    return {
        "depth": depth,
        "parent": parent,
        "shared": going_on | unfinished,
        "conv_id": np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([opened, end], axis=1).ravel())[::2],
        "n_convs": n_convs,
        "n_children": np.bincount(parent[1:][new[1:]], minlength=nodes),
        "n_leaves": within(running(leaf & ~unfinished)),
        "saved_tokens": spoken[end] - spoken[opened] - n_convs * (bytes_down_to - sizes) - stored,
        "ends_from": np.searchsorted(ends_at, np.arange(nodes)),
        "ends_to": np.searchsorted(ends_at, np.arange(nodes), side="right"),
    }


def _nodes(batches):
    """The nodes of each block: whole ones, and shares of those that go on elsewhere."""
    for batch in batches:
        for block in range(len(batch)):
            value = lambda name: batch[name][block]
            turns, sizes, opened, ids = [value(c).values.to_numpy() for c in ("turns", "sizes", "opened", "ids")]
            bits = np.unpackbits(np.frombuffer(value("parentheses").as_py(), np.uint8), count=2 * len(turns)).astype(bool)
            found = describe(bits, turns, sizes, opened, ids, value("before").as_py(), value("after").as_py())
            parent, shared, depth = found["parent"], found["shared"], found["depth"]
            keys = np.zeros(len(turns), np.int64)
            for side in (np.arange(len(value("first")) + 1), np.flatnonzero(found["n_convs"] + opened == len(ids))):
                path = prefix_hashes(mix(turns[side].view(np.uint64)))[1:]
                keys[side] = mix(path + mix(depth[side].astype(np.uint64) + np.uint64(1))).view(np.int64)
            under_shared = np.append(False, shared[parent[1:]])
            bounds = zip(found["ends_from"].tolist(), found["ends_to"].tolist(), shared.tolist(), strict=True)
            nothing = _digest(ids[:0])
            ends = [(None, ids[a:b]) if s else (_digest(ids[a:b]) if a < b else nothing, None) for a, b, s in bounds]
            columns = {
                "key": pa.array(keys, pa.int64(), mask=~shared),
                "depth": pa.array(depth, pa.int32()),
                "parent_key": pa.array(keys[parent], pa.int64(), mask=~under_shared),
                "conv_id": pa.array(found["conv_id"], pa.int64()),
                "parent_conv_id": pa.array(found["conv_id"][parent], pa.int64(), mask=under_shared | (parent < 0)),
                **{c: pa.array(found[c], pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
                "ends_sha256": pa.array([e[0] for e in ends], pa.string()),
                "ends": pa.array([e[1] for e in ends], _IDS),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _digests(batches):
    """One digest for each key over the ids in the order in which they come."""
    key, digest, separator = None, None, b""
    result = lambda: pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for at in range(len(batch)):
            if batch["key"][at].as_py() != key or digest is None:
                if digest is not None:
                    yield result()
                key, digest, separator = batch["key"][at].as_py(), sha256(), b""
            ids = batch["ends"][at].values
            if len(ids):
                digest.update(separator + ",".join(map(str, ids.to_pylist())).encode())
                separator = b","
    if digest is not None:
        yield result()


def prefix_trie(paths: DataFrame, block: int = BLOCK) -> DataFrame:
    """All nodes of the trie of ``paths``, which has conv_id (unique), path and sizes.

    A node stands for the conversations that begin with the same turns; the root, at
    depth 0, for all. Returns conv_id (the smallest of them), depth, parent_conv_id (that
    of the node above, NULL at the root), n_convs, n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (bytes saved in the subtree by storing each
    turn once) and ends_sha256 (digest of the ids, in order, that end at the node).
    Without conversations there is no node.
    """
    sorted_paths = (
        stage(paths, "paths")
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("part", F.spark_partition_id())
    )
    blocks = stage(sorted_paths.mapInArrow(_blocks(block), _BLOCK_TYPE), "trie-blocks")
    # Neighbours within a partition are known; its first and last block meet other partitions.
    edges = blocks.where("before IS NULL OR after IS NULL").select("part", "number", "first", "last")
    order = Window.orderBy("part", "number")
    common = lambda a, b: F.expr(
        f"CASE WHEN {b} IS NULL THEN -1 ELSE coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x = y), false), 0)"
        f" - 1, least(size({a}), size({b}))) END"
    ).cast("int")
    met = edges.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    met = met.select("part", "number", common("first", "previous").alias("b"), common("last", "next").alias("a"))
    placed = blocks.join(met, ["part", "number"], "left").withColumns(
        {"before": F.coalesce("before", "b"), "after": F.coalesce("after", "a")}
    )
    nodes = stage(placed.select(blocks.columns).mapInArrow(_nodes, _NODE_TYPE), "trie-nodes")
    shares = nodes.where("key IS NOT NULL")
    ends = shares.where("size(ends) > 0").select("key", "ends").repartition("key").sortWithinPartitions("key", "ends")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shares.groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = merged.join(ends.mapInArrow(_digests, "key bigint, ends_sha256 string"), "key", "left")
    merged = stage(merged.fillna(_digest(np.zeros(0, np.int64)), "ends_sha256"), "shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("key IS NULL").select("parent_key", *columns)
    all_nodes = whole.unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select("parent_key", *columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"), "n_children")
    below = join_by_key(all_nodes.where("parent_key IS NOT NULL"), parents, ["parent_key"], "n_children")
    below = below.withColumn("parent_conv_id", F.col("above"))
    return all_nodes.where("parent_key IS NULL").select(columns).union(below.select(columns))


def conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """The trie of all conversations, each beginning like the one its group starts with.

    Groups are five ids long; up to eight turns, by a hash of the id, are the first's.
    """
    paths = rebuilt_turns(
        read_corpus(spark, base, "conversations"),
        shared=lambda conv: F.crc32(conv.cast("string")) % 9,
        head=lambda conv: conv - conv % 5,
    )
    return prefix_trie(paths)
