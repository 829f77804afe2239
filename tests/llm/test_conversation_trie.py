import random
from hashlib import sha256
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rosterline.llm.conversation_trie import conversation_prefixes, encode, find_close, prefix_trie, rebuilt_turns


def trie_by_hand(paths):
    """All nodes of the trie of {conv_id: [(turn, bytes), ...]}."""
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[other]) - 1) * other[-1][1] for other in below if other)
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        above = min(members[node[:-1]]) if node else None
        counts = len(convs), len(children), len(leaves), saved
        rows.append((min(convs), len(node), above, *counts, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def random_paths(size, turns, longest, seed):
    draw = random.Random(seed)
    common = [(t, t % 7) for t in draw.choices(range(turns), k=longest)]
    paths = {}
    for conv in draw.sample(range(10 * size), size):
        start = common[: draw.choice([0, 0, 2, longest])]
        paths[conv] = start + [(t, t % 7) for t in draw.choices(range(turns), k=draw.randrange(6))]
    return paths


def as_rows(spark, paths):
    rows = [(conv, [t for t, _ in path], [size for _, size in path]) for conv, path in paths.items()]
    return spark.createDataFrame(rows, "conv_id bigint, path array<bigint>, sizes array<bigint>")


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=40))
def test_closing_parentheses(paths):
    paths = sorted(paths)
    lengths = np.array([len(p) for p in paths])
    turns = np.array(sum(paths, []), np.int64)
    parentheses, *_ = encode(lengths, turns, turns)
    waiting, closes = [], {}
    for at, opens in enumerate(parentheses):
        if opens:
            waiting.append(at)
        else:
            closes[waiting.pop()] = at
    assert not waiting
    assert find_close(parentheses).tolist() == [closes[at] for at in sorted(closes)]


def test_nodes_for_any_size_of_blocks(spark):
    for seed, (size, turns, longest) in enumerate([(60, 2, 3), (150, 3, 12), (1, 1, 1), (80, 1, 70)]):
        paths = random_paths(size, turns, longest, seed)
        for block in (1, 7, 50, 10**6):
            found = prefix_trie(as_rows(spark, paths).repartition(3), block).collect()
            assert sorted(map(tuple, found), key=str) == trie_by_hand(paths)


def rebuilt_by_hand(rows):
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            own.setdefault(conv, []).append(((role or "", text or ""), len((text or "").encode())))
    result = {}
    for conv, turns in own.items():
        shared = crc32(str(conv).encode()) % 9
        result[conv] = own.get(conv - conv % 5, [])[:shared] + turns[shared:]
    return result


def test_whole_table(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert sorted(map(tuple, conversation_prefixes(spark, sf01).collect()), key=str) == trie_by_hand(rebuilt_by_hand(rows))


def test_odd_rows_and_no_rows(spark):
    # Chat turns made up for the test: NULLs in every column, repeated rows and tied turns.
    rows = [(1, 0, "user", "hé"), (1, 0, "user", "hé"), (1, None, None, None), (2, 1, "user", ""), (2, 1, "user", "b")]
    rows += [(None, 1, "user", "lost"), (0, 3, "bot", "x" * 9000), (7, 0, None, "only"), (11, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 AS path", "2 AS own")
    options = {"shared": lambda c: 2 + 0 * c, "head": lambda c: c - c % 5}
    paths = {r["conv_id"]: len(r["path"]) for r in rebuilt_turns(turns, **options).collect()}
    assert paths == {0: 1, 1: 2, 2: 1, 7: 0, 11: 0}
    assert prefix_trie(rebuilt_turns(turns, **options)).where("depth = 0").first()["n_convs"] == 5
    assert prefix_trie(rebuilt_turns(turns.limit(0), **options)).count() == 0
