"""The tree of shared beginnings of conversations, compared with a direct count. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallybayes.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, path string"


def brute_force(conversations):
    """All nodes by definition; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    expected = {}
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        expected[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) > len(x) and y[: len(x)] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return expected


def found(frame):
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in frame.collect()}


def random_conversations(seed, n):
    r = random.Random(seed)
    return {i * 3: [(r.choice(["user", ""]), r.choice(["", "ja", "nö", "a b"])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for i in range(n)}


def rows(conversations):
    return [(c, i, role or None, text or None, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("batch", [10_000, 3])
def test_tree_equals_a_direct_count(spark, batch):
    conversations = random_conversations(1, 150)
    conversations |= {1000 + i: conversations[30] for i in range(40)}  # one very common conversation
    conversations[5000] = [("user", f"turn {i}") for i in range(300)]
    frame = spark.createDataFrame(rows(conversations), TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small shards, so that many nodes are shared
    try:
        assert found(prefix_trie.prefix_trie(frame, ids)) == brute_force(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, None, "b", 0, ""), (1, 0, "x", None, 0, ""), (2, 0, "", "b", 0, ""), (None, 1, "x", "y", 0, "")], TURNS)
    expected = brute_force({1: [("", "b"), ("x", "")], 2: [("", "b")]})
    assert found(prefix_trie.prefix_trie(frame)) == expected
    assert found(prefix_trie.prefix_trie(frame.union(frame.where("conv_id = 2")))) == brute_force({1: [("", "b"), ("x", "")], 2: [("", "b")] * 2})
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0


def test_trie_leads_along_its_paths_only():
    r = np.random.default_rng(3)
    lengths = r.integers(0, 9, 500)
    turns = prefix_trie.dense_turns(r.integers(0, 40, lengths.sum()), lengths)
    trie = prefix_trie.DoubleArrayTrie(turns, lengths)
    paths = {tuple(p.tolist()) for p in np.split(turns, np.cumsum(lengths)[:-1])}
    beginnings = {p[:n] for p in paths for n in range(len(p) + 1)}
    assert sum(map(len, trie.levels)) + 1 == len(beginnings)
    for path, end in zip(np.split(turns, np.cumsum(lengths)[:-1]), trie.ends, strict=True):
        assert trie.walk(path)[-1] == end and len(trie.walk(path)) == len(path) + 1
    for _ in range(300):
        path = r.integers(0, 40, 5)
        assert tuple(path[: len(trie.walk(path)) - 1].tolist()) in beginnings
        assert len(trie.walk(path)) == 6 or tuple(path[: len(trie.walk(path))].tolist()) not in beginnings
