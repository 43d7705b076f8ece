"""The prefix trie against a brute-force version, with made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from churnkit.llm import prefix_trie as P


def brute_force(paths):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_conversations, shard_turns", [(4096, 1 << 18), (7, 1000), (100, 5), (1, 1)])
def test_nodes_equal_brute_force(spark, shard_conversations, shard_turns):
    rng = random.Random(8)
    turns = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("userh", "i"), ("assistant", "a longer answer")]
    paths = {c: tuple(rng.choices(turns, weights=[9, 2, 4, 1, 1, 1], k=rng.choice([1, 2, 2, 3, 3, 3, 30]))) for c in range(0, 600, 2)}
    rows = [(c, None if i == 0 else i, *(x or None for x in turn), "x") for c, path in paths.items() for i, turn in enumerate(path)]
    rng.shuffle(rows)
    rows.append((None, 0, "user", "nobody's turn", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    idle = spark.createDataFrame([(7001,), (7002,), (0,)], "conv_id long")
    trie = P.prefix_trie(table, idle, shard_conversations=shard_conversations, shard_turns=shard_turns)
    nobody = hashlib.sha256().hexdigest()
    nodes = trie.nodes.join(P.end_digests(trie.ends), "node", "left").drop("node", "parent").collect()
    assert len(nodes) == len({tuple(r) for r in nodes})
    assert {(*r[:-1], r["sha256"] or nobody) for r in nodes} == brute_force(paths | {7001: (), 7002: ()})


def test_no_conversation_gives_no_node(spark):
    trie = P.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
