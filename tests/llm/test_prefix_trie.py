"""The trie of conversation prefixes against a plain version of it."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from florum.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        size = len(prefix[-1][1].encode()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(convs) - 1) * size
    return [(convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, convs in members.items()]


def found(spark, conversations, ids=None) -> list[tuple]:
    rows = [(conv, i, role, text, "extra") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return list(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()))


def by_node(rows):
    return sorted(rows, key=lambda r: r[:2])


def test_long_branching_conversations(spark, monkeypatch):
    """Random conversations that branch everywhere, also across the segments they are held in."""
    monkeypatch.setattr(prefix_trie, "SEGMENT", 4)
    draw, made = random.Random(1), {}
    for conv in range(50):
        start = made[draw.randrange(conv)] if conv and draw.random() < 0.8 else []
        made[conv] = start[:draw.randrange(len(start) + 1)] + [("user", draw.choice(["ä", "b"])) for _ in range(draw.randrange(25))]
    assert by_node(found(spark, made, spark.range(50))) == by_node(plain_trie(made))


def test_many_copies_and_one_long_text(spark):
    """Copies end at one node whose ids span several blocks; made-up turns."""
    made = {conv * 9001: [("user", "hello"), ("assistant", "x" * 50_000)] for conv in range(40)}
    made[7] = [("user", "hello")]
    assert by_node(found(spark, made)) == by_node(plain_trie(made))


def test_odd_turns(spark):
    """Missing roles, texts, order and ids, repeated rows, and no rows at all; made-up turns."""
    rows = [(1, None, None, "first", ""), (1, 3, "user", None, ""), (2, 5, "", "first", ""), (2, 9, "user", "", ""),
            (2, 9, "user", "", ""), (None, 1, "user", "nobody's", "")]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert by_node(map(tuple, nodes.collect())) == by_node(plain_trie(
        {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", ""), ("user", "")]}))
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    only_root = prefix_trie.prefix_trie(none, spark.range(2)).first()
    assert (only_root.conv_id, only_root.depth, only_root.n_convs, only_root.n_leaves) == (0, 0, 2, 1)
