"""The trie of conversations against a plain one, on made-up chat turns."""

import hashlib
import random

import pytest

from larder.llm.prefix_trie import prefix_trie


def plain(conversations):
    """Every distinct prefix with its members."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        leaves = sum(not any(q[:-1] == p for q in nodes if q) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        children = sum(len(p) == len(prefix) + 1 for p in below)
        out.add((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), children, leaves,
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def talks(count, deepest, seed):
    r = random.Random(seed)
    talk = {c: [(r.choice(["user", "bot", ""]), "é" * r.randint(0, 2)) for _ in range(r.randint(0, deepest))] for c in range(count)}
    return talk | {count: [("user", "a")] * 30, count + 1: [("user", "a")] * 31, -5: [], 1000: talk[0]}


@pytest.mark.parametrize("height", [2, 3, 16])
def test_nodes_match_a_plain_trie(spark, height):
    talk = talks(40, 6, height)
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in talk.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, k1 string")
    ids = spark.createDataFrame([(c,) for c in talk] * 2, "conv_id long")
    found = prefix_trie(turns, ids, height=height)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain(talk)))
    assert prefix_trie(turns.limit(0), height=height).count() == 0


def test_repeated_turn_numbers_keep_one_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "bot", "b"), (2, 0, "bot", "b"), (2, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2)]
