"""The trie of conversations against a brute-force tree; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chainloom.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, mark string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    return {
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest(),
        )
        for n in members
    }


@pytest.mark.parametrize("batches", [(1 / 16, 1 / 4), (), (0.1, 0.2, 0.3, 0.5, 0.8)])
def test_equal_to_a_brute_force_tree(spark, monkeypatch, batches):
    monkeypatch.setattr(prefix_trie, "BATCHES", batches)
    rng = random.Random(len(batches))
    conversations = {}
    for conv in range(-5, 400):
        base = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "bot"]), rng.choice(["", "yes", "né", "go on"])) for _ in range(rng.choice([0, 1, 2, 3, 17]))]
        conversations[conv] = base[: rng.randrange(40)] + new
    rows = [(c, k, role, text or rng.choice([None, ""]), 1, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(conversations)


def test_odd_tables(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []
    rows = [(1, None, None, None, 0, ""), (1, 0, "a", "b", 0, ""), (None, 1, "a", "b", 0, ""), (2, 5, "", "", 0, ""), (2, 5, "", "", 0, "")]
    found = {tuple(r) for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == brute_force({1: [("", ""), ("a", "b")], 2: [("", ""), ("", "")]})
