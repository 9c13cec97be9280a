"""The tree of conversations against a plain one built from whole conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from possum.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def plain_tree(conversations):
    """``conversations`` maps conv_id to its turns, as (role, text) pairs."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for top, members in nodes.items():
        under = [k for k in nodes if k[:len(top)] == top]
        leaves = [k for k in under if not any(len(o) == len(k) + 1 and o[:len(k)] == k for o in under)]
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(top))))
        rows.append((min(members), len(top), min(nodes[top[:-1]]) if top else None, len(members),
                     sum(len(k) == len(top) + 1 for k in under), len(leaves),
                     sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in under if k), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


def made_up(seed):
    # Made up for the test: many conversations that share beginnings, one long one and one that others extend.
    rng = random.Random(seed)
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(6))] for c in range(-20, 90)}
    long = [("user", str(i % 7)) for i in range(60)]
    chats |= {200: long, 201: long[:40], 202: long + [("bot", "end")], 203: long}
    return chats


@pytest.mark.parametrize("task_nodes", [4, 1000])
def test_tree_equals_a_plain_one(spark, task_nodes):
    chats = made_up(1)
    rows = [(c, None if i == 0 else 3 * i, role or None, text or None, "x", "y") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", "y")], TURNS)
    named = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    found = trie.conversation_trie(turns.repartition(4), named, task_nodes)
    assert sorted(str(tuple(r)) for r in found.collect()) == plain_tree(chats)


def test_equal_turn_numbers_and_empty_tables(spark):
    rows = [(1, 1, "a", "x"), (1, 1, "b", "y"), (2, 1, "b", "y"), (2, 1, "a", "x"), (2, 1, "a", "x")]
    found = trie.conversation_trie(spark.createDataFrame([(*r, "", "") for r in rows], TURNS)).collect()
    assert {r.depth: r.n_convs for r in found if r.conv_id == 1}[0] == 2 and sum(r.depth == 3 for r in found) == 1
    none = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(none).count() == 0
    alone = trie.conversation_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]


def test_subtree_sums_of_random_forests():
    rng = np.random.default_rng(3)
    for size in (1, 2, 30, 500):
        parent = np.array([rng.integers(-1, i) if i else -1 for i in range(size)])
        values = rng.integers(0, 9, (size, 2))
        weight, want = np.ones(size, dtype=np.int64), values.copy()
        for i in range(size - 1, 0, -1):
            if parent[i] >= 0:
                weight[parent[i]] += weight[i]
                want[parent[i]] += want[i]
        assert (trie.subtree_sums(parent, weight, values) == want).all()
