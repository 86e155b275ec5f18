"""Prefix trees of made-up conversations against sets of openings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stationlake.llm import conversation_trie
from stationlake.llm.conversation_trie import DoubleArray, conversation_paths, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_tree(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    nodes, full = defaultdict(set), {}
    for conv, given in turns.items():
        full[conv] = tuple(t[1:] for t in sorted(given))
        for depth in range(len(given) + 1):
            nodes[full[conv][:depth]].add(conv)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, tree = {}, {}, set()
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(nodes[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(nodes[node]) if full[c] == node)
        above = min(nodes[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        tree.add((min(nodes[node]), len(node), above, len(nodes[node]), len(children[node]), leaves[node], saved[node], digest))
    return tree


def made_rows():
    """Invented chats that often begin alike, with repeated rows, nulls and one very long chat."""
    rng, rows = random.Random(4), []
    for conv in range(400):
        for turn in range(rng.randrange(1, 6)):
            text = "hello  there" if turn == 0 and conv % 3 else f"word{rng.randrange(3)} " * rng.randrange(3)
            rows.append((conv, turn if conv % 7 else None, rng.choice(["user", None]), text or None, "extra"))
    rows += rows[:9] + [(1000 + i, t, "user", "same answer", "extra") for i in range(60) for t in range(2)]
    return rows + [(-5, t, "user", f"turn {t % 3}", "extra") for t in range(1500)]


@pytest.mark.parametrize("shard_turns", [conversation_trie.SHARD_TURNS, 50])
def test_tree_equals_sets_of_openings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = made_rows()
    found = prefix_tree(conversation_paths(spark.createDataFrame(rows, TURNS).repartition(5))).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_tree(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    paths = spark.createDataFrame([(3, []), (2, None), (None, [])], "conv_id long, turns array<struct<high:long,low:long,words:long>>")
    digest = hashlib.sha256(b"2,3").hexdigest()
    assert [tuple(r) for r in prefix_tree(paths).collect()] == [(2, 0, None, 2, 0, 1, 0, digest)]
    assert prefix_tree(paths.limit(0)).count() == 0


def test_double_array_holds_exactly_its_tree():
    rng = np.random.default_rng(5)
    steps = np.unique(rng.integers(0, 300, 900) // np.array([3]) * 1000 + rng.integers(0, 1000, 900))
    parents, symbols = steps // 1000, steps % 1000
    parents = np.minimum(parents, np.arange(len(parents)))
    order = np.lexsort((symbols, parents))
    parents, symbols = parents[order], symbols[order]
    known = {}
    for node, key in enumerate(zip(parents.tolist(), symbols.tolist()), 1):
        known.setdefault(key, node)
    parents, symbols = np.array(list(known)).T
    trie = DoubleArray(parents, symbols)
    assert len(set(trie.state.tolist())) == len(parents) + 1
    for symbol in range(1000):
        reached = trie.child(trie.state, np.full(len(trie.state), symbol))
        expected = np.full(len(trie.state), -1)
        at = np.flatnonzero(symbols == symbol)
        expected[parents[at]] = trie.state[at + 1]
        assert (reached == expected).all()
