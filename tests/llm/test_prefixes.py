"""The tree of common beginnings against one that compares every beginning of every conversation."""

import hashlib
import random

import pytest

from linetally.llm.prefixes import Branches, RadixNode, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_tree(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(1 for m in members if m and m[:-1] == node), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def as_rows(conversations):
    return [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed", range(4))
def test_tree_matches_plain_comparison(spark, seed):
    rng = random.Random(seed)
    # Made-up turns from a small set, so that many conversations begin alike.
    turns = [("user", "é"), ("user", "hello"), ("assistant", ""), ("", "a" * 300)]
    made = {c: rng.choices(turns[: 1 + seed], k=rng.choice([0, 1, 2, 3, 9])) for c in rng.sample(range(-50, 5000), 60)}
    made |= {10_000 + c: turns * 3 for c in range(40)}
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = prefix_tree(spark.createDataFrame(as_rows(made), SCHEMA), ids).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_tree(made)


def test_nulls_order_and_repeats(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 2, "user", "b", 0), (2, 0, "", "", 0), (None, 1, "user", "x", 0)]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == plain_tree({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})


def test_empty_table_and_role_boundary(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, 0, "ab", "c", 0), (2, 0, "a", "bc", 0)]
    assert prefix_tree(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_long_conversation(spark):
    made = {1: [("user", "x" * 100_000)] * 3000, 2: [("user", "x" * 100_000)] * 2999}
    by_depth = {r["depth"]: r for r in prefix_tree(spark.createDataFrame(as_rows({1: [("user", "x")] * 3000, 2: [("user", "x")] * 2999}), SCHEMA)).collect()}
    assert len(by_depth) == len(made[1]) + 1
    assert (by_depth[2999]["n_convs"], by_depth[3000]["n_convs"], by_depth[0]["saved_bytes"]) == (2, 1, 2999)


@pytest.mark.parametrize("width", [4, 16, 17, 48, 49, 256])
def test_layouts_keep_all_branches(width):
    branches, nodes = Branches(), {}
    for byte in random.Random(width).sample(range(256), width):
        nodes[byte] = RadixNode(bytes([byte]))
        branches.add(byte, nodes[byte])
    assert list(branches) == [nodes[b] for b in sorted(nodes)]
    assert [branches.get(b) for b in range(256)] == [nodes.get(b) for b in range(256)]
