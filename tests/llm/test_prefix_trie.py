"""The prefix trie against a dictionary of all prefixes; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from recordsync.llm.prefix_trie import ID_BYTES, prefix_nodes, radix_tree, turn_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[: len(p)] == p] for p in members}

    def subtree(p):
        below = [subtree(c) for c in children[p]]
        saved = (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
        return (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))

    out = []
    for p, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(p), parent, len(convs), len(children[p]), *subtree(p), digest))
    return sorted(out, key=str)


def rows_of(conversations):
    return [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_equals_brute_force(spark, block_rows):
    """Shared openings, copies, conversations inside others, and one common first turn."""
    rng = random.Random(block_rows)
    conversations = {}
    for conv in range(120):
        length = rng.choice([0, 1, 1, 2, 3, 5, 9])
        first = [("system", "be brief and kind")] if conv % 3 else []
        conversations[conv * 5] = first + [(f"r{i % 2}", "w " * rng.choice([1, 1, 2])) for i in range(length)]
    conversations[1001] = conversations[1002] = [("user", f"turn {i}") for i in range(60)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows_of(conversations), SCHEMA), ids, block_rows)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "a", "x"), (1, 0, None, "y y"), (2, 5, "a", "x"), (2, 9, "", "y y"), (2, 9, "", "y y"), (None, 1, "a", "x")]
    turns = spark.createDataFrame([(*r, 1, "n") for r in rows], SCHEMA)
    want = brute_force({1: [("a", "x"), ("", "y y")], 2: [("a", "x"), ("", "y y"), ("", "y y")]})
    assert sorted(map(tuple, prefix_nodes(turns).collect()), key=str) == want
    assert prefix_nodes(turns.where("false")).collect() == []
    with pytest.raises(ValueError):
        prefix_nodes(turns, block_rows=0)


def test_nodes_grow_through_all_layouts():
    """300 keys whose first byte takes all values, in an order that fills each layout."""
    rng = random.Random(2)
    keys = [bytes([i % 256]) + rng.randbytes(ID_BYTES - 1) + bytes(ID_BYTES * (i % 3)) for i in range(300)]
    root = radix_tree(keys)
    assert root.edges is None and len([c for c in root.children if c]) == 256
    nodes = list(turn_nodes(root, keys))
    assert sorted(row for n in nodes for row in n[3]) == list(range(300))
    want = {hashlib.sha256(k[: d * ID_BYTES]).digest()[:ID_BYTES] for k in keys for d in range(len(k) // ID_BYTES + 1)}
    assert {n[4] for n in nodes} == want and len(nodes) == len(want)
    assert all(nodes[p][1] == depth - 1 for p, depth, *_ in nodes[1:])
