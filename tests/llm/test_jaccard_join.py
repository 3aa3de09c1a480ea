"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordsync.llm.jaccard_join import (
    set_parts,
    shingle_set,
    similar_document_components,
    similar_documents,
    size_levels,
)
from recordsync.sources.tables import read_table


def plain_set(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size=4):
    sets = {}
    for doc, text in rows:
        sets.setdefault(frozenset(plain_set(text, size)), []).append(doc)
    out = [(doc, 0, doc) for doc in sets.pop(frozenset(), [])]
    todo = set(sets)
    while todo:
        group, queue = set(), [todo.pop()]
        while queue:
            a = queue.pop()
            group.add(a)
            near = {b for b in todo if 100 * len(a & b) >= 85 * len(a | b)}
            todo -= near
            queue += near
        least = min(d for s in group for d in sets[s])
        out += [(d, len(s), least) for s in group for d in sets[s]]
    return sorted(out)


def test_whole_table_equals_brute_force(spark, tiny):
    rows = [tuple(r) for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_document_components(spark, tiny).collect())) == brute_force(rows)


def near_copies(rng):
    """Made-up texts: near copies around the threshold, a common passage, short and odd texts."""
    passage = [f"p{i}" for i in range(60)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one TWO"), (904, "One two"), (905, "É b c d"), (906, "é b c d")]
    for cluster in range(12):
        words = passage + [f"c{cluster}.{i}" for i in range(rng.choice([5, 20, 60, 200]))]
        for copy in range(12):
            text = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, 6, 8]) * len(words) // 200 + rng.randrange(2)):
                at = rng.randrange(len(text))
                text[at : at + 1] = rng.choice([[], [f"x{rng.random()}"], [text[at], "more"]])
            rows.append((cluster * 20 + copy, " ".join(text)))
    return rows


@pytest.mark.parametrize("group_shingles", [300, 1 << 21])
def test_near_copies(spark, group_shingles):
    rows = near_copies(random.Random(group_shingles))
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, set_id int, size int")
    want = brute_force(rows)
    got = sorted(map(tuple, similar_documents(docs.repartition(5), group_shingles=group_shingles).collect()))
    assert got == want and len({r[2] for r in want}) > 20


def test_nulls_repeats_and_a_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "other words than these"), (None, "a b c d e"), (7, long), (5, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    want = [(1, 1, 1), (1, 2, 1), (1, 2, 1), (None, 2, 1), (5, 299_998, 5), (7, 299_997, 5)]
    assert got == sorted(want, key=str)
    assert similar_documents(docs.where("false")).collect() == []


def test_similar_sets_share_enough_parts():
    """No pair at the threshold is missed, at any size."""
    rng = np.random.default_rng(4)
    tops = size_levels(85)
    for size in [*range(7, 60), 200, 900, 4000]:
        pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        keep = -(-85 * size // 100)  # a subset of this size is just similar enough
        one, two = np.unique(pool[:size]), np.unique(pool[:keep])
        (parts, needs), (others, _) = set_parts(one, 85, tops), set_parts(two, 85, tops)
        assert keep == size or any(np.isin(parts[needs == n], others).sum() >= n for n in set(needs))


def test_shingles():
    assert len(shingle_set(b"a b c d a b c d", 4)) == 4 and len(shingle_set(b"a b", 4)) == 1
    assert len(shingle_set(b" \x0b\n", 4)) == 0
