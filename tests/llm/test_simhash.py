"""Fingerprints and components against a brute force over all pairs."""

from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from recordsync.llm.components import connected_components
from recordsync.llm.simhash import near_duplicate_components, near_duplicates
from recordsync.sources.tables import read_table


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows, radius=4):
    prints = {}
    for doc, text in rows:
        prints.setdefault(plain_fingerprint(text), []).append(doc)
    todo, out = set(prints), []
    while todo:
        group, queue = set(), [todo.pop()]
        while queue:
            a = queue.pop()
            group.add(a)
            near = {b for b in todo if (a ^ b).bit_count() <= radius}
            todo -= near
            queue += near
        least = min(d for p in group for d in prints[p])
        out += [(d, f"{p:016x}", least) for p in group for d in prints[p]]
    return sorted(out)


def test_whole_table_equals_brute_force(spark, tiny):
    rows = [tuple(r) for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicate_components(spark, tiny).collect())) == brute_force(rows)


def test_large_groups_are_split(spark):
    """Made-up near copies, compared in groups of seven rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, "one TWO"), (1003, "One two"), (1004, "É"), (1005, "é")]
    for doc in range(90):
        text = list(words)
        for _ in range(rng.randint(0, 12)):
            text[rng.randrange(400)] = f"x{rng.random()}"
        rows.append((doc, " ".join(text)))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, print int")
    got = near_duplicates(docs, group_rows=7).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {98: 98, 99: 98, 100: 98}
