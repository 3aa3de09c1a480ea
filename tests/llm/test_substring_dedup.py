"""Passage removal against a brute force over all windows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordsync.llm.substring_dedup import remove_repeated_passages, repeated_passages_removed
from recordsync.sources.tables import read_table


def brute_force(rows, window):
    first = {}
    texts = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in texts:
        if doc is not None:
            for s in range(len(words) - window + 1):
                key = tuple(words[s : s + window])
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in texts:
        gone = set()
        if doc is not None:
            for s in range(len(words) - window + 1):
                if first[tuple(words[s : s + window])] < doc:
                    gone.update(range(s, s + window))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def made_up_texts():
    """Made up for the test: copies, near copies, passages from several sources and periodic texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = [(None, " ".join(passages[0] * 3)), (0, None), (1, ""), (2, " \t\n"), (3, "x " * 300), (4, "x " * 200), (5, "x y " * 80)]
    for doc in range(10, 150):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        rows.append((doc, rng.choice([" ", "\n", "  \t"]).join(words)))
    return rows + [(200 + i, rows[20][1]) for i in range(8)] + [(20, rows[30][1]), (31, rows[31][1])]


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, "other") for d, t in rows], "doc_id long, text string, digest string")
    for window, kmer in ((12, 4), (20, 5), (7, 7)):
        got = remove_repeated_passages(docs, window, kmer).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, window)


def test_whole_table_equals_brute_force(spark, tiny):
    docs = read_table(spark, tiny, "documents").select("doc_id", "text")
    expected = brute_force([tuple(r) for r in docs.collect()], 50)
    assert sum(r[2] for r in expected) > 0
    got = repeated_passages_removed(spark, tiny)
    want = spark.createDataFrame(expected, "doc_id long, n_words long, n_removed long, kept string")
    want = want.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
