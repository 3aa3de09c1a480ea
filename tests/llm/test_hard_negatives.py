"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsync.llm.hard_negatives import PackedTree, hard_negatives, packed_order

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id int, score string"


def brute_force(rows, anchors, k=5):
    whole = {}
    for vec_id, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for a in sorted(set(anchors) & set(whole)):
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:k]:
            inside = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out += [(a, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:k])]
    return sorted(out)


def test_equals_brute_force(spark):
    """Made-up vectors with ties, copies, hot points and unusable rows."""
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.1, 0.2) for _ in range(6)], rng.randrange(3)) for i in range(1500)]
    rows += [(2000 + i, [0.5] * 6, i % 3) for i in range(700)]  # one very common vector
    rows += [(3000, None, 1), (3001, [0.1] * 5 + [None], 1), (3002, [0.1] * 6, None), (3003, [math.nan] * 6, 1)]
    rows += [(3100, [math.inf] + [0.0] * 5, 0), (3200, [0.0] * 6, 2)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = hard_negatives(df.unionAll(df.where("vec_id < 50")), F.col("vec_id") % 100 == 0)
    want = brute_force(rows, range(0, 4000, 100))
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want


def test_short_vectors_and_missing_parts(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [1.0, -0.1], 2), (100, [1.0], 7), (None, [1.0], 2)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 100 == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 100, 65536, 65536), (0, 1, 2, 2, 65536, 58880)]
    assert hard_negatives(df.where("false"), F.lit(True)).collect() == []
    with pytest.raises(ValueError):
        hard_negatives(df, F.lit(True), positives=0)


def test_boxes_prune_and_keep_all_rows():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(1000, 3)) * 50)
    assert sorted(packed_order(vectors, 16)) == list(range(1000))
    tree = PackedTree(np.arange(1000), np.zeros(1000, int), vectors, leaf=16)
    anchor = vectors[3]
    bounds = [(low[0], high[0]) for low, high in tree.score_bounds(anchor[None])]
    scores = tree.vectors @ anchor
    for node, (least, greatest) in enumerate(zip(*bounds[0])):
        part = scores[node * 16 : node * 16 + 16]
        assert least <= part.min() and part.max() <= greatest
    plain = sorted((-s, i) for s, i in zip(scores, tree.ids) if i != 3 and 100 <= s <= 900)[:4]
    assert tree.search(anchor, 3, 0, True, [(100, 900)], bounds, 4) == [plain]
