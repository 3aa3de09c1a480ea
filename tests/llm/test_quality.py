"""Document statistics, and the verdicts of both quality operators on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from recordsync.llm.quality_classifier import Attention, document_quality, encode, score_quality
from recordsync.llm.quality_rules import FEATURES, Trees, apply_rules, counts, document_quality_rules
from recordsync.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " \n\t"), (3, "twice the id"), (None, "no id"), (4, "a " * 40000), (5, "é #x\n\né #x\né #x \n"), (5, "é #x\n\né #x\né #x \n")]


def test_counts():
    text = "Été a b a b a\r\nx #1\n \nx #1\n\n"
    assert counts(text.encode()) == (10, 14, 2, 1, 5, 3, 0, 2, 0)
    assert counts(b"") == (0,) * 9
    assert counts(b"a a a a")[4] == 4 and counts(b"a b c a b")[4] == 0 and counts(b"a b c a b c")[4] == 6


def test_monotonic_trees():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * rng.standard_normal(3000) > 0.6).astype(float)
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(Trees().fit(x, y, [1, 0]).score(line)) >= 0).all()
    assert (np.diff(Trees().fit(x, 1 - y, [-1, 0]).score(line)) <= 0).all()
    free = Trees().fit(x, y, [0, 0]).score(x)
    assert ((free > 0.5) == y).mean() > 0.8


def test_attention_gradients():
    rng = np.random.default_rng(1)
    model, starts, y = Attention(4), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    x = rng.standard_normal((9, len(model.mean)))
    loss = lambda p: -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    found = model.gradients(model.forward(x, starts), starts, y)
    for name, w in model.w.items():
        at = tuple(s // 2 for s in w.shape)
        w[at] += 1e-5
        up = loss(model.forward(x, starts)["p"])
        w[at] -= 2e-5
        slope = (up - loss(model.forward(x, starts)["p"])) / 2e-5
        w[at] += 1e-5
        assert slope == pytest.approx(found[name][at], abs=1e-6), name


@pytest.mark.parametrize("job, verdict", [(document_quality, "predicted"), (document_quality_rules, "kept")])
def test_held_out_labels(spark, small, job, verdict):
    labels = read_table(spark, small, "labels")
    rows = job(spark, small).join(labels, "doc_id").where("crc32(string(doc_id)) % 5 = 0").collect()
    good = [bool(r[verdict]) for r in rows if r.quality == 1 and not ("base_failed" in r and r.base_failed)]
    bad = [bool(r[verdict]) for r in rows if r.quality == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in ODD], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1), (5, None), (None, 1)], "doc_id long, quality int")
    for labelled in (labels, labels.limit(0)):
        for result in (score_quality(docs, labelled), apply_rules(docs, labelled)):
            got = result.collect()
            assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ODD)
            assert all(0 <= r.score <= 1 for r in got)
            assert apply_rules(docs.limit(0), labelled).collect() == [] == score_quality(docs.limit(0), labelled).collect()
    assert encode(b"").shape == (1, len(Attention().mean)) and len(FEATURES) == 8
