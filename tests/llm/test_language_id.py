"""Language identification: gradients, pieces and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from recordsync.llm.language_id import ByteNetwork, _pieces, document_languages, identify_languages
from recordsync.sources.tables import read_table


def test_gradients():
    rng = np.random.default_rng(2)
    net = ByteNetwork(["a", "b", "c"], hidden=3)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    data, truth = rng.integers(0, 4, (5, 6)), np.array([0, 1, 2, 0, 1])
    loss = lambda: -np.log(net.positions(net.states(data)[0])[:, truth, np.arange(5)]).mean()
    found = net.gradients(data, truth)
    for name, w in net.w.items():
        for at in ((0,) * w.ndim, tuple(min(s - 1, 2) for s in w.shape)):
            w[at] += 1e-2
            up = loss()
            w[at] -= 2e-2
            slope = (up - loss()) / 2e-2
            w[at] += 1e-2
            assert slope == pytest.approx(found[name][at], abs=2e-4), name


@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 16, 23])
def test_pieces_count_every_byte_once(n):
    text = bytes(range(65, 65 + n))
    data, counted = _pieces(text, 8)
    assert bytes(data[counted].tolist()) == text


def test_held_out_accuracy(spark, small):
    truth = read_table(spark, small, "documents").select("doc_id", "lang", "text")
    rows = document_languages(spark, small).join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND length(text) > 20").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    """Made-up rows, with an extra column that clashes with a result column."""
    texts = [(1, None, "x"), (2, "", "x"), (3, "123 !", "x"), (4, "ab " * 50000, "x"), (4, "q", None), (None, "zz", "y"), (5, "ab", "y"), (5, "ab", "y")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, lang string, score int")
    got = [tuple(r) for r in identify_languages(docs).collect()]
    assert len(got) == len(texts)
    assert all((r[2], r[3]) == ("und", 0.0) for r in got if r[0] in (1, 2, 3)) and all(r[2] in "xy" for r in got if r[0] == 4)
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang")
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).collect() == []
