"""Segmentation against all paths of the lattice, and exact round trips."""

from __future__ import annotations

import random

import pytest

from recordsync.llm.segmentation import Encoder, Vocabulary, default_model, document_pieces, segment, text_of_pieces
from recordsync.sources.tables import read_table

PIECES = [(f"<0x{i:02X}>", 0.0, True) for i in range(256)]
PIECES += [(p, -s, False) for s, p in enumerate(["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "▁▁", "aa"], 1)]


def all_paths(vocabulary, text):
    done, todo = [], [(0, 0.0, ())]
    while todo:
        at, score, ids = todo.pop()
        if at == len(text):
            done.append((score, ids))
        else:
            todo += [(end, score + s, ids + more) for end, more, s in vocabulary.from_here(text, at)]
    return sorted((-s, i) for s, i in done)


def changed(ids, changes):
    for c in reversed(changes):
        ids = ids[: c["start"]] + c["ids"] + ids[c["start"] + c["length"] :]
    return ids


def test_n_best_of_texts():
    vocabulary, rng = Vocabulary(PIECES), random.Random(4)
    for _ in range(150):
        text = "".join(rng.choice("abc  \né") for _ in range(rng.randint(0, 9)))
        paths = all_paths(vocabulary, " " + text)
        for n in (1, 2, 5):
            ids, score, others = Encoder(vocabulary, n)(text)
            got = [(score, tuple(ids))] + [(o["score"], tuple(changed(ids, o["changes"]))) for o in others]
            assert [s for s, _ in got] == pytest.approx([-s for s, _ in paths[:n]])
            assert len(set(got)) == len(got) and all((-s, i) in paths for s, i in got)


def test_equal_runners_up_go_by_place():
    letters = "hgfedcba"
    pieces = [(f"<0x{i:02X}>", 0.0, True) for i in range(256)] + [("▁", -1.0, False)]
    pieces += [(p, s, False) for c in letters for p, s in ((c, -1.0), ("▁" + c, -3.0))]
    _, _, others = Encoder(Vocabulary(pieces), 3)(" ".join(letters))
    assert [[c["start"] for c in o["changes"]] for o in others] == [[0], [2]]


def test_known_words_are_bounded():
    encoder = Encoder(Vocabulary(PIECES), 1)
    encoder.CHARACTERS = 100
    want = [Encoder(Vocabulary(PIECES), 1)("ab" * i) for i in range(60)]
    assert [encoder("ab" * i) for i in range(60)] == want
    assert encoder.words.characters < 300


def test_pieces_may_not_cross_words():
    with pytest.raises(ValueError):
        Vocabulary([*PIECES, ("a▁b", -1.0, False)])


def test_round_trip(spark, tiny):
    odd = [(1, None), (2, ""), (3, " \n\t ▁x▁ "), (4, "𝄞é\x00"), (4, "x" * 50000), (None, "<0x41> <s>"), (5, "a"), (5, "a")]
    extra = spark.createDataFrame([(i, t, 1) for i, t in odd], "doc_id long, text string, ids int")
    for docs in (extra, extra.limit(0), read_table(spark, tiny, "documents")):
        want = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
        decoded = segment(docs).select("doc_id", text_of_pieces("ids"))
        assert sorted(map(tuple, decoded.collect()), key=str) == want
    pieces = document_pieces(spark, tiny)
    assert pieces.where("size(others) = 3").count() > 150
    digests = read_table(spark, tiny, "documents").selectExpr("doc_id", "sha2(text, 256)")
    assert pieces.select("doc_id", "text_sha256").exceptAll(digests).isEmpty()
    assert Vocabulary.load(default_model()).best(" the")[0] == (272,)  # one piece, not two
