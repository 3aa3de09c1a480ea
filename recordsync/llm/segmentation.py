"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A text's lattice has an arc for every piece that fits; a segmentation is a path
and its score the sum of its pieces' scores.  Pieces never cross from one word
to the next, so the lattice splits into words.  A forward Viterbi pass gives the
best path of each word and how close its runner-up comes.  Where a runner-up is
among the closest of the text, backward A* search lists the word's further
paths in order; the forward scores are exact costs to go, so nothing is expanded
in vain.  Characters outside the vocabulary become byte pieces, and decoding
restores every text exactly.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

N_BEST = 4
MODEL = "piece_bpe_32k.model"

_WORDS = re.compile(r" *[^ \n]+|\n| +")
_SPACE = "▁"  # how a vocabulary writes the space
_GRID = 1 << 20  # scores are multiples of its inverse, so that sums are exact and equal paths tie
_UNFIT = -1e6  # pieces scored below this are never better than bytes


class Vocabulary:
    """Pieces in a tree by character; a node is its children, ids (None within a piece) and score."""

    def __init__(self, pieces: list[tuple[str, float, bool]]) -> None:
        """``pieces``: text, score and whether it is a byte piece ``<0xNN>``, by id; empty text for control pieces."""
        self.text = [bytes([int(t[3:5], 16)]) if is_byte else t.replace(_SPACE, " ").encode() for t, _, is_byte in pieces]
        self.byte = {self.text[i][0]: i for i, p in enumerate(pieces) if p[2]}
        self.tree: tuple = ({}, None, 0.0)
        worst = 0.0
        for i, (text, score, is_byte) in enumerate(pieces):
            text = text.replace(_SPACE, " ")
            if text and not is_byte and score > _UNFIT:
                if _WORDS.findall(text) != [text]:
                    raise ValueError(f"piece {i} crosses from one word to the next")
                children = self.tree[0]
                for character in text[:-1]:
                    children = children.setdefault(character, ({}, None, 0.0))[0]
                score = round(score * _GRID) / _GRID
                below = children[text[-1]][0] if text[-1] in children else {}
                children[text[-1]] = below, (i,), score
                worst = min(worst, score)
        self.fallback = worst - 10

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        hidden = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            # A pair-merge vocabulary scores a piece by its rank; Zipf's law makes that a log-probability.
            scores = [s if s < _UNFIT else -log(2 - s) for s in scores]
        return cls([("" if hidden(i) else model.id_to_piece(i), scores[i], model.is_byte(i)) for i in ids])

    def as_bytes(self, character: str) -> tuple[tuple[int, ...], float]:
        return tuple(self.byte[b] for b in character.encode()), self.fallback

    def from_here(self, word: str, start: int) -> list[tuple[int, tuple[int, ...], float]]:
        """``end, ids, score`` of every arc that starts at ``start``."""
        found, children = [], self.tree[0]
        for end in range(start, len(word)):
            if word[end] not in children:
                break
            children, ids, score = children[word[end]]
            if ids:
                found.append((end + 1, ids, score))
        if not found or found[0][0] > start + 1:
            found.append((start + 1, *self.as_bytes(word[start])))
        return found

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """Best ids, their score, and by how much the second-best path falls short."""
        size, low, tree = len(word), float("-inf"), self.tree[0]
        first, second, back = [0.0] + [low] * size, [low] * (size + 1), [None] * (size + 1)
        for start in range(size):
            a, b = first[start], second[start]
            node = tree.get(word[start])
            if not node or not node[1]:
                ids, score = self.as_bytes(word[start])
                node = node[0] if node else {}, ids, score
            end = start
            while node:
                end += 1
                children, ids, score = node
                if ids:
                    total = a + score
                    if total > first[end]:
                        second[end] = max(first[end], b + score)
                        first[end], back[end] = total, (start, ids)
                    elif total > second[end]:
                        second[end] = total
                node = end < size and children.get(word[end])
        parts, at = [], size
        while at:
            at, ids = back[at]
            parts.append(ids)
        return tuple(chain.from_iterable(reversed(parts))), first[size], first[size] - second[size]

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best paths as (score, ids), by backward A* search."""
        size = len(word)
        ahead, into = [0.0] + [float("-inf")] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            for end, ids, score in self.from_here(word, start):
                into[end].append((start, ids, score))
                ahead[end] = max(ahead[end], ahead[start] + score)
        found, order, queue = [], 0, [(-ahead[size], 0, size, 0.0, None)]
        while queue and len(found) < n:
            total, _, at, cost, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-total, tuple(ids)))
            for start, ids, score in into[at]:
                order -= 1  # of equal totals the latest goes first, straight to the start
                heapq.heappush(queue, (-(cost + score + ahead[start]), order, start, cost + score, (ids, path)))
        return found


class _Words(dict):
    """Each word's best ids, their score and the margin to its runner-up, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.characters = 0

    def __missing__(self, word: str) -> tuple[tuple[int, ...], float, float]:
        found = self[word] = self.vocabulary.best(word)
        self.characters += len(word)
        return found


class Encoder:
    """Segments texts; words seen before are looked up, within limits to their number and characters."""

    LIMIT = 500_000
    CHARACTERS = 10_000_000

    def __init__(self, vocabulary: Vocabulary, n: int) -> None:
        self.vocabulary, self.n = vocabulary, n
        self.words, self.paths = _Words(vocabulary), {}

    def __call__(self, text: str) -> tuple[list[int], float, list[dict]]:
        """Best ids, score, and the next ``n - 1`` segmentations as changes to the best."""
        if len(self.words) > self.LIMIT or self.words.characters > self.CHARACTERS:
            self.words, self.paths = _Words(self.vocabulary), {}
        words = _WORDS.findall(" " + text)
        found = [self.words[word] for word in words]
        ids, scores, margins = ([f[i] for f in found] for i in range(3))
        best, total = list(chain.from_iterable(ids)), sum(scores)
        # Only the n - 1 closest runners-up, the first of equal ones, can take part in the n best paths of the text.
        close = heapq.nsmallest(self.n - 1, range(len(words)), key=margins.__getitem__)
        close = [i for i in close if margins[i] < float("inf")]
        paths = [(0.0, ())]
        for i in close:
            if words[i] not in self.paths:
                self.paths[words[i]] = self.vocabulary.n_best(words[i], self.n)
            others = self.paths[words[i]]
            options = [(others[0][0] - s, ((i, path),)) for s, path in others if path != ids[i]]
            options = [(0.0, ()), *options[: self.n - 1]]
            paths = heapq.nsmallest(self.n, ((c + d, more + change) for c, more in paths for d, change in options))
        starts, at, since = {}, 0, 0
        for i in sorted(close):
            at += sum(map(len, ids[since:i]))
            starts[i], since = at, i
        rest = []
        for cost, changes in paths[1:]:
            edits = [{"start": starts[i], "length": len(ids[i]), "ids": list(path)} for i, path in sorted(changes)]
            rest.append({"score": total - cost, "changes": edits})
        return best, total, rest


_CHANGES = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)]))
_SCHEMA = (
    "doc_id long, ids array<int>, score double, "
    "others array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>"
)


def _encode(vocabulary: Vocabulary, n: int, rows: int = 256):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary, n)
        for batch in batches:
            for s in range(0, batch.num_rows, rows):
                part = batch.slice(s, rows)
                gc.disable()  # Nothing here forms cycles; collecting them would walk all known words again and again.
                try:
                    done = [(None, None, None) if t is None else encode(t) for t in part.column(1).to_pylist()]
                finally:
                    gc.enable()
                columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.list_(pa.int32()), pa.float64(), _OTHERS))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "ids", "score", "others"])

    return run


def _joined(pieces: pa.Array, ids: pa.Array) -> pa.Array:
    """The text of every list of ids: the bytes of its pieces, without the space that starts every text."""
    lists = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
    texts = pc.utf8_slice_codeunits(pc.binary_join(lists, b"").cast(pa.string()), 1)
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def segment(docs: DataFrame, model: str | None = None, n: int = N_BEST) -> DataFrame:
    """The ``n`` best segmentations of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model``
    is the path of a SentencePiece model, read once where the job starts.
    Returns one row per input row: ``doc_id``, ``ids`` (the best segmentation),
    ``score``, and ``others``: the next best in order, each with its score and the
    ``changes`` that turn ``ids`` into it (``length`` ids from ``start`` on become
    the given ones).

    A null text has null results; an empty text is the one piece for the space
    that every text starts with.  Repeated rows and ids are each encoded.  Equal
    scores are ordered by place in the text.  An empty table gives an empty
    result.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    vocabulary = Vocabulary.load(model or default_model())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode(vocabulary, n), _SCHEMA)


def text_of_pieces(ids: Column | str, model: str | None = None) -> Column:
    """The text that a segmentation's ``ids`` stand for, null for null: the inverse of :func:`segment`."""
    pieces = pa.array(Vocabulary.load(model or default_model()).text, pa.binary())

    @F.arrow_udf("string")
    def joined(batch: pa.Array) -> pa.Array:
        return _joined(pieces, batch)

    return joined(ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of every document, and the SHA-256 of the text that the best one decodes to."""
    return segment(read_table(spark, folder, "documents")).withColumn("text_sha256", F.sha2(text_of_pieces("ids"), 256))


ship_by_value(__name__)
