"""Quality rules: document statistics, fixed limits and boosted trees on top.

Every text yields exact counts.  Fixed limits reject very short and very
repetitive texts; gradient-boosted trees, learned from quality labels, judge the
rest.  The trees are complete binary trees flattened into numpy arrays, so one
vectorised step per level scores a whole batch, and the share of symbols,
repeated words and repeated lines can only lower a score (monotonic constraints).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.learning import held_out, sigmoid
from recordsync.llm.storage import stored
from recordsync.llm.words import Runs, word_hashes
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

TRAINING_ROWS = 8000
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of all words
MIN_SCORE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
#: Feature and the direction in which it may move the score; 0 is free.
FEATURES = {"length": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "upper": 0, "digits": 0, "marks": 0}

_SPACE = b" \t\n\x0b\x0c\r"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # white space and the later bytes of a character
_CLASSES = [b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!?"]


def counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    size = lambda drop: len(text) - len(text.translate(None, drop))
    symbols, upper, digits, marks = map(size, _CLASSES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        _, group, times = np.unique(Runs(word_hashes(words)).windows(3), return_inverse=True, return_counts=True)
        again = np.concatenate([times[group] > 1, [False, False]])
        again[2:] |= again[:-2] | again[1:-1]
        again[1] |= again[0]
        repeated = int(again.sum())
    return len(words), len(text.translate(None, _NOT_COUNTED)), symbols, len(lines) - len(set(lines)), repeated, len(lines), upper, digits, marks


def features(values: np.ndarray) -> np.ndarray:
    """The columns of ``FEATURES`` from rows of ``COUNTS``; shares of nothing are zero."""
    words, chars, symbols, dup_lines, repeats, lines, upper, digits, marks = values.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    columns = [np.log1p(words), chars / some, symbols / letters, dup_lines / np.maximum(lines, 1), repeats / some]
    return np.stack([*columns, upper / letters, digits / letters, marks / letters], axis=1)


class Trees:
    """Boosted complete binary trees in flat node arrays."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> None:
        self.depth, self.rate, self.bins, self.base = depth, rate, bins, 0.0
        self.feature = np.zeros((trees, 2**depth - 1), np.int64)
        self.threshold = np.full((trees, 2**depth - 1), np.inf)  # where nothing splits, all rows go left
        self.leaf = np.zeros((trees, 2**depth))

    def fit(self, x: np.ndarray, y: np.ndarray, directions: list[int]) -> Trees:
        """Logistic loss; a constrained feature splits only in its direction, and the bounds hold below."""
        share = np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        total = np.full(len(y), self.base)
        for t in range(len(self.leaf)):
            p = sigmoid(total)
            self._grow(t, 0, np.arange(len(y)), p - y, p * (1 - p), binned, cuts, directions, -np.inf, np.inf)
            total += self.leaf[t, self._leaves(t, x)]
        return self

    def _grow(self, t, node, rows, g, h, binned, cuts, directions, low, high) -> None:
        weight = lambda gs, hs: np.clip(-gs / (hs + 1.0), low, high)
        inner = self.feature.shape[1]
        if node >= inner:
            self.leaf[t, node - inner] = self.rate * weight(g[rows].sum(), h[rows].sum())
            return
        best, split = 1e-3, None
        gs, hs = g[rows].sum(), h[rows].sum()
        for f, direction in enumerate(directions):
            left_g = np.cumsum(np.bincount(binned[rows, f], g[rows], len(cuts[f]) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[rows, f], h[rows], len(cuts[f]) + 1))[:-1]
            wl, wr = weight(left_g, left_h), weight(gs - left_g, hs - left_h)
            gain = left_g**2 / (left_h + 1) + (gs - left_g) ** 2 / (hs - left_h + 1) - gs**2 / (hs + 1)
            gain[(direction * (wr - wl) < 0) | (np.minimum(left_h, hs - left_h) < 1)] = 0
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, split = gain[k], (f, k, (wl[k] + wr[k]) / 2 if direction else None)
        bounds = [(low, high), (low, high)]
        goes_right = np.zeros(len(rows), bool)
        if split:
            f, k, middle = split
            self.feature[t, node], self.threshold[t, node] = f, cuts[f][k]
            goes_right = binned[rows, f] > k
            if middle is not None:
                bounds = [(low, middle), (middle, high)] if directions[f] > 0 else [(middle, high), (low, middle)]
        for side, (lo, hi) in enumerate(bounds):
            self._grow(t, 2 * node + 1 + side, rows[goes_right == bool(side)], g, h, binned, cuts, directions, lo, hi)

    def _leaves(self, t: int, x: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[t, node]] > self.threshold[t, node])
        return node - self.feature.shape[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(sum((self.leaf[t, self._leaves(t, x)] for t in range(len(self.leaf))), np.full(len(x), self.base)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([counts(t.as_py() or b"") for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *COUNTS])


def _score(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            yield batch.append_column("score", pa.array(trees.score(features(values))))

    return run


_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def apply_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, min_score: float = MIN_SCORE) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  The trees learn from
    about ``training_rows`` labelled documents outside the held-out fold.  Returns
    one row per input row: ``doc_id``, the values of ``COUNTS``, ``base_failed``
    (fewer than 50 words, or over half of them in repeated three-word windows),
    ``score`` and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows and ids are each
    judged by their own text.  Without labels, or with labels of one kind, the
    score is the same for all and the fixed limits decide.  An empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = stored(texts.mapInArrow(_count, _SCHEMA), "document_counts")
    usable = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    # A share of all labels by a hash of the id, so that every partition sends its part alone.
    share = training_rows / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = counted.join(chosen, "doc_id").select(*COUNTS, "label").toArrow().to_pandas().to_numpy(dtype=float)
    rows = sample[np.lexsort(sample.T)]
    trees = Trees(0) if len(rows) == 0 else Trees().fit(features(rows[:, :-1]), rows[:, -1], list(FEATURES.values()))
    if len(rows) == 0 or len(set(rows[:, -1])) == 1:
        trees, trees.base = Trees(0), 1.0
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        counted.mapInArrow(_score(trees), f"{_SCHEMA}, score double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and the trees' verdict for every document."""
    result = apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return result.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")


ship_by_value(__name__)
