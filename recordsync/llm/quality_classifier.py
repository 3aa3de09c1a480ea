"""Document quality by attention over passages (multiple-instance learning).

A text is a bag of passages of 64 words.  Each passage is encoded by one hidden
layer over its character and word statistics; gated attention, learned from
labels of whole documents only, weighs the passages, and the weighted mean of
their codes gives the score.  A few bad passages can thus decide a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.learning import Adam, held_out, labelled_sample, sigmoid
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

PASSAGE_WORDS = 64
TRAINING_ROWS = 3000
TRAINING_PASSAGES = 48  # of one document, evenly spaced; scoring uses every passage
CUT = 0.3

_CLASSES = [bytes(range(65, 91)), b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\"'()[]{}", b"_=/\\+~^@-", bytes(range(0x80, 0x100))]
WIDTH = len(_CLASSES) + 4


def encode(text: bytes, most: int | None = None) -> np.ndarray:
    """One row of statistics per passage; a text without words is one row of zeros."""
    words = text.split()
    starts = range(0, len(words), PASSAGE_WORDS)
    if most and len(starts) > most:
        starts = [starts[i * len(starts) // most] for i in range(most)]
    rows = []
    for s in starts:
        part = words[s : s + PASSAGE_WORDS]
        joined = b"".join(part)
        shares = [1 - len(joined.translate(None, c)) / len(joined) for c in _CLASSES]
        pairs = len(set(zip(part, part[1:]))) / max(len(part) - 1, 1)
        rows.append([*shares, len(joined) / len(part) / 10, len(set(part)) / len(part), pairs, len(part) / PASSAGE_WORDS])
    return np.array(rows or [[0.0] * WIDTH], np.float32)


class Attention:
    """Gated attention pooling with one hidden layer."""

    def __init__(self, hidden: int = 16, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        self.w = {"enc": 2 * make(WIDTH, hidden), "enc0": zeros(hidden), "v": make(hidden, hidden), "u": make(hidden, hidden)}
        self.w |= {"att": make(hidden), "out": make(hidden), "out0": zeros(1)}
        self.mean, self.scale = zeros(WIDTH), zeros(WIDTH) + 1

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: where each document's passages begin in ``x``."""
        w, size = self.w, np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ w["enc"] + w["enc0"])
        t, s = np.tanh(h @ w["v"]), sigmoid(h @ w["u"])
        e = np.exp(np.clip((t * s) @ w["att"], -20, 20))
        a = e / np.repeat(np.add.reduceat(e, starts), size)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "size": size, "p": sigmoid(z @ w["out"] + w["out0"])}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, d = self.w, (f["p"] - y) / len(y)
        dz = np.repeat(d[:, None] * w["out"], f["size"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["size"]))
        gate = de[:, None] * w["att"]
        dt, ds = gate * f["s"] * (1 - f["t"] ** 2), gate * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ w["v"].T + ds @ w["u"].T) * (1 - f["h"] ** 2)
        return {
            "out": f["z"].T @ d, "out0": d.sum(keepdims=True), "att": (f["t"] * f["s"]).T @ de,
            "v": f["h"].T @ dt, "u": f["h"].T @ ds, "enc": f["x"].T @ dh, "enc0": dh.sum(axis=0),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, batch: int = 64) -> Attention:
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
        rng, adam = np.random.default_rng(7), Adam(self.w, 0.01)
        for epoch in range(epochs):
            adam.rate = 0.01 * (1 - epoch / epochs)
            for chosen in np.array_split(rng.permutation(len(bags)), len(bags) // batch + 1):
                x = np.concatenate([bags[i] for i in chosen])
                starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
                adam.step(self.gradients(self.forward(x, starts), starts, y[chosen]))
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self.forward(np.concatenate(bags), starts)["p"].astype(float)


def _encode_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [encode(t.as_py() or b"", TRAINING_PASSAGES).ravel().tolist() for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(bags, pa.list_(pa.float32())), batch.column(1)], ["bag", "label"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Attention | float:
    """A model from at most ``rows`` labelled documents, or the one score where there is nothing to tell apart."""
    sample = labelled_sample(docs, labels, "quality", rows).select(F.col("text").cast("binary"), "label")
    table = sample.mapInArrow(_encode_sample, "bag array<float>, label double").toArrow()
    y = table.column("label").to_numpy()
    if len(set(y)) < 2:
        return float(y[0]) if len(y) else 0.5
    bags = [np.array(b, np.float32).reshape(-1, WIDTH) for b in table.column("bag").to_pylist()]
    order = sorted(range(len(y)), key=lambda i: (y[i], bags[i].tobytes()))  # not the order in which tasks end
    return Attention().fit([bags[i] for i in order], y[order].astype(np.float32))


def _score(model: Attention | float, block: int = 2048):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, model if isinstance(model, float) else 0.0)
            for s in range(0, batch.num_rows, block) if isinstance(model, Attention) else ():
                scores[s : s + block] = model.score([encode(t.as_py() or b"") for t in batch.column(1)[s : s + block]])
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != 1), pa.array(scores)], [*(n for i, n in enumerate(batch.schema.names) if i != 1), "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, cut: float = CUT) -> DataFrame:
    """Quality score of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  The model learns from at
    most ``training_rows`` labelled documents outside the held-out fold.  Returns
    one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 from a score of ``cut``).

    Null, empty and blank texts are scored as one empty passage.  Repeated rows
    and ids are each scored by their own text.  Without labels every score is
    0.5, with labels of one kind it is that label.  An empty table gives an empty
    result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    scored = texts.mapInArrow(_score(train(docs, labels, training_rows)), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


ship_by_value(__name__)
