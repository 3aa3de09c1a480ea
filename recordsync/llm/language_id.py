"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read a text's bytes forwards and backwards and give
every position a distribution over the languages; a document's probabilities are
the mean over all its positions.  The network is trained here, in numpy, by
backpropagation through time on short pieces of labelled texts.  For scoring,
whole texts are cut into pieces of one length, so that memory stays bounded and
each numpy step handles thousands of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.learning import Adam, held_out, sigmoid
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

ROWS_PER_LANGUAGE = 300
SAMPLE_CHARS = 240
TRAINING_BYTES = 48
PIECE_BYTES = 128
PIECES = 2048  # at once
HIDDEN = 8
UNDETERMINED = "und"


class ByteNetwork:
    """Weights carry a leading axis of two: the forward and the backward layer."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *shape, scale=0.3: (scale * rng.standard_normal(shape)).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.w = {
            "in": make(2, 3 * hidden, 256),
            "back": make(2, 3 * hidden, hidden),
            "out": make(2, len(languages), hidden),
            "bias": np.zeros(len(languages), np.float32),
        }

    def states(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States ``(2, position, hidden, piece)`` for bytes ``(piece, position)``.

        Pieces are the last axis, so that numpy runs over long rows.
        """
        pieces, length = data.shape
        h, n = np.zeros((2, self.hidden, pieces), np.float32), self.hidden
        out, trace = np.empty((2, length, n, pieces), np.float32), []
        x = np.empty((2, 3 * n, pieces), self.w["in"].dtype)
        for t in range(length):
            np.take(self.w["in"][0], data[:, t], axis=1, out=x[0], mode="clip")
            np.take(self.w["in"][1], data[:, length - 1 - t], axis=1, out=x[1], mode="clip")
            g = self.w["back"] @ h
            gates = sigmoid(x[:, : 2 * n] + g[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + r * g[:, 2 * n :])
            if keep:
                trace.append((h, z, r, new, g[:, 2 * n :]))
            h = new + z * (h - new)
            out[0, t], out[1, length - 1 - t] = h
        return out, trace

    def positions(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities ``(position, language, piece)``."""
        logits = self.w["out"][0] @ states[0] + self.w["out"][1] @ states[1] + self.w["bias"][:, None]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions."""
        states, trace = self.states(data, keep=True)
        d = self.positions(states)
        d[:, truth, np.arange(len(data))] -= 1
        d /= d.shape[0] * d.shape[2]
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        grads["bias"] = d.sum(axis=(0, 2))
        grads["out"] = (d @ states.transpose(0, 1, 3, 2)).sum(axis=1)
        from_out = np.stack([self.w["out"][0].T @ d, (self.w["out"][1].T @ d)[::-1]])
        both = np.stack([data.T, data.T[::-1]])
        dh = np.zeros_like(trace[0][0])
        for t in reversed(range(len(trace))):
            h, z, r, new, g = trace[t]
            dh = dh + from_out[:, t]
            dnew = dh * (1 - z) * (1 - new * new)
            dz, dr = dh * (h - new) * z * (1 - z), dnew * g * r * (1 - r)
            for side in (0, 1):
                np.add.at(grads["in"][side].T, both[side, t], np.concatenate([dz[side], dr[side], dnew[side]]).T)
            into = np.concatenate([dz, dr, dnew * r], axis=1)
            grads["back"] += into @ h.transpose(0, 2, 1)
            dh = dh * z + self.w["back"].transpose(0, 2, 1) @ into
        return grads

    def fit(self, data: np.ndarray, truth: np.ndarray, steps: int = 240, batch: int = 96) -> ByteNetwork:
        """Batches hold every language equally often."""
        rng, adam = np.random.default_rng(5), Adam(self.w, 0.03)
        rows = [np.flatnonzero(truth == k) for k in range(len(self.languages))]
        for step in range(steps):
            adam.rate = 0.03 * (1 - step / steps)
            chosen = np.concatenate([rng.choice(r, batch // len(rows) + 1) for r in rows])
            adam.step(self.gradients(data[chosen], truth[chosen]))
        return self


def _pieces(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(pieces, counted): the last piece ends with the text; spaces fill a shorter text; bytes count once."""
    n = len(text)
    data = np.frombuffer(text if n >= size else text.ljust(size), np.uint8)
    starts = np.minimum(np.arange(0, max(n, 1), size), len(data) - size)
    counted = np.ones((len(starts), size), bool)
    counted[-1] = np.arange(size) < n if n < size else np.arange(size) >= size - (n - 1) % size - 1
    return data[starts[:, None] + np.arange(size)], counted


def _predict(network: ByteNetwork):
    languages = np.array(network.languages)

    def label(texts: list[bytes]) -> np.ndarray:
        """Mean probabilities of a few texts, in blocks of at most ``PIECES`` pieces."""
        cut = [_pieces(t, PIECE_BYTES) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(d) for d, _ in cut])
        data, counted = np.concatenate([d for d, _ in cut]), np.concatenate([c for _, c in cut])
        total = np.zeros((len(texts), len(languages)))
        for s in range(0, len(data), PIECES):
            part = slice(s, s + PIECES)
            p = network.positions(network.states(data[part])[0])
            np.add.at(total, owner[part], np.einsum("tlp,pt->pl", p, counted[part].astype(np.float32)))
        return total / np.maximum([[len(t)] for t in texts], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            best, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            block, size = [], 0
            for i, text in enumerate(texts):
                if text is not None:
                    block.append(i)
                    size += len(text) + PIECE_BYTES
                if block and (size >= PIECES * PIECE_BYTES or i == len(texts) - 1):
                    p = label([texts[k] for k in block])
                    best[block], score[block] = languages[p.argmax(axis=1)], np.minimum(p.max(axis=1), 1)
                    block, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network from about ``rows_per_language`` labelled texts of each language.

    Of each chosen text, ``SAMPLE_CHARS`` characters from a random place serve to
    learn.  None where no text outside the held-out fold has a label.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))
    place = F.pmod(F.xxhash64("text"), spare).cast("int") + 1
    sample = (
        usable.select("doc_id", "lang", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("part"))
        .join(counts, "lang")
        .where(order * F.col("rows") < rows_per_language)
        .select("lang", F.col("part").cast("binary"))
        .toArrow()
    )
    rows = sorted(zip(sample.column(0).to_pylist(), sample.column(1).to_pylist()))
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    pieces = [(_pieces(text, TRAINING_BYTES)[0], languages.index(lang)) for lang, text in rows]
    truth = np.repeat([k for _, k in pieces], [len(d) for d, _ in pieces])
    return ByteNetwork(languages).fit(np.concatenate([d for d, _ in pieces]), truth)


def identify_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """Language of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (null where unknown); other
    columns are ignored, and ``lang`` serves only to learn, from rows outside the
    held-out fold.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``, the mean probability over all positions.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts where nothing is labelled.  Repeated rows and ids are each judged by
    their own text.  An empty table gives an empty result.
    """
    network = train(docs, rows_per_language)
    text = F.when(F.col("text").rlike(r"\p{L}") & F.lit(network is not None), F.col("text").cast("binary"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = texts.mapInArrow(_predict(network or ByteNetwork([UNDETERMINED])), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))


ship_by_value(__name__)
