"""Remove long passages that an earlier document already holds.

The words of all documents form a De Bruijn graph.  Its nodes are sampled
k-mers: in every window of words the k-mer with the least hash, so that equal
windows always sample the same node.  An edge is the stretch of words from one
node of a document to the next.  A node that every document enters and leaves
by the same edge does not branch; a run of such nodes compacts into one path
that all its documents share as a whole, so a single comparison with the least
document of the path decides all windows inside it.  Only windows beside a
branch are compared one by one, by hash, together with the documents and
positions they come from.

Shuffled are about one row per 20 words, plus the windows beside branches; a
passage that very many documents share is combined before the shuffle and is
never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.storage import stored
from recordsync.llm.words import BASE, Runs, mixed, word_hashes
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

WINDOW = 50
KMER = 10

_EDGE_OF_TEXT = np.uint64(0xD6E8FEB86659FD93)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


class _Path:
    """The nodes and edges of one document of at least ``window`` words."""

    def __init__(self, hashes: np.ndarray, window: int, kmer: int) -> None:
        self.runs = Runs(hashes)
        kmers = self.runs.windows(kmer)
        self.least = _least_in_windows(kmers, window - kmer + 1)
        # A k-mer is a node if it is the least of some window that holds it.
        width = window - kmer + 1
        padded = np.concatenate([np.zeros(width - 1, np.uint64), self.least, np.zeros(width - 1, np.uint64)])
        most = ~_least_in_windows(~padded, width)
        self.at = np.flatnonzero(kmers == most)
        self.nodes = kmers[self.at]
        n = len(hashes)
        before = np.concatenate([[0], self.at[:-1]])
        after = np.concatenate([self.at[1:] + kmer, [n]])
        self.reach = before, after
        entry = self.runs(before, self.at + kmer)
        exit_ = self.runs(self.at, after)
        entry[0] ^= _EDGE_OF_TEXT
        exit_[-1] ^= _EDGE_OF_TEXT
        self.edges = mixed(entry * BASE + exit_)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _nodes(window: int, kmer: int):
    """One row per document and distinct node.

    ``edges`` is one hash of the edges before and after the node, or a value of
    the document's own where the document itself branches there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "doc", "edges"]
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                path = _Path(word_hashes(words), window, kmer)
                order = np.argsort(path.nodes, kind="stable")
                node, edges = path.nodes[order], path.edges[order]
                first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
                own = mixed(node[first] ^ mixed(np.full(1, doc).view(np.uint64)))
                same = np.minimum.reduceat(edges, first) == np.maximum.reduceat(edges, first)
                columns = [_long(node[first]), pa.array(np.full(len(first), doc)), _long(np.where(same, edges[first], own))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _judge(hashes: np.ndarray, doc: int, marks: list[dict], window: int, kmer: int):
    """(repeated, open): masks over the windows of a document.

    ``repeated`` windows surely start in an earlier document; ``open`` windows
    stand beside a branch and need their own comparison.
    """
    path = _Path(hashes, window, kmer)
    known = np.array([m["node"] for m in marks], np.int64).view(np.uint64)
    order = np.argsort(known)
    known = known[order]
    first_doc = np.array([m["first_doc"] for m in marks], np.int64)[order]
    straight = np.array([m["straight"] for m in marks], bool)[order]

    def look_up(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spot = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return known[spot] == values, spot

    shared, spot = look_up(path.nodes)
    joined = shared & straight[spot]
    # Runs of nodes that do not branch compact into one path with one extent.
    count = len(path.at)
    starts = np.flatnonzero(joined & ~np.concatenate([[False], joined[:-1]]))
    ends = np.flatnonzero(joined & ~np.concatenate([joined[1:], [False]]))
    begin, end = np.zeros(count, np.int64), np.zeros(count, np.int64)
    lengths = ends - starts + 1
    begin[joined] = np.repeat(path.reach[0][starts], lengths)
    end[joined] = np.repeat(path.reach[1][ends], lengths)

    windows = np.arange(len(path.least))
    shared_windows, mark = look_up(path.least)
    windows = windows[shared_windows]
    # A window's own node is the first one in it with the window's least hash.
    node = np.searchsorted(path.at, windows)
    while (later := path.nodes[node] != path.least[windows]).any():
        node[later] += 1
    inside = joined[node] & (begin[node] <= windows) & (windows + window <= end[node])
    repeated = np.zeros(len(path.least), bool)
    repeated[windows[inside & (first_doc[mark[windows]] < doc)]] = True
    open_ = np.zeros(len(path.least), bool)
    open_[windows[~inside]] = True
    return path, repeated, open_


def _open_windows(window: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc, digest, text, marks = (batch.column(c)[i].as_py() for c in range(4))
                words = text.split()
                if len(words) < window:
                    continue
                path, _, open_ = _judge(word_hashes(words), doc, marks, window, kmer)
                at = np.flatnonzero(open_)
                if len(at):
                    columns = [
                        _long(path.runs(at, at + window)),
                        pa.array(np.full(len(at), doc, np.int64)),
                        pa.array(np.full(len(at), digest, np.int64)),
                        pa.array(at.astype(np.int32)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["window", "doc", "digest", "at"])

    return run


def _without_repeats(window: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc, text, marks, found = (batch.column(c)[i].as_py() for c in range(4))
                words = (text or b"").split()
                removed = np.zeros(len(words), bool)
                if marks and len(words) >= window:
                    _, repeated, _ = _judge(word_hashes(words), doc, marks, window, kmer)
                    repeated[found or []] = True
                    at = np.flatnonzero(repeated)
                    step = np.zeros(len(words) + 1, np.int64)
                    np.add.at(step, at, 1)
                    np.add.at(step, at + window, -1)
                    removed = np.cumsum(step)[:-1] > 0
                    words = [w for w, gone in zip(words, removed.tolist()) if not gone]
                rows.append((doc, len(removed), int(removed.sum()), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """Remove every word that a window shared with an earlier document covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A window
    is ``window`` consecutive words of one document, and a document is earlier
    if its id is less.  Windows are judged on the texts as given.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.

    A null or empty text has no words.  A row with a null id neither loses words
    nor takes any from others.  Rows that share an id count as one document,
    each with its own text.  An empty table gives an empty result.
    """
    if not 0 < kmer <= window:
        raise ValueError("a k-mer must be no longer than the window")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    texts = docs.where(F.col("doc").isNotNull() & (F.length("text") >= 2 * window - 1))

    nodes = stored(
        texts.select("doc", "text").mapInArrow(_nodes(window, kmer), "node long, doc long, edges long"),
        "passage_nodes",
    )
    shared = (
        nodes.groupBy("node")
        .agg(
            F.min("doc").alias("first_doc"),
            F.max("doc").alias("last_doc"),
            (F.min("edges") == F.max("edges")).alias("straight"),
        )
        .where("first_doc < last_doc")
        .select("node", "first_doc", "straight")
    )
    marks = stored(
        nodes.select("node", "doc")
        .join(shared, "node")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("node", "first_doc", "straight")).alias("marks")),
        "passage_marks",
    )

    open_windows = stored(
        texts.join(marks, "doc")
        .select("doc", "digest", "text", "marks")
        .mapInArrow(_open_windows(window, kmer), "window long, doc long, digest long, at int"),
        "passage_windows",
    )
    earliest = open_windows.groupBy("window").agg(F.min("doc").alias("first_doc"))
    found = (
        open_windows.join(earliest, "window")
        .where("first_doc < doc")
        .groupBy("doc", "digest")
        .agg(F.collect_list("at").alias("found"))
    )
    return (
        docs.join(marks, "doc", "left")
        .join(found, ["doc", "digest"], "left")
        .select("doc", "text", F.when(F.length("text") >= 2 * window - 1, F.col("marks")).alias("marks"), "found")
        .mapInArrow(_without_repeats(window, kmer), "doc_id long, n_words long, n_removed long, kept string")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word count, removed words and the SHA-256 of what is kept."""
    result = remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
