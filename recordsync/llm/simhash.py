"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Fingerprints within the radius agree on at least one of ``radius + 1`` bands of
their bits, so Spark groups the distinct fingerprints by band value.  Within a
group numpy compares tiles of fingerprints, ordered by their number of set
bits, by exclusive-or and bit count; tiles whose bit counts differ by more than
the radius cannot hold a link and are skipped.  Groups over the tile limit are
split into a grid of smaller comparisons.  A comparison returns a spanning
forest of its links, never all pairs, which leaves the components unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordsync.llm.components import connected_components
from recordsync.llm.storage import stored
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 512
GROUP = 8 * TILE


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over the hashes of all word shingles, repeats included."""
    words = text.lower().split()  # of bytes: changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1))
            values = np.fromiter(prints, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "print"])

    return run


def _forest(prints: np.ndarray, radius: int, tile: int) -> np.ndarray:
    """For each fingerprint the index of the root of its component within the group."""
    bits = np.bitwise_count(prints)
    order = np.argsort(bits, kind="stable")
    prints, bits = prints[order], bits[order].astype(np.int64)
    root = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        for j in range(i, len(prints), tile):
            if bits[j] - bits[min(i + tile, len(bits)) - 1] > radius:
                break  # all further tiles have more set bits still
            near = np.bitwise_count(prints[i : i + tile, None] ^ prints[None, j : j + tile]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            while len(a):
                ra, rb = root[a], root[b]
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
                while (root != (up := root[root])).any():
                    root = up
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def _links(radius: int, tile: int):
    def run(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_numpy()
        root = _forest(group.column("print").to_numpy().view(np.uint64), radius, tile)
        linked = root != np.arange(len(root))
        return pa.table({"a": docs[linked], "b": docs[root[linked]]})

    return run


def near_duplicate_links(prints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints: ``print`` (long) and ``doc`` (long).
    The links connect the same documents as all pairs within the radius would.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    pieces = prints.select("print", "doc", F.inline(F.array(*bands)))
    sizes = pieces.groupBy("band", "value").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / group_rows).cast("int")
    pieces = pieces.join(sizes.select("band", "value", parts.alias("parts")), ["band", "value"])
    # In a large group, each part meets every other: its rows go once to each pair of parts.
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int"))
    pieces = pieces.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        pieces.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .groupBy("band", "value", "low", "high")
        .applyInArrow(_links(radius, TILE), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, group_rows: int = GROUP
) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    compared without the case of A-Z.  Two documents link if their fingerprints
    differ in at most ``radius`` bits.  Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    least id reachable over links, itself included.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Equal texts, repeated rows and repeated ids fall into one component.  A row
    with a null id joins a component but never names it; it is null where no row
    of the fingerprint has an id.  An empty table gives an empty result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    marked = stored(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("doc")), "distinct_fingerprints")
    links = near_duplicate_links(distinct.where("doc IS NOT NULL"), radius, group_rows)
    # A repeated id ties the fingerprints of its texts together.
    ids = marked.groupBy("doc_id").agg(F.min("print").alias("p"), F.max("print").alias("q")).where("p <> q").select("doc_id")
    same_id = (
        marked.join(ids, "doc_id").join(distinct, "print").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    )
    components = connected_components(links.union(same_id))
    named = distinct.join(components, F.col("doc") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return marked.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


ship_by_value(__name__)
