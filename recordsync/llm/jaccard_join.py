"""Documents whose word shingles overlap, found with token-group matrices.

Documents link if the Jaccard similarity of their shingle sets reaches a threshold.
Copies of a set count once.  Sets that link differ in few shingles, so if shingles
are dealt over somewhat more parts than can differ, one part at least is equal in
both; Spark finds the sets that share such a part, which one common passage does
not cause.

A set's group is the least part that it or a set next to it shares with any other,
which brings similar sets together.  A set also visits the groups of all sets it shares a part with.  Every
group is then searched exactly: its sets are arranged in 64 bundles of similar ones,
a matrix of shingles and bundles holds each bundle's union, and the overlap of a set
with a union bounds its similarity to all sets within.  Only bundles that can reach
the threshold, and hold sets that are not connected yet, are opened.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync.llm.components import connected_components
from recordsync.llm.storage import stored
from recordsync.llm.words import BASE, Runs, mixed, word_hashes
from recordsync.operators.skew import with_key_facts
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

SHINGLE_WORDS = 4
PERCENT = 85
BUNDLES = 64
#: Shingles of all sets that one task compares, 8 bytes each.
GROUP_SHINGLES = 1 << 21
#: Sets whose parts a task remembers to have sent.
SEEN = 1 << 20


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    words = text.lower().split()  # of bytes: changes A-Z only
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(Runs(word_hashes(words)).windows(min(size, len(words))))


def set_hash(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    total = mixed(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mixed(np.array([total])).view(np.int64)[0])


def _each_set(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of a few rows, whose second column is the text, with their shingle sets."""
    for whole in batches:
        for start in range(0, whole.num_rows, 256):
            batch = whole.slice(start, 256)
            yield batch, [shingle_set(t.as_py() or b"", size) for t in batch.column(1)]


def _set_ids(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _each_set(size, batches):
            ids = [set_hash(s) if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles"])

    return run


def size_levels(percent: int) -> list[int]:
    """Upper ends of set size levels; sets that link lie in the same level or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 130 // percent))
    return tops


def set_parts(shingles: np.ndarray, percent: int, tops: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of one set, dealt for its size level and, near the top, the next.

    Linked sets differ in a share of the smaller one at most, and there are more parts
    than can differ within the level.  The second array says how many parts the set
    must share with one that it links to: the spare ones, but for its empty parts.
    Sets that have as many empty parts as spare ones share a part made for them.
    """
    own = bisect_left(tops, len(shingles))
    reaches_next = len(shingles) * 100 > percent * tops[own]
    found, needs = [], []
    for level in (own, own + 1) if reaches_next else (own,):
        differ = tops[level] * (100 - percent) // percent
        if not differ:
            continue
        spare = 3 + differ // 8
        parts = differ + spare
        spread = mixed(shingles + np.uint64(level))
        part = (spread >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=parts))
        sums = np.add.reduceat(mixed(spread)[order], starts)
        found.append(mixed(sums + part[order][starts] * BASE + np.uint64(level)))
        need = spare - (parts - len(starts))
        if need < 1:
            found.append(mixed(np.array([level], np.uint64)))
        needs.append(np.full(sum(map(len, found)) - sum(map(len, needs)), max(need, 1), np.int32))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    return np.concatenate(found).view(np.int64), np.concatenate(needs)


def _parts(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = size_levels(percent)
        seen: set[int] = set()  # one task sends a set's parts once, however many copies it reads
        for _, sets in _each_set(size, batches):
            if len(seen) > SEEN:
                seen.clear()
            ids, parts, needs = [], [], []
            for shingles in sets:
                if len(shingles) and (set_id := set_hash(shingles)) not in seen:
                    seen.add(set_id)
                    part, need = set_parts(shingles, percent, tops)
                    parts.append(part)
                    needs.append(need)
                    ids.append(np.full(len(part), set_id))
            if ids:
                columns = [pa.array(np.concatenate(c)) for c in (parts, ids, needs)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "set_id", "need"])

    return run


def _shingles(size: int):
    """``set_id, targets, shingles`` of texts joined to the set they are wanted for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _each_set(size, batches):
            # Another text may have the same id.
            wanted = [i for i, (s, set_id) in enumerate(zip(sets, batch.column(0).to_pylist())) if set_hash(s) == set_id]
            sets = [sets[i] for i in wanted]
            if sets:
                ends = pa.array(np.cumsum([0] + [len(s) for s in sets]), pa.int32())
                shingles = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                rows = batch.take(pa.array(wanted))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), shingles], ["set_id", "targets", "shingles"])

    return run


def _roots(tokens: np.ndarray, ends: np.ndarray, home: np.ndarray, percent: int) -> np.ndarray:
    """For every set the least set connected to it by links that involve a set at home.

    ``tokens`` holds all sets one after another, as numbers from 0; ``ends`` where each ends.
    """
    count = len(home)
    starts, sizes = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
    bundle = np.arange(count) * BUNDLES // count
    edges = np.searchsorted(bundle, np.arange(BUNDLES + 1))
    # The token-group matrix: one bit for each bundle that holds the shingle.
    matrix = np.zeros(tokens.max() + 1, np.uint64)
    np.bitwise_or.at(matrix, tokens, np.uint64(1) << np.repeat(bundle, sizes).astype(np.uint64))
    root, mark = np.arange(count), np.zeros(len(matrix), np.int64)
    for i in range(count):
        own = tokens[starts[i] : ends[i]]
        bits = np.unpackbits(matrix[own].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        reach = np.flatnonzero(100 * bits.sum(axis=0, dtype=np.int64) >= percent * sizes[i])
        reach = reach[reach >= bundle[i]]  # earlier sets have seen this one
        mark[own] = 1
        for b in reach:
            others = np.arange(max(edges[b], i + 1), edges[b + 1])
            others = others[(root[others] != root[i]) & (home[i] | home[others])]
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * small >= percent * large]
            if not len(others):
                continue
            places = np.repeat(starts[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others])
            places += np.arange(len(places))
            common = np.add.reduceat(mark[tokens[places]], np.cumsum(sizes[others]) - sizes[others])
            linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            if len(linked):
                joined = np.unique(np.append(root[linked], root[i]))
                root[np.isin(root, joined)] = joined[0]
        mark[own] = 0
    return root


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        sets = group["shingles"].combine_chunks()
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        order = np.lexsort((np.diff(offsets), values[offsets[:-1]]))  # similar sets often share their least shingle
        ids = group["set_id"].to_numpy()[order]
        home = group["home"].to_numpy(zero_copy_only=False)[order]
        tokens = np.unique(values[offsets[0] : offsets[-1]], return_inverse=True)[1]
        sizes = np.diff(offsets)[order]
        places = np.repeat(offsets[:-1][order] - offsets[0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        root = _roots(tokens[places], np.cumsum(sizes), home, percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return run


def _groups(parts: DataFrame, sizes: DataFrame, group_shingles: int) -> DataFrame:
    """``set_id, targets``: the groups in which each set that shares a part is compared.

    A target is a ``group``, a pair of its cuts (``low``, ``high``) and whether the set is at ``home`` there.
    """
    near = Window.partitionBy("part").orderBy("set_id")
    other = F.coalesce(F.lag("set_id").over(near) != F.col("set_id"), F.lit(False))
    other |= F.coalesce(F.lead("set_id").over(near) != F.col("set_id"), F.lit(False))
    repeated = stored(parts.withColumn("other", other).where("other").drop("other").distinct(), "shared_parts")
    enough = F.count(F.lit(1)) >= F.col("need")
    # Sets that share too few parts with all others together link with none.
    shared = repeated.groupBy("set_id", "need").agg(F.min("part").alias("group"), enough.alias("enough"))
    homes = shared.where("enough").groupBy("set_id").agg(F.min("group").alias("group"))
    present = stored(repeated.join(homes, "set_id"), "group_parts")
    # Sets follow those they share a part with into the least group, so that near copies meet in one.
    least = present.groupBy("part").agg(F.min("group").alias("least"), F.count(F.lit(1)).alias("held"))
    followed = with_key_facts(present.drop("group"), least, "part", "held", F.col("set_id"))
    homes = stored(followed.groupBy("set_id").agg(F.min("least").alias("group")), "set_groups")
    present = stored(present.drop("group").join(homes, "set_id"), "group_parts")
    # Of two linked sets the one of the greater group visits the other's.  The parts that a
    # set shares with a group's union bound those that it shares with any set there.
    groups = present.select("part", F.col("group").alias("visited")).distinct()
    visits = present.join(groups, "part").where(F.col("visited") < F.col("group"))
    visits = visits.groupBy("set_id", "visited", "need").agg(enough.alias("enough")).where("enough")
    visits = visits.select("set_id", F.col("visited").alias("group"), F.lit(False).alias("home")).distinct()
    members = homes.select("set_id", "group", F.lit(True).alias("home")).unionByName(visits)
    members = stored(members.join(sizes, "set_id"), "group_members")
    cuts = members.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / group_shingles).cast("int").alias("cuts"), F.count(F.lit(1)).alias("held")
    )
    # In a large group, each cut meets every other: its sets go once to each pair of cuts.
    dealt = with_key_facts(members, cuts, "group", "held", F.col("set_id"))
    dealt = dealt.withColumn("cut", F.pmod(F.xxhash64("set_id"), "cuts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    target = F.struct("group", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"), "home")
    return dealt.groupBy("set_id").agg(F.collect_list(target).alias("targets"))


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, group_shingles: int = GROUP_SHINGLES
) -> DataFrame:
    """Size of the shingle set and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    compared without the case of A-Z.  Two documents link if their distinct word
    shingles, of which a shorter text has one, reach ``percent`` Jaccard similarity.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the least id reachable over links, itself included.

    Null, empty and blank texts have an empty set and link with nothing.  Equal texts
    and repeated rows link; rows that share an id but not their text do not for that.
    A row with a null id gets the component of its text but connects and names nothing.
    An empty table gives an empty result.  Shingles are compared by 64-bit hashes.
    """
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError("shingles need a word at least, and the similarity must be over 50 and at most 100 percent")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    made = texts.mapInArrow(_set_ids(shingle_words), "doc_id long, set_id long, n_shingles long")
    marked = stored(made.withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    sets = marked.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies")
    )
    sets = stored(sets, "distinct_sets")
    parts = texts.where("doc_id IS NOT NULL").mapInArrow(_parts(shingle_words, percent), "part long, set_id long, need int")
    targets = _groups(parts, sets.select("set_id", "n_shingles"), group_shingles)
    # The texts are read again for these sets alone, one document for each.
    wanted = texts.join(sets.select("set_id", "doc_id").join(targets, "set_id"), "doc_id").select("set_id", "text", "targets")
    target = "struct<group:long,low:int,high:int,home:boolean>"
    compared = wanted.mapInArrow(_shingles(shingle_words), f"set_id long, targets array<{target}>, shingles array<long>")
    links = compared.select("set_id", "shingles", F.inline("targets")).groupBy("group", "low", "high")
    components = connected_components(links.applyInArrow(_links(percent), "a long, b long"))
    named = sets.join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", "copies", F.coalesce("component", "set_id").alias("component")
    )
    named = stored(named, "set_components")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("held"))
    named = with_key_facts(named, least, "component", "held", F.col("set_id")).select("set_id", "copies", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return with_key_facts(marked, named, "set_id", "copies", F.col("row")).select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of similar documents, for every document."""
    return similar_documents(read_table(spark, folder, "documents"))


ship_by_value(__name__)
