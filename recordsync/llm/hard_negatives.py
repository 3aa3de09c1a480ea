"""Hard negatives for contrastive training, found with packed R-trees.

A hard negative has another label than its anchor and scores nearly as high as a
positive.  Spark cuts the rows into slabs of bounded size and the anchors into
groups, and every task searches one slab for one group.  It packs the slab into an
R-tree by the sort-tile-recursive rule.  The inner product of an anchor with any
vector of a box lies in an interval that follows from the box's corners, coordinate
by coordinate.  A best-first queue opens the boxes with the highest possible score
first and leaves out boxes outside the wanted scores or strictly below the k-th
score found so far, so results are exact, ties included.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync.llm.storage import stored
from recordsync.operators.sequence import with_row_seq
from recordsync.workspace import ship_by_value

LEAF = 256
FANOUT = 16
#: Vector components in a slab or anchor group, 8 bytes each in a task.
BLOCK_VALUES = 1 << 22
LEAST_SLAB = 1024
#: Components saturate here, so that scores of up to 2**11 components are exact in doubles.
LARGEST = (1 << 21) - 1


def packed_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which every ``leaf`` consecutive ones lie close together."""
    pages = -(-len(vectors) // leaf)
    spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable")

    def tiles(rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or not len(axes):
            yield rows
            return
        slabs = int(np.ceil(pages ** (1 / len(axes))))
        step = leaf * -(-pages // slabs)
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        for start in range(0, len(rows), step):
            yield from tiles(rows[start : start + step], axes[1:])

    return np.concatenate(list(tiles(np.arange(len(vectors)), spread[: max(1, pages.bit_length() - 1)])))


class PackedTree:
    """An R-tree whose nodes are runs of the packed order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> None:
        order = packed_order(vectors, leaf)
        self.ids, self.labels, self.vectors, self.leaf = ids[order], labels[order], vectors[order], leaf
        starts = np.arange(0, len(order), leaf)
        boxes = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.levels = [boxes]
        while len(boxes[0]) > 1:
            starts = np.arange(0, len(boxes[0]), FANOUT)
            boxes = np.minimum.reduceat(boxes[0], starts), np.maximum.reduceat(boxes[1], starts)
            self.levels.append(boxes)

    def score_bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """By level, the least and greatest possible score of every anchor in every box."""
        up, down = np.maximum(anchors, 0).T, np.minimum(anchors, 0).T
        return [((low @ up + high @ down).T, (high @ up + low @ down).T) for low, high in self.levels]

    def search(self, anchor, anchor_id, label, same, windows, bounds, k) -> list[list[tuple[float, int]]]:
        """For each window of scores the ``k`` best other rows, as ``(-score, id)``.

        ``same`` says whether their label is the anchor's or any other.  ``bounds``
        holds the least and greatest scores of the boxes for this anchor, by level.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        floors, tops = [low for low, _ in windows], [high for _, high in windows]
        root = len(self.levels) - 1
        queue = [(-bounds[root][1][0], root, 0)]
        while queue:
            best, level, node = heapq.heappop(queue)
            if -best < min(floors):
                break
            least = bounds[level][0][node]
            if not any(-best >= floor and least <= top for floor, top in zip(floors, tops)):
                continue
            if level:
                highest = bounds[level - 1][1]
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(highest))):
                    heapq.heappush(queue, (-highest[child], level - 1, child))
                continue
            rows = slice(node * self.leaf, (node + 1) * self.leaf)
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != anchor_id) & (scores >= min(floors)) & (scores <= max(tops))
            if not fits.any():
                continue
            scores, ids = scores[fits], ids[fits]
            for w, (floor, top) in enumerate(zip(floors, tops)):
                inside = (scores >= floor) & (scores <= top)
                if inside.any():
                    first = np.lexsort((ids[inside], -scores[inside]))[:k]
                    new = zip((-scores[inside][first]).tolist(), ids[inside][first].tolist())
                    found[w] = sorted([*found[w], *new])[:k]
                    if len(found[w]) == k:
                        floors[w] = max(floor, -found[w][-1][0])
        return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1).astype(np.float64)


def _search(same: bool, k: int):
    def run(anchors: pa.Table, slab: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if anchors.num_rows and slab.num_rows:
            tree = PackedTree(
                slab["vec_id"].to_numpy(), slab["label"].to_numpy(), _matrix(slab["vector"], slab.num_rows)
            )
            vectors = _matrix(anchors["vector"], anchors.num_rows)
            bounds = tree.score_bounds(vectors)
            rows = zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist())
            for i, (anchor, label, windows) in enumerate(rows):
                own = [(low[i], high[i]) for low, high in bounds]
                limits = [(w["low"], w["high"]) for w in windows]
                for w, found in zip(windows, tree.search(vectors[i], anchor, label, same, limits, own, k)):
                    out += [(anchor, w["id"], row, -int(score)) for score, row in found]
        columns = zip(*out) if out else [[]] * 4
        names = ("anchor_id", "window_id", "found_id", "score")
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return run


def _best(anchors: DataFrame, slabs: DataFrame, n_slabs: int, n_groups: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every window of every anchor over all slabs, with their rank."""
    left = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)))
    left = left.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(n_slabs - 1)).cast("array<bigint>")))
    right = slabs.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)).cast("array<bigint>")))
    # New column identities, since both sides come from one table.
    right = right.select(*(F.col(c).alias(c) for c in right.columns))
    pairs = left.groupBy("group", "slab").cogroup(right.groupBy("group", "slab"))
    found = pairs.applyInArrow(_search(same, k), "anchor_id long, window_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """The best rows of other labels that score a little below each positive of each anchor.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns only
    serve ``is_anchor``, a condition on its rows.  Components are scaled and rounded
    down to integers; scores are integer inner products, ties go to the smaller id.
    An anchor's positives are its best ``positives`` other rows of the same label.
    Returned are, by anchor and positive, the best ``negatives`` rows of other labels
    that score from ``percent[0]`` to ``percent[1]`` percent of the positive:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, or with a component that is not
    finite, take no part.  Of rows that share an id, one takes part.  Shorter vectors
    count as filled up with zeros.  Scaled components saturate at about two million.
    An anchor without positives, or whose negatives all score outside the range, has
    no rows; neither has an empty table.
    """
    if positives < 1 or negatives < 1 or scale < 1:
        raise ValueError("positives, negatives and scale must be at least 1")
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        numbers, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int")
    )
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*", F.get("row.vector", F.lit(0)).alias("first"))
    )
    # Slabs along the first coordinate; the trees tile the others.
    rows = stored(with_row_seq(rows, ["first", "vec_id"]), "vectors")
    count, anchors, width = rows.agg(
        F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    width, most = max(width, 1), max(1, BLOCK_VALUES // max(width, 1))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slab_rows = min(most, max(LEAST_SLAB, -(-count // tasks)))
    n_slabs, n_groups = max(1, -(-count // slab_rows)), max(1, -(-anchors // most))
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))).alias("vector")
    slabs = rows.select("vec_id", "label", filled, F.floor(F.col("row_seq") / slab_rows).alias("slab"))
    anchor_rows = rows.where("anchor").select("vec_id", "label", filled)

    def window(target: Column, low: Column, high: Column) -> Column:
        return F.struct(target.alias("id"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    any_score = F.array(window(F.col("vec_id"), F.lit("-Infinity"), F.lit("Infinity")))
    best = stored(_best(anchor_rows.withColumn("windows", any_score), slabs, n_slabs, n_groups, True, positives), "positives")
    score = F.col("score")
    near = window(F.col("found_id"), F.ceil(score * percent[0] / 100), F.floor(score * percent[1] / 100))
    wanted = best.select("anchor_id", near.alias("window")).where("window.low <= window.high")
    wanted = wanted.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("window").alias("windows"))
    found = _best(anchor_rows.join(wanted, "vec_id"), slabs, n_slabs, n_groups, False, negatives)
    scores = best.select("anchor_id", F.col("found_id").alias("window_id"), score.alias("positive_score"))
    return found.join(scores, ["anchor_id", "window_id"]).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


ship_by_value(__name__)
