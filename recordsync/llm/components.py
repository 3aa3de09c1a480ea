"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both long).

    ``component`` is the least node reachable.  Each round takes the least label
    among a node's neighbours and then that label's own label, so that the
    distance covered doubles; every round's state is a written table.
    """
    turned = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where("a <> b").select(F.inline(turned)).distinct()  # one pass over the links
    both = stored(both, "component_links")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "component_labels")
    while True:
        near = (
            both.join(state.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        moved = state.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = state.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        moved = moved.join(jump, "label").select("node", "was", F.least("label", "onward").alias("label"))
        moved = stored(moved, "component_labels")
        if moved.where("label <> was").isEmpty():
            return moved.select("node", F.col("label").alias("component"))
        state = moved.select("node", "label")
