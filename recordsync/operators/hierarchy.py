"""Walking a parent hierarchy (accounts and their parent accounts) by pointer doubling.

Each round joins every unfinished row with the current state on its ancestor,
doubling the distance it has walked, so a hierarchy of depth D takes about
log2(D) + 1 rounds instead of D.  A node whose parent is null or names no node
is a root.  Nodes on a parent cycle, or whose chain leads into one, never reach
a root; once a round finishes no further walk, the rows still walking are
exactly those, because any unfinished acyclic chain passes through a node that
would have finished in that round.

Subtree totals use the same doubling: with ``A_j(z)`` the ancestor of ``z`` at
distance exactly ``2^j`` and ``T_j(x)`` the total over descendants of ``x`` at
distance below ``2^j``, ``T_(j+1)(x) = T_j(x) + sum of T_j(z) over z with
A_j(z) = x``.  That is one grouped sum per round (map-side combined, so a
parent with very many children is not a hot task) and never materialises all
ancestor pairs.

Each round's state is cut from its lineage with ``DataFrame.checkpoint()``,
which writes to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.workspace import checkpointed


def _parents(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``(id, parent)`` with parent null when it names no node."""
    ids = nodes.select(F.col(key).alias("_pid"), F.lit(True).alias("_exists"))
    return (
        nodes.select(F.col(key).alias("id"), F.col(parent).alias("_p"))
        .join(ids, F.col("_p") == F.col("_pid"), "left")
        .select("id", F.when(F.col("_exists"), F.col("_p")).alias("parent"))
    )


def walk_to_roots(nodes: DataFrame, key: str = "id", parent: str = "parent_id") -> DataFrame:
    """``id, root_id, depth, is_cyclic`` for every node."""
    links = checkpointed(_parents(nodes, key, parent))
    grand = links.select(F.col("id").alias("parent"), F.col("parent").alias("_gp"))
    state = checkpointed(
        links.join(grand, "parent", "left")
        .select(
            "id",
            F.coalesce(F.col("parent"), F.col("id")).alias("anc"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("d"),
            (F.col("parent").isNull() | F.col("_gp").isNull()).alias("done"),
        )
    )
    active = state.where(~F.col("done")).count()
    while active:
        lookup = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("d").alias("d2"), F.col("done").alias("done2"))
        moved = state.where(~F.col("done")).join(lookup, "anc", "left").select(
            "id", F.col("anc2").alias("anc"), (F.col("d") + F.col("d2")).alias("d"), F.col("done2").alias("done")
        )
        state = checkpointed(state.where(F.col("done")).unionByName(moved))
        still = state.where(~F.col("done")).count()
        if still == active:
            break
        active = still
    return state.select(
        "id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("d")).alias("depth"),
        (~F.col("done")).alias("is_cyclic"),
    )


def subtree_totals(
    nodes: DataFrame,
    walk: DataFrame,
    value: str,
    key: str = "id",
    parent: str = "parent_id",
    total_type: str = "decimal(38,2)",
    total_name: str | None = None,
) -> DataFrame:
    """``id, subtree_size, <total_name>`` (default ``subtree_<value>``) for acyclic
    nodes; null for cyclic ones."""
    acyclic = walk.where(~F.col("is_cyclic")).select("id", "depth")
    max_depth = acyclic.agg(F.max("depth")).first()[0] or 0
    links = _parents(nodes, key, parent)
    vals = nodes.select(F.col(key).alias("id"), F.coalesce(F.col(value), F.lit(0)).cast(total_type).alias("_v"))
    state = checkpointed(
        acyclic.join(links, "id").join(vals, "id")
        .select("id", F.col("parent").alias("a"), F.col("_v").alias("t"), F.lit(1).cast("bigint").alias("s"))
    )
    reach = 1
    while reach <= max_depth:
        up = state.where(F.col("a").isNotNull()).groupBy(F.col("a").alias("id")).agg(
            F.sum("t").alias("_dt"), F.sum("s").alias("_ds")
        )
        hop = state.select(F.col("id").alias("a"), F.col("a").alias("_a2"))
        state = checkpointed(
            state.join(up, "id", "left")
            .join(hop, "a", "left")
            .select(
                "id",
                F.col("_a2").alias("a"),
                (F.col("t") + F.coalesce(F.col("_dt"), F.lit(0))).cast(total_type).alias("t"),
                (F.col("s") + F.coalesce(F.col("_ds"), F.lit(0))).cast("bigint").alias("s"),
            )
        )
        reach *= 2
    totals = state.select("id", F.col("s").alias("subtree_size"), F.col("t").alias(total_name or f"subtree_{value}"))
    return walk.select("id").join(totals, "id", "left")
