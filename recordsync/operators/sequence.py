"""Global row numbers without a single-task window, even under heavy repeats.

Rows are range-partitioned by the ordering columns, then a hash of the other
columns, then the other columns themselves, so ties break the same way on every
run; copies of a row, which are interchangeable, are told apart by an arbitrary
number, so that a huge group of copies spreads over partitions.  The sorted rows
are written once with their partition and place in it.  A row's number is its
place plus the rows in all partitions before, from a small table with one row per
partition.  Nothing reaches the driver, and the plan is the same for any number
of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync.workspace import checkpointed

_HASH, _COPY, _PLACE, _PART, _BEFORE = "_rs_hash", "_rs_copy", "_rs_place", "_rs_part", "_rs_before"
# monotonically_increasing_id() holds the partition above this many bits.
_PLACE_BITS = 33


def with_row_seq(df: DataFrame, order_by: list[str], name: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column giving each row's position in ``order_by`` order.

    ``partitions`` defaults to the session's shuffle partitions.
    """
    if not order_by:
        raise ValueError("order_by must name at least one column")
    rest = [c for c in df.columns if c not in order_by]
    row_hash = F.xxhash64(*rest) if rest else F.lit(0).cast("bigint")
    keyed = df.withColumns({_HASH: row_hash, _COPY: F.monotonically_increasing_id()})
    keys = [F.col(c).asc_nulls_first() for c in [*order_by, _HASH, *rest, _COPY]]
    dealt = keyed.repartitionByRange(partitions, *keys) if partitions else keyed.repartitionByRange(*keys)
    placed = checkpointed(
        dealt.sortWithinPartitions(*keys).select(*df.columns, F.monotonically_increasing_id().alias(_PLACE))
    ).withColumn(_PART, F.shiftright(_PLACE, _PLACE_BITS))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rs_rows"))
    before = sizes.select(_PART, F.coalesce(F.sum("_rs_rows").over(earlier), F.lit(0)).alias(_BEFORE))
    place = F.col(_PLACE).bitwiseAND((1 << _PLACE_BITS) - 1)
    # One row per partition, so the broadcast side is bounded by the partition count.
    return placed.join(F.broadcast(before), _PART).select(*df.columns, (F.col(_BEFORE) + place).cast("bigint").alias(name))
