"""Version history of records from their change feed.

Changes are put in one global order by id and time and numbered, so that each is
compared with the one before it by an equi-join on the number.  No window holds
all changes of one id, so an id with a large share of the feed spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.operators.sequence import with_row_seq
from recordsync.operators.skew import with_key_facts


def _neighbour(rows: DataFrame, number: str, offset: int, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the ``value`` of the row ``offset`` places on if it has the same ``key``, else null."""
    other = rows.select((F.col(number) - offset).alias(number), F.col(key).alias("_key"), F.col(value).alias(name))
    joined = rows.join(other, number, "left")
    return joined.withColumn(name, F.when(F.col("_key") == F.col(key), F.col(name))).drop("_key")


def versions(changes: DataFrame, values: list[str], key: str = "id", at: str = "changed_at", tie: str = "change_id") -> DataFrame:
    """One row per version of each ``key``: its ``values`` and period of validity.

    Of several changes at one instant the one with the greatest ``tie`` counts.  A
    change that alters none of ``values`` starts no version.  ``valid_to`` is the
    start of the next version, null for the current one.
    """
    last = F.max_by(F.struct(*values), F.col(tie)).alias("_values")
    changed = changes.where(F.col(key).isNotNull()).groupBy(key, F.col(at).alias("valid_from")).agg(last)
    ordered = with_row_seq(changed, [key, "valid_from"], "_n")
    compared = _neighbour(ordered, "_n", -1, key, "_values", "_before")
    starts = compared.where(F.col("_before").isNull() | ~F.col("_values").eqNullSafe(F.col("_before")))
    numbered = with_row_seq(starts.select(key, "valid_from", "_values"), [key, "valid_from"], "_n")
    firsts = numbered.groupBy(key).agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_held"))
    dated = with_key_facts(_neighbour(numbered, "_n", 1, key, "valid_from", "valid_to"), firsts, key, "_held", F.col("_n"))
    return dated.select(
        key,
        (F.col("_n") - F.col("_first") + 1).alias("version_no"),
        *[F.col("_values")[v].alias(v) for v in values],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
