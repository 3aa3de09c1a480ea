"""Joining one fact per key to rows whose keys are very uneven.

Adaptive execution splits a hot key's join only where both sides come straight from
a shuffle.  Facts come from an aggregate on the join key, so a key with a third of
all rows, or a third of rows without a key, would land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot from one in so many rows on, so there are at most as many hot keys.
HOT_KEYS = 1000


def with_key_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """``rows`` with the columns of ``facts``, null where it lacks the key or the key is null.

    ``facts`` has one row per key; ``count`` names its column with the key's number of
    rows, which is not returned.  The facts of hot keys, a bounded number, are sent to
    all tasks.  Their rows and those without a key stay spread by ``spread``, a whole
    number that differs between rows; only the others meet on the key.
    """
    names = [c for c in facts.columns if c not in (key, count)]
    fact = F.struct(*names)
    total = rows.agg(F.count(F.lit(1))).scalar()
    hot = facts.where(F.col(count) * HOT_KEYS >= total).select(F.col(key), fact.alias("_hot"))
    marked = rows.join(F.broadcast(hot), key, "left")
    alone = F.col(key).isNull() | F.col("_hot").isNotNull()
    place = F.when(alone, spread.cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    # One key of two parts: the optimiser would take a constant part out of the shuffle.
    met = F.struct(F.when(~alone, F.col(key)).alias("key"), place.alias("place"))
    cold = facts.select(F.struct(F.col(key).alias("key"), F.lit(0).cast("bigint").alias("place")).alias("_met"), fact.alias("_cold"))
    joined = marked.withColumn("_met", met).join(cold, "_met", "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in names))
