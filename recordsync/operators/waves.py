"""Planning parallel loads whose batches do not lock each other out.

A service locks the parent of every record that it writes.  Batches sent at the same
time must therefore not share a parent.  Records are numbered in the order of their
parents and cut into full batches, so one parent's records lie in consecutive batches.
If no parent touches more than ``w`` batches, dealing the batches to ``w`` waves in
turn keeps all batches of a parent in different waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.operators.sequence import with_row_seq


def with_load_waves(records: DataFrame, parent: str, key: str = "id", batch_size: int = 200) -> DataFrame:
    """``records`` with ``batch_id`` and ``wave``, both from 0.

    All batches but the last are full.  Records without a parent conflict with nothing
    and follow all others.  With ``m`` records under the largest parent there are at most
    ``ceil(m / batch_size) + 1`` waves, one more than any plan needs.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    orphan = records.withColumn("_orphan", F.col(parent).isNull())
    numbered = with_row_seq(orphan, ["_orphan", parent, key], "_place").drop("_orphan")
    batched = numbered.withColumn("batch_id", F.floor(F.col("_place") / batch_size)).drop("_place")
    touched = batched.where(F.col(parent).isNotNull()).groupBy(parent).agg(
        (F.max("batch_id") - F.min("batch_id") + 1).alias("batches")
    )
    waves = touched.agg(F.max("batches")).first()[0] or 1
    return batched.withColumn("wave", (F.col("batch_id") % waves).cast("int"))


def wave_report(planned: DataFrame) -> DataFrame:
    """Batches and records of each wave, in sending order."""
    return planned.groupBy("wave").agg(
        F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("records")
    ).orderBy("wave")
