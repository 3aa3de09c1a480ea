"""Copying related objects into an empty target that assigns new ids.

Every copied record gets a new id first; references are then moved by joining the
map of old to new ids.  A reference to a record that is not copied becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import whole_number
from recordsync.operators.sequence import with_row_seq

NEW_ID_TAG = "MIG"
ID_LENGTH = 18


def assign_ids(records: DataFrame, key_prefix: str, old_ids: DataFrame) -> DataFrame:
    """``source_id, new_id`` of ``records``: key prefix, tag and a running number.

    The numbers start above those of any id in ``old_ids`` of the same form, so a
    new id never equals an old one, even where the source was itself migrated.
    """
    stem = key_prefix + NEW_ID_TAG
    number = F.substring("id", len(stem) + 1, 38).try_cast("decimal(38,0)")
    taken = old_ids.where(F.col("id").startswith(stem)).agg(F.max(number)).first()[0]
    first = 0 if taken is None else int(taken) + 1
    numbered = with_row_seq(records.select(F.col("id").alias("source_id")), ["source_id"], "_n")
    return numbered.select(
        "source_id", F.concat(F.lit(stem), whole_number(F.col("_n") + first, ID_LENGTH - len(stem))).alias("new_id")
    )


def move_reference(records: DataFrame, reference: str, ids: DataFrame, source: str, new: str) -> DataFrame:
    """``records`` with ``source``, the ``reference`` if ``ids`` holds it, and ``new``, its new id."""
    lookup = ids.select(F.col("source_id").alias(source), F.col("new_id").alias(new))
    return records.join(lookup, F.col(reference) == F.col(source), "left")


def copied(records: DataFrame, changed: dict[str, str]) -> DataFrame:
    """The columns of a target table, where ``changed`` maps a column to the one that replaces it."""
    def column(name: str) -> Column:
        return F.col(changed.get(name, name)).alias(name)

    return records.select(*[column(c) for c in records.columns if not c.startswith("_")])
