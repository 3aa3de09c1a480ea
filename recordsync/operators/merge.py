"""Merging duplicate accounts and moving the records that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import is_blank
from recordsync.operators.skew import with_key_facts


def merged_away(accounts: DataFrame) -> DataFrame:
    """``old_account_id, new_account_id`` of live accounts that share another's account number.

    The earliest created account of a number remains, ties going to the least id.
    """
    live = accounts.where(~F.col("is_deleted") & ~is_blank(F.col("account_number")))
    remaining = live.groupBy("account_number").agg(
        F.min_by("id", F.struct("created_date", "id")).alias("new_account_id"), F.count(F.lit(1)).alias("_held")
    )
    numbered = live.select(F.col("id").alias("old_account_id"), "account_number")
    kept = with_key_facts(numbered, remaining, "account_number", "_held", F.xxhash64("old_account_id"))
    return kept.where("old_account_id <> new_account_id").select("old_account_id", "new_account_id")


def without_merged(accounts: DataFrame, merged: DataFrame) -> DataFrame:
    """The accounts that remain, with parents that remain; none becomes its own parent."""
    kept = accounts.join(merged.select(F.col("old_account_id").alias("id")), "id", "left_anti")
    moved = kept.join(merged, F.col("parent_id") == F.col("old_account_id"), "left")
    parent = F.when(F.col("old_account_id").isNull(), F.col("parent_id")).otherwise(
        F.nullif(F.col("new_account_id"), F.col("id"))
    )
    return moved.withColumn("parent_id", parent).select(accounts.columns)


def moved_references(accounts: DataFrame, merged: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``object_name, id, old_account_id, new_account_id`` of records that referred to a merged account.

    ``children`` maps an object name to its records and the column that refers to
    accounts.  The referring side may hold a hot account; the merged side is unique.
    """
    kept = accounts.join(merged.select(F.col("old_account_id").alias("id")), "id", "left_anti")
    moved = None
    for name, (records, reference) in {"Account": (kept, "parent_id"), **children}.items():
        part = records.select(F.lit(name).alias("object_name"), "id", F.col(reference).alias("old_account_id"))
        part = part.join(merged, "old_account_id")
        moved = part if moved is None else moved.unionByName(part)
    new = F.nullif(F.col("new_account_id"), F.col("id")).alias("new_account_id")
    return moved.select("object_name", "id", "old_account_id", new)
