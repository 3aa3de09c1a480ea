"""Finding the existing record behind one that arrives without an id, by nearly equal name.

Two names are at most one edit apart only if they agree after at most one character is
left out of each.  Every distinct name is therefore looked up under the hashes of itself
and of all its shortenings by one character, and the few pairs found are measured.
Names never meet in blocks of merely similar ones, and a name that very many records
share is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import strip_ws
from recordsync.operators.skew import with_key_facts


def normal_name(name: Column) -> Column:
    """Outer white space removed, inner runs of it one space, and lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(name), r"(?U)\s+", " "))


def _lookup_hashes(name: Column) -> Column:
    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    shorter = F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), without))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def near_names(left: DataFrame, right: DataFrame, name: str = "name") -> DataFrame:
    """``name, found, edits`` for all names of both sides that one edit at most separates."""
    def keyed(df: DataFrame, alias: str) -> DataFrame:
        distinct = df.select(F.col(name).alias(alias)).where(F.col(alias).isNotNull()).distinct()
        return distinct.select(alias, F.explode(_lookup_hashes(F.col(alias))).alias("_hash"))

    pairs = keyed(left, "_left").join(keyed(right, "_right"), "_hash")
    near = pairs.select("_left", "_right", F.levenshtein("_left", "_right", 1).alias("edits")).where("edits >= 0")
    return near.distinct().select(F.col("_left").alias(name), F.col("_right").alias("found"), "edits")


def match_by_name(records: DataFrame, existing: DataFrame, key: str, group: str = "industry") -> DataFrame:
    """``key, status, account_id, edits, candidate_count`` of every record.

    Both sides need ``name`` and ``group``; ``existing`` has an ``id``.  A candidate's name
    is at most one edit away once :func:`normal_name` is taken, and its ``group`` is equal
    or null on either side.  Equal names rule out those with an edit.  ``status`` is
    ``matched`` for one candidate, ``ambiguous`` for several and ``new`` for none.
    """
    wanted = records.select(key, normal_name(F.col("name")).alias("name"), F.col(group).alias("group"))
    wanted = wanted.withColumn("_who", F.struct("name", "group"))
    asked = wanted.groupBy("_who").agg(F.count(F.lit(1)).alias("_records")).select("_who", "_who.*", "_records")
    held = existing.groupBy(normal_name(F.col("name")).alias("found"), F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_held"), F.min("id").alias("_id")
    )
    near = near_names(asked, held.withColumnRenamed("found", "name"))
    fits = F.coalesce(F.col("group") == F.col("_group"), F.lit(True))
    by_edits = asked.join(near, "name").join(held, "found").where(fits).groupBy("_who", "_records", "edits").agg(
        F.sum("_held").alias("candidates"), F.min("_id").alias("found_id")
    )
    best = by_edits.groupBy("_who", "_records").agg(F.min(F.struct("edits", "candidates", "found_id")).alias("best"))
    found = with_key_facts(wanted, best, "_who", "_records", F.xxhash64(key))
    count = F.coalesce("best.candidates", F.lit(0).cast("bigint"))
    return found.select(
        key,
        F.when(count == 0, "new").when(count == 1, "matched").otherwise("ambiguous").alias("status"),
        F.when(count == 1, F.col("best.found_id")).alias("account_id"),
        F.col("best.edits").cast("int").alias("edits"),
        count.alias("candidate_count"),
    )
