"""The account change feed: repeats, validation, compaction and sync.

The feed is delivered at least once, so a change can arrive twice (identical,
same ``change_id``), and out of order (``changed_at`` is not monotone in
``change_id``).  Compaction keeps, per id, the change with the greatest
``(changed_at, change_id)``; it is order-independent, so a late row never wins
over a newer one and replaying the feed gives the same result.  All per-id work
is a grouped ``max_by`` with map-side combining, so a hot id is not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import is_blank, whole_number

NAME_REQUIRED = "Name is required"
REVENUE_NEGATIVE = "Revenue is negative"
SUPPLIED = ["name", "annual_revenue", "industry", "number_of_employees", "rating"]


def dedupe(changes: DataFrame, key: str = "change_id") -> DataFrame:
    """Each change once; repeats of a delivery share ``key`` and are identical."""
    return changes.dropDuplicates([key])


def reasons(changes: DataFrame) -> DataFrame:
    """Adds ``reasons`` (in check order) and ``is_valid``."""
    checks = F.array(
        F.when(is_blank(F.col("name")), F.lit(NAME_REQUIRED)),
        F.when(F.col("annual_revenue") < 0, F.lit(REVENUE_NEGATIVE)),
    )
    with_reasons = changes.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))
    return with_reasons.withColumn("is_valid", F.size("reasons") == 0)


def latest_per_id(changes: DataFrame, key: str = "id", count_name: str | None = "change_count") -> DataFrame:
    """Per non-null ``key`` the change with the greatest (changed_at, change_id)."""
    cols = [c for c in changes.columns if c != key]
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_latest")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = changes.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return grouped.select(key, "_latest.*", *([count_name] if count_name else []))


def compacted(changes: DataFrame, key: str = "id") -> DataFrame:
    """The changes that an upsert needs: the latest of each id and every one without an id."""
    once = dedupe(changes)
    return latest_per_id(once, key, count_name=None).unionByName(once.where(F.col(key).isNull()))


def apply_latest(accounts: DataFrame, latest: DataFrame, created: DataFrame, key: str = "id") -> DataFrame:
    """Accounts with each id's latest change applied (nulls overwrite), unknown ids
    added, and ``created`` rows (already holding new ids) appended."""
    winners = latest.select(key, *[F.col(c).alias(f"_new_{c}") for c in SUPPLIED], F.lit(True).alias("_matched"))
    joined = accounts.join(winners, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    existing = joined.select(
        *[(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in SUPPLIED else F.col(c)).alias(c)
          for c in accounts.columns]
    )
    dtypes = dict(accounts.dtypes)
    unknown = latest.join(accounts.select(key), key, "left_anti")

    def as_rows(df: DataFrame) -> DataFrame:
        return df.select(
            *[(F.col(c) if c == key or c in SUPPLIED else F.lit(None)).cast(dtypes[c]).alias(c) for c in accounts.columns]
        )

    return existing.unionByName(as_rows(unknown)).unionByName(as_rows(created))


NEW_ID_PREFIX = "001"
NEW_ID_TAG = "CHG"


def check_new_ids(accounts: DataFrame, changes: DataFrame, key: str = "id") -> None:
    """Raise if an id created for a null-id change equals an existing or supplied id.

    Only ids that start like created ones can collide, so both sides are
    filtered by that start first (a pushed-down ``startswith``).
    """
    stem = NEW_ID_PREFIX + NEW_ID_TAG
    created = new_ids_for(changes, key=key).select(key)
    taken = accounts.select(key).unionByName(changes.where(F.col(key).isNotNull()).select(key))
    clash = created.join(taken.where(F.col(key).startswith(stem)), key, "left_semi").limit(1).count()
    if clash:
        raise RuntimeError("an id created for a new account equals an existing id")


def new_ids_for(changes: DataFrame, prefix: str = NEW_ID_PREFIX, tag: str = NEW_ID_TAG, width: int = 18, key: str = "id") -> DataFrame:
    """Null-id changes with a new id from their ``change_id``: stable across replays."""
    digits = width - len(prefix) - len(tag)
    return changes.where(F.col(key).isNull()).withColumn(
        key, F.concat(F.lit(prefix + tag), whole_number(F.col("change_id"), digits))
    )


def sync_upsert(accounts: DataFrame, changes: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(new accounts, quarantined changes): latest valid change per id upserted."""
    checked = reasons(dedupe(changes))
    valid = checked.where(F.col("is_valid")).drop("reasons", "is_valid")
    quarantine = checked.where(~F.col("is_valid"))
    latest = latest_per_id(valid, key, count_name=None)
    created = new_ids_for(valid, key=key)
    return apply_latest(accounts, latest, created, key), quarantine


def conflicts(changes: DataFrame, key: str = "id") -> DataFrame:
    """Ids whose valid changes come from two or more source systems and carry
    two or more different names: worth a review before a sync applies the latest.

    One grouped aggregation per id (map-side combined); the set of source
    systems is small by nature, so collecting it per id is bounded.
    """
    valid = reasons(dedupe(changes)).where(F.col("is_valid") & F.col(key).isNotNull())
    per_id = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("change_count"),
        F.array_sort(F.collect_set("source_system")).alias("source_systems"),
        F.count_distinct("name").alias("distinct_names"),
    )
    return per_id.where((F.size("source_systems") >= 2) & (F.col("distinct_names") >= 2))


def refreshed(stored: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """``stored`` with the ``changed`` records in place of its own, without deleted ones.

    Merging the same changes again alters nothing.
    """
    merged = stored.join(changed.select(key), key, "left_anti").unionByName(changed)
    return merged.where(~F.coalesce("is_deleted", F.lit(False))).drop("is_deleted")


def undo_source(accounts: DataFrame, changes: DataFrame, source: str, key: str = "id") -> DataFrame:
    """What takes back the changes of ``source`` that a sync of the feed left in ``accounts``.

    One row per such change: ``change_id``, ``id``, ``action`` and the supplied values.
    'restore' puts back the latest valid change of the other sources or, without one,
    the account as it was before the sync.  'delete' marks an account that only
    ``source`` created; its values are null.
    """
    valid = reasons(dedupe(changes)).where("is_valid")
    wrong = F.col("source_system") == source
    order = F.struct("changed_at", "change_id")
    per_id = valid.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct("change_id", "source_system"), order).alias("_now"),
        F.max_by(F.struct(*SUPPLIED), F.when(~wrong, order)).alias("_other"),
    )
    standing = per_id.where(F.col("_now.source_system") == source)
    before = accounts.select(key, F.struct(*SUPPLIED).alias("_before"))
    back = F.coalesce("_other", "_before")
    undone = standing.join(before, key, "left").select(
        F.col("_now.change_id").alias("change_id"),
        key,
        F.when(back.isNull(), "delete").otherwise("restore").alias("action"),
        *[back[c].alias(c) for c in SUPPLIED],
    )
    types = dict(undone.dtypes)
    created = valid.where(F.col(key).isNull() & wrong).select(
        "change_id", key, F.lit("delete").alias("action"), *[F.lit(None).cast(types[c]).alias(c) for c in SUPPLIED]
    )
    return undone.unionByName(created)
