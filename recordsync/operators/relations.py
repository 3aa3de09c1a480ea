"""Referential and relationship checks across objects.

Every join here is an equi-join on an id.  Where one side can hold a hot id
(activities of the one very large account), the other side is unique per id, so
the join streams the hot side and adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import strip_ws


def orphan_children(children: DataFrame, parents: DataFrame, fk: str, key: str = "id") -> DataFrame:
    """Children whose parent is missing ('missing') or deleted ('deleted')."""
    return _with_reason(children.where(F.col(fk).isNotNull()), parents, fk, key).where("_reason IS NOT NULL").select(
        key, fk, F.col("_reason").alias("reason")
    )


def _with_reason(children: DataFrame, parents: DataFrame, fk: str, key: str) -> DataFrame:
    """``children`` with ``_reason``: null where there is no parent reference or the parent lives."""
    p = parents.select(F.col(key).alias(fk), F.col("is_deleted").alias("_parent_deleted"), F.lit(True).alias("_found"))
    missing = F.col(fk).isNotNull() & F.col("_found").isNull()
    reason = F.when(missing, F.lit("missing")).when(F.col("_parent_deleted"), F.lit("deleted"))
    return children.join(p, fk, "left").withColumn("_reason", reason)


def normal_email(col):
    """Outer white space removed and lower-cased with full Unicode case mapping."""
    return F.lower(strip_ws(col))


def duplicate_emails(contacts: DataFrame) -> DataFrame:
    """Normalised emails held by two or more contacts, with the ids in binary order."""
    normal = contacts.select(F.col("id"), normal_email(F.col("email")).alias("email"))
    normal = normal.where(F.col("email").isNotNull() & (F.col("email") != ""))
    shared = normal.groupBy("email").agg(F.count(F.lit(1)).alias("contact_count")).where("contact_count >= 2")
    grouped = normal.join(shared, "email").groupBy("email", "contact_count").agg(F.collect_list("id").alias("ids"))
    return grouped.select(
        "email", "contact_count", F.array_sort("ids").alias("contact_ids")
    )


def activity_rollup(accounts: DataFrame, activities: DataFrame) -> DataFrame:
    """Live activities per account: count and last activity date; zero and null when none."""
    live = activities.where(~F.col("is_deleted") & F.col("what_id").isNotNull())
    per_what = live.groupBy(F.col("what_id").alias("id")).agg(
        F.count(F.lit(1)).alias("activity_count"), F.max("activity_date").alias("last_activity_date")
    )
    return accounts.select("id").join(per_what, "id", "left").select(
        "id",
        F.coalesce("activity_count", F.lit(0)).cast("bigint").alias("activity_count"),
        "last_activity_date",
    )


def resolve_polymorphic(activities: DataFrame, describes: DataFrame, named: dict[str, DataFrame]) -> DataFrame:
    """Each activity's related record: object by key prefix, and that record's name.

    ``named`` maps an object name to a DataFrame of ``(id, name)``.  The prefix
    table has one row per object type, so it is broadcast; names are joined on
    id together with the object, so an id of one object never names another.
    """
    prefixes = describes.groupBy("key_prefix").agg(F.min("object_name").alias("what_object"))
    acts = activities.where(F.col("what_id").isNotNull()).select("id", "what_id")
    typed = acts.join(F.broadcast(prefixes), F.substring("what_id", 1, 3) == F.col("key_prefix"), "left").drop("key_prefix")
    names = None
    for obj, df in named.items():
        part = df.select(F.col("id").alias("what_id"), F.lit(obj).alias("what_object"), F.col("name").alias("what_name"))
        names = part if names is None else names.unionByName(part)
    return typed.join(names, ["what_id", "what_object"], "left").select("id", "what_id", "what_object", "what_name")


def attach_parent(children: DataFrame, parents: DataFrame, fk: str, fields: dict[str, str], key: str = "id") -> DataFrame:
    """Children with parent fields attached (null when the parent is missing)."""
    p = parents.select(F.col(key).alias(fk), *[F.col(src).alias(dst) for src, dst in fields.items()])
    return children.join(p, fk, "left")


def snapshot_diff(snapshot: DataFrame, current: DataFrame, fields: list[str], key: str = "id") -> DataFrame:
    """Which ids are new, removed, changed or unchanged, and which fields changed."""
    s = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in fields], F.lit(True).alias("_in_s"))
    c = current.select(key, *[F.col(x).alias(f"_c_{x}") for x in fields], F.lit(True).alias("_in_c"))
    both = s.join(c, key, "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_s_{x}").eqNullSafe(F.col(f"_c_{x}")), F.lit(x)) for x in fields]),
        lambda v: v.isNotNull(),
    )
    with_diffs = both.withColumn("_d", diffs)
    status = (
        F.when(F.col("_in_s").isNull(), F.lit("new"))
        .when(F.col("_in_c").isNull(), F.lit("removed"))
        .when(F.size("_d") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    empty = F.array().cast("array<string>")
    return with_diffs.withColumn("status", status).select(
        key, "status", F.when(F.col("status") == "changed", F.col("_d")).otherwise(empty).alias("changed_fields")
    )


def load_gate(children: DataFrame, parents: DataFrame, fk: str, key: str = "id") -> DataFrame:
    """Children with a load ``status``: 'loadable', 'missing_parent' or 'deleted_parent'.

    A child without a parent reference is loadable; one whose parent is missing
    or deleted is held back, so a child load never points at a dead parent.
    """
    status = F.when(F.col("_reason").isNull(), F.lit("loadable")).otherwise(F.concat(F.col("_reason"), F.lit("_parent")))
    return _with_reason(children, parents, fk, key).select(*children.columns, status.alias("status"))


def account_overview(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per live account: contacts, open and won business and latest activity.

    Each object is aggregated by itself before it is joined, so no figure multiplies
    another.  Activities count for the account they name or whose opportunity they name.
    """
    owned = opportunities.where(F.col("account_id").isNotNull())
    people = contacts.where(~F.col("is_deleted")).groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("contact_count"))
    is_open, is_won = ~F.col("is_closed"), F.col("is_won")
    business = owned.groupBy(F.col("account_id").alias("id")).agg(
        F.count_if(is_open).alias("open_count"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_amount"),
        F.count_if(is_won).alias("won_count"),
        F.sum(F.when(is_won, F.col("amount"))).alias("won_amount"),
    )
    per_record = activities.where(~F.col("is_deleted")).groupBy("what_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("created_date").alias("_last")
    )
    about = accounts.select(F.col("id").alias("what_id"), "id").unionByName(
        owned.select(F.col("id").alias("what_id"), F.col("account_id").alias("id"))
    ).distinct()
    work = per_record.join(about, "what_id").groupBy("id").agg(
        F.sum("_n").alias("activity_count"), F.max("_last").alias("last_activity_at")
    )
    live = accounts.where(~F.col("is_deleted")).select("id", "name")
    joined = live.join(people, "id", "left").join(business, "id", "left").join(work, "id", "left")

    def or_zero(name: str, ddl: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(ddl).alias(name)

    return joined.select(
        "id", "name", or_zero("contact_count", "bigint"),
        or_zero("open_count", "bigint"), or_zero("open_amount", "decimal(28,2)"),
        or_zero("won_count", "bigint"), or_zero("won_amount", "decimal(28,2)"),
        or_zero("activity_count", "bigint"), "last_activity_at",
    )
