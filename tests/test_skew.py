"""Facts reach rows of hot keys and rows without a key, and no task gets them all."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordsync.operators import load as L
from recordsync.operators.skew import with_key_facts


def largest_task(df, columns) -> tuple[int, int]:
    """Rows of ``df`` in its fullest partition, and in all."""
    sizes = df.select(*columns).groupBy(F.spark_partition_id()).count().collect()
    return max(r["count"] for r in sizes), sum(r["count"] for r in sizes)


def shuffled_joins(spark):
    """Small tables would be broadcast and show nothing."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def with_conf(spark, settings, work):
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return work()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_facts_by_key(spark):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id"))).alias("key")
    )
    facts = rows.where("key IS NOT NULL AND key <> 'k1'").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    got = {r["id"]: r["first"] for r in with_key_facts(rows, facts, "key", "n", F.col("id")).collect()}
    assert got == {i: 0 if i % 3 == 0 else i if i % 3 == 1 and i != 1 else None for i in range(3000)}


def test_load_spreads_hot_and_missing_ids(spark):
    """Two thirds of the input share one id or have none."""
    target = spark.range(1000).select(F.concat(F.lit("t"), F.col("id")).alias("id"), F.lit("old").alias("name"))
    n = F.col("row_seq")
    key = F.when(n % 3 == 0, F.lit("t7")).when(n % 3 == 1, F.concat(F.lit("t"), n))
    records = spark.range(60_000).withColumnRenamed("id", "row_seq").select("row_seq", key.alias("id"), F.lit("new").alias("name"))

    def work():
        ledger = L.build_ledger(target, records, L.LoadSpec(operation="insert"))
        return largest_task(ledger, ["row_seq", "success"]), ledger.groupBy("success", "error_message").count().collect()

    (most, total), outcomes = with_conf(spark, shuffled_joins(spark), work)
    assert total == 60_000 and most < 2 * total / 8
    counts = {(r[0], r[1]): r[2] for r in outcomes}
    known = sum(1 for i in range(1, 1000, 3))
    assert counts == {(False, "Duplicate Id"): 20_000 + known, (True, None): 40_000 - known}
