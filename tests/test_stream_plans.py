"""Streaming jobs equal their batch counterparts, with many micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recordsync.plans import changes, streams
from recordsync.streaming import jobs as S
from tests.oracle import assert_same, duck, rows_of_spark


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b.select(*a.columns)), key=key)


def _split(spark, small, scratch, table, order, parts=4):
    """Copy a table into a folder of several files, in ``order``, for a multi-batch stream."""
    out = os.path.join(scratch, "tables")
    df = spark.read.parquet(os.path.join(small, f"{table}.parquet")).orderBy(order)
    df.repartitionByRange(parts, order).write.parquet(os.path.join(out, f"{table}.parquet"))
    for other in ["accounts", "bulk_requests", "activities", "bulk_outcomes", "account_changes", "query_pages"]:
        if other != table and not os.path.exists(os.path.join(out, f"{other}.parquet")):
            spark.read.parquet(os.path.join(small, f"{other}.parquet")).write.parquet(os.path.join(out, f"{other}.parquet"))
    return out


def test_activity_counts_match_sql(spark, small):
    assert_same(streams.stream_activity_daily_counts(spark, small), duck(small), streams.STREAM_ACTIVITY_DAILY_COUNTS_SQL)


def test_activity_counts_many_batches_and_restart(spark, small, scratch):
    folder = _split(spark, small, scratch, "activities", "created_date")
    work = os.path.join(scratch, "work")
    first = S.activity_daily_counts(spark, folder, work, max_files_per_trigger=1)
    again = S.activity_daily_counts(spark, folder, work, max_files_per_trigger=1)
    _same(first, again)
    assert_same(first, duck(small), streams.STREAM_ACTIVITY_DAILY_COUNTS_SQL)


def test_changes_stream_equals_batch(spark, small, scratch):
    folder = _split(spark, small, scratch, "account_changes", "change_id")
    got = S.changes_upsert_stream(spark, folder, os.path.join(scratch, "work"), max_files_per_trigger=1)
    _same(got, changes.sync_latest_changes_upsert(spark, small))


def test_stream_resumes_when_more_files_arrive(spark, small, scratch):
    src = spark.read.parquet(os.path.join(small, "account_changes.parquet"))
    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(small, "accounts.parquet")).write.parquet(os.path.join(folder, "accounts.parquet"))
    feed = os.path.join(folder, "account_changes.parquet")
    src.where("change_id % 2 = 0").write.parquet(feed)
    work = os.path.join(scratch, "work")
    S.changes_upsert_stream(spark, folder, work, max_files_per_trigger=1)
    src.where("change_id % 2 = 1").write.mode("append").parquet(feed)
    resumed = S.changes_upsert_stream(spark, folder, work, max_files_per_trigger=1)
    _same(resumed, changes.sync_latest_changes_upsert(spark, small))


def test_activity_counts_resume_with_new_files(spark, small, scratch):
    folder = os.path.join(scratch, "tables")
    acts = spark.read.parquet(os.path.join(small, "activities.parquet"))
    path = os.path.join(folder, "activities.parquet")
    acts.where("created_date < timestamp'2025-01-01 00:00:00'").write.parquet(path)
    work = os.path.join(scratch, "work")
    S.activity_daily_counts(spark, folder, work, max_files_per_trigger=1)
    acts.where("NOT (created_date < timestamp'2025-01-01 00:00:00')").write.mode("append").parquet(path)
    resumed = S.activity_daily_counts(spark, folder, work, max_files_per_trigger=1)
    assert_same(resumed, duck(small), streams.STREAM_ACTIVITY_DAILY_COUNTS_SQL)
