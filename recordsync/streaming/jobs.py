"""The streaming jobs.

Each stream is written by Spark's own file sink, which lists every row exactly once, also
after a restart.  What a job returns is an ordinary batch query over those files.

* :func:`activity_daily_counts`: live activities per related record and UTC day.  The
  stream keeps the two keys of every activity, so late rows count in their own day.
* :func:`bulk_ledger_stream`: service responses as a stream, repeats dropped by
  streaming state; the requests are paired with them.
* :func:`changes_upsert_stream`: the change feed as a stream, valid changes and
  quarantined ones apart; the target is the order-free compaction of all valid changes
  applied to the starting accounts.
* :func:`decode_pages_stream`: landed account pages as a stream, repeats dropped by
  streaming state, decoded and quarantined as they arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.operators import bulk as B
from recordsync.operators import changes as C
from recordsync.sources import pages as PG
from recordsync.sources.tables import read_table
from recordsync.streaming.sink import appended, table_stream


def utc_day(ts):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, folder, name, read_table(spark, folder, name).schema, max_files_per_trigger)


def activity_daily_counts(spark: SparkSession, folder: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = _stream(spark, folder, "activities", max_files_per_trigger)
    live = stream.where(~F.col("is_deleted") & F.col("what_id").isNotNull())
    seen = appended(live.select("what_id", utc_day(F.col("created_date")).alias("activity_day")), work_dir, "activities")
    return seen.groupBy("what_id", "activity_day").agg(F.count(F.lit(1)).alias("activity_count"))


def bulk_ledger_stream(spark: SparkSession, folder: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    responses = _stream(spark, folder, "bulk_outcomes", max_files_per_trigger).dropDuplicates(B.BATCH_KEY)
    return B.build_ledger(read_table(spark, folder, "bulk_requests"), appended(responses, work_dir, "responses"))


def changes_upsert_stream(spark: SparkSession, folder: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    accounts = read_table(spark, folder, "accounts")
    checked = C.reasons(_stream(spark, folder, "account_changes", max_files_per_trigger))
    arrived = appended(checked, work_dir, "changes", ["is_valid"])  # the invalid ones stay there for review
    valid = C.compacted(arrived.where("is_valid").drop("reasons", "is_valid"))
    C.check_new_ids(accounts, valid)
    target, _ = C.sync_upsert(accounts, valid)
    # Every run, a resumed one too, writes the target it ends with to its own folder.
    return workspace.written(target, f"{work_dir}/target/run={uuid.uuid4().hex}")


def decode_pages_stream(
    spark: SparkSession, folder: str, work_dir: str, max_files_per_trigger: int | None = None, object_name: str = "Account"
) -> DataFrame:
    pages = _stream(spark, folder, "query_pages", max_files_per_trigger)
    appended(PG.quarantined_pages(pages, object_name), work_dir, "quarantine")
    return appended(PG.decode_accounts(PG.page_records(pages, object_name)), work_dir, "decoded")
