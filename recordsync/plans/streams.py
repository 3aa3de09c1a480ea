"""Streaming jobs run over the tables available now (``availableNow`` trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsync import workspace
from recordsync.sources.tables import read_table
from recordsync.streaming import jobs as S
from recordsync.streaming import timeouts as TO
from recordsync.streaming.sink import appended, table_stream


def stream_activity_daily_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Live activities per related record and UTC day, counted as a stream."""
    return S.activity_daily_counts(spark, folder, workspace.run_dir(spark, "stream_activity_daily_counts", run_id))


def stream_bulk_ledger(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The bulk ledger built from responses read as a stream."""
    return S.bulk_ledger_stream(spark, folder, workspace.run_dir(spark, "stream_bulk_ledger", run_id))


def stream_changes_upsert(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Accounts kept upserted from the change feed read as a stream."""
    return S.changes_upsert_stream(spark, folder, workspace.run_dir(spark, "stream_changes_upsert", run_id))


def stream_decode_pages(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Account pages decoded as they arrive, invalid pages quarantined."""
    return S.decode_pages_stream(spark, folder, workspace.run_dir(spark, "stream_decode_pages", run_id))


def stream_batch_timeouts(
    spark: SparkSession, folder: str, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Which bulk batches were answered within an hour, timed out, or were answered late, watched as a stream."""
    tables = [read_table(spark, folder, name) for name in ("bulk_requests", "bulk_outcomes")]
    requests, responses = (
        table_stream(spark, folder, name, table.schema, max_files_per_trigger)
        for name, table in zip(("bulk_requests", "bulk_outcomes"), tables)
    )
    work_dir = workspace.run_dir(spark, "stream_batch_timeouts", run_id)
    return TO.closed(appended(TO.watched_batches(requests, responses), work_dir, "notices"), *tables)


STREAM_BATCH_TIMEOUTS_SQL = """
WITH b AS (SELECT job_id, batch_no, max(sent_at) + INTERVAL 1 HOUR AS deadline, count(*) AS record_count
           FROM bulk_requests GROUP BY ALL),
r AS (SELECT job_id, batch_no, min(received_at) AS received_at FROM bulk_outcomes GROUP BY ALL),
j AS (SELECT * FROM b LEFT JOIN r USING (job_id, batch_no))
SELECT job_id, batch_no, 'answered' AS notice, received_at AS notice_at, record_count FROM j WHERE received_at <= deadline
UNION ALL SELECT job_id, batch_no, 'timed_out', deadline, record_count FROM j WHERE received_at IS NULL OR received_at > deadline
UNION ALL SELECT job_id, batch_no, 'answered_late', received_at, record_count FROM j WHERE received_at > deadline
"""

STREAM_ACTIVITY_DAILY_COUNTS_SQL = """
SELECT what_id, (created_date AT TIME ZONE 'UTC')::DATE AS activity_day, count(*)::BIGINT AS activity_count
FROM activities WHERE NOT is_deleted AND what_id IS NOT NULL GROUP BY ALL
"""
