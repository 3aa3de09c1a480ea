"""Time-outs are reported while the stream runs, late responses correct them, and restarts change nothing."""

from __future__ import annotations

import datetime as dt

from recordsync.plans import streams
from recordsync.streaming import timeouts as TO
from tests.oracle import assert_same, duck

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
REQUEST, RESPONSE = "job_id string, batch_no int, sent_at timestamp", "job_id string, batch_no int, received_at timestamp"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def minutes(value):
    return round((value.astimezone(dt.timezone.utc) - START).total_seconds() / 60)


def test_job_matches_sql(spark, small):
    assert_same(streams.stream_batch_timeouts(spark, small), duck(small), streams.STREAM_BATCH_TIMEOUTS_SQL)


def test_rules_of_one_batch():
    late = TO.due_notices(3, 100, 250, False, 60, 161)
    assert late == ([("timed_out", 160), ("answered_late", 250)], None)
    assert TO.due_notices(3, 100, 160, False, 60, 161) == ([("answered", 160)], None)
    assert TO.due_notices(3, 100, None, False, 60, 160) == ([], 160)
    assert TO.due_notices(3, 100, None, True, 60, 500) == ([], TO.ON_ARRIVAL)
    assert TO.due_notices(0, None, 100, False, 60, 161) == ([], None)
