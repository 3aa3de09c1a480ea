"""Watching bulk loads while they run: which batches the service left unanswered.

Requests and responses are two streams in time order, at any pace.  Their common
watermark is the time up to which both have been read.  For each batch a small state
is kept until that time passes its response or its deadline; only then is it certain
what to report.  A time-out stays on record, and a response that comes later adds a
correction.  Notices go through Spark's own file sink, so a restart neither loses nor
repeats any.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordsync.workspace import ship_by_value

BATCH = ["job_id", "batch_no"]
NOTICES = "job_id string, batch_no int, notice string, notice_at timestamp, record_count bigint"
STATE = "records bigint, last_sent bigint, received bigint, timed_out boolean"
TIMEOUT = dt.timedelta(hours=1)


#: Look again only when something arrives.
ON_ARRIVAL = -1


def due_notices(
    records: int, last_sent: int | None, received: int | None, timed_out: bool, timeout: int, now: int
) -> tuple[list[tuple[str, int]], int | None]:
    """The notices due at ``now`` as ``(notice, at)``, and the time to look again, null when the batch is settled.

    Times are in microseconds.  A response to an unknown batch is forgotten after ``timeout``.
    """
    late = [] if received is None else [("answered_late", received)]
    if timed_out:
        return late, None if late else ON_ARRIVAL
    if not records:
        return [], None if now > received + timeout else received + timeout
    deadline = last_sent + timeout
    answered = received is not None and received <= deadline
    due = received if answered else deadline
    if now <= due:
        return [], due
    if answered:
        return [("answered", received)], None
    return [("timed_out", deadline), *late], None if late else ON_ARRIVAL


def _watch(timeout: int):
    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        records, last_sent, received, timed_out = state.get if state.exists else (0, None, None, False)
        for part in () if state.hasTimedOut else parts:
            sent, answers = part["micros"][part["sent"]].tolist(), part["micros"][~part["sent"]].tolist()
            records += len(sent)
            last_sent = max((t for t in (last_sent, *sent) if t is not None), default=None)
            received = min((t for t in (received, *answers) if t is not None), default=None)
        now = state.getCurrentWatermarkMs() * 1000
        notices, again = due_notices(records, last_sent, received, timed_out, timeout, now)
        if again is not None:
            state.update((records, last_sent, received, timed_out or bool(notices)))
            if again != ON_ARRIVAL:
                state.setTimeoutTimestamp(again // 1000 + 1)
        elif state.exists:
            state.remove()
        if notices:
            names, times = zip(*notices)
            at = pd.to_datetime(pd.Series(times), unit="us", utc=True)
            yield pd.DataFrame({"job_id": key[0], "batch_no": key[1], "notice": names, "notice_at": at, "record_count": records})

    return run


def watched_batches(requests: DataFrame, responses: DataFrame, lateness: str = "10 minutes", timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """A stream of notices from a stream of requests and one of responses.

    ``requests`` needs ``job_id``, ``batch_no`` and ``sent_at``, ``responses``
    ``received_at`` instead; ``lateness`` is how far a row may be behind others of its
    stream.  ``notice`` is ``answered``, ``timed_out`` or ``answered_late``.  A batch's
    deadline is ``timeout`` after its last request.  Repeated responses count once, and
    responses to batches that were never sent are ignored.
    """
    def events(stream: DataFrame, at: str, sent: bool) -> DataFrame:
        marked = stream.withWatermark(at, lateness)
        return marked.select(*BATCH, F.col(at).alias("at"), F.unix_micros(at).alias("micros"), F.lit(sent).alias("sent"))

    both = events(requests, "sent_at", True).unionByName(events(responses, "received_at", False))
    micros = timeout // dt.timedelta(microseconds=1)
    return both.groupBy(*BATCH).applyInPandasWithState(_watch(micros), NOTICES, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def final_notices(requests: DataFrame, responses: DataFrame, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """All notices of loads that have ended, when every deadline has passed."""
    batches = requests.groupBy(*BATCH).agg(
        (F.max("sent_at") + F.lit(timeout)).alias("deadline"), F.count(F.lit(1)).alias("record_count")
    )
    answers = responses.groupBy(*BATCH).agg(F.min("received_at").alias("received_at"))
    in_time = F.col("received_at") <= F.col("deadline")

    def notice(name: str, at: str):
        return F.struct(F.lit(name).alias("notice"), F.col(at).alias("notice_at"))

    notices = F.when(in_time, F.array(notice("answered", "received_at"))).otherwise(
        F.array_compact(
            F.array(notice("timed_out", "deadline"), F.when(F.col("received_at").isNotNull(), notice("answered_late", "received_at")))
        )
    )
    return batches.join(answers, BATCH, "left").select(*BATCH, "record_count", F.inline(notices)).select(*BATCH, "notice", "notice_at", "record_count")


def closed(recorded: DataFrame, requests: DataFrame, responses: DataFrame, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """The recorded notices and those still open when both streams ended."""
    rest = final_notices(requests, responses, timeout).join(recorded.select(*BATCH, "notice"), [*BATCH, "notice"], "left_anti")
    return recorded.unionByName(rest.select(recorded.columns))


ship_by_value(__name__)
