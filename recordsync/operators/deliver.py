"""Sending load batches to an external service through a caller-supplied ``send``.

Records are numbered (``row_seq``) and cut into batches; each batch is one
group of ``applyInArrow``, so ``send`` runs on an executor with at most
``batch_size`` records and never on the driver.  Outcomes are paired with
records by position.  A response with too few or too many outcomes fails the
whole batch ('Outcome count mismatch'); an exception from ``send`` fails the
whole batch with its text; other batches go on.

``send(operation, records) -> list[dict]`` gets a list of field-to-value dicts
(nulls kept) and returns outcomes ``{"success", "id", "errors": [{"message",
"status_code"}]}``.  Because a retried task sends its batch again, delivery is
at least once: write the ledger once (:func:`deliver`) and never re-evaluate
the lazy plan.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsync import workspace
from recordsync.operators.sequence import with_row_seq
from recordsync.operators.load import OPERATIONS

OUTCOME_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("success", T.BooleanType(), False),
    T.StructField("record_id", T.StringType(), True),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("status_codes", T.ArrayType(T.StringType()), False),
])

COUNT_MISMATCH = "Outcome count mismatch"

# The batch function runs on executors; ship this module's code with it.
workspace.ship_by_value(__name__)

def _message(errors) -> str:
    return "; ".join((e or {}).get("message") or "Unknown error" for e in (errors or []))


def _pair(seqs, batch_id, outcomes, error):
    rows = []
    if error is None and len(outcomes) != len(seqs):
        error = COUNT_MISMATCH
    for i, seq in enumerate(seqs):
        if error is not None:
            rows.append({"row_seq": seq, "batch_id": batch_id, "success": False, "record_id": None,
                         "error_message": error, "status_codes": []})
            continue
        o = outcomes[i] or {}
        ok = bool(o.get("success"))
        errors = o.get("errors") or []
        rows.append({
            "row_seq": seq, "batch_id": batch_id, "success": ok,
            "record_id": o.get("id") if ok else None,
            "error_message": None if ok else _message(errors),
            "status_codes": [e.get("status_code") for e in errors if isinstance(e, dict)],
        })
    return rows


def send_batches(
    records: DataFrame,
    send: Callable[[str, list[dict]], list[dict]],
    operation: str,
    batch_size: int = 10_000,
    key: str = "id",
) -> DataFrame:
    """Outcome rows (lazy) for records with a ``row_seq`` column.

    Batches are sent in parallel, so the records of an update or upsert must not
    repeat a ``key``: which write came last would be left to chance.
    """
    if operation not in OPERATIONS:
        raise ValueError(f"unsupported operation {operation!r}")
    if not isinstance(batch_size, int) or batch_size < 1:
        raise ValueError("batch_size must be a positive integer")
    cols = [c for c in records.columns if c != "row_seq"]
    if operation != "insert" and key in cols:
        repeated = records.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        if not repeated.isEmpty():
            raise ValueError(f"records repeat values of {key!r}; keep one record for each before sending")
    payloads = records.select(
        F.col("row_seq").cast("bigint").alias("row_seq"),
        (F.col("row_seq") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("payload"),
    )
    arrow_schema = pa.schema([
        ("row_seq", pa.int64()), ("batch_id", pa.int64()), ("success", pa.bool_()),
        ("record_id", pa.string()), ("error_message", pa.string()), ("status_codes", pa.list_(pa.string())),
    ])

    def deliver(table: pa.Table) -> pa.Table:
        data = table.sort_by("row_seq").to_pydict()
        seqs, batch_id = data["row_seq"], data["batch_id"][0]
        batch = [json.loads(p) for p in data["payload"]]
        try:
            outcomes, error = list(send(operation, batch)), None
        except Exception as exc:  # the whole batch fails; other batches go on
            outcomes, error = [], f"{type(exc).__name__}: {exc}"
        return pa.Table.from_pylist(_pair(seqs, batch_id, outcomes, error), schema=arrow_schema)

    return payloads.groupBy("batch_id").applyInArrow(deliver, OUTCOME_SCHEMA)


def deliver(
    records: DataFrame,
    send: Callable[[str, list[dict]], list[dict]],
    operation: str,
    out_path: str,
    batch_size: int = 10_000,
    attempt: int = 1,
    as_of=None,
    key: str = "id",
) -> DataFrame:
    """Send every batch once, write the ledger, and return it read back.

    The ledger has the load ledger's columns plus ``status_codes``; the
    original record comes from the input by ``row_seq``.
    """
    outcomes = send_batches(records, send, operation, batch_size, key)
    cols = [c for c in records.columns if c != "row_seq"]
    created = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    ledger = outcomes.join(records.select("row_seq", F.struct(*cols).alias("original_record")), "row_seq").select(
        "row_seq", "batch_id", F.lit(operation).alias("operation"), F.lit(attempt).alias("attempt"),
        "success", "record_id", "error_message", "original_record", created.alias("created_date"), "status_codes",
    )
    ledger.write.mode("errorifexists").parquet(out_path)
    return records.sparkSession.read.schema(ledger.schema).parquet(out_path)


def redeliver(
    ledger: DataFrame,
    send: Callable[[str, list[dict]], list[dict]],
    operation: str,
    out_path: str,
    batch_size: int = 10_000,
    as_of=None,
    repair: Callable[[DataFrame], DataFrame] | None = None,
    key: str = "id",
) -> DataFrame:
    """Send the failed records of a delivery ledger once more, as the next attempt.

    ``repair`` may change the records first.  They are numbered from 0 in their
    original order; the returned ledger holds only them.
    """
    failed = ledger.where(~F.col("success")).select(F.col("row_seq").alias("_sent_as"), "original_record.*")
    records = with_row_seq(repair(failed) if repair else failed, ["_sent_as"]).drop("_sent_as")
    attempt = (ledger.agg(F.max("attempt")).first()[0] or 0) + 1
    return deliver(records, send, operation, out_path, batch_size, attempt, as_of, key)
