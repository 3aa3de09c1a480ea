"""Loads of the account change feed into the accounts table.

The change feed is loaded in ``change_id`` order, repeats included, in batches
of 10,000 records.  Each record supplies id, name, annual_revenue, industry,
number_of_employees and rating; a record fails when its name is blank or its
revenue negative.  Ledgers carry a fixed processing time so reruns compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.functions.text import is_blank
from recordsync.operators import load as L
from recordsync.sources.tables import read_table

RECORD_COLUMNS = ["id", "name", "annual_revenue", "industry", "number_of_employees", "rating"]
AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
BATCH_SIZE = 10_000


def account_checks():
    return [
        (~is_blank(F.col("name")), "Name is required"),
        (F.col("annual_revenue").isNull() | (F.col("annual_revenue") >= 0), "Revenue is negative"),
    ]


def _load_id(operation: str, attempt: int) -> str:
    return f"account_changes:{operation}:{attempt}"


def change_spec(operation: str, attempt: int = 1) -> L.LoadSpec:
    return L.LoadSpec(
        operation=operation,
        key="id",
        batch_size=BATCH_SIZE,
        checks=account_checks(),
        attempt=attempt,
        as_of=AS_OF,
        load_id=_load_id(operation, attempt),
        id_prefix="001",
    )


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed as load input: record columns numbered in change_id order."""
    changes = read_table(spark, folder, "account_changes")
    return L.sequence_input(changes.select("change_id", *RECORD_COLUMNS), ["change_id"], drop=["change_id"])


def run_load(spark: SparkSession, folder: str, operation: str) -> L.LoadResult:
    spec = change_spec(operation)
    spec.validate()
    accounts = read_table(spark, folder, "accounts")
    records = change_records(spark, folder)
    return L.load(accounts, records, spec, workspace.run_dir(spark, f"load_accounts_{operation}"))


def load_accounts_insert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of the bulk insert of the change feed into accounts."""
    return run_load(spark, folder, "insert").ledger


def load_accounts_insert_target(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts after the bulk insert of the change feed."""
    return run_load(spark, folder, "insert").target


def load_accounts_update_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of the bulk update of accounts from the change feed."""
    return run_load(spark, folder, "update").ledger


def load_accounts_update_target(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts after the bulk update from the change feed."""
    return run_load(spark, folder, "update").target


def load_accounts_upsert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of the bulk upsert of the change feed into accounts, matching on id."""
    return run_load(spark, folder, "upsert").ledger


def load_accounts_upsert_target(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts after the bulk upsert of the change feed."""
    return run_load(spark, folder, "upsert").target


def _lazy_ledgers(spark: SparkSession, folder: str) -> list[DataFrame]:
    accounts = read_table(spark, folder, "accounts")
    records = change_records(spark, folder)
    return [L.build_ledger(accounts, records, change_spec(op), keep_messages=True) for op in L.OPERATIONS]


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, successful and failed records of the insert, update and upsert loads."""
    parts = [
        L.load_summary(ledger).select(F.lit(op).alias("operation"), "*")
        for op, ledger in zip(L.OPERATIONS, _lazy_ledgers(spark, folder))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, successes and failures of every batch of the three loads."""
    parts = [L.batch_stats(ledger) for ledger in _lazy_ledgers(spark, folder)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_upsert_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the upsert's failures once, by upsert, against the upserted target."""
    first = run_load(spark, folder, "upsert")
    out = workspace.run_dir(spark, "load_upsert_retry")
    return L.retry(first, change_spec("upsert", attempt=2), out).ledger


def load_restart(spark: SparkSession, folder: str, run_id: str | None = None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The upsert load persisted batch by batch; a rerun with the same run id resumes it."""
    accounts = read_table(spark, folder, "accounts")
    records = change_records(spark, folder)
    spec = change_spec("upsert")
    spec.batch_size = batch_size
    out = workspace.run_dir(spark, "load_restart", run_id)
    return L.restartable_load(accounts, records, spec, out).ledger


def load_insert_restart(spark: SparkSession, folder: str, run_id: str | None = None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The insert load persisted batch by batch; created ids are the same on every run."""
    accounts = read_table(spark, folder, "accounts")
    records = change_records(spark, folder)
    spec = change_spec("insert")
    spec.batch_size = batch_size
    out = workspace.run_dir(spark, "load_insert_restart", run_id)
    return L.restartable_load(accounts, records, spec, out).ledger


def repair_from_target(target: DataFrame):
    """A repair for failed account records: a blank name takes the account's
    current name, and a negative revenue is dropped to null."""

    def repair(failed: DataFrame) -> DataFrame:
        current = target.select(F.col("id"), F.col("name").alias("_current_name"))
        joined = failed.join(current, "id", "left")
        return joined.select(
            *[
                F.when(is_blank(F.col("name")), F.col("_current_name")).otherwise(F.col("name")).alias("name")
                if c == "name"
                else F.when(F.col("annual_revenue") < 0, F.lit(None)).otherwise(F.col("annual_revenue")).alias("annual_revenue")
                if c == "annual_revenue"
                else F.col(c)
                for c in failed.columns
            ]
        )

    return repair


def load_retry_with_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the upsert's failures after repairing names and revenues from the target."""
    first = run_load(spark, folder, "upsert")
    out = workspace.run_dir(spark, "load_retry_with_repair")
    spec = change_spec("upsert", attempt=2)
    return L.retry(first, spec, out, repair=repair_from_target(first.target)).ledger


# Result SQL: each job's result stated for DuckDB; the tests compare the two

_SEQ = """
seq AS (SELECT (row_number() OVER (ORDER BY change_id) - 1)::BIGINT AS row_seq,
               id, name, annual_revenue, industry, number_of_employees, rating FROM account_changes),
chk AS (SELECT *, list_filter([CASE WHEN name IS NULL OR trim(name) = '' THEN 'Name is required' END,
                               CASE WHEN annual_revenue < 0 THEN 'Revenue is negative' END], lambda x: x IS NOT NULL) AS msgs
        FROM seq)"""

_RECORD = "{'id': id, 'name': name, 'annual_revenue': annual_revenue, 'industry': industry, " \
          "'number_of_employees': number_of_employees, 'rating': rating}"


def _ledger_sql(operation: str, key_error: str, created: bool) -> str:
    ids = L.LoadSpec(operation=operation, load_id=_load_id(operation, 1), id_prefix="001")
    stem, width = L.new_id_stem(ids), L.new_id_width(ids)
    rid = f"coalesce(id, '{stem}' || lpad(row_seq::VARCHAR, {width}, '0'))" if created else "id"
    return f"""
WITH {_SEQ},
fk AS (SELECT id, min(row_seq) FILTER (WHERE len(msgs) = 0) AS first_ok FROM chk WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT c.*, list_concat(c.msgs, CASE WHEN {key_error} THEN ['KEYERR'] ELSE [] END) AS m0
      FROM chk c LEFT JOIN fk ON c.id = fk.id),
r2 AS (SELECT *, list_transform(m0, lambda x: CASE WHEN x = 'KEYERR' THEN {{'insert': '{L.DUPLICATE_ID}', 'update': CASE WHEN id IS NULL THEN '{L.ID_REQUIRED}' ELSE '{L.ID_NOT_FOUND}' END, 'upsert': ''}}['{operation}'] ELSE x END) AS all_msgs FROM r)
SELECT row_seq, row_seq // 10000 AS batch_id, '{operation}' AS operation, 1 AS attempt, len(all_msgs) = 0 AS success,
       CASE WHEN len(all_msgs) = 0 THEN {rid} END AS record_id,
       CASE WHEN len(all_msgs) > 0 THEN array_to_string(all_msgs, '; ') END AS error_message,
       {_RECORD} AS original_record,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_date
FROM r2
"""


LOAD_ACCOUNTS_INSERT_LEDGER_SQL = _ledger_sql(
    "insert", "c.id IS NOT NULL AND (c.id IN (SELECT id FROM accounts) OR fk.first_ok < c.row_seq)", True
)
LOAD_ACCOUNTS_UPDATE_LEDGER_SQL = _ledger_sql(
    "update", "c.id IS NULL OR c.id NOT IN (SELECT id FROM accounts)", False
)
LOAD_ACCOUNTS_UPSERT_LEDGER_SQL = _ledger_sql("upsert", "FALSE", True)

_TARGET_COLS = ["id", "name", "parent_id", "account_number", "industry", "annual_revenue", "number_of_employees",
                "billing_country", "rating", "owner_id", "created_date", "last_modified_date", "system_modstamp",
                "is_deleted", "description"]
_SUPPLIED = ["name", "annual_revenue", "industry", "number_of_employees", "rating"]


def _target_sql(ledger_sql: str, operation: str) -> str:
    win = f"win AS (SELECT record_id AS id, arg_max(original_record, row_seq) AS rec FROM ({ledger_sql}) WHERE success GROUP BY record_id)"
    if operation == "insert":
        existing = "SELECT * FROM accounts"
    else:
        cols = ", ".join(
            f"CASE WHEN w.id IS NOT NULL THEN w.rec.{c} ELSE a.{c} END AS {c}" if c in _SUPPLIED else f"a.{c}"
            for c in _TARGET_COLS
        )
        existing = f"SELECT {cols} FROM accounts a LEFT JOIN win w ON a.id = w.id"
    added_cols = ", ".join(
        "w.id" if c == "id" else f"w.rec.{c}" if c in _SUPPLIED else f"NULL AS {c}" for c in _TARGET_COLS
    )
    added = f"SELECT {added_cols} FROM win w WHERE w.id NOT IN (SELECT id FROM accounts)"
    body = existing if operation == "update" else f"{existing} UNION ALL {added}"
    return f"WITH {win} {body}"


LOAD_ACCOUNTS_INSERT_TARGET_SQL = _target_sql(LOAD_ACCOUNTS_INSERT_LEDGER_SQL, "insert")
LOAD_ACCOUNTS_UPDATE_TARGET_SQL = _target_sql(LOAD_ACCOUNTS_UPDATE_LEDGER_SQL, "update")
LOAD_ACCOUNTS_UPSERT_TARGET_SQL = _target_sql(LOAD_ACCOUNTS_UPSERT_LEDGER_SQL, "upsert")

LOAD_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{op}' AS operation, count(*)::BIGINT AS total_records, count(*) FILTER (WHERE success)::BIGINT AS successful_records, "
    f"count(*) FILTER (WHERE NOT success)::BIGINT AS failed_records FROM ({sql})"
    for op, sql in [("insert", LOAD_ACCOUNTS_INSERT_LEDGER_SQL), ("update", LOAD_ACCOUNTS_UPDATE_LEDGER_SQL),
                    ("upsert", LOAD_ACCOUNTS_UPSERT_LEDGER_SQL)]
)

LOAD_BATCH_STATS_SQL = " UNION ALL ".join(
    f"SELECT operation, batch_id, count(*)::BIGINT AS batch_size, count(*) FILTER (WHERE success)::BIGINT AS successes, "
    f"count(*) FILTER (WHERE NOT success)::BIGINT AS failures FROM ({sql}) GROUP BY operation, batch_id"
    for sql in [LOAD_ACCOUNTS_INSERT_LEDGER_SQL, LOAD_ACCOUNTS_UPDATE_LEDGER_SQL, LOAD_ACCOUNTS_UPSERT_LEDGER_SQL]
)

LOAD_RESTART_SQL = LOAD_ACCOUNTS_UPSERT_LEDGER_SQL
LOAD_INSERT_RESTART_SQL = LOAD_ACCOUNTS_INSERT_LEDGER_SQL

LOAD_UPSERT_RETRY_SQL = f"""
WITH f AS (SELECT row_seq AS original_row_seq, original_record AS rec FROM ({LOAD_ACCOUNTS_UPSERT_LEDGER_SQL}) WHERE NOT success),
s AS (SELECT (row_number() OVER (ORDER BY original_row_seq) - 1)::BIGINT AS row_seq, original_row_seq, rec,
             list_filter([CASE WHEN rec.name IS NULL OR trim(rec.name) = '' THEN 'Name is required' END,
                          CASE WHEN rec.annual_revenue < 0 THEN 'Revenue is negative' END], lambda x: x IS NOT NULL) AS msgs
      FROM f)
SELECT row_seq, original_row_seq, row_seq // 10000 AS batch_id, 'upsert' AS operation, 2 AS attempt,
       len(msgs) = 0 AS success,
       CASE WHEN len(msgs) = 0 THEN coalesce(rec.id, '{L.new_id_stem(L.LoadSpec(load_id=_load_id("upsert", 2), attempt=2))}'
            || lpad(row_seq::VARCHAR, {L.new_id_width(L.LoadSpec(load_id=_load_id("upsert", 2), attempt=2))}, '0')) END AS record_id,
       CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, '; ') END AS error_message,
       rec AS original_record, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_date
FROM s
"""


def load_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why change-feed records fail in each load: failed records per operation and
    message, with the message's share of that operation's failures."""
    parts = []
    for op, ledger in zip(L.OPERATIONS, _lazy_ledgers(spark, folder)):
        parts.append(L.failure_messages(ledger))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_FAILURE_REASONS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH f AS (SELECT operation, unnest(string_split(error_message, '; ')) AS message FROM ({sql}) WHERE NOT success),
           n AS (SELECT count(*) AS total FROM ({sql}) WHERE NOT success)
      SELECT operation, message, count(*)::BIGINT AS failed_records, count(*) / any_value(n.total) AS share
      FROM f, n GROUP BY operation, message)"""
    for sql in [LOAD_ACCOUNTS_INSERT_LEDGER_SQL, LOAD_ACCOUNTS_UPDATE_LEDGER_SQL, LOAD_ACCOUNTS_UPSERT_LEDGER_SQL]
)
