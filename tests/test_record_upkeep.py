"""Histories, merges, migrations, preflight checks and retries on small made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordsync.operators import bulk, changes, merge, ranges
from recordsync.operators.history import versions
from recordsync.operators.load import failure_messages
from recordsync.operators.migrate import assign_ids
from recordsync.operators.relations import resolve_polymorphic
from recordsync.plans import changes as change_jobs
from recordsync.plans import extracts, migration, relations
from tests.oracle import assert_same, duck

CASES = [
    (relations.merge_duplicate_accounts, relations.MERGE_DUPLICATE_ACCOUNTS_SQL),
    (relations.account_overview, relations.ACCOUNT_OVERVIEW_SQL),
    (change_jobs.account_history, change_jobs.ACCOUNT_HISTORY_SQL),
    (extracts.ranges_time_of_day, extracts.RANGES_TIME_OF_DAY_SQL),
]
FIELDS = "array<struct<name string, type string, length int, precision int, scale int, nillable boolean>>"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def at(day):
    return dt.datetime(2026, 1, day)


def describes(spark, *fields):
    return spark.createDataFrame(
        [("Account", "60.0", at(1), [(*f, None, None, nillable) for *f, nillable in fields])],
        f"object_name string, api_version string, retrieved_at timestamp, fields {FIELDS}",
    )


def test_history_ignores_order_ties_and_unchanged_values(spark):
    feed = spark.createDataFrame(
        [(5, "a", "New", at(3)), (1, "a", "Old", at(1)), (2, "a", "Old", at(2)), (4, "a", "Lost tie", at(3)),
         (6, "a", "Old", at(4)), (7, "b", None, at(1)), (8, None, "No id", at(1))],
        "change_id bigint, id string, name string, changed_at timestamp",
    )
    assert rows(versions(feed, ["name"]), "id", "version_no") == [
        ("a", 1, "Old", at(1), at(3), False), ("a", 2, "New", at(3), at(4), False), ("a", 3, "Old", at(4), None, True),
        ("b", 1, None, at(1), None, True),
    ]


def test_merge_moves_references_and_leaves_no_own_parent(spark):
    accounts = spark.createDataFrame(
        [("a", "7", None, at(2), False), ("b", "7", "a", at(1), False), ("c", "8", "a", at(1), False),
         ("d", " ", None, at(1), False), ("e", " ", None, at(1), False), ("f", "7", None, at(1), True)],
        "id string, account_number string, parent_id string, created_date timestamp, is_deleted boolean",
    )
    merged = merge.merged_away(accounts)
    assert rows(merged, "old_account_id") == [("a", "b")]
    contacts = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", None)], "id string, account_id string")
    moved = merge.moved_references(accounts, merged, {"Contact": (contacts, "account_id")})
    assert rows(moved, "object_name", "id") == [("Account", "b", "a", None), ("Account", "c", "a", "b"), ("Contact", "x", "a", "b")]
    kept = merge.without_merged(accounts, merged)
    assert rows(kept.select("id", "parent_id"), "id") == [("b", None), ("c", "b"), ("d", None), ("e", None), ("f", None)]
    assert merge.merged_away(kept).count() == 0


def test_new_ids_pass_over_taken_ones(spark):
    records = spark.createDataFrame([("001MIG000000000007",), ("001b",)], "id string")
    assert rows(assign_ids(records, "001", records), "source_id") == [
        ("001MIG000000000007", "001MIG000000000008"), ("001b", "001MIG000000000009"),
    ]


def test_migration_points_references_at_copies(spark, tiny):
    moved = migration.migrate_org(spark, tiny)
    live = sum(
        (df.where(~F.col("is_deleted")) if "is_deleted" in df.columns else df).count()
        for df in (spark.read.parquet(f"{tiny}/{table}.parquet") for table, _ in migration.OBJECTS.values())
    )
    assert moved.count() == moved.select("new_id").distinct().count() == live
    assert moved.join(moved.select(F.col("new_id").alias("source_id")), "source_id").count() == 0
    ids = moved.select(F.col("source_id").alias("related_source_id"), F.col("new_id").alias("expected"))
    related = moved.where("related_source_id IS NOT NULL OR related_id IS NOT NULL").join(ids, "related_source_id", "left")
    assert related.count() > 0
    assert related.where("related_id IS DISTINCT FROM expected").count() == 0


def test_migration_joins_whole_records_once(spark, scratch, monkeypatch):
    tables = {
        "accounts": ([("a", "c", "A", False), ("b", None, "B", True), ("c", "c", "C", False), ("d", "b", "D", False)],
                     "id string, parent_id string, name string, is_deleted boolean"),
        "contacts": ([("p", "a", "P", False), ("q", "b", "Q", False)], "id string, account_id string, name string, is_deleted boolean"),
        "opportunities": ([("o", "d", "O")], "id string, account_id string, name string"),
        "activities": ([("t", "o", "p", "T", False), ("u", "c", "x", "U", False), ("v", "b", None, "V", False)],
                       "id string, what_id string, who_id string, subject string, is_deleted boolean"),
    }
    for table, (records, schema) in tables.items():
        spark.createDataFrame(records, schema).write.parquet(f"{scratch}/{table}.parquet")
    targets, written = {}, migration.workspace.written

    def watched(df, path):
        if "/target/" in path:
            targets[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString().count("Join "), path
        return written(df, path)

    monkeypatch.setattr(migration.workspace, "written", watched)
    moved = {r.source_id: r for r in migration.migrate_org(spark, scratch).collect()}
    new = {old: r.new_id for old, r in moved.items()}
    assert sorted(new) == list("acdopqtuv") and moved["t"].object_name == "Task"
    assert {old: (r.related_source_id, r.who_source_id) for old, r in moved.items() if r.related_source_id} == {
        "a": ("c", None), "c": ("c", None), "p": ("a", None), "o": ("d", None), "t": ("o", "p"), "u": ("c", None),
    }
    assert {table: joins for table, (joins, _) in targets.items()} == dict.fromkeys(tables, 1)
    assert rows(spark.read.parquet(targets["activities"][1]), "subject") == [
        (new["t"], new["o"], new["p"], "T", False), (new["u"], new["c"], None, "U", False), (new["v"], None, None, "V", False),
    ]


def test_hourly_times_of_day_spread_over_ranges(spark):
    times = spark.createDataFrame([(f"{h:02d}:00:00.000Z",) for h in range(24)] + [("25:00:00",), (None,)], "opens string")
    plan = ranges.plan_ranges(times, "opens", 4, kind=ranges.kind_for_type("time"))
    assert [r["row_count"] for r in ranges.range_table(times, plan).collect()] == [8, 6, 6, 6]
    parts = [times.where(ranges.range_filter(plan, k, include_nulls=True)).count() for k in range(4)]
    assert parts == [8, 6, 6, 6]
    assert ranges.predicate_text(plan, 1, "Opens") == "(Opens >= 05:45:00.000Z AND Opens < 11:30:00.000Z)"


def test_retries_take_new_places_and_replace_results(spark):
    # Made-up responses: batch 0 answers three records, batch 1 none.
    result = "success boolean, id string, errors array<struct<message string, status_code string, fields array<string>>>"
    outcome = f"job_id string, batch_no int, received_at timestamp, outcomes array<struct<{result}>>"
    locked = (False, None, [("Locked", "ROW_LOCKED", None)])
    wrong = (False, None, [("No response", "INVALID", None)])
    requests = spark.createDataFrame(
        [(1, "j", 0, 0, 1), (2, "j", 0, 1, 1), (3, "j", 0, 2, 1), (4, "j", 1, 0, 1)],
        "request_id bigint, job_id string, batch_no int, seq int, attempt int",
    ).withColumns({"operation": F.lit("insert"), "object_name": F.lit("Account"), "payload": F.lit("{}")})
    first = spark.createDataFrame([("j", 0, at(1), [wrong, (None, None, None), locked])], outcome)
    ledger = bulk.build_ledger(requests, first, keep=["object_name", "answered", "mismatched"])
    assert rows(ledger.select("request_id", "success", "error_message"), "request_id") == [
        (1, False, "No response"), (2, False, ""), (3, False, "Locked"), (4, False, "No response"),
    ]
    batches = bulk.retry_batches(requests, bulk.retry_set(ledger))
    assert rows(batches.select("request_id", "seq", "attempt"), "request_id") == [(3, 0, 2), (4, 0, 2)]
    again = spark.createDataFrame([("j", 0, at(2), [(True, "new", None)]), ("j", 9, at(2), [locked])], outcome)
    merged = bulk.merge_retries(ledger, bulk.build_ledger(batches, again))
    assert rows(merged.select("request_id", "seq", "attempt", "success", "record_id", "created_date"), "request_id") == [
        (1, 0, 1, False, None, at(1)), (2, 1, 1, False, None, at(1)), (3, 2, 2, True, "new", at(2)), (4, 0, 2, False, None, None),
    ]


def test_refresh_replaces_whole_records_and_drops_deleted(spark):
    stored = spark.createDataFrame([("a", "A", None), ("b", "B", False), ("c", "C", True)], "id string, name string, is_deleted boolean")
    changed = spark.createDataFrame([("b", None, False), ("a", "A", True), ("d", "D", False)], stored.schema)
    assert rows(changes.refreshed(stored, changed), "id") == [("b", None), ("d", "D")]


def test_related_records_resolve_by_prefix_and_exact_id(spark):
    activities = spark.createDataFrame([("1", "001a"), ("2", "001A"), ("3", "006a"), ("4", "zzza"), ("5", None)], "id string, what_id string")
    prefixes = spark.createDataFrame([("001", "Account"), ("001", "Account"), ("006", "Opportunity")], "key_prefix string, object_name string")
    named = {
        "Account": spark.createDataFrame([("001a", "Ann")], "id string, name string"),
        "Opportunity": spark.createDataFrame([("001A", "Wrong object"), ("006a", "Deal")], "id string, name string"),
    }
    assert rows(resolve_polymorphic(activities, prefixes, named), "id") == [
        ("1", "001a", "Account", "Ann"), ("2", "001A", "Account", None), ("3", "006a", "Opportunity", "Deal"), ("4", "zzza", None, None),
    ]


def test_sync_applies_the_latest_valid_change_once(spark):
    columns = "id string, name string, annual_revenue double, industry string, number_of_employees bigint, rating string"
    accounts = spark.createDataFrame([("a", "Old", 1.0, "x", 1, "Hot"), ("b", "Kept", 2.0, "y", 2, None)], columns)
    late, newest, blank, created = (3, "a", "Late", at(1)), (2, "a", "New", at(3)), (4, "a", " ", at(4)), (10**18 + 1, None, "Made", at(1))
    feed = spark.createDataFrame([late, newest, newest, blank, created, created], "change_id bigint, id string, name string, changed_at timestamp")
    feed = feed.withColumns({c: F.lit(None).cast(t) for c, t in accounts.dtypes if c not in ("id", "name")})
    target, quarantine = changes.sync_upsert(accounts, feed)
    want = [("001CHG1000000000000000001", "Made", None), ("a", "New", None), ("b", "Kept", 2.0)]
    assert rows(target.select("id", "name", "annual_revenue"), "id") == want
    assert [r.change_id for r in quarantine.collect()] == [4]
    again, _ = changes.sync_upsert(accounts, changes.compacted(changes.compacted(feed.where("change_id <> 4")).unionByName(feed.where("change_id = 3"))))
    assert rows(again.select("id", "name", "annual_revenue"), "id") == want


def test_failure_messages_stay_whole(spark):
    ledger = spark.createDataFrame(
        [("insert", False, ["Name; or title", "Id"]), ("insert", False, ["Id"]), ("insert", True, [])],
        "operation string, success boolean, messages array<string>",
    )
    assert rows(failure_messages(ledger), "message") == [("insert", "Id", 2, 1.0), ("insert", "Name; or title", 1, 0.5)]
