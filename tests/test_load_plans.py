"""Load jobs of the change feed against their result SQL."""

from __future__ import annotations

import pytest

from recordsync.plans import loads as P
from tests.oracle import assert_same, duck

CASES = [
    (P.load_accounts_insert_ledger, P.LOAD_ACCOUNTS_INSERT_LEDGER_SQL),
    (P.load_accounts_update_ledger, P.LOAD_ACCOUNTS_UPDATE_LEDGER_SQL),
    (P.load_accounts_upsert_ledger, P.LOAD_ACCOUNTS_UPSERT_LEDGER_SQL),
    (P.load_accounts_insert_target, P.LOAD_ACCOUNTS_INSERT_TARGET_SQL),
    (P.load_accounts_update_target, P.LOAD_ACCOUNTS_UPDATE_TARGET_SQL),
    (P.load_accounts_upsert_target, P.LOAD_ACCOUNTS_UPSERT_TARGET_SQL),
    (P.load_summary, P.LOAD_SUMMARY_SQL),
    (P.load_batch_stats, P.LOAD_BATCH_STATS_SQL),
    (P.load_restart, P.LOAD_RESTART_SQL),
    (P.load_insert_restart, P.LOAD_INSERT_RESTART_SQL),
    (P.load_upsert_retry, P.LOAD_UPSERT_RETRY_SQL),
    (P.load_failure_reasons, P.LOAD_FAILURE_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


def test_retry_with_repair_against_python(spark, small):
    first = {r.row_seq: r for r in P.load_accounts_upsert_ledger(spark, small).collect() if not r.success}
    # the repair reads each account's current name, i.e. after the first upsert
    names = {r.id: r.name for r in P.load_accounts_upsert_target(spark, small).collect()}
    got = {r.original_row_seq: r for r in P.load_retry_with_repair(spark, small).collect()}
    assert set(got) == set(first)
    for seq, old in first.items():
        rec = old.original_record.asDict()
        name, revenue = rec["name"], rec["annual_revenue"]
        if name is None or not name.strip():
            name = names.get(rec["id"])
        if revenue is not None and revenue < 0:
            revenue = None
        messages = []
        if name is None or not name.strip():
            messages.append("Name is required")
        r = got[seq]
        assert r.attempt == 2 and r.operation == "upsert"
        assert r.original_record.name == name and r.original_record.annual_revenue == revenue
        assert r.success == (not messages)
        assert r.error_message == ("; ".join(messages) if messages else None)
    assert sorted(r.row_seq for r in got.values()) == list(range(len(got)))
