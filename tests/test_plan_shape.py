"""Plan checks: filters and columns reach the Parquet scan; table operators stay in the JVM."""

from __future__ import annotations

from recordsync.operators import extract as X
from recordsync.operators import load as L
from recordsync.operators import ranges as R
from recordsync.plans import extracts, loads
from recordsync.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_filter_and_columns_pushed(spark, small):
    accounts = read_table(spark, small, "accounts")
    labelled, plan = X.extract_partitioned(accounts, "created_date", 10, extracts.ACCOUNT_FIELDS, extracts.HOT_ACCOUNTS)
    text = _plan(labelled)
    assert "PushedFilters: [IsNotNull(rating), EqualTo(rating,Hot)]" in text
    assert "description" not in text and "owner_id" not in text
    ranged = accounts.where(R.range_filter(plan, 3)).select("id")
    assert "GreaterThanOrEqual(created_date" in _plan(ranged)


def test_table_operators_have_no_python(spark, small):
    accounts = read_table(spark, small, "accounts")
    ledger = L.build_ledger(accounts, loads.change_records(spark, small), loads.change_spec("upsert"))
    for df in (ledger, extracts.ranges_time(spark, small), extracts.range_skew_report(spark, small)):
        text = _plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_range_counts_need_no_single_task_window(spark, small):
    text = _plan(extracts.open_opportunity_range_counts(spark, small))
    assert "Window" not in text
