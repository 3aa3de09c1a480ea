"""Approximate jobs within their stated error bounds, checked against exact DuckDB answers."""

from __future__ import annotations

import math
import os

import pytest

from recordsync.plans import catalog as CA
from recordsync.plans import extracts as EX
from recordsync.plans import relations as RE
from tests.oracle import assert_same, duck

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, scale):
    folder = _folder(scale)
    got = {r.column_name: r.approx_distinct for r in CA.approx_distinct_field_values(spark, folder).collect()}
    con = duck(folder)
    cols = [r[0] for r in con.execute("DESCRIBE accounts").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM accounts").fetchone()[0]
        assert abs(got[c] - exact) <= (2 if exact < 40 else 0.05 * exact), (c, got[c], exact)


@pytest.mark.parametrize("scale", SCALES)
def test_top_what_ids_within_bounds(spark, scale):
    folder = _folder(scale)
    got = CA.approx_top_what_ids(spark, folder).orderBy("rank").collect()
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM activities").fetchone()[0]
    exact = dict(con.execute("SELECT what_id, count(*) FROM activities WHERE what_id IS NOT NULL GROUP BY 1").fetchall())
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.approx_count - exact[r.what_id]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r.what_id for r in got}
    for k, v in exact.items():
        if v > tenth + 0.002 * n:
            assert k in listed


@pytest.mark.parametrize("scale", SCALES)
def test_amount_quantiles_within_rank_error(spark, scale):
    folder = _folder(scale)
    got = {r.quantile: r.amount for r in CA.approx_amount_quantiles(spark, folder).collect()}
    values = sorted(float(v[0]) for v in duck(folder).execute("SELECT amount FROM opportunities WHERE amount IS NOT NULL").fetchall())
    m = len(values)
    for level in (0.5, 0.9, 0.99):
        target = math.ceil(level * m)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[level]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m


@pytest.mark.parametrize("scale", SCALES)
def test_balanced_ranges_within_bounds(spark, scale):
    folder = _folder(scale)
    rows = EX.balanced_ranges(spark, folder).orderBy("range_id").collect()
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM activities").fetchone()[0]
    assert [r.range_id for r in rows] == list(range(16))
    assert sum(r.row_count for r in rows) == n
    for r in rows:
        ties = 0
        for edge in (r.range_start, r.range_end):
            if edge is not None:
                ties += con.execute("SELECT count(*) FROM activities WHERE created_date = ?", [edge]).fetchone()[0]
        assert abs(r.row_count - n / 16) <= 0.01 * n + ties


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_diff_matches_sql(spark, scale):
    folder = _folder(scale)
    assert_same(RE.snapshot_diff_accounts(spark, folder), duck(folder), RE.SNAPSHOT_DIFF_ACCOUNTS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_balanced_extract_keeps_rows_and_balances(spark, scale):
    folder = _folder(scale)
    got = EX.extract_activities_balanced(spark, folder)
    con = duck(folder)
    live = con.execute("SELECT id FROM activities WHERE NOT is_deleted").fetchall()
    rows = got.select("id", "range_id").collect()
    assert sorted(r.id for r in rows) == sorted(r[0] for r in live)
    n = len(live)
    counts = {}
    for r in rows:
        counts[r.range_id] = counts.get(r.range_id, 0) + 1
    assert max(counts.values()) <= n / 10 + 0.02 * n
