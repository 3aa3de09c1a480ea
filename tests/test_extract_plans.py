"""Extract and range jobs against the SQL that states their results."""

from __future__ import annotations

import pytest

from recordsync.plans import extracts as P
from tests.oracle import assert_same, duck

CASES = [
    (P.open_opportunity_range_counts, P.OPEN_OPPORTUNITY_RANGE_COUNTS_SQL),
    (P.ranges_time, P.RANGES_TIME_SQL),
    (P.ranges_numeric, P.RANGES_NUMERIC_SQL),
    (P.ranges_alpha, P.RANGES_ALPHA_SQL),
    (P.ranges_date, P.RANGES_DATE_SQL),
    (P.range_filter, P.RANGE_FILTER_SQL),
    (P.range_skew_report, P.RANGE_SKEW_REPORT_SQL),
    (P.field_bounds, P.FIELD_BOUNDS_SQL),
    (P.extract_accounts, P.EXTRACT_ACCOUNTS_SQL),
    (P.scan_empty, P.SCAN_EMPTY_SQL),
    (P.extract_accounts_partitioned, P.EXTRACT_ACCOUNTS_PARTITIONED_SQL),
    (P.export_accounts_parquet, P.EXPORT_ACCOUNTS_PARQUET_SQL),
    (P.extract_restart, P.EXTRACT_RESTART_SQL),
    (P.extract_activities_partitioned, P.EXTRACT_ACTIVITIES_PARTITIONED_SQL),
    (P.incremental_extract, P.INCREMENTAL_EXTRACT_SQL),
    (P.range_predicates, P.RANGE_PREDICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


def test_jobs_on_odd_rows(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(folder)
    for job, sql in CASES:
        assert_same(job(spark, folder), con, sql)
