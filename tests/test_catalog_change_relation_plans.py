"""Catalog, change-feed, relation and hierarchy jobs against their result SQL."""

from __future__ import annotations

import os

import pytest

from recordsync.plans import catalog as CA
from recordsync.plans import changes as CH
from recordsync.plans import relations as RE
from tests.oracle import assert_same, duck

CASES = [
    (CA.field_catalog, CA.FIELD_CATALOG_SQL),
    (CA.describe_spark_schema, CA.DESCRIBE_SPARK_SCHEMA_SQL),
    (CA.describe_drift, CA.DESCRIBE_DRIFT_SQL),
    (CA.field_profile, CA.FIELD_PROFILE_SQL),
    (CH.dedupe_change_feed, CH.DEDUPE_CHANGE_FEED_SQL),
    (CH.latest_change_per_account, CH.LATEST_CHANGE_PER_ACCOUNT_SQL),
    (CH.validate_changes_quarantine, CH.VALIDATE_CHANGES_QUARANTINE_SQL),
    (CH.sync_latest_changes_upsert, CH.SYNC_LATEST_CHANGES_UPSERT_SQL),
    (CH.account_change_conflicts, CH.ACCOUNT_CHANGE_CONFLICTS_SQL),
    (CH.undo_source_changes, CH.UNDO_SOURCE_CHANGES_SQL),
    (RE.orphan_contacts, RE.ORPHAN_CONTACTS_SQL),
    (RE.contact_duplicate_emails, RE.CONTACT_DUPLICATE_EMAILS_SQL),
    (RE.activity_rollup, RE.ACTIVITY_ROLLUP_SQL),
    (RE.resolve_polymorphic_what, RE.RESOLVE_POLYMORPHIC_WHAT_SQL),
    (RE.denormalized_contact_export, RE.DENORMALIZED_CONTACT_EXPORT_SQL),
    (RE.account_hierarchy_roots, RE.ACCOUNT_HIERARCHY_ROOTS_SQL),
    (RE.hierarchy_revenue_rollup, RE.HIERARCHY_REVENUE_ROLLUP_SQL),
    (RE.snapshot_diff_accounts, RE.SNAPSHOT_DIFF_ACCOUNTS_SQL),
    (RE.contact_load_gate, RE.CONTACT_LOAD_GATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)
