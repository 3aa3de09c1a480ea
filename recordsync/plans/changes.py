"""Jobs over the account change feed: dedupe, validate, compact and sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordsync import workspace
from recordsync.operators import changes as C
from recordsync.operators.extract import IncrementalExtract
from recordsync.operators.history import versions
from recordsync.operators.linkage import match_by_name
from recordsync.sources.pages import account_snapshot
from recordsync.sources.tables import read_table


def dedupe_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of the at-least-once feed once, written as a table."""
    feed = C.dedupe(read_table(spark, folder, "account_changes"))
    return workspace.written(feed, workspace.run_dir(spark, "dedupe_change_feed") + "/changes")


def latest_change_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account id the latest change by event time, with the number of changes."""
    return C.latest_per_id(C.dedupe(read_table(spark, folder, "account_changes")))


def validate_changes_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Each change's validity and reasons; clean and quarantined changes written apart."""
    checked = C.reasons(C.dedupe(read_table(spark, folder, "account_changes")))
    out = workspace.run_dir(spark, "validate_changes_quarantine")
    written = workspace.written(checked, f"{out}/checked")
    written.where("is_valid").drop("reasons", "is_valid").write.parquet(f"{out}/clean")
    written.where("NOT is_valid").write.parquet(f"{out}/quarantine")
    return written.select("change_id", "id", "is_valid", "reasons")


def sync_latest_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with each id's latest valid change upserted; invalid changes quarantined."""
    accounts = read_table(spark, folder, "accounts")
    feed = read_table(spark, folder, "account_changes")
    C.check_new_ids(accounts, feed)
    target, quarantine = C.sync_upsert(accounts, feed)
    out = workspace.run_dir(spark, "sync_latest_changes_upsert")
    quarantine.write.parquet(f"{out}/quarantine")
    return workspace.written(target, f"{out}/accounts")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's versions with their periods of validity, from its valid changes."""
    checked = C.reasons(C.dedupe(read_table(spark, folder, "account_changes"))).where("is_valid")
    return workspace.written(versions(checked, C.SUPPLIED), workspace.run_dir(spark, "account_history") + "/versions").select(
        "id", "version_no", "name", "annual_revenue", "industry", "number_of_employees", "rating",
        "valid_from", "valid_to", "is_current",
    )


COPY_FIELDS = ["name", "industry", "annual_revenue", "number_of_employees", "created_date", "last_modified_date"]
COPY_WATERMARK = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def refresh_account_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The landed copy of accounts with all changes since its watermark, without deleted accounts.

    The changes replace whole records.  The new watermark is stored once the copy is written.
    """
    out = workspace.run_dir(spark, "refresh_account_copy")
    stored = account_snapshot(read_table(spark, folder, "query_pages"), [*COPY_FIELDS, "is_deleted"])
    changes, _ = IncrementalExtract(out, COPY_WATERMARK).run(
        read_table(spark, folder, "accounts"), "system_modstamp", ["id", *COPY_FIELDS, "is_deleted", "system_modstamp"],
        apply=lambda changed: workspace.written(C.refreshed(stored, changed.drop("system_modstamp")), f"{out}/accounts"),
    )
    return changes


_DEDUPED = "d AS (SELECT DISTINCT ON (change_id) * FROM account_changes)"

DEDUPE_CHANGE_FEED_SQL = f"WITH {_DEDUPED} SELECT * FROM d"

LATEST_CHANGE_PER_ACCOUNT_SQL = f"""
WITH {_DEDUPED},
l AS (SELECT id, arg_max({{'change_id': change_id, 'name': name, 'annual_revenue': annual_revenue, 'industry': industry,
                           'number_of_employees': number_of_employees, 'rating': rating, 'changed_at': changed_at,
                           'source_system': source_system}}, (changed_at, change_id)) AS r, count(*)::BIGINT AS change_count
      FROM d WHERE id IS NOT NULL GROUP BY id)
SELECT id, r.change_id, r.name, r.annual_revenue, r.industry, r.number_of_employees, r.rating, r.changed_at,
       r.source_system, change_count FROM l
"""

VALIDATE_CHANGES_QUARANTINE_SQL = f"""
WITH {_DEDUPED},
r AS (SELECT change_id, id, list_filter([CASE WHEN name IS NULL OR trim(name) = '' THEN 'Name is required' END,
                                         CASE WHEN annual_revenue < 0 THEN 'Revenue is negative' END], lambda x: x IS NOT NULL) AS reasons
      FROM d)
SELECT change_id, id, len(reasons) = 0 AS is_valid, reasons FROM r
"""

SYNC_LATEST_CHANGES_UPSERT_SQL = f"""
WITH {_DEDUPED},
v AS (SELECT * FROM d WHERE NOT (name IS NULL OR trim(name) = '') AND NOT coalesce(annual_revenue < 0, false)),
w AS (SELECT id, arg_max({{'name': name, 'annual_revenue': annual_revenue, 'industry': industry,
                           'number_of_employees': number_of_employees, 'rating': rating}}, (changed_at, change_id)) AS rec
      FROM v WHERE id IS NOT NULL GROUP BY id)
SELECT a.id, CASE WHEN w.id IS NOT NULL THEN w.rec.name ELSE a.name END AS name, a.parent_id, a.account_number,
       CASE WHEN w.id IS NOT NULL THEN w.rec.industry ELSE a.industry END AS industry,
       CASE WHEN w.id IS NOT NULL THEN w.rec.annual_revenue ELSE a.annual_revenue END AS annual_revenue,
       CASE WHEN w.id IS NOT NULL THEN w.rec.number_of_employees ELSE a.number_of_employees END AS number_of_employees,
       a.billing_country, CASE WHEN w.id IS NOT NULL THEN w.rec.rating ELSE a.rating END AS rating,
       a.owner_id, a.created_date, a.last_modified_date, a.system_modstamp, a.is_deleted, a.description
FROM accounts a LEFT JOIN w USING (id)
UNION ALL
SELECT w.id, w.rec.name, NULL, NULL, w.rec.industry, w.rec.annual_revenue, w.rec.number_of_employees, NULL, w.rec.rating,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM w WHERE w.id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT '001CHG' || lpad(change_id::VARCHAR, 12, '0'), name, NULL, NULL, industry, annual_revenue, number_of_employees, NULL,
       rating, NULL, NULL, NULL, NULL, NULL, NULL
FROM v WHERE id IS NULL
"""


def account_change_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts changed by several source systems with different names, to review before a sync."""
    return C.conflicts(read_table(spark, folder, "account_changes"))


ACCOUNT_CHANGE_CONFLICTS_SQL = f"""
WITH {_DEDUPED},
v AS (SELECT * FROM d WHERE id IS NOT NULL AND NOT (name IS NULL OR trim(name) = '') AND NOT coalesce(annual_revenue < 0, false)),
g AS (SELECT id, count(*)::BIGINT AS change_count, list_sort(list(DISTINCT source_system)) AS source_systems,
             count(DISTINCT name)::BIGINT AS distinct_names FROM v GROUP BY id)
SELECT * FROM g WHERE len(source_systems) >= 2 AND distinct_names >= 2
"""

ACCOUNT_HISTORY_SQL = f"""
WITH {_DEDUPED},
v AS (SELECT DISTINCT ON (id, changed_at) * FROM d
      WHERE id IS NOT NULL AND name IS NOT NULL AND trim(name) <> '' AND (annual_revenue IS NULL OR annual_revenue >= 0)
      ORDER BY id, changed_at, change_id DESC),
r AS (SELECT *, row(name, annual_revenue, industry, number_of_employees, rating) AS vals FROM v),
p AS (SELECT *, lag(vals) OVER w AS before, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY id ORDER BY changed_at)),
s AS (SELECT * FROM p WHERE n = 1 OR vals IS DISTINCT FROM before)
SELECT id, row_number() OVER w AS version_no, name, annual_revenue, industry, number_of_employees, rating,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY id ORDER BY changed_at)
"""


def match_changes_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """The account behind each valid change without an id, by nearly equal name and industry.

    Matched changes, with their account's id, and new ones are written as upsert input,
    ambiguous ones apart for review.
    """
    checked = C.reasons(C.dedupe(read_table(spark, folder, "account_changes").where("id IS NULL")))
    changes = checked.where("is_valid").drop("reasons", "is_valid")
    accounts = read_table(spark, folder, "accounts").where("NOT is_deleted")
    out = workspace.run_dir(spark, "match_changes_without_id")
    matches = workspace.written(match_by_name(changes, accounts, "change_id"), f"{out}/matches")
    linked = changes.drop("id").join(matches, "change_id").withColumnRenamed("account_id", "id")
    linked.where("status <> 'ambiguous'").select(changes.columns).write.parquet(f"{out}/upsert")
    linked.where("status = 'ambiguous'").select(*changes.columns, "candidate_count").write.parquet(f"{out}/review")
    return matches.select("change_id", "status", "account_id", "edits", "candidate_count")


MATCH_CHANGES_WITHOUT_ID_SQL = r"""
WITH c AS (SELECT DISTINCT ON (change_id) change_id, industry,
                  lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n
           FROM account_changes WHERE id IS NULL AND trim(coalesce(name, ''), E' \t\n\r') <> ''
           AND coalesce(annual_revenue, 0) >= 0),
a AS (SELECT id, industry, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n
      FROM accounts WHERE NOT is_deleted),
p AS (SELECT change_id, a.id, levenshtein(c.n, a.n) AS edits
      FROM c JOIN a ON abs(length(c.n) - length(a.n)) <= 1
       AND (left(c.n, length(a.n) // 2) = left(a.n, length(a.n) // 2)
            OR right(c.n, length(a.n) - length(a.n) // 2) = right(a.n, length(a.n) - length(a.n) // 2))
       AND coalesce(c.industry = a.industry, TRUE)),
b AS (SELECT change_id, id, edits, min(edits) OVER (PARTITION BY change_id) AS least FROM p WHERE edits <= 1),
f AS (SELECT change_id, count(*) AS k, min(id) AS id, min(edits) AS edits FROM b WHERE edits = least GROUP BY 1)
SELECT change_id, CASE WHEN k IS NULL THEN 'new' WHEN k = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN k = 1 THEN f.id END AS account_id, f.edits::INTEGER AS edits, coalesce(k, 0)::BIGINT AS candidate_count
FROM c LEFT JOIN f USING (change_id)
"""


FAULTY_SOURCE = "csv_import"


def undo_source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What takes back the changes of one faulty source system that now stand in accounts.

    Values to put back are written as update-load input, and accounts that only this source
    created as a list for approval, under the ids that the sync gave them; nothing is deleted.
    """
    accounts, feed = read_table(spark, folder, "accounts"), read_table(spark, folder, "account_changes")
    out = workspace.run_dir(spark, "undo_source_changes")
    undone = workspace.written(C.undo_source(accounts, feed, FAULTY_SOURCE), f"{out}/undone")
    undone.where("action = 'restore'").select("id", *C.SUPPLIED).write.parquet(f"{out}/update")
    surplus = undone.where("action = 'delete'").select("change_id", "id")
    surplus.where("id IS NOT NULL").unionByName(C.new_ids_for(surplus)).write.parquet(f"{out}/delete_for_approval")
    return undone


UNDO_SOURCE_CHANGES_SQL = f"""
WITH {_DEDUPED},
v AS (SELECT * FROM d WHERE NOT (name IS NULL OR trim(name) = '') AND NOT coalesce(annual_revenue < 0, false)),
now AS (SELECT DISTINCT ON (id) * FROM v WHERE id IS NOT NULL ORDER BY id, changed_at DESC, change_id DESC),
o AS (SELECT DISTINCT ON (id) * FROM v WHERE id IS NOT NULL AND source_system <> '{FAULTY_SOURCE}'
      ORDER BY id, changed_at DESC, change_id DESC)
SELECT now.change_id, now.id, CASE WHEN o.id IS NULL AND a.id IS NULL THEN 'delete' ELSE 'restore' END AS action,
       CASE WHEN o.id IS NULL THEN a.name ELSE o.name END AS name,
       CASE WHEN o.id IS NULL THEN a.annual_revenue ELSE o.annual_revenue END AS annual_revenue,
       CASE WHEN o.id IS NULL THEN a.industry ELSE o.industry END AS industry,
       CASE WHEN o.id IS NULL THEN a.number_of_employees ELSE o.number_of_employees END AS number_of_employees,
       CASE WHEN o.id IS NULL THEN a.rating ELSE o.rating END AS rating
FROM now LEFT JOIN o USING (id) LEFT JOIN accounts a ON a.id = now.id WHERE now.source_system = '{FAULTY_SOURCE}'
UNION ALL
SELECT change_id, NULL, 'delete', NULL, NULL, NULL, NULL, NULL FROM v WHERE id IS NULL AND source_system = '{FAULTY_SOURCE}'
"""
