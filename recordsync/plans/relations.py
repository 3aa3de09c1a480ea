"""Relationship, referential and hierarchy jobs across accounts, contacts and activities."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.operators import hierarchy as H
from recordsync.operators import identity as ID
from recordsync.operators import masking as MK
from recordsync.operators import merge as MG
from recordsync.operators import relations as RL
from recordsync.operators import waves as W
from recordsync.sources import pages as PG
from recordsync.sources.tables import read_table


def orphan_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts whose parent account is missing or deleted."""
    return RL.orphan_children(read_table(spark, folder, "contacts"), read_table(spark, folder, "accounts"), "account_id")


def contact_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by several contacts once case and outer spaces are ignored."""
    return RL.duplicate_emails(read_table(spark, folder, "contacts"))


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Live activity count and last activity date per account, written as update input."""
    rollup = RL.activity_rollup(read_table(spark, folder, "accounts"), read_table(spark, folder, "activities"))
    out = workspace.run_dir(spark, "activity_rollup") + "/rollup"
    rollup.write.mode("errorifexists").parquet(out)
    return spark.read.schema(rollup.schema).parquet(out)


def resolve_polymorphic_what(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity's related object type by key prefix, and the related record's name."""
    named = {
        "Account": read_table(spark, folder, "accounts").select("id", "name"),
        "Opportunity": read_table(spark, folder, "opportunities").select("id", "name"),
    }
    return RL.resolve_polymorphic(read_table(spark, folder, "activities"), read_table(spark, folder, "object_describes"), named)


def denormalized_contact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with their parent account's name and industry, written as Parquet."""
    contacts = read_table(spark, folder, "contacts").select("id", "first_name", "last_name", "email", "account_id")
    out_df = RL.attach_parent(contacts, read_table(spark, folder, "accounts"), "account_id",
                              {"name": "account_name", "industry": "account_industry"})
    out_df = out_df.select("id", "first_name", "last_name", "email", "account_id", "account_name", "account_industry")
    out = workspace.run_dir(spark, "denormalized_contact_export") + "/contacts"
    out_df.write.mode("errorifexists").parquet(out)
    return spark.read.schema(out_df.schema).parquet(out)


DIFF_FIELDS = ["name", "industry", "annual_revenue", "number_of_employees", "is_deleted"]


def snapshot_diff_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """New, removed, changed and unchanged accounts between the landed snapshot and now."""
    snap = PG.account_snapshot(read_table(spark, folder, "query_pages"), DIFF_FIELDS)
    return RL.snapshot_diff(snap, read_table(spark, folder, "accounts"), DIFF_FIELDS)


def account_hierarchy_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's ultimate parent and depth, with parent cycles flagged."""
    return H.walk_to_roots(read_table(spark, folder, "accounts").select("id", "parent_id"))


def hierarchy_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's subtree size and annual revenue over itself and all descendants."""
    accounts = read_table(spark, folder, "accounts").select("id", "parent_id", "annual_revenue")
    walk = H.walk_to_roots(accounts)
    return H.subtree_totals(accounts, walk, "annual_revenue", total_name="subtree_revenue")


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per live account with its contacts, business and activities, written for sales reports."""
    objects = [read_table(spark, folder, t) for t in ("accounts", "contacts", "opportunities", "activities")]
    return workspace.written(RL.account_overview(*objects), workspace.run_dir(spark, "account_overview") + "/overview")


def merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """References moved from merged accounts to the ones that remain, written as update input.

    The accounts that remain are written too.
    """
    accounts = read_table(spark, folder, "accounts")
    out = workspace.run_dir(spark, "merge_duplicate_accounts")
    merged = workspace.written(MG.merged_away(accounts), f"{out}/merged")
    workspace.written(MG.without_merged(accounts, merged), f"{out}/accounts")
    children = {
        "Contact": (read_table(spark, folder, "contacts"), "account_id"),
        "Opportunity": (read_table(spark, folder, "opportunities"), "account_id"),
        "Task": (read_table(spark, folder, "activities"), "what_id"),
    }
    return workspace.written(MG.moved_references(accounts, merged, children), f"{out}/references")


ORPHAN_CONTACTS_SQL = """
SELECT c.id, c.account_id, CASE WHEN a.id IS NULL THEN 'missing' ELSE 'deleted' END AS reason
FROM contacts c LEFT JOIN accounts a ON c.account_id = a.id
WHERE c.account_id IS NOT NULL AND (a.id IS NULL OR a.is_deleted)
"""

CONTACT_DUPLICATE_EMAILS_SQL = """
WITH n AS (SELECT id, lower(trim(email)) AS email FROM contacts)
SELECT email, count(*)::BIGINT AS contact_count, list_sort(list(id)) AS contact_ids
FROM n WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
"""

ACTIVITY_ROLLUP_SQL = """
WITH x AS (SELECT what_id, count(*) AS n, max(activity_date) AS last FROM activities
           WHERE NOT is_deleted AND what_id IS NOT NULL GROUP BY what_id)
SELECT a.id, coalesce(x.n, 0)::BIGINT AS activity_count, x.last AS last_activity_date
FROM accounts a LEFT JOIN x ON a.id = x.what_id
"""

RESOLVE_POLYMORPHIC_WHAT_SQL = """
WITH p AS (SELECT key_prefix, min(object_name) AS what_object FROM object_describes GROUP BY key_prefix),
n AS (SELECT id, 'Account' AS obj, name FROM accounts UNION ALL SELECT id, 'Opportunity', name FROM opportunities)
SELECT t.id, t.what_id, p.what_object, n.name AS what_name
FROM activities t LEFT JOIN p ON substr(t.what_id, 1, 3) = p.key_prefix
LEFT JOIN n ON n.id = t.what_id AND n.obj = p.what_object
WHERE t.what_id IS NOT NULL
"""

DENORMALIZED_CONTACT_EXPORT_SQL = """
SELECT c.id, c.first_name, c.last_name, c.email, c.account_id, a.name AS account_name, a.industry AS account_industry
FROM contacts c LEFT JOIN accounts a ON c.account_id = a.id
"""

ACCOUNT_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE
n AS (SELECT a.id, CASE WHEN p.id IS NOT NULL THEN a.parent_id END AS parent FROM accounts a LEFT JOIN accounts p ON a.parent_id = p.id),
w(start, cur, d) AS (
  SELECT id, id, 0 FROM n
  UNION ALL
  SELECT w.start, n.parent, w.d + 1 FROM w JOIN n ON w.cur = n.id
  WHERE n.parent IS NOT NULL AND w.d <= (SELECT count(*) FROM n))
SELECT n.id,
       CASE WHEN r.d <= (SELECT count(*) FROM n) THEN r.cur END AS root_id,
       CASE WHEN r.d <= (SELECT count(*) FROM n) THEN r.d END::BIGINT AS depth,
       NOT coalesce(r.d <= (SELECT count(*) FROM n), false) AS is_cyclic
FROM n LEFT JOIN (SELECT start, arg_max(cur, d) AS cur, max(d) AS d FROM w GROUP BY start) r ON r.start = n.id
"""

HIERARCHY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE
n AS (SELECT a.id, a.annual_revenue, CASE WHEN p.id IS NOT NULL THEN a.parent_id END AS parent
      FROM accounts a LEFT JOIN accounts p ON a.parent_id = p.id),
w(start, cur, d) AS (
  SELECT id, id, 0 FROM n
  UNION ALL
  SELECT w.start, n.parent, w.d + 1 FROM w JOIN n ON w.cur = n.id
  WHERE n.parent IS NOT NULL AND w.d <= (SELECT count(*) FROM n)),
cyc AS (SELECT start FROM w GROUP BY start HAVING max(d) > (SELECT count(*) FROM n)),
t AS (SELECT w.cur AS id, count(*) AS s, sum(coalesce(n.annual_revenue, 0)) AS v
      FROM w JOIN n ON n.id = w.start WHERE w.start NOT IN (SELECT start FROM cyc) GROUP BY w.cur)
SELECT n.id, CASE WHEN n.id IN (SELECT start FROM cyc) THEN NULL ELSE t.s END::BIGINT AS subtree_size,
       CASE WHEN n.id IN (SELECT start FROM cyc) THEN NULL ELSE t.v END::DECIMAL(38,2) AS subtree_revenue
FROM n LEFT JOIN t USING (id)
"""

SNAPSHOT_DIFF_ACCOUNTS_SQL = """
WITH RECURSIVE
p AS (SELECT DISTINCT ON (page_id) page_id, fetched_at, body FROM query_pages WHERE object_name = 'Account'),
ok AS (SELECT * FROM p WHERE json_valid(body) AND json_type(body, '$.records') = 'ARRAY'),
idx AS (SELECT page_id, fetched_at, body, unnest(range(json_array_length(body, '$.records')::BIGINT)) AS i FROM ok),
r AS (SELECT page_id, fetched_at, i AS record_index, json_extract(body, '$.records[' || i || ']') AS rec FROM idx),
d AS (SELECT page_id, fetched_at, record_index, json_extract_string(rec, '$.Id') AS id,
             json_extract_string(rec, '$.Name') AS name, json_extract_string(rec, '$.Industry') AS industry,
             (CASE WHEN json_type(rec, '$.AnnualRevenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(rec, '$.AnnualRevenue')
                   WHEN json_type(rec, '$.AnnualRevenue') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(rec, '$.AnnualRevenue')), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                   THEN trim(json_extract_string(rec, '$.AnnualRevenue')) END)::DECIMAL(18,2) AS annual_revenue,
             CASE WHEN json_type(rec, '$.NumberOfEmployees') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(rec, '$.NumberOfEmployees')::BIGINT END AS number_of_employees,
             CASE WHEN json_type(rec, '$.IsDeleted') = 'BOOLEAN' THEN json_extract(rec, '$.IsDeleted')::BOOLEAN END AS is_deleted
      FROM r),
s AS (SELECT id, arg_max({'name': name, 'industry': industry, 'annual_revenue': annual_revenue,
                          'number_of_employees': number_of_employees, 'is_deleted': is_deleted},
                         (fetched_at, page_id, record_index)) AS v
      FROM d WHERE id IS NOT NULL GROUP BY id),
j AS (SELECT coalesce(s.id, a.id) AS id, s.id IS NOT NULL AS in_s, a.id IS NOT NULL AS in_c,
             list_filter(['name', 'industry', 'annual_revenue', 'number_of_employees', 'is_deleted'], lambda f:
               CASE f WHEN 'name' THEN s.v.name IS DISTINCT FROM a.name
                      WHEN 'industry' THEN s.v.industry IS DISTINCT FROM a.industry
                      WHEN 'annual_revenue' THEN s.v.annual_revenue IS DISTINCT FROM a.annual_revenue
                      WHEN 'number_of_employees' THEN s.v.number_of_employees IS DISTINCT FROM a.number_of_employees
                      ELSE s.v.is_deleted IS DISTINCT FROM a.is_deleted END) AS diffs
      FROM s FULL JOIN accounts a ON s.id = a.id)
SELECT id, CASE WHEN NOT in_s THEN 'new' WHEN NOT in_c THEN 'removed' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN in_s AND in_c AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_fields
FROM j
"""


def contact_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts split into loadable ones and ones held back because their parent
    account is missing or deleted; both sets are written as load input."""
    contacts = read_table(spark, folder, "contacts").select("id", "account_id", "first_name", "last_name", "email")
    gated = RL.load_gate(contacts, read_table(spark, folder, "accounts"), "account_id")
    out = workspace.run_dir(spark, "contact_load_gate")
    gated.write.mode("errorifexists").parquet(f"{out}/gated")
    written = spark.read.schema(gated.schema).parquet(f"{out}/gated")
    written.where("status = 'loadable'").drop("status").write.parquet(f"{out}/loadable")
    written.where("status <> 'loadable'").write.parquet(f"{out}/held")
    return written


CONTACT_LOAD_GATE_SQL = """
SELECT c.id, c.account_id, c.first_name, c.last_name, c.email,
       CASE WHEN c.account_id IS NULL THEN 'loadable' WHEN a.id IS NULL THEN 'missing_parent'
            WHEN a.is_deleted THEN 'deleted_parent' ELSE 'loadable' END AS status
FROM contacts c LEFT JOIN accounts a ON c.account_id = a.id
"""

ACCOUNT_OVERVIEW_SQL = """
WITH o AS (SELECT account_id, count(*) FILTER (WHERE NOT is_closed) AS open_count,
                  sum(amount) FILTER (WHERE NOT is_closed) AS open_amount,
                  count(*) FILTER (WHERE is_won) AS won_count, sum(amount) FILTER (WHERE is_won) AS won_amount
           FROM opportunities GROUP BY account_id),
c AS (SELECT account_id, count(*) AS n FROM contacts WHERE NOT is_deleted GROUP BY account_id),
t AS (SELECT coalesce(a.id, p.account_id) AS account_id, count(*) AS n, max(t.created_date) AS last
      FROM activities t LEFT JOIN accounts a ON t.what_id = a.id LEFT JOIN opportunities p ON t.what_id = p.id
      WHERE NOT t.is_deleted GROUP BY ALL)
SELECT a.id, a.name, coalesce(c.n, 0) AS contact_count, coalesce(o.open_count, 0) AS open_count,
       coalesce(o.open_amount, 0) AS open_amount, coalesce(o.won_count, 0) AS won_count,
       coalesce(o.won_amount, 0) AS won_amount, coalesce(t.n, 0) AS activity_count, t.last AS last_activity_at
FROM accounts a LEFT JOIN c ON a.id = c.account_id LEFT JOIN o ON a.id = o.account_id LEFT JOIN t ON a.id = t.account_id
WHERE NOT a.is_deleted
"""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (SELECT id, first_value(id) OVER (PARTITION BY account_number ORDER BY created_date, encode(id)) AS keeper
           FROM accounts WHERE NOT is_deleted AND trim(account_number) <> ''),
m AS (SELECT id AS old_id, keeper FROM k WHERE id <> keeper),
r AS (SELECT 'Account' AS object_name, id, parent_id AS old_id FROM accounts WHERE id NOT IN (SELECT old_id FROM m)
      UNION ALL SELECT 'Contact', id, account_id FROM contacts
      UNION ALL SELECT 'Opportunity', id, account_id FROM opportunities
      UNION ALL SELECT 'Task', id, what_id FROM activities)
SELECT object_name, id, old_id AS old_account_id, nullif(keeper, id) AS new_account_id FROM r JOIN m USING (old_id)
"""


def contact_load_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Live contacts in batches of 200 and waves of batches that share no parent account, written as load input."""
    contacts = read_table(spark, folder, "contacts").where(~F.col("is_deleted")).select("id", "account_id")
    planned = W.with_load_waves(contacts, "account_id", batch_size=200)
    return workspace.written(planned, workspace.run_dir(spark, "contact_load_waves") + "/plan")


def contact_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Live contacts grouped by the person they stand for, written as a table before duplicates are merged."""
    contacts = read_table(spark, folder, "contacts").where(~F.col("is_deleted"))
    return workspace.written(ID.identity_groups(contacts), workspace.run_dir(spark, "contact_identity_groups") + "/groups")


def mask_contacts_for_test_org(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """All contacts without personal data, as a copy for a test org.

    Pass the same ``secret`` to get the same replacements again; without one, each run
    draws its own and forgets it.
    """
    contacts = read_table(spark, folder, "contacts").select(
        "id", "account_id", "first_name", "last_name", "email", "phone", "birthdate", "owner_id", "created_date", "is_deleted"
    )
    masked = MK.mask_contacts(contacts, secret or secrets.token_hex(32))
    return workspace.written(masked, workspace.run_dir(spark, "mask_contacts_for_test_org") + "/contacts")
