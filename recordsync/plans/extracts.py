"""Extract and range jobs over the account, opportunity and activity objects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync import workspace
from recordsync.operators import extract as X
from recordsync.operators import ranges as R
from recordsync.operators.files import deliver_files, delivered_records
from recordsync.operators.growing import GrowingRanges
from recordsync.operators.raw_ranges import declared_range_plan
from recordsync.sources.describes import declared_schema, field_catalog
from recordsync.sources.pages import decode_accounts, page_records
from recordsync.sources.tables import read_table

ACCOUNT_FIELDS = ["id", "name", "industry", "annual_revenue", "created_date", "is_deleted"]
HOT_ACCOUNTS = "rating = 'Hot'"


def _account_schema(spark: SparkSession, folder: str):
    return declared_schema(read_table(spark, folder, "object_describes"), "Account", ACCOUNT_FIELDS)


def open_opportunity_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Open opportunities cut into ten created_date ranges, with bounds and row counts."""
    opps = read_table(spark, folder, "opportunities").where(~F.col("is_closed"))
    plan = R.plan_ranges(opps, "created_date", 10)
    return R.range_table(opps, plan)


OPEN_OPPORTUNITY_RANGE_COUNTS_SQL = """
WITH src AS (SELECT created_date FROM opportunities WHERE NOT is_closed),
b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM src),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us
      FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL),
lab AS (SELECT (SELECT count(*) FROM e WHERE e.us <= epoch_us(s.created_date)) AS range_id FROM src s),
ids AS (SELECT i AS range_id FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE 10 END) t(i))
SELECT ids.range_id::INTEGER AS range_id,
       to_timestamp((SELECT us FROM e WHERE e.i = ids.range_id) // 1000000) AS range_start,
       to_timestamp((SELECT us FROM e WHERE e.i = ids.range_id + 1) // 1000000) AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.range_id)::BIGINT AS row_count
FROM ids ORDER BY 1
"""


def _time_range_sql(table: str, field: str, n: int, where: str = "TRUE") -> str:
    return f"""
WITH src AS (SELECT {field} AS v FROM {table} WHERE {where}),
b AS (SELECT epoch_us(min(v)) AS lo, epoch_us(max(v)) AS hi FROM src),
e AS (SELECT i, (lo + (hi - lo) * i // {n}) - (lo + (hi - lo) * i // {n}) % 1000000 AS us
      FROM b, range(1, {n}) t(i) WHERE lo IS NOT NULL),
lab AS (SELECT CASE WHEN v IS NULL THEN 0 ELSE (SELECT count(*) FROM e WHERE e.us <= epoch_us(s.v)) END AS range_id FROM src s),
ids AS (SELECT i AS range_id FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE {n} END) t(i))
SELECT ids.range_id::INTEGER AS range_id,
       to_timestamp((SELECT us FROM e WHERE e.i = ids.range_id) // 1000000) AS range_start,
       to_timestamp((SELECT us FROM e WHERE e.i = ids.range_id + 1) // 1000000) AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.range_id)::BIGINT AS row_count
FROM ids ORDER BY 1
"""


def ranges_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width ranges of account created_date with open ends and row counts."""
    accounts = read_table(spark, folder, "accounts")
    return R.range_table(accounts, R.plan_ranges(accounts, "created_date", 10))


RANGES_TIME_SQL = _time_range_sql("accounts", "created_date", 10)


def ranges_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width ranges of account annual revenue, read as a double."""
    accounts = read_table(spark, folder, "accounts").select(F.col("annual_revenue").cast("double").alias("annual_revenue"))
    return R.range_table(accounts, R.plan_ranges(accounts, "annual_revenue", 10, kind="number"))


RANGES_NUMERIC_SQL = """
WITH src AS (SELECT annual_revenue::DOUBLE AS v FROM accounts),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM src),
e AS (SELECT i, lo + ((hi - lo) / 10) * i AS x FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL),
lab AS (SELECT CASE WHEN v IS NULL THEN 0 ELSE (SELECT count(*) FROM e WHERE e.x <= s.v) END AS range_id FROM src s),
ids AS (SELECT i AS range_id FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE 10 END) t(i))
SELECT ids.range_id::INTEGER AS range_id,
       (SELECT x FROM e WHERE e.i = ids.range_id) AS range_start,
       (SELECT x FROM e WHERE e.i = ids.range_id + 1) AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.range_id)::BIGINT AS row_count
FROM ids ORDER BY 1
"""


def ranges_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """The alphabetic rule on account names: thirteen ranges for n = 10, losing no rows."""
    accounts = read_table(spark, folder, "accounts").select("name")
    return R.range_table(accounts, R.plan_ranges(accounts, "name", 10, kind="string"))


RANGES_ALPHA_SQL = """
WITH e AS (SELECT i AS k, chr((65 + 2 * i)::INTEGER) AS x FROM range(1, 13) t(i)),
lab AS (SELECT CASE WHEN name IS NULL THEN 0
                    ELSE (SELECT count(*) FROM e WHERE encode(e.x) <= encode(a.name)) END AS range_id FROM accounts a)
SELECT ids.i::INTEGER AS range_id,
       (SELECT x FROM e WHERE e.k = ids.i) AS range_start,
       (SELECT x FROM e WHERE e.k = ids.i + 1) AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.i)::BIGINT AS row_count
FROM range(0, 13) ids(i) ORDER BY 1
"""


def ranges_date(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve equal-width ranges of activity dates counted in days."""
    acts = read_table(spark, folder, "activities").select("activity_date")
    return R.range_table(acts, R.plan_ranges(acts, "activity_date", 12))


RANGES_DATE_SQL = """
WITH src AS (SELECT activity_date AS v FROM activities),
b AS (SELECT min(v) - DATE '1970-01-01' AS lo, max(v) - DATE '1970-01-01' AS hi FROM src),
e AS (SELECT i, lo + (hi - lo) * i // 12 AS d FROM b, range(1, 12) t(i) WHERE lo IS NOT NULL),
lab AS (SELECT CASE WHEN v IS NULL THEN 0 ELSE (SELECT count(*) FROM e WHERE e.d <= s.v - DATE '1970-01-01') END AS range_id FROM src s),
ids AS (SELECT i AS range_id FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE 12 END) t(i))
SELECT ids.range_id::INTEGER AS range_id,
       DATE '1970-01-01' + (SELECT d FROM e WHERE e.i = ids.range_id)::INTEGER AS range_start,
       DATE '1970-01-01' + (SELECT d FROM e WHERE e.i = ids.range_id + 1)::INTEGER AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.range_id)::BIGINT AS row_count
FROM ids ORDER BY 1
"""


def ranges_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width ranges of the UTC time of day at which activities were created."""
    # A time of day has no zone: counted from midnight UTC, it is written without one.
    since_midnight = F.pmod(F.unix_micros("created_date"), F.lit(86_400_000_000))
    time = F.date_format(F.timestamp_add("MICROSECOND", since_midnight, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")), "HH:mm:ss.SSS")
    times = read_table(spark, folder, "activities").select(time.alias("created_time"))
    return R.range_table(times, R.plan_ranges(times, "created_time", 10, kind=R.kind_for_type("time")))


RANGES_TIME_OF_DAY_SQL = """
WITH s AS (SELECT CASE WHEN created_date IS NULL THEN NULL ELSE (epoch_us(created_date) // 1000000) % 86400 END AS v FROM activities),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM s),
e AS (SELECT i, lo + (hi - lo) * i // 10 AS x FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL),
lab AS (SELECT (SELECT count(*) FROM e WHERE e.x <= s.v) AS range_id FROM s),
ids AS (SELECT i AS range_id FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE 10 END) t(i))
SELECT ids.range_id::INTEGER AS range_id,
       (SELECT strftime(make_timestamp(x * 1000000), '%H:%M:%S.000') FROM e WHERE e.i = ids.range_id) AS range_start,
       (SELECT strftime(make_timestamp(x * 1000000), '%H:%M:%S.000') FROM e WHERE e.i = ids.range_id + 1) AS range_end,
       (SELECT count(*) FROM lab WHERE lab.range_id = ids.range_id)::BIGINT AS row_count
FROM ids
"""


def catalog_range_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of every declared field of the landed records, written as a table."""
    records = page_records(read_table(spark, folder, "query_pages"))
    plan = declared_range_plan(records, field_catalog(read_table(spark, folder, "object_describes")), 10)
    return workspace.written(plan, workspace.run_dir(spark, "catalog_range_plan") + "/plan")


def range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts in range 3 of ten created_date ranges; nulls never qualify."""
    accounts = read_table(spark, folder, "accounts")
    plan = R.plan_ranges(accounts, "created_date", 10)
    return accounts.where(R.range_filter(plan, 3)).select("id", "name", "created_date")


RANGE_FILTER_SQL = """
WITH b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM accounts),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i))
SELECT id, name, created_date FROM accounts
WHERE epoch_us(created_date) >= (SELECT us FROM e WHERE i = 3)
  AND epoch_us(created_date) < (SELECT us FROM e WHERE i = 4)
"""


def range_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How uneven equal-width time ranges and alphabetic id ranges are on activities."""
    acts = read_table(spark, folder, "activities").select("created_date", "what_id")
    time_plan = R.plan_ranges(acts, "created_date", 10)
    alpha_plan = R.plan_ranges(acts, "what_id", 10, kind="string")
    labelled = acts.select(
        R.range_id(F.col("created_date"), time_plan).alias("t"),
        R.range_id(F.col("what_id"), alpha_plan).alias("a"),
    )
    # One scan counts both rules: the two labels are exploded into (field, range_id).
    pairs = labelled.select(
        F.explode(F.array(
            F.struct(F.lit("created_date").alias("field"), F.col("t").alias("range_id")),
            F.struct(F.lit("what_id").alias("field"), F.col("a").alias("range_id")),
        )).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("field", "range_id").agg(F.count(F.lit(1)).alias("row_count"))
    all_ids = spark.createDataFrame(
        [("created_date", k) for k in range(time_plan.num_ranges)] + [("what_id", k) for k in range(alpha_plan.num_ranges)],
        "field string, range_id int",
    )
    total = F.sum("row_count").over(Window.partitionBy("field"))
    return (
        all_ids.join(F.broadcast(counts), ["field", "range_id"], "left")
        .select("field", "range_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .withColumn("share", F.coalesce(F.try_divide("row_count", total), F.lit(0.0)))
    )


RANGE_SKEW_REPORT_SQL = """
WITH b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM activities),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL),
a AS (SELECT i AS k, chr((65 + 2 * i)::INTEGER) AS x FROM range(1, 13) t(i)),
lab AS (SELECT CASE WHEN created_date IS NULL THEN 0 ELSE (SELECT count(*) FROM e WHERE e.us <= epoch_us(s.created_date)) END AS t,
               CASE WHEN what_id IS NULL THEN 0 ELSE (SELECT count(*) FROM a WHERE encode(a.x) <= encode(s.what_id)) END AS w
        FROM activities s),
ids AS (SELECT 'created_date' AS field, i AS range_id FROM range(0, 10) t(i)
        UNION ALL SELECT 'what_id', i FROM range(0, 13) t(i)),
c AS (SELECT 'created_date' AS field, t AS range_id, count(*) AS n FROM lab GROUP BY 2
      UNION ALL SELECT 'what_id', w, count(*) FROM lab GROUP BY 2)
SELECT ids.field, ids.range_id::INTEGER AS range_id, coalesce(c.n, 0)::BIGINT AS row_count,
       coalesce(c.n, 0) / (SELECT count(*) FROM activities) AS share
FROM ids LEFT JOIN c USING (field, range_id)
"""


def balanced_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen ranges of activities of nearly equal row count, from approximate quantiles."""
    acts = read_table(spark, folder, "activities").select("created_date")
    return R.range_table(acts, R.balanced_plan(acts, "created_date", 16))


def field_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest non-null created_date, annual_revenue, number_of_employees and name."""
    accounts = read_table(spark, folder, "accounts")
    cols = ["created_date", "annual_revenue", "number_of_employees", "name"]
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return accounts.agg(*aggs)


FIELD_BOUNDS_SQL = """
SELECT min(created_date) AS min_created_date, max(created_date) AS max_created_date,
       min(annual_revenue) AS min_annual_revenue, max(annual_revenue) AS max_annual_revenue,
       min(number_of_employees) AS min_number_of_employees, max(number_of_employees) AS max_number_of_employees,
       (SELECT name FROM accounts WHERE name IS NOT NULL ORDER BY encode(name) LIMIT 1) AS min_name,
       (SELECT name FROM accounts WHERE name IS NOT NULL ORDER BY encode(name) DESC LIMIT 1) AS max_name
FROM accounts
"""


def extract_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Hot accounts with six declared fields, deleted rows included, written as Parquet."""
    accounts = read_table(spark, folder, "accounts")
    schema = _account_schema(spark, folder)
    rows = X.extract(accounts, ACCOUNT_FIELDS, HOT_ACCOUNTS, schema)
    out = workspace.run_dir(spark, "extract_accounts")
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


EXTRACT_ACCOUNTS_SQL = """
SELECT id, name, industry, annual_revenue, created_date, is_deleted FROM accounts WHERE rating = 'Hot'
"""


def scan_empty(spark: SparkSession, folder: str) -> DataFrame:
    """An extract matching nothing keeps its three selected columns and types."""
    accounts = read_table(spark, folder, "accounts")
    return X.extract(accounts, ["id", "annual_revenue", "created_date"], F.col("id").isNull())


SCAN_EMPTY_SQL = "SELECT id, annual_revenue, created_date FROM accounts WHERE id IS NULL"


def _hot_partitioned(spark: SparkSession, folder: str):
    accounts = read_table(spark, folder, "accounts")
    schema = _account_schema(spark, folder)
    return X.extract_partitioned(accounts, "created_date", 10, ACCOUNT_FIELDS, HOT_ACCOUNTS, schema)


def extract_accounts_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Hot accounts in ten created_date ranges; bounds after the filter; no row lost."""
    labelled, _ = _hot_partitioned(spark, folder)
    return labelled


EXTRACT_ACCOUNTS_PARTITIONED_SQL = """
WITH src AS (SELECT id, name, industry, annual_revenue, created_date, is_deleted FROM accounts WHERE rating = 'Hot'),
b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM src),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL)
SELECT s.*, (CASE WHEN created_date IS NULL THEN 0
                 ELSE (SELECT count(*) FROM e WHERE e.us <= epoch_us(s.created_date)) END)::INTEGER AS range_id
FROM src s
"""


def export_accounts_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The partitioned hot-account extract written as Parquet by range and read back."""
    labelled, _ = _hot_partitioned(spark, folder)
    return X.export_parquet(labelled, workspace.run_dir(spark, "export_accounts_parquet") + "/accounts")


EXPORT_ACCOUNTS_PARQUET_SQL = EXTRACT_ACCOUNTS_PARTITIONED_SQL


def extract_restart(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The partitioned hot-account extract written range by range, resumable after a stop."""
    accounts = read_table(spark, folder, "accounts")
    schema = _account_schema(spark, folder)
    job = X.RestartableExtract(workspace.run_dir(spark, "extract_restart", run_id))
    return job.run(accounts, "created_date", 10, ACCOUNT_FIELDS, HOT_ACCOUNTS, schema)


EXTRACT_RESTART_SQL = EXTRACT_ACCOUNTS_PARTITIONED_SQL


def extract_activities_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Live activities in ten created_date ranges, late rows in their own range."""
    acts = read_table(spark, folder, "activities")
    labelled, _ = X.extract_partitioned(
        acts, "created_date", 10, ["id", "what_id", "who_id", "created_date"], ~F.col("is_deleted")
    )
    return labelled


EXTRACT_ACTIVITIES_PARTITIONED_SQL = """
WITH src AS (SELECT id, what_id, who_id, created_date FROM activities WHERE NOT is_deleted),
b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM src),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL)
SELECT s.*, (CASE WHEN created_date IS NULL THEN 0
                 ELSE (SELECT count(*) FROM e WHERE e.us <= epoch_us(s.created_date)) END)::INTEGER AS range_id
FROM src s
"""

INCREMENTAL_WATERMARK = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def incremental_extract(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Accounts changed after the stored watermark, deletions included."""
    accounts = read_table(spark, folder, "accounts")
    job = X.IncrementalExtract(workspace.run_dir(spark, "incremental_extract", run_id), INCREMENTAL_WATERMARK)
    rows, _ = job.run(accounts, "system_modstamp", ["id", "name", "is_deleted", "last_modified_date", "system_modstamp"])
    return rows


INCREMENTAL_EXTRACT_SQL = """
SELECT id, name, is_deleted, last_modified_date, system_modstamp FROM accounts
WHERE system_modstamp > TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""


def range_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """The filter text of each of ten created_date ranges of accounts, as sent to a
    remote source (field named as the service spells it), with the range bounds."""
    accounts = read_table(spark, folder, "accounts").select("created_date")
    plan = R.plan_ranges(accounts, "created_date", 10)
    texts = spark.createDataFrame(
        [(k, R.predicate_text(plan, k, "CreatedDate")) for k in range(plan.num_ranges)], "range_id int, predicate string"
    )
    return R.edges_frame(spark, plan).join(texts, "range_id").orderBy("range_id")


RANGE_PREDICATES_SQL = """
WITH b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM accounts),
e AS (SELECT i, (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i) WHERE lo IS NOT NULL),
x AS (SELECT ids.i AS range_id,
             to_timestamp((SELECT us FROM e WHERE e.i = ids.i) // 1000000) AS range_start,
             to_timestamp((SELECT us FROM e WHERE e.i = ids.i + 1) // 1000000) AS range_end
      FROM range(0, CASE WHEN (SELECT count(*) FROM e) = 0 THEN 1 ELSE 10 END) ids(i))
SELECT range_id::INTEGER AS range_id, range_start, range_end,
       CASE WHEN range_start IS NULL AND range_end IS NULL THEN ''
            WHEN range_start IS NULL THEN '(CreatedDate < ' || strftime(range_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z OR CreatedDate = null)'
            WHEN range_end IS NULL THEN '(CreatedDate >= ' || strftime(range_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z)'
            ELSE '(CreatedDate >= ' || strftime(range_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z AND CreatedDate < '
                 || strftime(range_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z)' END AS predicate
FROM x
"""


def extract_activities_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Live activities labelled with ten created_date ranges of nearly equal row
    count (edges from approximate quantiles of the filtered rows), so that a hot
    period or late arrivals do not make one range much larger than the others."""
    acts = read_table(spark, folder, "activities")
    live = X.extract(acts, None, ~F.col("is_deleted"))
    plan = R.balanced_plan(live, "created_date", 10)
    labelled, _ = X.extract_partitioned(acts, "created_date", 10, ["id", "what_id", "who_id", "created_date"],
                                        ~F.col("is_deleted"), plan=plan)
    return labelled


def growing_extract_ranges(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Sixteen balanced created_date ranges of activities as of the end of every month, from stored sketches."""
    kept = GrowingRanges(spark, workspace.run_dir(spark, "growing_extract_ranges", run_id), "created_date")
    kept.add(read_table(spark, folder, "activities"))
    return kept.ranges(16).withColumnRenamed("period", "run_month")


SLICE_COLUMNS = [
    "slice", "page_id", "record_index", "id", "name", "parent_id", "account_number", "industry", "annual_revenue",
    "number_of_employees", "billing_country", "rating", "owner_id", "created_date", "last_modified_date", "system_modstamp",
    "is_deleted", "description", "owner_name", "legacy_code",
]


def unite_account_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts as landed in query pages and as extracted now, in one table with all fields of both."""
    landed = decode_accounts(page_records(read_table(spark, folder, "query_pages"), "Account"))
    current = read_table(spark, folder, "accounts")
    slices = [df.withColumn("slice", F.lit(name)) for name, df in (("landed", landed), ("current", current))]
    return X.union_slices(slices).select(SLICE_COLUMNS)


def deliver_upload_files(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Live accounts and contacts delivered as files of 10,000 records, read back from the files."""
    objects = {
        name: read_table(spark, folder, table).where("NOT is_deleted")
        for name, table in (("Account", "accounts"), ("Contact", "contacts"))
    }
    manifest = deliver_files(objects, workspace.run_dir(spark, "deliver_upload_files", run_id))
    fields = F.from_json("record", "id string, name string, last_name string, created_date string")
    return delivered_records(spark, manifest).select("object_name", "batch_no", "seq", fields.alias("r")).select(
        "object_name",
        "batch_no",
        "seq",
        "r.id",
        F.when(F.col("object_name") == "Account", F.col("r.name")).otherwise(F.col("r.last_name")).alias("name"),
        F.col("r.created_date").cast("timestamp").alias("created_date"),
    )


DELIVER_UPLOAD_FILES_SQL = """
WITH r AS (SELECT 'Account' AS object_name, id, name, created_date FROM accounts WHERE NOT is_deleted
           UNION ALL SELECT 'Contact', id, last_name, created_date FROM contacts WHERE NOT is_deleted),
n AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY encode(id)) - 1 AS place FROM r)
SELECT object_name, (place // 10000)::INTEGER AS batch_no, (place % 10000)::INTEGER AS seq, id, name, created_date FROM n
"""
