"""Catalog, profile and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync import workspace
from recordsync.operators import profile as PR
from recordsync.sources import describes as D
from recordsync.sources.tables import read_table


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field of each object's latest describe, written as a table."""
    catalog = D.field_catalog(read_table(spark, folder, "object_describes"))
    out = workspace.run_dir(spark, "field_catalog") + "/catalog"
    catalog.write.mode("errorifexists").parquet(out)
    return spark.read.schema(catalog.schema).parquet(out)


def describe_spark_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Spark type and nullability of every declared field."""
    return D.spark_schema_table(read_table(spark, folder, "object_describes"))


def describe_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added, removed or retyped between each object's two latest describes."""
    return D.describe_drift(read_table(spark, folder, "object_describes"))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Filled and distinct counts and text lengths per accounts column."""
    return PR.field_profile(read_table(spark, folder, "accounts"))


def approx_distinct_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct non-null values per accounts column."""
    return PR.approx_distinct(read_table(spark, folder, "accounts"))


def approx_top_what_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ten related records owning the most activities."""
    return PR.top_keys(read_table(spark, folder, "activities").select("what_id"), "what_id", 10)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of opportunity amounts."""
    return PR.quantiles(read_table(spark, folder, "opportunities"), "amount", [0.5, 0.9, 0.99])


_LATEST = """
latest AS (SELECT * FROM object_describes d
           QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY retrieved_at DESC, try_cast(api_version AS DOUBLE) DESC) = 1),
f AS (SELECT object_name, unnest(range(len(fields)))::INTEGER AS position, fields FROM latest),
g AS (SELECT object_name, position, fields[position + 1] AS fld FROM f)"""

FIELD_CATALOG_SQL = f"""
WITH {_LATEST}
SELECT object_name, position, fld.name AS field_name, fld.type AS field_type,
       CASE WHEN fld.type IN ('datetime', 'date', 'time') THEN 'datetime'
            WHEN fld.type IN ('int', 'double', 'currency', 'percent', 'decimal') THEN 'number'
            WHEN fld.type IN ('id', 'reference') THEN 'id' ELSE 'string' END AS type_class
FROM g
"""

DESCRIBE_SPARK_SCHEMA_SQL = f"""
WITH {_LATEST}
SELECT object_name, position, fld.name AS field_name,
       CASE fld.type WHEN 'datetime' THEN 'timestamp' WHEN 'date' THEN 'date' WHEN 'time' THEN 'string'
            WHEN 'int' THEN 'bigint' WHEN 'double' THEN 'double' WHEN 'percent' THEN 'double'
            WHEN 'currency' THEN CASE WHEN fld.precision IS NULL OR fld.scale IS NULL THEN 'decimal(18,2)'
                                      ELSE 'decimal(' || fld.precision || ',' || fld.scale || ')' END
            WHEN 'decimal' THEN CASE WHEN fld.precision IS NULL OR fld.scale IS NULL THEN 'decimal(38,18)'
                                     ELSE 'decimal(' || fld.precision || ',' || fld.scale || ')' END
            WHEN 'id' THEN 'string' WHEN 'reference' THEN 'string' WHEN 'boolean' THEN 'boolean'
            ELSE 'string' END AS spark_type,
       coalesce(fld.nillable, true) AS nullable
FROM g
"""

DESCRIBE_DRIFT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY retrieved_at DESC, try_cast(api_version AS DOUBLE) DESC) AS rn
           FROM object_describes),
n AS (SELECT object_name, unnest(fields) AS f FROM r WHERE rn = 1 AND object_name IN (SELECT object_name FROM r WHERE rn = 2)),
o AS (SELECT object_name, unnest(fields) AS f FROM r WHERE rn = 2),
nn AS (SELECT object_name, f.name AS field_name, f.type AS new_type FROM n),
oo AS (SELECT object_name, f.name AS field_name, f.type AS old_type FROM o),
j AS (SELECT coalesce(nn.object_name, oo.object_name) AS object_name, coalesce(nn.field_name, oo.field_name) AS field_name,
             nn.field_name IS NOT NULL AS in_new, oo.field_name IS NOT NULL AS in_old, old_type, new_type
      FROM nn FULL JOIN oo ON nn.object_name = oo.object_name AND nn.field_name = oo.field_name)
SELECT object_name, field_name,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'retyped' END AS change, old_type, new_type
FROM j WHERE NOT in_old OR NOT in_new OR old_type IS DISTINCT FROM new_type
"""


def _profile_sql() -> str:
    cols = [
        ("id", True), ("name", True), ("parent_id", True), ("account_number", True), ("industry", True),
        ("annual_revenue", False), ("number_of_employees", False), ("billing_country", True), ("rating", True),
        ("owner_id", True), ("created_date", False), ("last_modified_date", False), ("system_modstamp", False),
        ("is_deleted", False), ("description", True),
    ]
    parts = []
    for c, is_text in cols:
        lengths = f"min(length({c}))::INTEGER, max(length({c}))::INTEGER" if is_text else "NULL::INTEGER, NULL::INTEGER"
        parts.append(f"SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null_count, "
                     f"count(DISTINCT {c})::BIGINT AS distinct_count, {lengths} FROM accounts")
    return " UNION ALL ".join(parts)


FIELD_PROFILE_SQL = _profile_sql()
