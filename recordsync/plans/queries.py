"""Extracts by query text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsync.operators.query import query_partitioned
from recordsync.sources.tables import read_table

OPPORTUNITIES_WITH_ACCOUNTS = """
SELECT o.id, o.name, a.name AS account_name, o.amount, o.close_date
FROM opportunities o LEFT JOIN accounts a ON a.id = o.account_id
WHERE o.is_closed = :closed OR o.name LIKE :pattern
"""


def extract_query_text(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunities that are open or of one customer, with account names, in ten ranges of created_date."""
    sources = {name: read_table(spark, folder, name) for name in ("opportunities", "accounts")}
    args = {"closed": False, "pattern": "O'Brannagh%"}
    return query_partitioned(OPPORTUNITIES_WITH_ACCOUNTS, sources, "opportunities", "created_date", 10, args)[0]


EXTRACT_QUERY_TEXT_SQL = """
WITH b AS (SELECT epoch_us(min(created_date)) AS lo, epoch_us(max(created_date)) AS hi FROM opportunities),
e AS (SELECT (lo + (hi - lo) * i // 10) - (lo + (hi - lo) * i // 10) % 1000000 AS us FROM b, range(1, 10) t(i))
SELECT o.id, o.name, a.name AS account_name, o.amount, o.close_date,
       (SELECT count(*) FROM e WHERE e.us <= epoch_us(o.created_date))::INTEGER AS range_id
FROM opportunities o LEFT JOIN accounts a ON a.id = o.account_id
WHERE NOT o.is_closed OR o.name LIKE 'O''Brannagh%'
"""
