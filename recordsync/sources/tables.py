"""Reading the input tables.

Every table is one Parquet dataset named after the table under a folder the
caller gives.  Reading goes through ``spark.read.parquet`` so that filters and
column selections of later operators reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
