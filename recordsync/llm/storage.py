"""Intermediate tables written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordsync import workspace


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the files, never a
    repeat of the work behind them.
    """
    spark = df.sparkSession
    path = workspace.run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
