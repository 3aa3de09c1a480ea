"""The opportunity win model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.operators.model import fit_and_score
from recordsync.sources.tables import read_table


def training_rows():
    """Closed opportunities whose id does not end in a digit; the others are held out."""
    return F.col("is_closed") & ~F.col("id").rlike("[0-9]$")


def opportunity_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Win probability of every opportunity from a model trained on closed deals."""
    return fit_and_score(read_table(spark, folder, "opportunities"), training_rows())
