"""Balanced ranges for an extract that grows, without reading earlier rows again.

Each run reads the rows of its own period and stores one quantile sketch of them, whose
size is bounded whatever their number.  Merged sketches give the edges for all rows so
far.  A period that is run again replaces its sketch, so its rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync import workspace

#: Sketch size; the ranks of edges are off by about 0.2 % of the rows.
SKETCH_K = 2000
STORED = "period date, sketch binary, row_count bigint, stored_at timestamp"


def month_of(ts):
    """First day of the UTC calendar month of an instant, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")), "month")


class GrowingRanges:
    """The sketches of one extract's timestamp ``field``, stored under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, field: str) -> None:
        self.spark, self.path, self.field = spark, f"{state_dir.rstrip('/')}/sketches", field

    def add(self, rows: DataFrame) -> None:
        """Store one sketch for each calendar month in ``rows``, which holds whole months."""
        micros = F.unix_micros(self.field)
        sketches = rows.where(F.col(self.field).isNotNull()).groupBy(month_of(F.col(self.field)).alias("period")).agg(
            F.kll_sketch_agg_bigint(micros, F.lit(SKETCH_K)).alias("sketch"), F.count(F.lit(1)).alias("row_count")
        )
        sketches.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path)

    def stored(self) -> DataFrame:
        """The latest sketch of each period."""
        if not workspace.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED)
        kept = F.max_by(F.struct("sketch", "row_count"), "stored_at").alias("kept")
        return self.spark.read.schema(STORED).parquet(self.path).groupBy("period").agg(kept).select("period", "kept.*")

    def ranges(self, n: int = 16) -> DataFrame:
        """``period, range_id, range_start, range_end, total_rows``: the ``n`` ranges as of the end of every period.

        The first and last ranges are open.  ``total_rows`` counts the rows of all ranges together.
        """
        if n < 1:
            raise ValueError("n must be at least 1")
        so_far = Window.orderBy("period")  # one row a period
        merged = self.stored().select(
            "period",
            F.sum("row_count").over(so_far).alias("total_rows"),
            F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_K)).over(so_far).alias("sketch"),
        )
        levels = F.array(*(F.lit(i / n) for i in range(1, n))).cast("array<double>")
        edges = F.kll_sketch_get_quantile_bigint("sketch", levels) if n > 1 else F.array().cast("array<bigint>")
        edge = F.get("edges", F.col("range_id") - 1), F.get("edges", F.col("range_id"))
        return (
            merged.select("period", "total_rows", F.array_sort(edges).alias("edges"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("range_id"))
            .select(
                "period",
                "range_id",
                F.timestamp_micros(edge[0]).alias("range_start"),
                F.timestamp_micros(edge[1]).alias("range_end"),
                "total_rows",
            )
        )
