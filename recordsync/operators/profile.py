"""Profiles of an extracted object: filled, distinct and text lengths per column.

Columns are stacked into ``(column_name, value)`` pairs so that one grouped
aggregation with map-side combining serves every column, instead of one
distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _stacked(df: DataFrame) -> DataFrame:
    items = []
    for f in df.schema.fields:
        is_text = isinstance(f.dataType, T.StringType)
        value = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            value = F.unix_micros(value)  # local text is the same for two instants when clocks go back
        value = value.cast("string")
        items.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value"), F.lit(is_text).alias("is_text")))
    return df.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def field_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null count, exact distinct count, and code-point lengths of text.

    Values are told apart by their SHA-256 digest, so that no long text is shuffled.
    """
    spark = df.sparkSession
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    per_value = (
        _stacked(df)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "is_text", digest, F.length("value").alias("length"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = per_value.groupBy("column_name", "is_text").agg(
        F.sum("n").alias("non_null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    names = spark.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return names.join(F.broadcast(per_column), "column_name", "left").select(
        "column_name",
        F.coalesce("non_null_count", F.lit(0)).cast("bigint").alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.col("is_text"), F.col("min_length")).cast("int").alias("min_length"),
        F.when(F.col("is_text"), F.col("max_length")).cast("int").alias("max_length"),
    )


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column, a HyperLogLog++ estimate of distinct non-null values.

    Columns are stacked so each column keeps one sketch in its own group; the
    sketches merge map-side, so only a few kilobytes per column are shuffled.
    """
    spark = df.sparkSession
    sketches = _stacked(df).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")
    )
    names = spark.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return names.join(F.broadcast(sketches), "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys holding the most rows, ranked 1..k.

    Counts come from one grouped aggregation with map-side combining, so a key
    holding a large share of the rows costs no more than any other; the top
    ``k`` are taken with a bounded per-partition heap.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col(key)).limit(k)
    # At most k rows remain, so this window runs over a bounded input.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("approx_count").desc(), F.col(key))))
    return ranked.select(F.col("rank").cast("int"), key, "approx_count")


def quantiles(df: DataFrame, column: str, levels: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column, one row per level, as doubles."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    q = values.agg(F.percentile_approx("v", levels, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("quantile"), F.col("q").alias("amount"))
    return q.select(F.inline(pairs))
