"""Delivering records as batch files for an external uploader.

Every batch is one text file with a JSON record per line.  Spark's committer shows a
file only when it is complete, and drops those of failed tasks.  The manifest is written
last: it names the files of the attempt that finished, so an uploader that follows it
sees every record once, also after a stopped or repeated run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsync import workspace
from recordsync.operators.sequence import with_row_seq
from recordsync.sources.payloads import to_payloads

MANIFEST = "object_name string, batch_no int, path string, record_count bigint"


def _lines(files: DataFrame) -> DataFrame:
    """``object_name, batch_no, path, seq, value`` of every line of the batch files."""
    order = Window.partitionBy("path").orderBy("start", "line")
    return files.select(
        "object_name",
        "batch_no",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    ).select("object_name", "batch_no", "path", (F.row_number().over(order) - 1).alias("seq"), "value")


def deliver_files(objects: dict[str, DataFrame], out_dir: str, key: str = "id", batch_size: int = 10_000) -> DataFrame:
    """Write the records of each named object in files of ``batch_size`` and return the manifest.

    Records go in the order of ``key``; only an object's last file may be shorter.  A
    folder that has its manifest is complete and is left as it is.
    """
    if batch_size < 1 or not objects:
        raise ValueError("a delivery needs an object and a batch size of at least 1")
    spark = next(iter(objects.values())).sparkSession
    manifest = f"{out_dir}/manifest"
    if not workspace.path_exists(spark, f"{manifest}/_SUCCESS"):
        attempt = f"{out_dir}/attempt={uuid.uuid4().hex}"
        for name, records in objects.items():
            placed = with_row_seq(to_payloads(records, key), [key], "_place")
            batches = placed.select((F.col("_place") / batch_size).cast("int").alias("batch_no"), "_place", "payload")
            one_task_each = batches.repartition("batch_no").sortWithinPartitions("batch_no", "_place")
            one_task_each.select("batch_no", F.col("payload").alias("value")).write.partitionBy("batch_no").text(f"{attempt}/object_name={name}")
        written = spark.read.schema("value string, object_name string, batch_no int").option("basePath", attempt).text(attempt)
        listed = written.groupBy("object_name", "batch_no", F.col("_metadata.file_path").alias("path")).agg(
            F.count(F.lit(1)).alias("record_count")
        )
        listed.write.mode("append").parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def delivered_records(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """``object_name, batch_no, seq, record`` of every line in the files of a manifest; ``seq`` is its place in the file."""
    first = manifest.select("path").first()
    if first is None:
        return spark.createDataFrame([], "object_name string, batch_no int, seq int, record string")
    attempt = first["path"].rsplit("/object_name=", 1)[0]
    files = spark.read.schema("value string, object_name string, batch_no int").option("basePath", attempt).text(attempt)
    return _lines(files).select("object_name", "batch_no", "seq", F.col("value").alias("record"))
