"""Prepare documents for language-model training, stage by stage.

Every stage works on the documents that the one before kept and is written as
Parquet before the next one starts, so that a run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.decontamination import benchmark_matches
from recordsync.llm.personal_data import mask_personal_data
from recordsync.llm.quality_classifier import score_quality
from recordsync.llm.segmentation import segment
from recordsync.llm.simhash import near_duplicates
from recordsync.llm.storage import stored
from recordsync.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id is not rejected; a null id never is."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scored.where("predicted = 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group; full copies of a row are one."""
    groups = near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's best segmentations into vocabulary pieces."""
    return segment(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", masked_documents),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
