"""The win model's held-out quality and output shape."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recordsync.plans import model as M


def test_win_model_held_out_auc(spark, small):
    scores = M.opportunity_win_model(spark, small)
    opps = spark.read.parquet(os.path.join(small, "opportunities.parquet"))
    assert scores.count() == opps.count()
    assert scores.where(F.col("win_probability").isNull() | (F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    held = opps.where(F.col("is_closed") & F.col("id").rlike("[0-9]$")).join(scores, "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(
        held.withColumn("label", F.col("is_won").cast("double"))
    )
    assert auc >= 0.70, auc
