"""A win-probability model for opportunities, trained with Spark ML.

Features come only from fields known before a deal closes: lead source and
type (one-hot, null as its own level), amount (log scale, with a missing flag),
the planned sales cycle in days, and the owner's smoothed historical win rate
learned from the training rows.  A logistic regression is fitted with Spark
ML's distributed optimiser and every opportunity is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["lead_source", "type"]


def _base_features(df: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    return df.select(
        "*",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"_{c}") for c in CATEGORICAL],
        F.when(amount.isNull() | (amount < 0), F.lit(0.0)).otherwise(F.log1p(amount)).alias("_log_amount"),
        amount.isNull().cast("double").alias("_amount_missing"),
        F.coalesce(F.datediff(F.col("close_date"), F.to_date(F.col("created_date"))), F.lit(0)).cast("double").alias("_cycle_days"),
    )


def with_owner_rate(feats: DataFrame, train_filter, label: str, prior_weight: float = 20.0) -> DataFrame:
    """``feats`` with the smoothed win rate of each row's owner over the other training rows.

    A training row's own outcome is left out: the rate would otherwise tell the model
    what it has to learn.
    """
    won = F.col(label).cast("double")
    train = feats.where(train_filter)
    overall = train.agg(F.avg(won)).first()[0] or 0.5
    totals = train.groupBy("owner_id").agg(F.sum(won).alias("_owner_won"), F.count(F.lit(1)).alias("_owner_rows"))
    own = F.coalesce(train_filter, F.lit(False)).cast("double")
    wins = F.coalesce("_owner_won", F.lit(0.0)) - own * F.coalesce(won, F.lit(0.0))
    rows = F.coalesce("_owner_rows", F.lit(0)) - own
    rate = (wins + overall * prior_weight) / (rows + prior_weight)
    return feats.join(totals, "owner_id", "left").withColumn("_owner_rate", rate)


def fit_and_score(opportunities: DataFrame, train_filter, label: str = "is_won") -> DataFrame:
    """``id, win_probability`` for every opportunity, from a model fitted on ``train_filter`` rows."""
    with_rate = with_owner_rate(_base_features(opportunities), train_filter, label)
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_idx", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"_{c}_idx" for c in CATEGORICAL], outputCols=[f"_{c}_vec" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=[f"_{c}_vec" for c in CATEGORICAL] + ["_log_amount", "_amount_missing", "_cycle_days", "_owner_rate"],
        outputCol="_features",
    ))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.001,
                                     probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction"))
    training = with_rate.where(train_filter).withColumn("_label", F.col(label).cast("double"))
    model = Pipeline(stages=stages).fit(training)
    scored = model.transform(with_rate)
    return scored.select("id", vector_to_array("_probability").getItem(1).alias("win_probability"))
