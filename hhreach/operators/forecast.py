"""Which buying households will buy again, learned from how purchases went on before.

The model looks back from a past date, with what happened in the weeks after it as the
outcome, and is then applied to the run date.  Nothing dated after the run date is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.params import RunParams

#: Days that the forecast looks ahead.
HORIZON_DAYS = 90
#: Days back from a date in which purchase days are counted.
RECENT_DAYS = (14, 30, 60, 90, 180)
FEATURES = ("log_credits", "log_days", "log_recency", "log_gap", "log_amount", *(f"days_{n}" for n in RECENT_DAYS))


def purchase_features(credits: DataFrame, params: RunParams) -> DataFrame:
    """Purchase history of each household with a credit in the window of ``params``.

    ``credits`` holds (luid, transaction_date, attributed_amount).  Purchases are collapsed to
    days first, so a household that buys very often is a few hundred rows at most.
    """
    as_of = F.lit(params.as_of)
    daily = (credits.where(F.col("transaction_date").between(F.lit(params.window_start), as_of))
             .groupBy("luid", "transaction_date").agg(F.count("*").alias("n"), F.sum("attributed_amount").alias("amount")))
    ago = F.date_diff(as_of, F.col("transaction_date"))
    history = daily.groupBy("luid").agg(
        F.sum("n").alias("credits"), F.count("*").alias("days"), F.min(ago).alias("recency"), F.max(ago).alias("first"),
        F.sum("amount").cast("double").alias("amount"), *(F.log1p(F.count_if(ago < n)).alias(f"days_{n}") for n in RECENT_DAYS))
    gap = (F.col("first") - F.col("recency")) / F.greatest(F.col("days") - 1, F.lit(1))
    return history.select(
        "luid", F.log1p("credits").alias("log_credits"), F.log1p("days").alias("log_days"), F.log1p("recency").alias("log_recency"),
        F.log1p(gap).alias("log_gap"), F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        *(f"days_{n}" for n in RECENT_DAYS))


def with_outcome(features: DataFrame, credits: DataFrame, after: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``bought``: 1 if the household has a credit in the ``days`` days that follow ``after``."""
    first, last = after + dt.timedelta(days=1), after + dt.timedelta(days=days)
    buyers = credits.where(F.col("transaction_date").between(F.lit(first), F.lit(last))).select("luid").distinct()
    return (features.join(buyers.withColumn("_buys", F.lit(1)), "luid", "left")
            .withColumn("bought", F.coalesce("_buys", F.lit(0))).drop("_buys"))


def fit_forecast(credits: DataFrame, params: RunParams, days: int = HORIZON_DAYS) -> PipelineModel:
    """Learn from the households that bought in the year up to ``days`` days before the run date."""
    past = params.with_(as_of=params.as_of - dt.timedelta(days=days))
    known = with_outcome(purchase_features(credits, past), credits, past.as_of, days)
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="bought", maxIter=50, regParam=0.001)]).fit(known)


def forecast(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``score``, the probability of another purchase."""
    return model.transform(features).withColumn("score", vector_to_array("probability")[1]).drop(
        "raw", "features", "rawPrediction", "probability", "prediction")


def area_under_curve(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``bought``."""
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="bought").evaluate(
        scored.select("score", F.col("bought").cast("double").alias("bought")))
