"""Predict each buyer's probability of ordering again within a week."""

import uuid
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_date_parameter
from tillstream.model.shop import Shop
from tillstream.session import checkpoint, new_workspace

HORIZON = timedelta(days=7)


def repeat_purchase_score(
    spark: SparkSession,
    location: str,
    cut: str = "2024-03-04",
    output: str | None = None,
) -> DataFrame:
    """Train on orders before ``cut``, save the model, and score all existing buyers with the saved model.

    ``bought`` is the actual outcome in the week starting at ``cut``, for evaluation. Each run saves its model to a
    unique path, so earlier models remain usable.
    """
    cutoff_date = parse_date_parameter(cut)
    orders = Shop(spark, location).buyer_orders()
    daily_orders = checkpoint(
        orders.groupBy("user_id", "dt").agg(F.count("*").alias("orders"))
    )
    model_path = f"{output or new_workspace(spark, 'models')}/repeat_purchase_models/{cutoff_date}-{uuid.uuid4().hex}"
    train(daily_orders.where(F.col("dt") < cutoff_date), cutoff_date).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        build_buyer_dataset(daily_orders, cutoff_date)
    )
    return predictions.select(
        "user_id",
        "prior_orders",
        "bought",
        vector_to_array("probability")[1].alias("score"),
    )


def train(daily_orders: DataFrame, cutoff_date: date) -> LogisticRegressionModel:
    """Fit a logistic regression on features as of a week before ``cutoff_date``, with labels from that final week."""
    examples = build_buyer_dataset(daily_orders, cutoff_date - HORIZON).select(
        "features", F.col("bought").cast("double").alias("label")
    )
    # One synthetic example per class keeps the model well-defined when the history is too short to contain both.
    zero_vector = array_to_vector(
        F.array_repeat(F.lit(0.0), len(_features(cutoff_date)))
    )
    labels = daily_orders.sparkSession.range(0, 2, numPartitions=1)
    synthetic_examples = labels.select(
        zero_vector.alias("features"), F.col("id").cast("double").alias("label")
    )
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        checkpoint(examples.unionByName(synthetic_examples))
    )


def build_buyer_dataset(daily_orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Build point-in-time ``features`` and a next-week ``bought`` label for users who ordered before the cutoff."""
    before_cutoff = F.col("dt") < cutoff_date
    dt = F.col("dt")
    buyers = daily_orders.groupBy("user_id").agg(
        F.sum(F.when(before_cutoff, F.col("orders"))).alias("prior_orders"),
        F.min(dt).alias("first_dt"),
        F.max(F.when(before_cutoff, dt)).alias("last_dt"),
        F.bool_or(~before_cutoff & (dt < cutoff_date + HORIZON)).alias("bought"),
    )
    existing_buyers = buyers.where(F.col("first_dt") < cutoff_date).withColumn(
        "shop_first_dt", daily_orders.agg(F.min("dt")).scalar()
    )
    return existing_buyers.withColumn(
        "features", array_to_vector(F.array(*_features(cutoff_date)))
    )


def _features(cutoff_date: date) -> list[Column]:
    """Return features normalised by history length, since scoring uses one more week of history than training."""
    history_days, tenure, recency = (
        F.datediff(F.lit(cutoff_date), name)
        for name in ("shop_first_dt", "first_dt", "last_dt")
    )
    return [
        F.log(F.col("prior_orders") * HORIZON.days / history_days),
        tenure / history_days,
        recency / history_days,
    ]
