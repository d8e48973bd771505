"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum
from tillstream.model.shop import Shop
from tillstream.session import checkpoint, new_workspace
from tillstream.sources.tables import TableSpec

MEASURES = ("recency_days", "order_count", "amount")

# Centres are stored as z-scores; ``mean`` and ``spread`` (standard deviation) convert them back to ln(1 + measure).
SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    "segment int, centre array<double>, mean array<double>, spread array<double>",
)

# A standard deviation this small is floating-point error, so the measure is treated as constant.
_MIN_STDDEV = 1e-12


def buyer_segments(
    spark: SparkSession, location: str, segments: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster all buyers with k-means, save the centres, and return each buyer's measures and segment.

    Measures are log-transformed and standardised so an outlier such as a wholesale account doesn't get its own cluster.
    """
    buyers = _compute_rfm_measures(Shop(spark, location).buyer_orders())
    log_measures = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    moments = [
        F.array(*map(aggregate, log_measures)) for aggregate in (F.avg, F.stddev_pop)
    ]
    buyer_count, means, stddevs = buyers.agg(F.count("*"), *moments).first()
    if not buyer_count:
        return buyers.withColumn("segment", F.lit(0))

    buyer_features = buyers.withColumn(
        "features",
        array_to_vector(F.array(*map(_standardise, log_measures, means, stddevs))),
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
    ).fit(buyer_features)

    centres = F.posexplode(
        F.array(*[F.lit(centre.tolist()) for centre in model.clusterCenters()])
    )
    centres_with_stats = (
        spark.range(1)
        .select(centres, F.lit(means), F.lit(stddevs))
        .toDF(*SEGMENT_CENTRES.column_names)
    )
    SEGMENT_CENTRES.at(spark, output or new_workspace(spark, "segments")).replace(
        centres_with_stats
    )
    return model.transform(buyer_features).drop("features")


def _compute_rfm_measures(orders: DataFrame) -> DataFrame:
    aggregations = [
        F.count("*").alias("order_count"),
        money_sum("final_total_amount").alias("amount"),
    ]
    totals = checkpoint(
        orders.groupBy("user_id").agg(F.max("dt").alias("last_dt"), *aggregations)
    )
    latest_order_date = totals.agg(F.max("last_dt")).first()[0]
    return totals.withColumn(
        "recency_days", F.datediff(F.lit(latest_order_date), "last_dt")
    ).select("user_id", *MEASURES)


def _standardise(value: Column, mean: float, spread: float) -> Column:
    return (value - mean) / spread if spread > _MIN_STDDEV else F.lit(0.0)
