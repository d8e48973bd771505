"""Heavy hitter detection that avoids shuffling all of a column's distinct values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE = 0.0002


def find_heavy_hitters(values: DataFrame, share: float) -> DataFrame:
    """Return each ``value`` that makes up at least ``share`` of the non-null rows, with its ``count``.

    ``values`` must have a single column. A Misra-Gries summary yields at most ``2 / share`` candidates with no false
    negatives. A second pass counts the candidates exactly and aggregates all other rows into one group.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be between {MIN_SHARE} and 1, got {share}")
    non_null_values = values.toDF("seen").dropna()
    candidates = non_null_values.freqItems(["seen"], share / 2).select(
        F.explode("seen_freqItems").alias("value")
    )
    counts = (
        non_null_values.join(
            F.broadcast(candidates), F.col("seen") == F.col("value"), "left"
        )
        .groupBy("value")
        .count()
    )
    shares = counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy())
    )
    return shares.where(F.col("value").isNotNull() & (F.col("share") >= share)).drop(
        "share"
    )
