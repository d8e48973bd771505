"""Gap-based sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_div


def merge_sessions(intervals: DataFrame, by: str, gap: int) -> DataFrame:
    """For each ``by`` key, merge intervals that overlap or are at most ``gap`` apart into sessions.

    An interval runs from ``first_ts`` to ``last_ts`` and may be a single event or an existing session. Its other
    columns are summed. Intervals that start in the same time bucket of width ``gap`` always merge, so they are
    pre-aggregated before the shuffle. A hot key then contributes one row per bucket, regardless of its event count.
    """
    metric_cols = [
        name for name in intervals.columns if name not in (by, "first_ts", "last_ts")
    ]
    agg_exprs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(name).alias(name) for name in metric_cols],
    ]
    buckets = intervals.groupBy(
        by, floor_div(F.col("first_ts"), gap).alias("stretch")
    ).agg(*agg_exprs)

    window = Window.partitionBy(by).orderBy("stretch")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.coalesce(
        F.try_subtract("first_ts", previous_end) <= gap, F.lit(False)
    )
    sessionized = buckets.withColumn("opens", ~is_within_gap).withColumn(
        "session", F.count_if("opens").over(window)
    )
    return sessionized.groupBy(by, "session").agg(*agg_exprs).drop("session")
