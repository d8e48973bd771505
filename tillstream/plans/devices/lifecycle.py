"""Device retention and activity streaks. Per-device windows hold one row per active day, regardless of event volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.model.logs import get_active_days, flatten_device_starts
from tillstream.sources.feeds import Feeds


def device_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute day-N retention for each cohort of devices first seen on the same day."""
    active_days = get_active_days(Feeds(spark, location).read("start_log"))
    cohorts = active_days.withColumn(
        "cohort_dt", F.min("dt").over(Window.partitionBy("mid"))
    )
    days_later = F.datediff("dt", "cohort_dt").alias("days_later")
    counts = cohorts.groupBy("cohort_dt", days_later).agg(
        F.count("*").alias("retained")
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_dt"))
    retention_rate = (F.col("retained") / cohort_size).alias("rate")
    return counts.select(
        "cohort_dt",
        "days_later",
        cohort_size.alias("cohort_size"),
        "retained",
        retention_rate,
    )


def device_activity_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each device's first and last active day, longest activity streak, first channel and latest version."""
    first_last_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    starts = flatten_device_starts(
        Feeds(spark, location).read("start_log")
    ).withColumns(
        {
            "first": F.struct("ts", "seq", "dt", "ch"),
            "last": F.struct("ts", "seq", "dt", "vc"),
        }
    )
    active_days = starts.groupBy("mid", "dt").agg(*first_last_aggs)
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.unix_date("dt") - F.row_number().over(
        Window.partitionBy("mid").orderBy("dt")
    )
    streaks = (
        active_days.withColumn("run", streak_id)
        .groupBy("mid", "run")
        .agg(F.count("*").cast("int").alias("length"), *first_last_aggs)
    )
    return streaks.groupBy("mid").agg(
        F.min("first.dt").alias("first_dt"),
        F.max("last.dt").alias("last_dt"),
        F.sum("length").cast("int").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.min_by("first.dt", F.struct(-F.col("length"), "run")).alias("streak_start"),
        F.min("first")["ch"].alias("first_ch"),
        F.max("last")["vc"].alias("last_vc"),
    )
