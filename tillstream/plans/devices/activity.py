"""Active device counts by day, period and attribute.

Start events are first deduplicated to one row per device and day, so a default device ID shared by millions does
not cause skew. Windows run over daily rows only, so their size is bounded by the number of days.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.model.logs import get_active_days, daily_active, flatten_device_starts
from tillstream.session import new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.tables import TableSpec

ROLLING_WINDOW_DAYS = (1, 7, 30)

DAY_SKETCHES = TableSpec("device_sketches", "dt date, sketch binary")

# 2^15 HyperLogLog registers: at most 32 KB a day, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def active_and_new_devices(spark: SparkSession, location: str) -> DataFrame:
    """Count active, new and cumulative distinct devices per day."""
    active_days = get_active_days(Feeds(spark, location).read("start_log"))
    flagged_days = active_days.withColumn(
        "is_new", F.col("dt") == F.min("dt").over(Window.partitionBy("mid"))
    )
    counts = flagged_days.groupBy("dt").agg(
        F.count("*").alias("active_devices"), F.count_if("is_new").alias("new_devices")
    )
    return counts.withColumn(
        "known_devices", F.sum("new_devices").over(Window.orderBy("dt"))
    )


def active_devices_cube(spark: SparkSession, location: str) -> DataFrame:
    """Count daily active devices for every combination of area, channel and version, taken from their first start.

    ``rolled`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for area, 2 for channel and 1 for version.
    """
    dimensions = ("ar", "ch", "vc")
    base_counts = (
        daily_active(Feeds(spark, location).read("start_log"))
        .groupBy("dt", *dimensions)
        .count()
    )
    grouping_sets = [
        ["dt", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube = base_counts.groupingSets(grouping_sets, "dt", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled"), F.sum("count").alias("devices")
    )
    return cube.select("dt", "rolled", *dimensions, "devices")


def rolling_active_devices(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct device counts for each day with activity.

    A device contributes +1 on each active day and -1 when that activity expires or the device is next active.
    Cumulative sums of these deltas give the counts without exploding each activity row into 30 windows.
    """
    active_days = get_active_days(Feeds(spark, location).read("start_log"))
    next_active_day = F.lead("dt").over(Window.partitionBy("mid").orderBy("dt"))
    intervals = (
        active_days.withColumn("next_dt", next_active_day)
        .groupBy("dt", "next_dt")
        .count()
    )
    entry_delta = F.struct("dt", F.col("count").alias("change"))
    exit_delta = F.struct(
        F.least("next_dt", F.date_add("dt", F.col("span"))).alias("dt"),
        (-F.col("count")).alias("change"),
    )
    window_intervals = intervals.withColumn(
        "span", F.explode(F.lit(list(ROLLING_WINDOW_DAYS)))
    )
    deltas = window_intervals.select("span", F.inline(F.array(entry_delta, exit_delta)))

    column_names = {span: f"active_{span}d" for span in ROLLING_WINDOW_DAYS}
    daily_deltas = deltas.groupBy("dt").agg(
        *[
            F.sum(F.when(F.col("span") == span, F.col("change"))).alias(name)
            for span, name in column_names.items()
        ]
    )
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("dt")) for name in column_names.values()}
    )
    return counts.where(F.col("active_1d") > 0).withColumn(
        "stickiness", F.col("active_1d") / F.col("active_30d")
    )


def build_daily_sketches(start_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of device IDs per day. IDs are hashed first because sketches ignore empty strings."""
    return (
        flatten_device_starts(start_log)
        .groupBy("dt")
        .agg(F.hll_sketch_agg(F.xxhash64("mid"), _SKETCH_BITS).alias("sketch"))
    )


def estimate_devices_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day, week and month by merging daily sketches."""
    period_starts = sketches.withColumns(
        {
            "day": F.col("dt"),
            "week": F.trunc("dt", "week"),
            "month": F.trunc("dt", "month"),
        }
    )
    period_sketches = period_starts.unpivot(
        "sketch", ["day", "week", "month"], "grain", "period_start"
    )
    device_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices")
    return period_sketches.groupBy("grain", "period_start").agg(device_estimate)


def active_device_estimates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write one sketch per day and estimate daily, weekly and monthly active devices from the stored sketches."""
    table = DAY_SKETCHES.at(spark, output or new_workspace(spark, "sketches"))
    return estimate_devices_by_period(
        table.replace(
            build_daily_sketches(Feeds(spark, location).read("start_log"))
        ).read()
    )
