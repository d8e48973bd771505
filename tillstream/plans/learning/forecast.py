"""Forecast next week's hourly orders per province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import zero_if_null
from tillstream.functions.times import parse_date_parameter, epoch_day, floor_div
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe
from tillstream.session import materialize

HOURS_PER_WEEK = 7 * 24

# Days above this multiple of their weekday baseline are campaign outliers, excluded from the hourly profile.
_CAMPAIGN_FACTOR = 1.5

# Additive smoothing for both sides of the week-over-week ratio, so that low counts don't show spurious growth.
_GROWTH_DAMPING = 50

# Weighted medians require integer weights. The latest day gets this weight, and the minimum is 1.
_FULL_WEIGHT = 1000


def hourly_order_forecast(
    spark: SparkSession,
    location: str,
    cut: str = "2024-03-04",
    half_life_days: float = 56.0,
) -> DataFrame:
    """Return forecast, actual and prior-week orders per province and hour for the week starting at ``cut``.

    The forecast is the shop-wide hourly forecast times the province's share of historical orders. It uses the full
    history, with daily weights that decay exponentially with a half-life of ``half_life_days``.
    """
    cutoff_hour = epoch_day(parse_date_parameter(cut)) * 24
    hour_offset = (floor_div(F.unix_seconds("created_at"), 3600) - cutoff_hour).alias(
        "hour"
    )
    orders = (
        Shop(spark, location).dated_orders().where(F.col("province_id").isNotNull())
    )
    hourly_counts = materialize(
        orders.groupBy("province_id", hour_offset).agg(F.count("*").alias("orders"))
    )
    history = hourly_counts.where(F.col("hour") < 0)

    province_totals = history.groupBy("province_id").agg(
        F.sum("orders").alias("past_orders")
    )
    grid = province_totals.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    forecast = join_null_safe(
        grid, forecast_hourly_orders(history, half_life_days), "hour"
    )
    for name, lag_hours in (("actual", 0), ("week_before", HOURS_PER_WEEK)):
        observed = hourly_counts.select(
            "province_id",
            (F.col("hour") + lag_hours).alias("hour"),
            F.col("orders").alias(name),
        )
        forecast = join_null_safe(
            forecast,
            observed.where(F.col("hour").between(0, HOURS_PER_WEEK - 1)),
            ["province_id", "hour"],
        )
    return forecast.select(
        "province_id",
        F.timestamp_seconds((F.col("hour").cast("bigint") + cutoff_hour) * 3600).alias(
            "hour_start"
        ),
        zero_if_null("actual").alias("actual"),
        zero_if_null("week_before").alias("week_before"),
        (
            zero_if_null("expected")
            * F.col("past_orders")
            / history.agg(F.sum("orders")).scalar()
        ).alias("forecast"),
    )


def forecast_hourly_orders(
    history: DataFrame, half_life_days: float = 56.0
) -> DataFrame:
    """Forecast shop-wide ``expected`` orders for ``hour`` offsets 0 to 167 from the ``orders`` at negative offsets.

    Each weekday's baseline level is distributed using the hourly profile of non-campaign days.
    """
    history = history.withColumn("day", floor_div(F.col("hour"), 24))
    age_days = F.max("day").over(Window.partitionBy()) - F.col("day")
    daily_totals = history.groupBy("day").agg(F.sum("orders").alias("total"))
    daily_totals = _with_weekday_level(
        daily_totals.withColumn(
            "weight", F.ceil(_FULL_WEIGHT * F.pow(0.5, age_days / half_life_days))
        )
    )
    non_campaign_hours = history.join(
        daily_totals.where(F.col("projected") <= _CAMPAIGN_FACTOR * F.col("level")),
        "day",
    )

    hour_of_day = F.pmod("hour", F.lit(24))
    weighted_orders = F.col("orders") * F.col("weight")
    hourly_shares = [
        zero_if_null(F.sum(F.when(hour_of_day == hour, weighted_orders)))
        / F.sum(weighted_orders)
        for hour in range(24)
    ]
    weekday_levels = (
        daily_totals.select("weekday", "level")
        .distinct()
        .withColumn("shape", non_campaign_hours.agg(F.array(*hourly_shares)).scalar())
    )
    hourly_profile = weekday_levels.select(
        "weekday", "level", F.posexplode("shape").alias("hour_of_day", "share")
    )
    return hourly_profile.select(
        (F.col("weekday") * 24 + F.col("hour_of_day")).alias("hour"),
        (F.col("level") * F.col("share")).alias("expected"),
    )


def _with_weekday_level(daily_totals: DataFrame) -> DataFrame:
    """Add ``projected`` (each total extrapolated to next week at median weekly growth) and the weekday ``level``.

    The level is the weekday's median projection, so a single campaign day doesn't distort the forecast. Medians are
    weighted by ``weight``, and the windows process only one row per day.
    """
    prior_week_total = F.max("total").over(Window.orderBy("day").rangeBetween(-7, -7))
    weekly_growth = F.coalesce(
        F.percentile("ratio", 0.5, F.col("weight")).over(Window.partitionBy()),
        F.lit(1.0),
    )
    return (
        daily_totals.withColumn(
            "ratio",
            (F.col("total") + _GROWTH_DAMPING) / (prior_week_total + _GROWTH_DAMPING),
        )
        .withColumn(
            "projected",
            F.col("total") * F.pow(weekly_growth, -floor_div(F.col("day"), 7)),
        )
        .withColumn("weekday", F.pmod("day", F.lit(7)))
        .withColumn(
            "level",
            F.percentile("projected", 0.5, F.col("weight")).over(
                Window.partitionBy("weekday")
            ),
        )
    )
