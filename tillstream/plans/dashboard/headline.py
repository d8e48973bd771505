"""Headline dashboard metrics: daily totals and hourly comparisons with the previous day.

The dashboard has always summed the order payment over the wide table, which counts it once per order line.
That legacy metric is preserved, and the correct amount, counting each order once, is reported alongside it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from tillstream.functions.times import (
    MILLIS_PER_DAY,
    parse_date_parameter,
    epoch_day,
    hour_label,
    parse_time,
    utc_hour,
)
from tillstream.model import logs
from tillstream.model.sales import is_within_join_window, join_lines_to_orders
from tillstream.model.shop import Shop
from tillstream.operators.joins import union_all
from tillstream.session import new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.tables import overwrite_table

# Display caption for each headline metric id.
CAPTIONS = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}


def day_totals(
    daily_active: DataFrame, new_devices: DataFrame, order_wide: DataFrame, day: str
) -> DataFrame:
    """Return one row each for the active devices, new devices and order amount of ``day``. Only that day is read."""
    is_today = F.col("dt") == parse_date_parameter(day)
    totals = (
        daily_active.where(is_today).agg(F.count("*").alias("dau")),
        new_devices.where(is_today).agg(F.count("*").alias("new_mid")),
        order_wide.where(is_today).agg(
            money_sum("final_total_amount").alias("order_amount")
        ),
    )
    metrics = union_all(*[df.unpivot([], df.columns, "id", "value") for df in totals])
    captions = F.create_map(
        *[F.lit(text) for entry in CAPTIONS.items() for text in entry]
    )
    return metrics.select(
        "id", captions[F.col("id")].alias("name"), F.col("value").cast(MONEY_TOTAL_TYPE)
    )


def count_active_devices_by_hour(daily_active: DataFrame, day: str) -> DataFrame:
    """Count devices by hour of first app start, for all 24 hours of ``day`` and the previous day."""
    both_days, is_today = _filter_day_and_previous(daily_active, day)
    hourly = both_days.groupBy("hr").agg(
        F.count_if(is_today).alias("today"), F.count_if(~is_today).alias("yesterday")
    )
    return _fill_missing_hours(hourly)


def sum_amount_by_hour(order_wide: DataFrame, day: str) -> DataFrame:
    """Sum the order amount for all 24 hours of ``day`` and the previous day, both once per line and once per order."""
    both_days, is_today = _filter_day_and_previous(order_wide, day)
    hour = utc_hour(parse_time(F.col("create_time"))).alias("hr")
    orders = both_days.groupBy("dt", hour, "order_id").agg(
        F.sum("final_total_amount").alias("per_row"),
        F.max("final_total_amount").alias("once"),
    )
    hourly = orders.groupBy("hr").agg(
        money_sum(F.when(is_today, F.col("per_row"))).alias("today"),
        money_sum(F.when(~is_today, F.col("per_row"))).alias("yesterday"),
        money_sum(F.when(is_today, F.col("once"))).alias("today_once"),
        money_sum(F.when(~is_today, F.col("once"))).alias("yesterday_once"),
    )
    return _fill_missing_hours(hourly)


def dashboard_totals(
    spark: SparkSession, location: str, day: str = "2024-03-01"
) -> DataFrame:
    """Write active devices, new devices and streaming sales by day, then query them for a day's headline metrics."""
    parse_date_parameter(day)
    shop = Shop(spark, location)
    workspace = new_workspace(spark, "dashboard")
    daily_active = logs.DAILY_ACTIVE.at(spark, workspace).replace(
        logs.daily_active(shop.feeds.read("start_log"))
    )
    sales = shop.live_sales().select(
        "order_detail_id", "order_id", "final_total_amount", "dt"
    )
    new_devices = logs.NEW_DEVICES.at(spark, workspace).replace(
        logs.get_first_active_days(daily_active.read())
    )
    order_wide = overwrite_table(sales, workspace, "order_wide", partition_by="dt")
    return day_totals(daily_active.read(), new_devices.read(), order_wide, day)


def hourly_actives_vs_yesterday(
    spark: SparkSession, location: str, day: str = "2024-03-01"
) -> DataFrame:
    """Count active devices by hour of first app start for ``day`` and the previous day, from the raw start log."""
    midnight_ms = epoch_day(parse_date_parameter(day)) * MILLIS_PER_DAY
    in_date_range = F.col("ts").between(
        midnight_ms - MILLIS_PER_DAY, midnight_ms + MILLIS_PER_DAY - 1
    )
    return count_active_devices_by_hour(
        logs.daily_active(
            Feeds(spark, location).read("start_log").where(in_date_range)
        ),
        day,
    )


def hourly_amount_vs_yesterday(
    spark: SparkSession, location: str, day: str = "2024-03-01"
) -> DataFrame:
    """Sum the hourly order amount matched by the streaming join for ``day`` and the previous day, from raw feeds."""
    shop = Shop(spark, location)
    target_date = parse_date_parameter(day)
    sales = join_lines_to_orders(
        shop.lines(), shop.orders_of_days(target_date - timedelta(days=1), target_date)
    )
    return sum_amount_by_hour(sales.where(is_within_join_window()), day)


def order_amount_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Return each day's actual order amount, the amount matched by the streaming join, and the dashboard amount."""
    shop = Shop(spark, location)
    orders = shop.orders().select(
        "order_id", "order_arrived_at", "dt", "final_total_amount"
    )
    joined = join_lines_to_orders(
        shop.lines(), orders.select("order_id", "order_arrived_at")
    ).where(is_within_join_window())
    orders_with_counts = orders.join(
        joined.groupBy("order_id").agg(F.count("*").alias("lines")), "order_id", "left"
    )
    payment = F.col("final_total_amount")
    line_count = F.col("lines")
    return orders_with_counts.groupBy("dt").agg(
        F.count("*").alias("order_count"),
        money_sum(payment).alias("amount"),
        zero_if_null(F.sum(line_count)).alias("joined_lines"),
        money_sum(F.when(line_count > 0, payment)).alias("joined_amount"),
        money_sum(payment * line_count).alias("dashboard_amount"),
    )


def _filter_day_and_previous(df: DataFrame, day: str) -> tuple[DataFrame, Column]:
    """Return the rows for ``day`` and the previous day, and a predicate that matches only ``day``."""
    target_date = parse_date_parameter(day)
    return (
        df.where(F.col("dt").isin(target_date, target_date - timedelta(days=1))),
        F.col("dt") == target_date,
    )


def _fill_missing_hours(hourly: DataFrame) -> DataFrame:
    all_hours = hourly.sparkSession.range(0, 24, numPartitions=1).select(
        hour_label(F.col("id")).alias("hr")
    )
    filled = all_hours.join(hourly, "hr", "left").select(
        "hr", *[zero_if_null(name).alias(name) for name in hourly.columns[1:]]
    )
    return filled.orderBy("hr")
