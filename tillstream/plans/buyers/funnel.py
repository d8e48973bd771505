"""Conversion and channel attribution from app start to order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import MILLIS_PER_DAY, day_of_millis
from tillstream.model.shop import Shop
from tillstream.operators.as_of import merge_as_of
from tillstream.operators.hot_groups import HotGroups
from tillstream.operators.joins import union_all


def active_to_buyer_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Count daily signed-in active users and the same-day and first-time buyers among them, with conversion rate."""
    shop = Shop(spark, location)
    active_users = (
        _get_signed_in_starts(shop)
        .select("uid", day_of_millis(F.col("ts")).alias("dt"))
        .distinct()
    )
    daily_buyers = (
        shop.buyer_orders()
        .select(F.col("user_id").cast("string").alias("uid"), "dt")
        .distinct()
    )
    order_days = daily_buyers.withColumn(
        "is_first", F.col("dt") == F.min("dt").over(Window.partitionBy("uid"))
    )
    daily_counts = (
        active_users.join(order_days, ["uid", "dt"], "left")
        .groupBy("dt")
        .agg(
            F.count("*").alias("active_users"),
            F.count("is_first").alias("buyers"),
            F.count_if("is_first").alias("first_buyers"),
        )
    )
    return daily_counts.withColumn(
        "conversion", F.col("buyers") / F.col("active_users")
    )


def order_channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each order to the device and channel of the buyer's last app start in the preceding 24 hours."""
    shop = Shop(spark, location)
    uid = F.col("user_id").cast("string").alias("uid")
    orders = shop.orders().select(
        "order_id", "final_total_amount", uid, F.unix_millis("created_at").alias("ts")
    )
    app_starts = _get_signed_in_starts(shop).select(
        "uid", "ts", F.struct("ts", "seq", "mid", "ch").alias("version")
    )
    hot_groups = HotGroups(
        union_all(shop.feeds.read("order_info").select(uid), app_starts.select("uid")),
        ["uid"],
    )
    attributed_orders = merge_as_of(
        orders, app_starts.distinct(), "uid", "ts", row_id="order_id", hot=hot_groups
    )
    last_start = F.when(
        F.col("version.ts") >= F.col("ts") - MILLIS_PER_DAY, F.col("version")
    )
    return attributed_orders.select(
        "order_id",
        "final_total_amount",
        last_start["ts"].alias("start_ts"),
        last_start["mid"].alias("mid"),
        last_start["ch"].alias("ch"),
    )


def _get_signed_in_starts(shop: Shop) -> DataFrame:
    app_starts = shop.feeds.read("start_log").select("seq", "ts", "common.*")
    return app_starts.where((F.col("uid") != "") & F.col("ts").isNotNull())
