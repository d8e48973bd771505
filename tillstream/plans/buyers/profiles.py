"""Buyer profiles and purchase summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, zero_if_null
from tillstream.functions.times import parse_date_parameter
from tillstream.model.sales import join_lines_to_orders
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe
from tillstream.session import new_workspace
from tillstream.sources.tables import TableSpec

SALE_DETAIL = TableSpec(
    "sale_detail",
    """dt date, user_id bigint, sku_id bigint, user_gender string, user_level string, sku_name string, spu_id bigint,
    tm_id bigint, category3_id bigint, category3_name string, category2_id bigint, sku_num bigint,
    order_count bigint, order_amount decimal(38,2)""",
    partition_by="dt",
)


def buyer_profile_lookup(
    spark: SparkSession, location: str, day: str = "2024-03-01"
) -> DataFrame:
    """Return the current profiles of users who ordered on ``day``, flagging those who had ordered on an earlier day."""
    shop = Shop(spark, location)
    target_date = parse_date_parameter(day)
    orders = shop.buyer_orders().where(F.col("dt") <= target_date)
    buyers = orders.groupBy("user_id").agg(
        F.max("dt").alias("last_dt"),
        (F.min("dt") < target_date).alias("consumed_before"),
    )
    profiles = shop.users().join(
        buyers.where(F.col("last_dt") == target_date), "user_id"
    )
    return profiles.select(
        F.col("user_id").alias("id"),
        "user_level",
        "birthday",
        "gender",
        "consumed_before",
    )


def user_sku_day_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write daily sales per user and SKU, partitioned by day and enriched with current user and product attributes."""
    shop = Shop(spark, location)
    sales = join_lines_to_orders(
        shop.lines().where(F.col("sku_id").isNotNull()), shop.buyer_orders()
    )
    summary = sales.groupBy("dt", "user_id", "sku_id").agg(
        zero_if_null(F.sum("sku_num")).alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("gross").alias("order_amount"),
    )
    summary = join_null_safe(
        summary, shop.users().withColumnRenamed("gender", "user_gender"), "user_id"
    )
    summary = join_null_safe(
        summary,
        join_null_safe(shop.skus(), shop.categories(), "category3_id"),
        "sku_id",
    )
    return (
        SALE_DETAIL.at(spark, output or new_workspace(spark, "sale-detail"))
        .replace(summary)
        .read()
    )
