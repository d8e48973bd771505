"""First orders by creation time, repeat purchases and cohort value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, ratio
from tillstream.functions.times import utc_hour
from tillstream.model.facts import creation_sort_key, to_flag
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe
from tillstream.operators.scan import GroupScan, total
from tillstream.session import checkpoint, new_workspace
from tillstream.sources.tables import TableSpec

CONSUMED_USERS = TableSpec("consumed_users", "user_id bigint, if_consumed string")


def with_first_order_flag(orders: DataFrame) -> DataFrame:
    """Add ``if_first_order``: ``'1'`` for each user's earliest created order, breaking ties by lowest id."""
    earliest_id = F.min(F.struct(creation_sort_key(F.col("created_at")), "order_id"))[
        "order_id"
    ]
    first_orders = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(earliest_id.alias("first_order_id"))
    )
    is_first = F.col("order_id") == F.col("first_order_id")
    return (
        join_null_safe(orders, first_orders, "user_id")
        .withColumn("if_first_order", to_flag(is_first))
        .drop("first_order_id")
    )


def first_order_backfill(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Number each user's orders by creation time, regardless of arrival time, and write the users who have ordered."""
    orders = checkpoint(
        Shop(spark, location).orders().select("order_id", "user_id", "created_at", "dt")
    )
    buyers = (
        orders.select("user_id")
        .dropna()
        .distinct()
        .withColumn("if_consumed", F.lit("1"))
    )
    CONSUMED_USERS.at(spark, output or new_workspace(spark, "first-orders")).replace(
        buyers
    )

    orders_with_sort_key = orders.withColumn(
        "created", creation_sort_key(F.col("created_at"))
    )
    scan = GroupScan(orders_with_sort_key, ["user_id"], ["created", "order_id"])
    order_number = F.when(F.col("user_id").isNotNull(), F.col("orders_before") + 1)
    return scan.earlier(scan.rows, orders_before=total(F.lit(1))).select(
        F.col("order_id").alias("id"),
        "user_id",
        F.col("dt").alias("create_date"),
        utc_hour("created_at").alias("create_hour"),
        order_number.alias("order_number"),
        to_flag(order_number == 1).alias("if_first_order"),
    )


def new_vs_returning_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate daily orders, buyers, amount and discount for first, repeat and anonymous orders."""
    orders = with_first_order_flag(Shop(spark, location).dated_orders())
    is_first = F.col("if_first_order") == "1"
    order_type = (
        F.when(F.col("user_id").isNull(), "anonymous")
        .when(is_first, "first")
        .otherwise("repeat")
    )
    return orders.groupBy("dt", order_type.alias("kind")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("buyers"),
        money_sum("final_total_amount").alias("amount"),
        money_sum("benefit_reduce_amount").alias("discount"),
    )


def first_order_cohort_value(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly spend and cumulative value per user for cohorts defined by first-order week."""
    orders = (
        Shop(spark, location).buyer_orders().withColumn("week", F.trunc("dt", "week"))
    )
    weekly_spend = orders.groupBy("user_id", "week").agg(
        F.sum("final_total_amount").alias("amount")
    )
    cohorts = weekly_spend.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_spend = cohorts.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("buyers"), money_sum("amount").alias("amount")
    )

    cumulative_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    cohort_size = F.first("buyers").over(cumulative_window)
    value_per_user = ratio(F.sum("amount").over(cumulative_window), cohort_size).alias(
        "value_per_user"
    )
    return cohort_spend.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "buyers",
        "amount",
        value_per_user,
    )
