"""Consistency checks across orders, order lines and dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TOTAL_TYPE, money_sum, zero_if_null, ratio
from tillstream.functions.times import MICROS_PER_SECOND
from tillstream.model.facts import first_order_sort_key
from tillstream.model.sales import is_within_join_window, arrival_lag_micros
from tillstream.model.shop import Shop
from tillstream.operators.amount_split import AllocationRule
from tillstream.operators.joins import join_null_safe, union_all, anti_join
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import get_key_column

# Join windows to compare, in seconds: from one time slot to one day.
CANDIDATE_WINDOWS = (5, 30, 100, 600, 3600, 86_400)


def join_loss_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the lines and orders dropped by the streaming join, with the reason and the affected amount."""
    shop = Shop(spark, location)
    lines, orders = shop.lines(), shop.orders()
    has_no_order = F.col("order_arrived_at").isNull()
    reason = (
        F.when(has_no_order, "no_order")
        .when(arrival_lag_micros() > 0, "line_late")
        .otherwise("order_late")
    )
    unmatched = join_null_safe(lines, orders, "order_id").where(
        has_no_order | ~is_within_join_window()
    )
    unmatched_lines = unmatched.select(
        reason.alias("reason"),
        F.col("order_detail_id").alias("id"),
        "order_id",
        F.col("gross").alias("amount"),
        (arrival_lag_micros() / MICROS_PER_SECOND).alias("gap_seconds"),
    )
    empty_orders = anti_join(orders, lines, "order_id").select(
        F.lit("no_lines").alias("reason"),
        F.col("order_id").alias("id"),
        "order_id",
        zero_if_null("final_total_amount").alias("amount"),
    )
    return unmatched_lines.unionByName(empty_orders, allowMissingColumns=True)


def join_window_coverage(
    spark: SparkSession, location: str, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Compute the line count and gross amount that the streaming join would match for each window size."""
    window_stats = []
    for seconds in windows:
        is_matched = is_within_join_window(seconds)
        line_count = F.count_if(is_matched)
        gross = money_sum(F.when(is_matched, F.col("gross")))
        window_stats.append(
            F.struct(
                F.lit(seconds).alias("window_seconds"),
                line_count.alias("line_count"),
                gross.alias("gross"),
                ratio(line_count, F.count("*")).alias("line_share"),
                ratio(gross, F.sum("gross")).alias("gross_share"),
            )
        )
    return (
        Shop(spark, location)
        .sales()
        .agg(F.array(*window_stats).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def first_order_flag_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find users whose earliest order arrived late, so the streaming job flagged a different order as their first."""
    messages = Feeds(spark, location).read("order_info")
    orders = (
        deduplicate_keep_first(messages, ["id"])
        .where(F.col("user_id").isNotNull())
        .withColumn("claim", first_order_sort_key())
    )
    users = orders.groupBy("user_id").agg(
        F.min("claim")["id"].alias("flagged_order_id"),
        F.min(F.struct("claim.created", "id"))["id"].alias("earliest_order_id"),
    )
    return users.where(F.col("flagged_order_id") != F.col("earliest_order_id"))


def order_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Find orders whose lines don't sum to the total, or whose payment isn't the total minus discount plus freight."""
    shop = Shop(spark, location)
    line_totals = (
        shop.lines()
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum("gross").alias("gross"))
    )
    amount_due = (
        zero_if_null("original_total_amount")
        - zero_if_null("benefit_reduce_amount")
        + zero_if_null("feight_fee")
    )
    differences = (
        shop.orders()
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("gross").alias("gross"),
            (zero_if_null("original_total_amount") - zero_if_null("gross"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("line_gap"),
            (zero_if_null("final_total_amount") - amount_due)
            .cast(MONEY_TOTAL_TYPE)
            .alias("payment_gap"),
        )
    )
    return differences.where((F.col("line_gap") != 0) | (F.col("payment_gap") != 0))


def split_drift_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find orders where the streaming allocation rule, given all lines, allocates more or less than was paid."""
    allocations = Shop(spark, location).shares(AllocationRule.LIVE)
    allocated = money_sum("final_detail_amount")
    orders = allocations.groupBy("order_id").agg(
        allocated.alias("allocated"),
        (allocated - zero_if_null(F.max("final_total_amount")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("drift"),
        F.count_if("took_remainder").alias("remainder_lines"),
    )
    return orders.where(F.col("drift") != 0)


def missing_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys in orders, lines and SKUs, including nulls, that have no match in their dimension feed."""
    shop = Shop(spark, location)
    orders = shop.orders()
    lines = shop.lines()
    skus = shop.skus()
    foreign_keys = (
        ("order_user", orders, "user_id", "user_info"),
        ("order_province", orders, "province_id", "base_province"),
        ("line_sku", lines, "sku_id", "sku_info"),
        ("sku_spu", skus, "spu_id", "spu_info"),
        ("sku_trademark", skus, "tm_id", "base_trademark"),
        ("sku_category", skus, "category3_id", "base_category3"),
    )

    def select_ids(name: str, df: DataFrame, key_col: str) -> DataFrame:
        return df.select(F.lit(name).alias("link"), F.col(key_col).alias("missing_id"))

    referenced_ids = union_all(
        *[select_ids(name, df, key_col) for name, df, key_col, _ in foreign_keys]
    )
    dimension_ids = union_all(
        *[
            select_ids(name, shop.feeds.read(feed), get_key_column(feed))
            for name, _, _, feed in foreign_keys
        ]
    )
    reference_counts = referenced_ids.groupBy("link", "missing_id").agg(
        F.count("*").alias("referrers")
    )
    return reference_counts.join(
        dimension_ids.distinct(), ["link", "missing_id"], "left_anti"
    )
