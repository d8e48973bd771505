"""Sales table backfills, including order lines that arrived too late for the streaming join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, zero_if_null
from tillstream.functions.times import parse_time_parameter
from tillstream.model.dimensions import SKU_JOIN_KEYS, with_current_names
from tillstream.model.facts import read_buyer_history, read_province_history
from tillstream.model.sales import (
    LINE_SHARES,
    ORDER_WIDE,
    join_lines_to_orders,
    join_and_allocate_payments,
)
from tillstream.model.shop import Shop
from tillstream.operators.amount_split import AllocationRule
from tillstream.operators.joins import join_null_safe, anti_join
from tillstream.operators.versions import deduplicate_keep_latest
from tillstream.plans.buyers.first_orders import with_first_order_flag
from tillstream.session import checkpoint, new_workspace
from tillstream.sources.tables import StoredTable, TableSpec

DAILY_SALES = TableSpec(
    "daily_sales",
    "order_detail_id bigint, order_id bigint, sku_id bigint, gross decimal(38,2), dt date",
    partition_by="dt",
)


def amount_split_balanced(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each order's payment across its lines. A complete order's shares sum exactly to its payment."""
    return (
        Shop(spark, location)
        .shares(AllocationRule.BALANCED)
        .select(*LINE_SHARES.column_names)
    )


def order_wide_backfill(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild the wide table from all sales, with current dimensions, exact first-order flags and balanced allocation."""
    shop = Shop(spark, location)
    orders = with_first_order_flag(shop.orders().drop("expire_time", "operate_time"))
    for history, key in (
        (read_province_history(shop.feeds), "province_id"),
        (read_buyer_history(shop.feeds), "user_id"),
    ):
        orders = join_null_safe(
            orders,
            deduplicate_keep_latest(history, [key]).drop("seq", "arrived_at"),
            key,
        )
    skus = with_current_names(shop.skus().select("sku_id", *SKU_JOIN_KEYS), shop.feeds)
    lines = (
        shop.lines()
        .withColumnRenamed("order_price", "sku_price")
        .drop("line_create_time")
    )
    sales = join_and_allocate_payments(
        lines, orders, AllocationRule.BALANCED, shop.huge_orders()
    )
    table = ORDER_WIDE.at(spark, output or new_workspace(spark, "wide")).replace(
        join_null_safe(sales, skus, "sku_id")
    )
    return table.read().drop("seq", "known_at")


def load_sales(table: StoredTable, sales: DataFrame) -> StoredTable:
    """Append sales not yet in the table. The load is idempotent and leaves other date partitions untouched."""
    new_sales = anti_join(
        sales, table.lookup(sales, on=["dt", "order_detail_id"]), "order_detail_id"
    )
    return table if new_sales.isEmpty() else table.append(new_sales)


def late_day_rebuild(
    spark: SparkSession,
    location: str,
    cut: str = "2024-03-04",
    output: str | None = None,
) -> DataFrame:
    """Load sales known before ``cut``, then the late-arriving ones, and report which date partitions changed."""
    shop = Shop(spark, location)
    table = DAILY_SALES.at(spark, output or new_workspace(spark, "daily-sales"))
    sales = checkpoint(
        join_lines_to_orders(shop.lines(), shop.dated_orders()).select(
            *table.schema.names, "known_at"
        )
    )
    is_before_cutoff = F.col("known_at") < parse_time_parameter(cut)
    first_load = load_sales(table, sales.where(is_before_cutoff)).read()
    second_load = load_sales(table, sales.where(~is_before_cutoff)).read()

    daily_totals = second_load.groupBy("dt").agg(
        F.count("*").alias("lines_after"), money_sum("gross").alias("gross")
    )
    lines_before = zero_if_null("count")
    return daily_totals.join(first_load.groupBy("dt").count(), "dt", "left").select(
        "dt",
        lines_before.alias("lines_before"),
        "lines_after",
        "gross",
        (F.col("lines_after") > lines_before).alias("touched"),
    )
