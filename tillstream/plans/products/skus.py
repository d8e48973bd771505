"""Sales per SKU and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TOTAL_TYPE, money_sum, zero_if_null, ratio
from tillstream.model.shop import Shop
from tillstream.operators.as_of import join_as_of_arrival
from tillstream.operators.joins import join_null_safe
from tillstream.operators.scan import GroupScan, total
from tillstream.session import checkpoint


def category_sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up units, gross sales and orders by SPU (depth 3), leaf category (2), parent category (1) and total (0)."""
    shop = Shop(spark, location)
    levels = ("category2_id", "category3_id", "spu_id")
    catalogue = join_null_safe(shop.skus(), shop.categories(), "category3_id").select(
        "sku_id", *levels
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    totals = (
        join_null_safe(shop.lines(), catalogue, "sku_id")
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            zero_if_null(F.sum("sku_num")).alias("units"),
            money_sum("gross").alias("gross"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    return totals.select("depth", *levels, "units", "gross", "order_count")


def sku_sales_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank SKUs by descending gross sales, with the cumulative amount and share at each rank."""
    lines = Shop(spark, location).lines().where(F.col("sku_id").isNotNull())
    sku_totals = checkpoint(
        lines.groupBy("sku_id").agg(money_sum("gross").alias("gross"))
    )
    scan = GroupScan(
        sku_totals.withColumn("falling", -F.col("gross")),
        by=[],
        order=["falling", "sku_id"],
    )
    running_gross = (F.col("gross_above") + F.col("gross")).cast(MONEY_TOTAL_TYPE)
    return scan.earlier(
        scan.rows, skus_above=total(F.lit(1)), gross_above=total("gross")
    ).select(
        "sku_id",
        "gross",
        (F.col("skus_above") + 1).alias("place"),
        running_gross.alias("running_gross"),
        ratio(running_gross, sku_totals.agg(F.sum("gross")).scalar()).alias(
            "running_share"
        ),
    )


def price_against_list(spark: SparkSession, location: str) -> DataFrame:
    """Count each SKU's order lines sold below or above the point-in-time list price, and sum the markdown."""
    shop = Shop(spark, location)
    list_prices = shop.feeds.read("sku_info").select(
        "seq", "arrived_at", F.col("id").alias("sku_id"), "price"
    )
    lines = shop.lines().select("seq", "arrived_at", "sku_id", "order_price", "sku_num")
    unit_markdown = F.col("price") - F.col("order_price")
    return (
        join_as_of_arrival(lines, list_prices, "sku_id")
        .dropna()
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(unit_markdown > 0).alias("below_list"),
            F.count_if(unit_markdown < 0).alias("above_list"),
            money_sum(unit_markdown * F.col("sku_num")).alias("markdown"),
        )
    )
