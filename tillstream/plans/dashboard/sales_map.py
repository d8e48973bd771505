"""Sales map queries: totals and top trademarks per province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, zero_if_null
from tillstream.model.dimensions import with_current_names
from tillstream.model.shop import Shop


def province_sales_map(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate orders, units and amount per province, including provinces with no sales.

    Orders with an unknown province are grouped into one row.
    """
    shop = Shop(spark, location)
    units = shop.lines().groupBy("order_id").agg(F.sum("sku_num").alias("units"))
    orders = shop.orders().join(units, "order_id", "left")
    sales = orders.groupBy(F.col("province_id").alias("ordered_in")).agg(
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("final_total_amount").alias("amount"),
    )
    province_sales = shop.provinces().join(
        sales, F.col("province_id") == F.col("ordered_in"), "full"
    )
    return province_sales.groupBy("province_id", "province_name", "iso_3166_2").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("order_count", "units")],
        money_sum("amount").alias("amount")
    )


def province_top_trademarks(
    spark: SparkSession, location: str, places: int = 3
) -> DataFrame:
    """Return each province's top trademarks by units sold, breaking ties by lowest id."""
    shop = Shop(spark, location)
    sales = shop.with_trademark(shop.sales()).dropna(subset=["province_id", "tm_id"])
    units = sales.groupBy("province_id", "tm_id").agg(
        zero_if_null(F.sum("sku_num")).alias("units")
    )
    rank = F.row_number().over(
        Window.partitionBy("province_id").orderBy(F.desc("units"), "tm_id")
    )
    top_trademarks = units.withColumn("place", rank).where(F.col("place") <= places)
    enriched = with_current_names(top_trademarks, shop.feeds, ["tm_name"])
    return enriched.select("province_id", "place", "tm_id", "tm_name", "units")
