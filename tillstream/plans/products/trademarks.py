"""Sales and buyers per trademark, attributed to each SKU's current trademark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, zero_if_null, ratio
from tillstream.functions.people import age_band, age_on, gender_label
from tillstream.model.sales import join_lines_to_orders
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe

# 2^14 HyperLogLog registers: at most 16 KB per trademark and province, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def trademark_day_over_day(spark: SparkSession, location: str) -> DataFrame:
    """Compute each trademark's daily gross sales, rank, share of the daily total and day-over-day ratio.

    The windows process one row per day and trademark, regardless of the number of order lines.
    """
    shop = Shop(spark, location)
    sales = shop.with_trademark(join_lines_to_orders(shop.lines(), shop.dated_orders()))
    daily_sales = sales.groupBy("dt", "tm_id").agg(money_sum("gross").alias("gross"))
    previous_day_window = (
        Window.partitionBy("tm_id").orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    day_window = Window.partitionBy("dt")
    return daily_sales.withColumn(
        "gross_before", zero_if_null(F.max("gross").over(previous_day_window))
    ).withColumns(
        {
            "ratio": ratio(F.col("gross"), F.col("gross_before")),
            "share": ratio(F.col("gross"), F.sum("gross").over(day_window)),
            "place": F.rank().over(day_window.orderBy(F.desc("gross"))),
        }
    )


def trademark_repurchase_rate(spark: SparkSession, location: str) -> DataFrame:
    """Compute each trademark's monthly buyer count and the share who bought it in more than one order."""
    shop = Shop(spark, location)
    sales = shop.with_trademark(
        join_lines_to_orders(shop.lines(), shop.buyer_orders())
    ).where(F.col("tm_id").isNotNull())
    buyers = sales.groupBy(
        F.trunc("dt", "month").alias("month_start"), "tm_id", "user_id"
    ).agg((F.min("order_id") != F.max("order_id")).alias("repeats"))
    counts = buyers.groupBy("month_start", "tm_id").agg(
        F.count("*").alias("buyers"), F.count_if("repeats").alias("repeat_buyers")
    )
    return counts.withColumn("rate", F.col("repeat_buyers") / F.col("buyers"))


def trademark_discount_cost(spark: SparkSession, location: str) -> DataFrame:
    """Allocate order discounts and freight to trademarks in proportion to each line's gross amount."""
    shop = Shop(spark, location)
    sales = shop.with_trademark(shop.sales().where(F.col("original_total_amount") != 0))
    weight = ratio(F.col("gross"), F.col("original_total_amount"))
    return sales.groupBy("tm_id").agg(
        money_sum("gross").alias("gross"),
        F.sum(weight * zero_if_null("benefit_reduce_amount")).alias("discount"),
        F.sum(weight * zero_if_null("feight_fee")).alias("freight"),
    )


def trademark_buyer_mix(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each trademark's distinct buyers and gross sales by gender and age band as of the order date."""
    shop = Shop(spark, location)
    users = shop.users().select(
        "user_id", "birthday", gender_label(F.col("gender")).alias("user_gender")
    )
    orders = join_null_safe(shop.dated_orders(), users, "user_id")
    orders_with_age_band = orders.withColumn(
        "user_age_group", age_band(age_on(F.col("birthday"), F.col("dt")))
    )
    grouped_sales = shop.with_trademark(
        join_lines_to_orders(shop.lines(), orders_with_age_band)
    ).groupBy("tm_id", "user_age_group", "user_gender")
    return grouped_sales.agg(
        F.count_distinct("user_id").alias("buyers"), money_sum("gross").alias("gross")
    )


def trademark_buyer_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per trademark and province. A null province marks the total across all provinces."""
    shop = Shop(spark, location)
    sales = shop.with_trademark(shop.sales()).dropna(
        subset=["tm_id", "province_id", "user_id"]
    )
    province_sketches = sales.groupBy("tm_id", "province_id").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    )
    return province_sketches.groupingSets(
        [["tm_id", "province_id"], ["tm_id"]], "tm_id", "province_id"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
