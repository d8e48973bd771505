"""Market basket analysis of SKUs ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.model.shop import Shop
from tillstream.operators.baskets import (
    find_frequent_pairs,
    count_neighbours,
    compute_page_rank,
)
from tillstream.operators.joins import join_null_safe
from tillstream.session import materialize


def sku_bought_together(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = _get_basket_items(Shop(spark, location))
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "sku_a", "sku_b", "together"
    )
    for side in "ab":
        pairs = join_null_safe(
            pairs, item_counts.toDF(f"sku_{side}", f"baskets_{side}"), f"sku_{side}"
        )
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    item_count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("together") * basket_count / item_count_product
    )


def sku_basket_centrality(
    spark: SparkSession, location: str, iterations: int = 10
) -> DataFrame:
    """Compute each SKU's degree and weighted PageRank in the co-purchase graph to identify anchor products."""
    basket_items = _get_basket_items(Shop(spark, location))
    return (
        count_neighbours(basket_items)
        .join(compute_page_rank(basket_items, iterations), "item")
        .withColumnRenamed("item", "sku_id")
    )


def _get_basket_items(shop: Shop) -> DataFrame:
    basket_items = shop.lines().select(
        F.col("order_id").alias("basket"), F.col("sku_id").alias("item")
    )
    return materialize(basket_items.dropna().distinct())
