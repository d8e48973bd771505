"""Search order lines by product name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.people import (
    SEARCH_PAGE_AGE_BANDS,
    age_band,
    age_on,
    gender_label,
)
from tillstream.functions.search_terms import contains_keyword
from tillstream.functions.times import parse_date_parameter
from tillstream.model.sales import join_lines_to_orders
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe, semi_join
from tillstream.operators.paging import paginate
from tillstream.operators.relevance import score_by_relevance
from tillstream.session import checkpoint, materialize

# Tokenizer dictionary: common Chinese product and colour terms that are treated as single tokens.
WORD_LIST = ("手机", "台灯", "水壶", "金色", "蓝色")


def sale_search_page(
    spark: SparkSession,
    location: str,
    day: str = "2024-03-01",
    keyword: str = "lamp",
    page: int = 2,
    size: int = 10,
) -> DataFrame:
    """Return one page of a day's order lines whose SKU name contains the keyword, with the total hit count.

    Pages are 1-based and ordered by line ID. Users and SKUs are looked up only for the requested page.
    """
    shop = Shop(spark, location)
    order_date = parse_date_parameter(day)
    matching_sales = join_lines_to_orders(
        _find_lines_by_keyword(shop, keyword),
        shop.orders_of_days(order_date, order_date),
    )
    hits = checkpoint(
        matching_sales.select(
            "order_detail_id",
            "order_id",
            "user_id",
            "sku_id",
            "order_price",
            "sku_name",
            "dt",
        )
    )
    page_hits = paginate(hits, "order_detail_id", page, size)
    users = semi_join(shop.users(), page_hits, "user_id", key_count=size)
    skus = semi_join(
        shop.skus().select("sku_id", "tm_id"), page_hits, "sku_id", key_count=size
    )
    enriched_hits = join_null_safe(
        join_null_safe(page_hits, users, "user_id"), skus, "sku_id"
    ).select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        F.col("gender").alias("user_gender"),
        age_on(F.col("birthday"), F.col("dt")).alias("user_age"),
        "user_level",
        F.col("order_price").alias("sku_price"),
        "sku_name",
        F.col("tm_id").alias("sku_tm_id"),
        "dt",
        "total",
    )
    return enriched_hits.orderBy("order_detail_id")


def sale_search_buyer_shares(
    spark: SparkSession, location: str, keyword: str = "lamp"
) -> DataFrame:
    """Return the daily breakdown of order lines matching the keyword by buyer gender and age band."""
    shop = Shop(spark, location)
    users = shop.users().select(
        "user_id", "birthday", gender_label(F.col("gender")).alias("gender")
    )
    hits = join_null_safe(
        join_lines_to_orders(
            _find_lines_by_keyword(shop, keyword), shop.dated_orders()
        ),
        users,
        "user_id",
    )
    hits_with_age_band = hits.withColumn(
        "age", age_band(age_on(F.col("birthday"), F.col("dt")), SEARCH_PAGE_AGE_BANDS)
    )
    return compute_buyer_shares(hits_with_age_band)


def compute_buyer_shares(sales: DataFrame) -> DataFrame:
    """Compute the count and share of daily sales for each value of the ``gender`` and ``age`` facets."""
    facets = sales.unpivot("dt", ["gender", "age"], "facet", "name")
    counts = facets.groupBy("dt", "facet", "name").agg(F.count("*").alias("value"))
    return counts.withColumn(
        "share", F.col("value") / F.sum("value").over(Window.partitionBy("dt", "facet"))
    )


def sale_search_by_relevance(
    spark: SparkSession,
    location: str,
    words: str = "金色台灯 desk lamp",
    word_list: Sequence[str] = WORD_LIST,
    day: str | None = None,
    page: int | None = None,
    size: int = 10,
) -> DataFrame:
    """Return the order lines whose SKU name contains any search term, ordered by relevance.

    ``day`` restricts the search to that day's sales. ``page`` selects a 1-based page without sorting all hits.
    """
    shop = Shop(spark, location)
    sales = (
        shop.sales()
        if day is None
        else join_lines_to_orders(
            shop.lines(), shop.orders_of_days(*[parse_date_parameter(day)] * 2)
        )
    )
    sales = sales.select("order_detail_id", "order_id", "dt", "sku_id", "sku_name")
    hits = materialize(score_by_relevance(sales, "sku_name", words, word_list))
    sort_order = [F.desc("score"), F.asc("order_detail_id")]
    return (
        hits.orderBy(sort_order)
        if page is None
        else paginate(hits, sort_order, page, size)
    )


def _find_lines_by_keyword(shop: Shop, keyword: str) -> DataFrame:
    return shop.lines_where(contains_keyword(F.col("sku_name"), keyword))
