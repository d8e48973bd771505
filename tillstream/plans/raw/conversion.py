"""Cart conversion and purchase funnel metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_values
from tillstream.functions.times import day_of_millis
from tillstream.model.changes import object_images
from tillstream.model.logs import is_start
from tillstream.operators.joins import join_null_safe, union_all
from tillstream.operators.json_bodies import with_document
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.session import materialize
from tillstream.sources.feeds import Feeds

START, PRODUCT_PAGE, CART_PAGE, ORDER, PAYMENT = FUNNEL_STEPS = range(1, 6)


def cart_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Compute the cart-to-order conversion rate per SKU.

    A cart entry converts if its user ordered the SKU at the same time or later. Entries are joined only to each
    user's latest order of the SKU, which avoids a many-to-many join for very active users.
    """
    images = object_images(Feeds(spark, location).read("cdc_object_feed")).withColumn(
        "table", F.lower("table")
    )
    tables = ("cart_entry", "order_info", "order_detail")
    ids = [
        json_values.get_integer(F.col("image"), name).alias(name)
        for name in ("id", "user_id", "sku_id", "order_id")
    ]
    inserts = images.where((F.lower("type") == "insert") & F.col("table").isin(*tables))
    valid_inserts = inserts.select("table", "seq", "ts", *ids).dropna(
        subset=["ts", "id"]
    )
    deduplicated = materialize(deduplicate_keep_first(valid_inserts, ["table", "id"]))
    entries, orders, lines = (
        deduplicated.where(F.col("table") == table) for table in tables
    )

    orders = orders.select(F.col("id").alias("order_id"), "user_id", "ts")
    purchases = join_null_safe(
        lines.select("order_id", "sku_id"), orders, "order_id", "inner"
    ).groupBy("user_id", "sku_id")
    entries = entries.select("user_id", "sku_id", "ts").dropna()
    joined = join_null_safe(
        entries, purchases.agg(F.max("ts").alias("last_ordered")), ["user_id", "sku_id"]
    )
    converted_count = F.count_if(F.col("last_ordered") >= F.col("ts"))
    sku_counts = joined.groupBy("sku_id").agg(
        F.count("*").alias("entries"), converted_count.alias("converted")
    )
    return sku_counts.withColumn("rate", F.col("converted") / F.col("entries"))


def purchase_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily ordered funnel of signed-in users: app start, product view, cart view, order, payment.

    A user reaches a step at their earliest matching event at or after the previous step. Each step is therefore a
    join against one row per user and day plus a min aggregation, with no need to collect or sort a user's events.
    """
    events = materialize(_extract_funnel_events(Feeds(spark, location)))
    user_day_keys = ["dt", "user_id"]
    step_dfs = [
        events.where(F.col("step") == START)
        .groupBy(*user_day_keys, "step")
        .agg(F.min("millis").alias("since"))
    ]
    for step in FUNNEL_STEPS[1:]:
        candidates = join_null_safe(
            events.where(F.col("step") == step),
            step_dfs[-1].drop("step"),
            user_day_keys,
            "inner",
        )
        qualifying = candidates.where(F.col("millis") >= F.col("since"))
        step_dfs.append(
            materialize(
                qualifying.groupBy(*user_day_keys, "step").agg(
                    F.min("millis").alias("since")
                )
            )
        )
    counts = F.array(
        *[F.count_if(F.col("step") == step) for step in FUNNEL_STEPS]
    ).alias("counts")
    funnel = (
        union_all(*step_dfs)
        .groupBy("dt")
        .agg(counts)
        .select("*", F.posexplode("counts").alias("place", "users"))
    )
    rate = F.try_divide("users", F.get("counts", F.col("place") - 1))
    return funnel.select(
        "dt", (F.col("place") + START).alias("step"), "users", rate.alias("rate")
    )


def _extract_funnel_events(feeds: Feeds) -> DataFrame:
    """Return ``user_id``, ``millis``, ``dt`` and ``step``, with one row per message and matching funnel step."""

    def to_events(
        messages: DataFrame,
        user_id: Column,
        millis: Column,
        conditions: dict[int, Column],
    ) -> DataFrame:
        steps = F.explode(
            F.array(
                *[F.when(condition, step) for step, condition in conditions.items()]
            )
        )
        return messages.select(
            user_id.alias("user_id"), millis.alias("millis"), steps.alias("step")
        )

    log = F.col("document")
    image = F.col("image")
    change_type = F.col("type")
    page = json_values.string(log, "page.name")
    is_paid = json_values.string(image, "order_status") == "PAID"
    app_events = to_events(
        with_document(feeds.read("app_log")),
        json_values.get_integer(log, "common.uid"),
        json_values.get_integer(log, "ts"),
        {
            START: is_start(log),
            PRODUCT_PAGE: page == "product",
            CART_PAGE: page == "cart",
        },
    )
    cdc_events = to_events(
        object_images(feeds.read("cdc_object_feed")).where(
            F.col("table") == "order_info"
        ),
        json_values.get_integer(image, "user_id"),
        F.try_multiply("ts", F.lit(1000)),
        {
            ORDER: change_type == "insert",
            PAYMENT: change_type.isin("insert", "update") & is_paid,
        },
    )
    return (
        union_all(app_events, cdc_events)
        .withColumn("dt", day_of_millis(F.col("millis")))
        .dropna()
    )
