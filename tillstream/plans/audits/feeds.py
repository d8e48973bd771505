"""How the feeds deliver: repeats, delays and dominant keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import parse_time, utc_day
from tillstream.model.logs import daily_active
from tillstream.operators.heavy_hitters import find_heavy_hitters
from tillstream.operators.joins import union_all
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.sources.feeds import Feeds

AUDITED_FEEDS = ("order_info", "order_detail", "user_info", "sku_info")

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# For each kind of key, the feed and the column that hold it.
KEY_KINDS = {
    "device": ("start_log", "common.mid"),
    "user": ("order_info", "user_id"),
    "sku": ("order_detail", "sku_id"),
}


def feed_redelivery_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per feed and day, how many messages are an id's first, repeat earlier content, or change it.

    No message is compared with another. The first copies of ids and of contents are counted, and the rest follows.
    """
    feeds, counted = Feeds(spark, location), []
    for name in AUDITED_FEEDS:
        messages = feeds.read(name)
        content = messages.drop("seq", "arrived_at").columns
        kinds = {
            "message": messages,
            "new_content": deduplicate_keep_first(messages, content),
            "new_id": deduplicate_keep_first(messages, ["id"]),
        }
        counted += [
            rows.select(
                F.lit(name).alias("feed"),
                utc_day("arrived_at").alias("dt"),
                F.lit(kind).alias("kind"),
            )
            for kind, rows in kinds.items()
        ]
    messages, contents, ids = (
        F.count_if(F.col("kind") == kind)
        for kind in ("message", "new_content", "new_id")
    )
    return (
        union_all(*counted)
        .groupBy("feed", "dt")
        .agg(
            messages.alias("messages"),
            ids.alias("firsts"),
            (messages - contents).alias("repeats"),
            (contents - ids).alias("changes"),
        )
    )


def late_log_filing(spark: SparkSession, location: str) -> DataFrame:
    """On which days each day's active devices were reported, and how complete the day was by then."""
    actives = daily_active(Feeds(spark, location).read("start_log"))
    filed = actives.groupBy("dt", utc_day("arrived_at").alias("arrival_dt")).agg(
        F.count("*").alias("devices")
    )
    day = Window.partitionBy("dt")
    so_far = F.sum("devices").over(day.orderBy("arrival_dt"))
    return filed.withColumn("complete_share", so_far / F.sum("devices").over(day))


def arrival_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per feed and arrival day, estimated quantiles and the maximum of how late messages arrive, in milliseconds."""
    feeds = Feeds(spark, location)
    created = F.unix_millis(parse_time(F.col("create_time")))
    delays = [
        feeds.read(name).select(
            F.lit(name).alias("feed"),
            utc_day("arrived_at").alias("dt"),
            F.try_subtract(F.unix_millis("arrived_at"), happened).alias("delay"),
        )
        for name, happened in (
            ("start_log", F.col("ts")),
            ("order_info", created),
            ("order_detail", created),
        )
    ]
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), accuracy=5000
    )
    return (
        union_all(*delays)
        .dropna()
        .groupBy("feed", "dt")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
            F.max("delay").alias("max_ms"),
        )
    )


def dominant_key_estimates(
    spark: SparkSession, location: str, share: float = 0.005
) -> DataFrame:
    """The devices, users and skus that hold at least ``share`` of their feed's rows, with their row counts."""
    feeds = Feeds(spark, location)
    found = [
        find_heavy_hitters(feeds.read(feed).select(column), share).select(
            F.lit(kind).alias("kind"),
            F.col("value").cast("string").alias("key_value"),
            F.col("count").alias("row_estimate"),
        )
        for kind, (feed, column) in KEY_KINDS.items()
    ]
    return union_all(*found)
