"""A real-time leaderboard of the best-selling trademarks per hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import line_gross, money_sum
from tillstream.functions.times import parse_time, time_bucket_start, utc_day
from tillstream.operators.joins import join_null_safe, union_all
from tillstream.sources.schemas import get_key_column
from tillstream.sources.tables import TableSpec
from tillstream.streaming.first_copies import (
    REPLACES,
    DeduplicatedBatch,
    start_deduplication,
)
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.rollup import Rollup, record
from tillstream.streaming.runtime import Job

LEADERBOARD_SIZE = 5

LEADERBOARD = TableSpec(
    "trademark_leaders",
    "hour_start timestamp, place int, tm_id bigint, tm_name string, gross decimal(38,2), dt date",
    key=("dt", "hour_start", "tm_id"),
    partition_by="dt",
)

# Sales are stored per SKU rather than per trademark, so they can be reattributed when a SKU changes trademark.
_SKU_HOURS = TableSpec(
    "sku_hours",
    "dt date, hour_start timestamp, sku_id bigint, gross decimal(38,2)",
    key=("dt", "hour_start", "sku_id"),
    partition_by="dt",
)

_SKU_BRANDS = TableSpec("sku_brands", "sku_id bigint, tm_id bigint", key=("sku_id",))
_BRAND_NAMES = TableSpec("brand_names", "tm_id bigint, tm_name string", key=("tm_id",))


def start_trademark_leaders(job: Job) -> StreamingQuery:
    """Start ranking each hour's top five trademarks by gross sales, using each SKU's current trademark.

    SKU and trademark updates are streamed with the order lines. A micro-batch re-ranks and writes only the affected
    hours: those of its order lines, those with sales of a SKU that changed trademark, and those listing a renamed
    trademark.
    """

    def stream_feed(feed: str, precedence: Column, *columns: Column | str) -> DataFrame:
        key_cols = [F.lit(feed).alias("feed"), F.col(get_key_column(feed)).alias("id")]
        return job.source.stream(feed).select(
            *key_cols, precedence.alias("precedence"), *columns
        )

    hour_start = time_bucket_start(parse_time(F.col("create_time")), 3600)
    seq = F.col("seq")
    # Deduplication keeps the first occurrence of an order line and the latest version of a dimension row.
    stream = stream_feed(
        "order_detail",
        seq,
        "sku_id",
        hour_start.alias("hour_start"),
        line_gross().alias("gross"),
    )
    for dimension_stream in (
        stream_feed("sku_info", -seq, "tm_id"),
        stream_feed("base_trademark", -seq, "tm_name"),
    ):
        stream = stream.unionByName(dimension_stream, allowMissingColumns=True)
    return start_deduplication(
        job,
        LEADERBOARD.name,
        stream,
        ["feed", "id"],
        _refresh_leaderboard,
        order="precedence",
    )


def hourly_trademark_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Stream all order lines and return the leaderboard."""
    return (
        Job.one_off(spark, location)
        .run(start_trademark_leaders)
        .table(LEADERBOARD)
        .read()
        .drop("dt")
    )


def _to_sku_hour_rows(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset=["sku_id", "hour_start"]).withColumn(
        "dt", utc_day("hour_start")
    )


def _gross_aggregates() -> list[Column]:
    return [money_sum("gross").alias("gross")]


def _refresh_leaderboard(batch: MicroBatch, changes: DeduplicatedBatch) -> None:
    def get_changes(feed: str, key_col: str, *columns: str) -> DataFrame:
        return changes.rows.where(F.col("feed") == feed).select(
            F.col("id").alias(key_col), *columns
        )

    leaderboard = batch.table(LEADERBOARD)
    sku_hours = batch.state(_SKU_HOURS)
    sku_brands = batch.state(_SKU_BRANDS)
    brand_names = batch.state(_BRAND_NAMES)
    new_lines = changes._replace(
        rows=get_changes(
            "order_detail", "id", "sku_id", "hour_start", "gross", REPLACES
        )
    )
    lines, reassigned_sales, renamed_leaders = batch.together(
        lambda: record(batch, new_lines),
        lambda: sku_hours.lookup(
            sku_brands.store_news(get_changes("sku_info", "sku_id", "tm_id")),
            on=["sku_id"],
        ),
        lambda: leaderboard.lookup(
            brand_names.store_news(get_changes("base_trademark", "tm_id", "tm_name")),
            on=["tm_id"],
        ),
    )
    updated_sales = Rollup(_SKU_HOURS, _to_sku_hour_rows, _gross_aggregates).update(
        batch, sku_hours, lines
    )
    affected_hours = union_all(
        *[
            df.select("dt", "hour_start")
            for df in (updated_sales, reassigned_sales, renamed_leaders)
        ]
    )
    affected_hours = batch.keep(affected_hours.distinct())

    sales = sku_hours.lookup(affected_hours, on=affected_hours.columns)
    sales = join_null_safe(
        sales, sku_brands.lookup(sales, used_once=True).dropna(), "sku_id", "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("gross"), "tm_id")
    )
    ranked_df = (
        sales.groupBy("dt", "hour_start", "tm_id")
        .agg(*_gross_aggregates())
        .withColumn("place", rank)
    )
    leaders = join_null_safe(
        ranked_df.where(F.col("place") <= LEADERBOARD_SIZE), brand_names.read(), "tm_id"
    )
    leaderboard.revise(
        leaderboard.lookup(affected_hours, on=affected_hours.columns),
        batch.keep(leaders),
    )
