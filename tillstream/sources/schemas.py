"""Explicit feed schemas. Schemas are never inferred from data."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Every message carries its sequence number within the feed and its arrival timestamp.
ENVELOPE_SCHEMA = "seq bigint, arrived_at timestamp"

# The shop's database tables, primary key first. "feight_fee" matches the spelling in the source database.
SHOP_TABLES = {
    "base_province": "id bigint, name string, area_code string, iso_code string, iso_3166_2 string",
    "base_trademark": "tm_id bigint, tm_name string",
    "base_category3": "id bigint, name string, category2_id bigint",
    "spu_info": "id bigint, spu_name string",
    "user_info": "id bigint, user_level string, birthday string, gender string",
    "sku_info": """id bigint, spu_id bigint, price decimal(18,2), sku_name string, tm_id bigint,
        category3_id bigint, create_time string""",
    "order_info": """id bigint, province_id bigint, order_status string, user_id bigint,
        final_total_amount decimal(18,2), benefit_reduce_amount decimal(18,2), original_total_amount decimal(18,2),
        feight_fee decimal(18,2), expire_time string, create_time string, operate_time string""",
    "order_detail": """id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint,
        sku_name string, create_time string""",
}

FACT_TABLES = ("order_info", "order_detail")

DEVICE_SCHEMA = "struct<mid: string, uid: string, ar: string, ch: string, vc: string>"
APP_START_SCHEMA = (
    f"common {DEVICE_SCHEMA}, start struct<entry: string, load_ms: bigint>, ts bigint"
)

# Record feeds carry typed records; raw feeds carry unparsed message bodies.
RECORD_FEEDS = {**SHOP_TABLES, "start_log": APP_START_SCHEMA}
RAW_FEEDS = ("app_log", "cdc_object_feed", "cdc_array_feed")
RAW_MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, shard int, body string"

# A message's position in a feed with no ordering across shards.
SHARD_POSITION_SCHEMA = "arrived_at timestamp, shard int, shard_offset bigint"

# Schema of messages published by jobs. ``revision`` increases each time a job publishes.
MESSAGE_SCHEMA = f"{RAW_MESSAGE_SCHEMA}, pos int, topic string, key string, action string, revision bigint"

# Message actions: insert a new row, replace the previous row for the key, or retract a row.
ADD, REVISE, RETRACT = "add", "revise", "retract"


def feed_schema(name: str, record_schema: str | None = None) -> str:
    """Return a feed's schema DDL. Non-input feeds are published topics, with an optional ``record_schema``."""
    if name in RECORD_FEEDS:
        return f"{ENVELOPE_SCHEMA}, {RECORD_FEEDS[name]}"
    if name in RAW_FEEDS:
        return RAW_MESSAGE_SCHEMA
    return (
        f"{MESSAGE_SCHEMA}, record struct<{record_schema}>"
        if record_schema
        else MESSAGE_SCHEMA
    )


def get_key_column(table: str) -> str:
    """Return the primary key column of a shop table."""
    return SHOP_TABLES[table].split()[0]


@cache
def struct_of(columns: str) -> StructType:
    """Parse a DDL string into a ``StructType``."""
    return StructType.fromDDL(columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the optimized plan proves that ``df`` is empty, without running a Spark job."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0
