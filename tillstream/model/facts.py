"""Order and order line facts, enriched with dimension values as of their arrival time."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import parse_time, time_bucket_start, utc_day, utc_hour
from tillstream.model.dimensions import (
    SKU_JOIN_KEYS,
    SKU_NAMES,
    KeyFilter,
    read_name_histories,
    whole_history,
    with_user_labels,
)
from tillstream.model.sales import SLOT_SECONDS
from tillstream.operators.as_of import (
    join_as_of_arrival,
    histories_are_short,
    join_all_as_of_arrival,
)
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import ENVELOPE_SCHEMA, SHOP_TABLES, struct_of
from tillstream.sources.tables import TableSpec

ORDER_TOPIC = "DWD_ORDER_INFO"
LINE_TOPIC = "DWD_ORDER_DETAIL"

ORDER_FACT_SCHEMA = f"""{SHOP_TABLES["order_info"]}, create_date date, create_hour string, if_first_order string,
    province_name string, province_area_code string, province_iso_code string, province_iso_3166_2 string,
    user_age_group string, user_gender string"""

LINE_FACT_SCHEMA = f"""{SHOP_TABLES["order_detail"]}, spu_id bigint, tm_id bigint, category3_id bigint,
    spu_name string, tm_name string, category3_name string"""

# The id alone is unique. The date and user are in the key only to enable file skipping for lookups on those columns.
ORDER_FACTS = TableSpec(
    "order_facts",
    f"{ORDER_FACT_SCHEMA}, {ENVELOPE_SCHEMA}",
    key=("create_date", "id", "user_id"),
    partition_by="create_date",
)


def to_flag(condition: Column) -> Column:
    """Encode a boolean as a warehouse flag: ``'1'`` if true, otherwise ``'0'``."""
    return F.when(condition, "1").otherwise("0")


def creation_sort_key(created_at: Column) -> Column:
    """Return a sort key for order creation time that puts invalid timestamps last."""
    return F.coalesce(F.unix_seconds(created_at), F.lit(2**63 - 1))


def first_order_sort_key() -> Column:
    """Return the ``order_info`` sort key for the streaming first-order flag. Each user's lowest key is flagged."""
    created_at = parse_time(F.col("create_time"))
    return F.struct(
        time_bucket_start("arrived_at", SLOT_SECONDS).alias("slot"),
        creation_sort_key(created_at).alias("created"),
        "id",
        utc_day(created_at).alias("create_date"),
    )


def read_province_history(feeds: Feeds) -> DataFrame:
    """Read all versions of the province columns used to enrich orders."""
    province_columns = [
        F.col(name).alias(f"province_{name}")
        for name in struct_of(SHOP_TABLES["base_province"]).names
    ]
    return feeds.read("base_province").select("seq", "arrived_at", *province_columns)


def read_buyer_history(feeds: Feeds) -> DataFrame:
    """Read all versions of the user columns used to enrich orders."""
    renames = {
        "id": "user_id",
        "age_group": "user_age_group",
        "gender_name": "user_gender",
    }
    return (
        with_user_labels(feeds.read("user_info"))
        .select("seq", "arrived_at", *renames)
        .withColumnsRenamed(renames)
    )


def enrich_orders(
    orders: DataFrame, feeds: Feeds, key_filter: KeyFilter = whole_history
) -> DataFrame:
    """Add the creation date and hour, province columns and buyer labels to ``order_info`` messages."""
    created_at = parse_time(F.col("create_time"))
    dated_orders = orders.withColumns(
        {"create_date": utc_day(created_at), "create_hour": utc_hour(created_at)}
    )
    histories = {
        "province_id": read_province_history(feeds),
        "user_id": key_filter(read_buyer_history(feeds), orders, "user_id"),
    }
    return join_all_as_of_arrival(dated_orders, histories)


def enrich_lines(
    lines: DataFrame,
    feeds: Feeds,
    key_filter: KeyFilter = whole_history,
    names: Collection[str] = SKU_NAMES,
) -> DataFrame:
    """Add the SPU, trademark and category ids of each line's SKU, plus the ``names`` columns as of that SKU version."""
    all_skus = feeds.read("sku_info").select(
        "seq", "arrived_at", F.col("id").alias("sku_id"), *SKU_JOIN_KEYS
    )
    skus = key_filter(all_skus, lines, "sku_id")
    histories = read_name_histories(skus, feeds, names, key_filter)
    known_short = histories_are_short({"sku_id": skus, **histories})
    return join_as_of_arrival(
        lines,
        join_all_as_of_arrival(skus, histories, known_short),
        "sku_id",
        known_short,
    )
