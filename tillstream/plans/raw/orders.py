"""Order validation and status reports built from the raw single-row CDC feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_values
from tillstream.functions.money import money_sum
from tillstream.functions.times import epoch_to_timestamp, utc_day
from tillstream.model.changes import object_images, warehouse_changes
from tillstream.operators.joins import union_all
from tillstream.session import checkpoint, new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import struct_of
from tillstream.sources.tables import TableSpec

TYPED_ORDER_SCHEMA = """id bigint, province_id bigint, order_status string, user_id bigint, final_total_amount decimal(18,2),
    benefit_reduce_amount decimal(18,2), original_total_amount decimal(18,2), feight_fee decimal(18,2),
    create_time timestamp"""

TYPED_ORDERS = TableSpec("typed_orders", f"seq bigint, {TYPED_ORDER_SCHEMA}")
QUARANTINE = TableSpec(
    "quarantined_orders",
    f"seq bigint, {TYPED_ORDER_SCHEMA}, bad_fields string, body string",
)

# Maps each milestone column to its order status.
MILESTONES = {"paid_at": "PAID", "shipped_at": "SHIPPED", "done_at": "DONE"}


def validate_orders(changes: DataFrame) -> DataFrame:
    """Parse order inserts into typed columns, adding ``bad_fields`` (unparseable fields) and an ``accepted`` flag."""
    image = F.col("image")
    schema = struct_of(TYPED_ORDER_SCHEMA)
    inserts = warehouse_changes(object_images(changes)).where(
        F.col("table") == "order_info"
    )
    typed = inserts.select(
        "seq", *json_values.get_typed_columns(image, schema), "body", "image"
    )
    bad_fields = [
        F.when(F.col(name).isNull() & json_values.text(image, name).isNotNull(), name)
        for name in sorted(schema.names)
    ]
    validated = typed.withColumn("bad_fields", F.concat_ws(",", *bad_fields)).drop(
        "image"
    )
    return validated.withColumn(
        "accepted", F.col("id").isNotNull() & (F.col("bad_fields") == "")
    )


def typed_orders_from_changes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write valid order inserts to a typed table, quarantine invalid ones with their raw bodies, and return both."""
    output = output or new_workspace(spark, "typed-orders")
    validated = validate_orders(Feeds(spark, location).read("cdc_object_feed"))
    orders = checkpoint(
        validated.withColumn("body", F.when(~F.col("accepted"), F.col("body")))
    )
    accepted = TYPED_ORDERS.at(spark, output).replace(orders.where("accepted")).read()
    quarantined = (
        QUARANTINE.at(spark, output).replace(orders.where("not accepted")).read()
    )
    return union_all(
        accepted.withColumns({"bad_fields": F.lit(""), "accepted": F.lit(True)}),
        quarantined.drop("body").withColumn("accepted", F.lit(False)),
    )


def order_status_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's current status, milestone timestamps, and seconds to payment and to shipping."""
    milestone_times = {
        "created_at": _min_ts_where(F.col("type") == "insert"),
        **{
            name: _min_ts_where(F.col("status") == status)
            for name, status in MILESTONES.items()
        },
    }
    updates_by_order = _read_status_updates(Feeds(spark, location)).groupBy("order_id")
    return updates_by_order.agg(
        F.max_by("status", F.struct("ts", "seq")).alias("order_status"),
        *[
            epoch_to_timestamp(seconds, ticks_per_second=1).alias(name)
            for name, seconds in milestone_times.items()
        ],
        F.try_subtract(milestone_times["paid_at"], milestone_times["created_at"]).alias(
            "seconds_to_pay"
        ),
        F.try_subtract(milestone_times["shipped_at"], milestone_times["paid_at"]).alias(
            "seconds_to_ship"
        ),
    )


def booked_amount_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each day's order count and booked amount by current order status.

    The warehouse ingests only order inserts, so the dashboard also counts orders that were later closed or refunded.
    """
    insert_seq = F.when(F.col("type") == "insert", F.col("seq"))
    updates = _read_status_updates(Feeds(spark, location))
    orders = updates.groupBy("order_id").agg(
        F.min(insert_seq).alias("booked_by"),
        F.min_by(utc_day("create_time"), insert_seq).alias("dt"),
        F.min_by("final_total_amount", insert_seq).alias("amount"),
        F.max_by("status", F.struct("ts", "seq")).alias("order_status"),
    )
    booked = orders.where(F.col("booked_by").isNotNull()).groupBy("dt", "order_status")
    return booked.agg(
        F.count("*").alias("order_count"), money_sum("amount").alias("amount")
    )


def _read_status_updates(feeds: Feeds) -> DataFrame:
    """Read the order inserts and updates that have a valid ID and timestamp."""
    image = F.col("image")
    images = object_images(feeds.read("cdc_object_feed"))
    updates = images.where(
        (F.col("table") == "order_info") & F.col("type").isin("insert", "update")
    ).select(
        json_values.get_integer(image, "id").alias("order_id"),
        json_values.text(image, "order_status").alias("status"),
        *json_values.get_typed_columns(
            image, struct_of("create_time timestamp, final_total_amount decimal(18,2)")
        ),
        "type",
        "ts",
        "seq",
    )
    return updates.dropna(subset=["order_id", "ts"])


def _min_ts_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("ts")))
