"""Unify and reconcile the two CDC feeds, and profile schema drift in row images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_values
from tillstream.functions.times import epoch_to_timestamp
from tillstream.model.changes import array_images, object_images, row_changes
from tillstream.operators.joins import join_null_safe, union_all
from tillstream.session import checkpoint, new_workspace
from tillstream.sources.feeds import Feeds, safe_folder_name
from tillstream.sources.tables import TableSpec

CHANGE_LOG = TableSpec(
    "change_log",
    """feed string, seq bigint, pos int, table_name string, op string, row_id bigint, changed_at timestamp,
    image string, table_folder string""",
    partition_by="table_folder",
)


def read_all_changes(feeds: Feeds) -> DataFrame:
    """Read both CDC feeds into one schema. Object feed timestamps are in seconds, array feed ones in milliseconds."""
    object_changes = _to_change_log_rows(
        object_images(feeds.read("cdc_object_feed")), "object", ticks_per_second=1
    )
    array_changes = _to_change_log_rows(
        array_images(feeds.read("cdc_array_feed")), "array", ticks_per_second=1000
    )
    return union_all(object_changes, array_changes)


def unified_change_log(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write both feeds' changes and row images to one log partitioned by table, and return the change metadata."""
    changes = read_all_changes(Feeds(spark, location)).withColumn(
        "table_folder", safe_folder_name(F.col("table_name"))
    )
    change_log = CHANGE_LOG.at(
        spark, output or new_workspace(spark, "change-log")
    ).replace(changes)
    return change_log.read().drop("image", "table_folder")


def change_feed_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Return the row inserts, updates and deletes that appear in only one of the two feeds."""
    changes = read_all_changes(Feeds(spark, location)).where(
        F.col("row_id").isNotNull()
    )
    in_object_feed = F.col("feed") == "object"
    feed_presence = changes.groupBy("table_name", "op", "row_id").agg(
        F.bool_or(in_object_feed).alias("object"),
        F.bool_or(~in_object_feed).alias("array"),
        F.min("seq").alias("first_seq"),
    )
    only_in = F.when(F.col("object"), "object").otherwise("array").alias("only_in")
    return feed_presence.where(F.col("object") != F.col("array")).select(
        "table_name", "op", "row_id", only_in, "first_seq"
    )


def change_field_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile each table's row image fields in the object feed: presence, value types, and first and last arrival."""
    images = object_images(Feeds(spark, location).read("cdc_object_feed"))
    field_values = images.select(
        F.lower("table").alias("table_name"),
        "arrived_at",
        F.posexplode(json_values.object_to_map(F.col("image"))).alias(
            "position", "field", "value"
        ),
    )
    value_type = F.schema_of_variant("value")
    field_stats = field_values.groupBy("table_name", "field").agg(
        F.count("*").alias("present"),
        F.count_if(F.col("position") == 0).alias("leading"),
        F.count_if(value_type == "VOID").alias("null_values"),
        F.count_if(value_type == "STRING").alias("string_values"),
        F.count_if(
            value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
        ).alias("number_values"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    # Each image has one field at position 0, so summing ``leading`` counts a table's messages without reparsing.
    field_stats = checkpoint(field_stats)
    message_counts = field_stats.groupBy("table_name").agg(
        F.sum("leading").alias("messages")
    )
    profile = join_null_safe(field_stats, message_counts, "table_name").withColumn(
        "leading", F.col("messages") - F.col("present")
    )
    return profile.withColumnRenamed("leading", "absent").drop("messages")


def _to_change_log_rows(
    images: DataFrame, feed: str, ticks_per_second: int
) -> DataFrame:
    return row_changes(images).select(
        F.lit(feed).alias("feed"),
        "seq",
        "pos",
        "table_name",
        "op",
        "row_id",
        epoch_to_timestamp(F.col("ts"), ticks_per_second).alias("changed_at"),
        F.col("image_json").alias("image"),
    )
