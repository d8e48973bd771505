"""App log routing and device activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_values
from tillstream.functions.times import day_of_millis, hour_of_millis, utc_day
from tillstream.operators.json_bodies import with_document
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.sources.schemas import APP_START_SCHEMA, struct_of
from tillstream.sources.tables import TableSpec

START = "START"
EVENT = "EVENT"
REJECTED = "REJECTED"

# A log's topic is this prefix plus its route.
LOG_TOPIC_PREFIX = "LOG_"
START_TOPIC = LOG_TOPIC_PREFIX + START

# Inactivity timeout: a longer gap between a device's logs starts a new session.
SESSION_GAP_MILLIS = 30 * 60 * 1000

LOG_ARCHIVE = TableSpec(
    "log_archive",
    "message string, log_date date",
    partition_by="log_date",
    file_format="text",
)

DAILY_ACTIVE = TableSpec(
    "daily_active",
    "mid string, uid string, ar string, ch string, vc string, dt date, hr string, mi string, ts bigint, seq bigint",
    key=("dt", "mid"),
    partition_by="dt",
)

# One row per device, partitioned by its first active date.
NEW_DEVICES = TableSpec(
    "new_devices", "dt date, mid string", key=("dt", "mid"), partition_by="dt"
)


def is_start(document: Column) -> Column:
    """Return whether a parsed log is an app start, meaning it has a non-null top-level ``start`` field."""
    return json_values.text(document, "start").isNotNull()


def route_logs(app_log: DataFrame) -> DataFrame:
    """Deduplicate raw logs and add ``route``, ``log_date`` and the device id ``mid``.

    Bodies that are not JSON objects are marked as rejected and left unchanged. Objects are collapsed to a single line.
    """
    document = F.col("document")
    # Valid JSON only has raw line breaks between tokens, so replacing them doesn't change any values.
    single_line_body = F.regexp_replace("body", r"[\r\n]+", " ")
    return with_document(app_log.dropDuplicates(["seq"])).select(
        *app_log.drop("body").columns,
        F.when(document.isNull(), F.col("body"))
        .otherwise(single_line_body)
        .alias("body"),
        F.when(document.isNull(), REJECTED)
        .when(is_start(document), START)
        .otherwise(EVENT)
        .alias("route"),
        utc_day("arrived_at").alias("log_date"),
        json_values.text(document, "common.mid").alias("mid"),
    )


def to_archive_rows(routed_logs: DataFrame) -> DataFrame:
    """Drop rejected logs and convert the rest to the archive schema."""
    return routed_logs.where(F.col("route") != REJECTED).select(
        F.col("body").alias("message"), "log_date"
    )


def parse_starts(messages: DataFrame) -> DataFrame:
    """Parse start topic messages into typed records, dropping those whose device id is not a string."""
    document = F.col("document")
    valid_messages = with_document(messages).where(
        json_values.string(document, "common.mid").isNotNull()
    )
    return valid_messages.select(
        "seq",
        "arrived_at",
        *json_values.get_typed_columns(document, struct_of(APP_START_SCHEMA)),
    )


def flatten_device_starts(start_log: DataFrame) -> DataFrame:
    """Flatten start records that have a device id and timestamp, adding the UTC date and hour from the device clock."""
    ts_millis = F.col("ts")
    return start_log.where(
        F.col("common.mid").isNotNull() & ts_millis.isNotNull()
    ).select(
        "seq",
        "arrived_at",
        "common.*",
        day_of_millis(ts_millis).alias("dt"),
        hour_of_millis(ts_millis).alias("hr"),
        F.lit("00").alias("mi"),
        "ts",
    )


def daily_active(start_log: DataFrame) -> DataFrame:
    """Return the first start record to arrive for each device and date."""
    return deduplicate_keep_first(flatten_device_starts(start_log), DAILY_ACTIVE.key)


def get_active_days(start_log: DataFrame) -> DataFrame:
    """Return the distinct pairs of device id ``mid`` and active date ``dt``."""
    return flatten_device_starts(start_log).select("mid", "dt").distinct()


def get_first_active_days(active_days: DataFrame) -> DataFrame:
    """Return the earliest active date ``dt`` for each device ``mid``."""
    return active_days.groupBy("mid").agg(F.min("dt").alias("dt"))
