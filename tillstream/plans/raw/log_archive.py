"""Archive app logs by day and reload the archive into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import day_of_millis, hour_of_millis
from tillstream.model.logs import LOG_ARCHIVE, to_archive_rows, route_logs
from tillstream.session import new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.records import parse_bodies
from tillstream.sources.schemas import DEVICE_SCHEMA
from tillstream.sources.tables import StoredTable, TableSpec

# Fields parsed from each archived line. ``start`` may hold any value, so it is read as a string.
ARCHIVED_LOG_SCHEMA = f"common {DEVICE_SCHEMA}, start string, ts bigint"

FLAT_LOGS = TableSpec(
    "flat_logs",
    """log_date date, is_start boolean, mid string, uid string, ar string, ch string, vc string, ts bigint,
    dt date, hr string""",
    partition_by="dt",
)


def parse_archive(archive: StoredTable) -> DataFrame:
    """Parse each archived line into a flat, typed row, deriving the date and hour from the device timestamp."""
    logs = parse_bodies(
        archive.read().withColumnRenamed("message", "body"), ARCHIVED_LOG_SCHEMA
    )
    return logs.select(
        "log_date",
        F.col("start").isNotNull().alias("is_start"),
        "common.*",
        "ts",
        day_of_millis(F.col("ts")).alias("dt"),
        hour_of_millis(F.col("ts")).alias("hr"),
    )


def log_archive_reload(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Archive well-formed logs as JSON lines by arrival date, then load them into a table partitioned by event date."""
    output = output or new_workspace(spark, "log-archive")
    valid_logs = to_archive_rows(route_logs(Feeds(spark, location).read("app_log")))
    archive = LOG_ARCHIVE.at(spark, output).replace(valid_logs)
    return FLAT_LOGS.at(spark, output).replace(parse_archive(archive)).read()
