"""Streaming sessionization by device. Late logs can extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import json_values
from tillstream.functions.times import day_of_millis
from tillstream.model.logs import SESSION_GAP_MILLIS, is_start
from tillstream.operators.json_bodies import with_document
from tillstream.operators.key_bounds import compute_covering_ranges
from tillstream.operators.sessions import merge_sessions
from tillstream.sources.tables import TableSpec
from tillstream.streaming.first_copies import REPLACES, upsert_first_records
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job

SESSIONS = TableSpec(
    "device_sessions",
    "mid string, first_ts bigint, last_ts bigint, event_count bigint, start_count bigint, last_dt date",
    key=("last_dt", "mid", "first_ts", "last_ts"),
    partition_by="last_dt",
)

# Tracks processed events so that redelivered logs are not counted twice.
_EVENTS = TableSpec(
    "events",
    "dt date, ts bigint, mid string, is_view boolean",
    key=("dt", "ts", "mid"),
    partition_by="dt",
)


def start_device_sessions(job: Job) -> StreamingQuery:
    """Maintain each device's sessions, starting a new one after more than 30 minutes of inactivity.

    Logs with the same device and timestamp count as one event, which is a start event if any of them is.
    """
    document = F.col("document")
    logs = with_document(job.source.stream("app_log")).select(
        json_values.string(document, "common.mid").alias("mid"),
        json_values.get_integer(document, "ts").alias("ts"),
        (~is_start(document)).alias("is_view"),
    )
    return job.start(
        "device_sessions",
        logs.dropna().withColumn("dt", day_of_millis(F.col("ts"))),
        _extend_sessions,
    )


def device_sessions_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream all raw logs and return the session table."""
    return (
        Job.one_off(spark, location)
        .run(start_device_sessions)
        .table(SESSIONS)
        .read()
        .drop("last_dt")
    )


def _extend_sessions(batch: MicroBatch, logs: DataFrame) -> None:
    events = upsert_first_records(
        batch, batch.state(_EVENTS), batch.keep(logs), order="is_view"
    )
    # A replacement is an already counted event that has been reclassified as a start event.
    intervals = events.select(
        "mid",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        (~F.col(REPLACES)).cast("bigint").alias("event_count"),
        (~F.col("is_view")).cast("bigint").alias("start_count"),
    )
    table = batch.table(SESSIONS)
    nearby_sessions = table.lookup(
        events, on=["mid"], where=_nearby_sessions_filter(events)
    )
    merged_sessions = merge_sessions(
        intervals.unionByName(nearby_sessions.drop("last_dt")),
        "mid",
        SESSION_GAP_MILLIS,
    )
    table.revise(
        nearby_sessions,
        batch.keep(
            merged_sessions.withColumn("last_dt", day_of_millis(F.col("last_ts")))
        ),
    )


def _nearby_sessions_filter(events: DataFrame) -> Column:
    """Build a predicate that matches every session the events could affect.

    It uses multiple time ranges so that one outlier from a reset device clock doesn't force a full history scan.
    """
    condition = F.lit(False)
    for min_ts, max_ts in compute_covering_ranges(
        events, F.col("ts"), day_of_millis(F.col("ts"))
    ):
        start = max(min_ts - SESSION_GAP_MILLIS, -(2**63))
        end = min(max_ts + SESSION_GAP_MILLIS, 2**63 - 1)
        lower_bound_filter = (F.col("last_ts") >= start) & _min_partition_filter(
            F.col("last_dt"), start
        )
        condition |= lower_bound_filter & (F.col("first_ts") <= end)
    return condition


def _min_partition_filter(date_col: Column, min_millis: int) -> Column:
    """Build a predicate that prunes earlier partitions. A timestamp outside the valid date range prunes nothing."""
    return F.coalesce(date_col >= day_of_millis(F.lit(min_millis)), F.lit(True))
