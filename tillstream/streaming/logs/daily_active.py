"""Streaming tables of daily active devices (first app start per device and day) and new devices per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.model.logs import (
    DAILY_ACTIVE,
    NEW_DEVICES,
    START_TOPIC,
    flatten_device_starts,
    parse_starts,
)
from tillstream.operators.joins import anti_join
from tillstream.streaming.first_copies import (
    REPLACES,
    DeduplicatedBatch,
    start_deduplication,
    upsert_first_records,
)
from tillstream.streaming.logs.intake import start_log_intake
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job


def start_daily_active(job: Job) -> StreamingQuery:
    """Maintain the daily-active table from typed start records. Late records are assigned to their event date."""
    return _start_daily_active_query(job, job.source.stream("start_log"))


def start_daily_active_from_logs(job: Job) -> StreamingQuery:
    """Maintain the daily-active table from the collector's start topic."""
    return _start_daily_active_query(job, _read_start_stream(job))


def start_new_devices(job: Job) -> StreamingQuery:
    """Track each device's first active date from typed start records. Late records can move that date earlier."""
    return _start_new_devices_query(job, job.source.stream("start_log"))


def start_new_devices_from_logs(job: Job) -> StreamingQuery:
    """Track each device's first active date from the collector's start topic."""
    return _start_new_devices_query(job, _read_start_stream(job))


LOG_PIPELINE = (
    start_log_intake,
    [start_daily_active_from_logs, start_new_devices_from_logs],
)


def count_hourly_active_devices(daily_active: DataFrame) -> DataFrame:
    """Count devices by the date and hour of their first start, and add the daily total."""
    hourly_counts = daily_active.groupBy("dt", "hr").agg(F.count("*").alias("devices"))
    return hourly_counts.withColumn(
        "day_devices", F.sum("devices").over(Window.partitionBy("dt"))
    )


def daily_active_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream all start records and return the daily-active table."""
    return (
        Job.one_off(spark, location)
        .run(start_daily_active)
        .table(DAILY_ACTIVE)
        .read()
        .drop("seq")
    )


def new_devices_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream all start records and return each device with its first active date."""
    return Job.one_off(spark, location).run(start_new_devices).table(NEW_DEVICES).read()


def logs_to_hourly_actives(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw logs through the collector into the daily-active table, and count its devices per hour."""
    job = Job.one_off(spark, location).run(
        start_log_intake, start_daily_active_from_logs
    )
    return count_hourly_active_devices(job.table(DAILY_ACTIVE).read())


def _read_start_stream(job: Job) -> DataFrame:
    return parse_starts(job.topics.declare(START_TOPIC).stream(START_TOPIC))


def _start_daily_active_query(job: Job, start_log: DataFrame) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch, start_events: DataFrame) -> None:
        upsert_first_records(batch, batch.table(DAILY_ACTIVE), start_events)

    return job.start(
        "daily_active",
        flatten_device_starts(start_log).drop("arrived_at"),
        upsert_batch,
    )


def _start_new_devices_query(job: Job, start_log: DataFrame) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch, deduped: DeduplicatedBatch) -> None:
        table = batch.table(NEW_DEVICES)
        earlier_starts = deduped.rows.where(REPLACES).select("dt", "mid")
        # Most earlier starts fall on the device's stored date. Only the rest need a lookup across all dates.
        backdated_devices = anti_join(
            earlier_starts, table.lookup(earlier_starts), "mid"
        )
        table.upsert(deduped.rows, deletes=table.lookup(backdated_devices, on=["mid"]))

    start_events = flatten_device_starts(start_log).select("mid", "dt", "ts").dropna()
    return start_deduplication(
        job, NEW_DEVICES.name, start_events, ["mid"], upsert_batch, order="ts"
    )
