"""Log collector that archives and routes each raw app log exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import utc_day
from tillstream.model.logs import (
    LOG_ARCHIVE,
    LOG_TOPIC_PREFIX,
    REJECTED,
    to_archive_rows,
    route_logs,
)
from tillstream.operators.joins import anti_join
from tillstream.sources.tables import TableSpec
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job

# Duplicates of a log share its date and seq, so deduplication reads very little data and needs no state store.
_RECEIPTS = TableSpec("receipts", "seq bigint, log_date date", partition_by="log_date")


def start_log_intake(job: Job) -> StreamingQuery:
    """Archive well-formed logs as JSON lines by day and route them to the start or the event topic.

    Malformed bodies are sent unchanged to a dead-letter topic for inspection.
    """
    return job.start("log_intake", job.source.stream("app_log"), _ingest_logs)


def read_routed_logs(job: Job) -> DataFrame:
    """Read each log's route, date and single-line message (null if rejected) from the collector's topics."""
    route = F.substr("topic", F.lit(len(LOG_TOPIC_PREFIX) + 1))
    return job.topics.read_topics(LOG_TOPIC_PREFIX).select(
        "seq",
        route.alias("route"),
        utc_day("arrived_at").alias("log_date"),
        F.when(route != REJECTED, F.col("body")).alias("message"),
    )


def app_log_intake(spark: SparkSession, location: str) -> DataFrame:
    """Stream all raw logs through the collector and return each log with its route."""
    return read_routed_logs(Job.one_off(spark, location).run(start_log_intake))


def _ingest_logs(batch: MicroBatch, messages: DataFrame) -> None:
    receipts = batch.state(_RECEIPTS)
    duplicates = receipts.lookup(
        messages.withColumn("log_date", utc_day("arrived_at")), on=["log_date", "seq"]
    )
    logs = batch.keep(route_logs(anti_join(messages, duplicates, "seq")))
    topic = F.concat(F.lit(LOG_TOPIC_PREFIX), "route").alias("topic")
    batch.publish(
        logs.select(
            "seq", "arrived_at", "shard", topic, F.col("mid").alias("key"), "body"
        )
    )
    batch.together(
        lambda: batch.table(LOG_ARCHIVE).append(to_archive_rows(logs)),
        lambda: receipts.append(logs),
    )
