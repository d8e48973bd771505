"""Route CDC events to one topic per source table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.model.changes import (
    TABLE_TOPIC_PREFIX,
    array_images,
    object_images,
    table_messages,
    table_topic,
    warehouse_changes,
)
from tillstream.model.dimensions import DIMENSIONS
from tillstream.operators.joins import union_all
from tillstream.sources.records import parse_feed_records
from tillstream.sources.schemas import SHOP_TABLES
from tillstream.streaming.holding import passed_rows
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import ENDS, Job

# Dimensions are written before facts and listed after them on read, so a fact never arrives before its dimension rows.
_TOPICS_IN_ORDER = [table_topic(table) for table in SHOP_TABLES]

_PARSING_STAGE = "record_parsing"


def start_object_routing(job: Job) -> StreamingQuery:
    """Start routing the single-row CDC events tracked by the warehouse to their table topics."""
    row_images = warehouse_changes(object_images(job.source.stream("cdc_object_feed")))
    return job.start(
        "object_routing", table_messages(row_images), _publish_to_table_topics
    )


def start_array_fanout(job: Job) -> StreamingQuery:
    """Start fanning out the rows of multi-row CDC events to their table topics, creating topics as needed."""
    return job.start(
        "array_fanout",
        table_messages(array_images(job.source.stream("cdc_array_feed"))),
        _publish_to_table_topics,
    )


def start_record_parsing(job: Job) -> StreamingQuery:
    """Start parsing the shop's table topics into typed feeds, stored alongside them for downstream stages.

    Facts are enriched with dimension rows that share their arrival timestamp, even if those come later in the feed.
    Messages with the latest timestamp are therefore buffered until the feed advances past it or ends.
    """
    topics = replace(job, batch_limit=None).topics.declare(
        *_TOPICS_IN_ORDER, *SHOP_TABLES
    )
    messages = union_all(
        *[topics.stream(topic) for topic in reversed(_TOPICS_IN_ORDER)]
    )
    messages = messages.select("seq", "arrived_at", "topic", "body")
    return job.start(
        _PARSING_STAGE,
        messages.unionByName(job.ends(_PARSING_STAGE), allowMissingColumns=True),
        _parse_records,
    )


def read_routed_rows(job: Job) -> DataFrame:
    """Read every row image in the table topics, with its source position, topic and row ID."""
    messages = job.topics.read_topics(TABLE_TOPIC_PREFIX)
    return messages.select(
        "seq",
        "pos",
        "topic",
        F.col("key").alias("row_id"),
        F.col("body").alias("message"),
    )


def cdc_object_routing(spark: SparkSession, location: str) -> DataFrame:
    """Route all single-row CDC events and return the rows published to the table topics."""
    return read_routed_rows(
        Job.one_off(spark, location).run(start_object_routing)
    ).drop("pos")


def cdc_array_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Fan out all multi-row CDC events and return the rows published to the table topics."""
    return read_routed_rows(Job.one_off(spark, location).run(start_array_fanout))


def _publish_to_table_topics(batch: MicroBatch, messages: DataFrame) -> None:
    batch.publish(messages, in_order=_TOPICS_IN_ORDER)


def _parse_records(batch: MicroBatch, messages: DataFrame) -> None:
    is_end_of_stream = not batch.keep(messages).where(ENDS).isEmpty()
    messages = passed_rows(
        batch,
        messages.where(F.isnull(ENDS)).drop(ENDS),
        F.col("arrived_at"),
        is_end_of_stream,
    )
    batch_topics = messages.agg(F.collect_set("topic")).first()[0]
    tables = [table for table in SHOP_TABLES if table_topic(table) in batch_topics]

    def parse_and_append(table: str) -> None:
        batch.append(
            table,
            parse_feed_records(
                messages.where(F.col("topic") == table_topic(table)), table
            ),
        )

    batch.together(
        *[partial(parse_and_append, table) for table in tables if table in DIMENSIONS]
    )
    batch.together(
        *[
            partial(parse_and_append, table)
            for table in tables
            if table not in DIMENSIONS
        ]
    )
