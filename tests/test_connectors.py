"""Tests for the Kafka and JDBC connectors. No broker is needed, and the database runs in-process."""

import uuid
from decimal import Decimal
from functools import partial

import pytest

from tests.compare import create_df, collect_sorted_rows
from tests.feed_files import at
from tillstream.operators.versions import deduplicate_keep_latest
from tillstream.sources import kafka
from tillstream.sources.database import DatabaseTable
from tillstream.sources.schemas import MESSAGE_SCHEMA, feed_schema, struct_of
from tillstream.streaming.dimensions.unkeyed import (
    start_unkeyed_sync,
    build_unkeyed_table_spec,
)

KAFKA_RECORD_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary"
)


@pytest.fixture
def database() -> str:
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_kafka_uri_sets_bootstrap_servers_and_source_options(spark):
    # The hostnames are placeholders.
    feeds = kafka.KafkaFeeds(
        spark,
        'kafka://one:9092,two:9092?startingOffsets={"app_log":{"0":5}}',
        batch_limit=10,
    )
    assert feeds.stream_options("app_log") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "app_log",
        "startingOffsets": '{"app_log":{"0":5}}',
        "maxOffsetsPerTrigger": "10",
    }
    assert (
        kafka.KafkaFeeds(spark, "kafka://one:9092").stream_options("app_log")[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_kafka_records_deserialize_to_raw_or_typed_messages_in_order(spark):
    bodies = [
        b'{"id": "7", "spu_name": "old"}',
        b'{"id": 7, "spu_name": "new"}',
        b'{"id": "n/a"}',
        b"{",
        None,
    ]
    records_df = create_df(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(3, offset, at(0), b"7", body) for offset, body in enumerate(bodies)],
    )
    raw_df, typed_df = (
        kafka.from_records(records_df, feed) for feed in ("app_log", "spu_info")
    )

    assert [row.body for row in raw_df.orderBy("seq").collect()] == [
        body and body.decode() for body in bodies
    ]
    assert [row[2:] for row in collect_sorted_rows(typed_df)] == [
        (7, "old"),
        (7, "new"),
    ]
    for messages_df, feed in ((raw_df, "app_log"), (typed_df, "spu_info")):
        assert (
            messages_df.schema.simpleString()
            == struct_of(feed_schema(feed)).simpleString()
        )


def test_keeps_latest_unkeyed_version_regardless_of_offset(job):
    versions = [
        (1, 2, at(9), None, b'{"id": 7, "spu_name": null}'),
        (0, 900, at(5), None, b'{"id": 7, "spu_name": "old"}'),
    ]
    versions_df = kafka.from_records(
        create_df(job.spark, KAFKA_RECORD_SCHEMA, versions), "spu_info"
    )
    assert collect_sorted_rows(
        deduplicate_keep_latest(versions_df, ["id"]).select("id", "spu_name")
    ) == [(7, None)]

    for version in versions:
        shard_df = kafka.to_shard_messages(
            create_df(job.spark, KAFKA_RECORD_SCHEMA, [version])
        )
        shard_df.write.parquet(f"{job.input}/families.parquet/{version[0]}")
        job.run(partial(start_unkeyed_sync, feed="families", table="spu_info"))
    assert collect_sorted_rows(
        job.table(build_unkeyed_table_spec("spu_info")).read().drop("arrived_at")
    ) == [(7, None, 1, 2)]


def test_published_messages_serialize_to_keyed_kafka_records(spark):
    (record,) = kafka.to_records(
        create_df(
            spark, MESSAGE_SCHEMA, [(5, at(0), 0, "{}", 0, "ORDERS", "7", "add", 2)]
        )
    ).collect()
    assert record[:3] == ("ORDERS", "7", "{}")
    assert dict(record.headers) == {"seq": b"5", "action": b"add", "revision": b"2"}


def test_database_round_trip_preserves_rows_without_duplicates(spark, database):
    schema = "id bigint, name string, price decimal(18,2)"
    rows = [
        (-5, "", Decimal("-0.01")),
        (1, "台灯 🎁 " * 9000, Decimal("9999999999999999.99")),
        (2**62, None, None),
    ]
    table = DatabaseTable(spark, database, "things", key="id")
    table.append_new(create_df(spark, schema, rows[:2])).append_new(
        create_df(spark, schema, rows[1:])
    )

    assert collect_sorted_rows(table.read()) == rows
    assert spark.read.jdbc(database, "things").count() == len(rows)
