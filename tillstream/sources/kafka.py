"""Kafka sources and output record conversion. Requires Spark's Kafka connector on the classpath."""

from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.records import parse_feed_records
from tillstream.sources.schemas import FACT_TABLES, RECORD_FEEDS, SHOP_TABLES

SCHEME = "kafka://"

# A record's seq is offset * MAX_PARTITIONS + partition: unique within a topic and increasing within a partition.
MAX_PARTITIONS = 4096

# A dimension record without a key can go to any partition, so its seq is time-based:
# epoch millis * _OFFSETS_PER_MILLI + offset % _OFFSETS_PER_MILLI.
_OFFSETS_PER_MILLI = 1 << 20

_HEADERS = ("seq", "action", "revision")


class KafkaFeeds:
    """Reads feeds from topics of the same name on the cluster ``kafka://host:port,...``.

    Spark Kafka source options can be appended as a query string, such as ``?startingOffsets=latest`` or
    ``?groupIdPrefix=orders``. ``batch_limit`` is the maximum number of records per micro-batch. Kafka guarantees
    ordering only within a partition, so dimension records without a key are ordered by record timestamp.
    """

    def __init__(
        self, spark: SparkSession, location: str, batch_limit: int | None = None
    ):
        self.spark = spark
        self.location = location
        self.batch_limit = batch_limit

    def read(self, name: str) -> DataFrame:
        """Read all messages currently in a topic."""
        options = {
            **parse_connection_options(self.location),
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        return from_records(
            self.spark.read.format("kafka").options(**options).load(), name
        )

    def stream(self, name: str) -> DataFrame:
        """Read a topic as a stream."""
        return from_records(self._records(name), name)

    def stream_shards(self, name: str) -> DataFrame:
        """Stream a topic's message bodies with their partitions and offsets."""
        return to_shard_messages(self._records(name))

    def stream_options(self, name: str) -> dict[str, str]:
        """Return a topic's streaming options. Starting offsets are ignored when resuming from a checkpoint."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "startingOffsets": "earliest",
            **parse_connection_options(self.location),
            "subscribe": name,
            **rate_limit,
        }

    def _records(self, name: str) -> DataFrame:
        return (
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(name))
            .load()
        )


def parse_connection_options(location: str) -> dict[str, str]:
    """Parse ``kafka://host:port,...?option=value&...`` into connector options."""
    servers, _, query_string = location.removeprefix(SCHEME).partition("?")
    return {"kafka.bootstrap.servers": servers, **dict(parse_qsl(query_string))}


def from_records(records: DataFrame, name: str) -> DataFrame:
    """Convert Kafka records to the schema of the feed ``name``, dropping table rows without a valid key."""
    partition = F.when(
        F.col("partition") < MAX_PARTITIONS, F.col("partition")
    ).otherwise(F.raise_error(f"topics may have at most {MAX_PARTITIONS} partitions"))
    seq = F.col("offset") * MAX_PARTITIONS + partition
    if name in SHOP_TABLES and name not in FACT_TABLES:
        timestamp_seq = (
            F.unix_millis("timestamp") * _OFFSETS_PER_MILLI
            + F.col("offset") % _OFFSETS_PER_MILLI
        )
        seq = F.nvl2("key", seq, timestamp_seq)
    messages = to_shard_messages(records, seq.alias("seq")).drop("shard_offset")
    return parse_feed_records(messages, name) if name in RECORD_FEEDS else messages


def to_shard_messages(records: DataFrame, *leading_cols: Column) -> DataFrame:
    """Select ``leading_cols``, then ``arrived_at``, ``shard``, ``shard_offset`` and ``body`` from Kafka records."""
    return records.select(
        *leading_cols,
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("shard"),
        F.col("offset").alias("shard_offset"),
        F.col("value").cast("string").alias("body"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert published messages to Kafka records. The headers let consumers detect duplicate deliveries."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADERS
    ]
    return messages.select(
        "topic", "key", F.col("body").alias("value"), F.array(*headers).alias("headers")
    )
