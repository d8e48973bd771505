"""The context available to a streaming stage while it processes one micro-batch."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import semi_join
from tillstream.operators.key_bounds import compute_key_bounds
from tillstream.sources.feeds import Feeds
from tillstream.sources.folders import Folder
from tillstream.sources.kafka import KafkaFeeds
from tillstream.sources.schemas import create_empty_df
from tillstream.sources.tables import StoredTable, TableSpec


@dataclass(frozen=True)
class MicroBatch:
    """Provides access to tables and feeds for one micro-batch.

    Table reads see the snapshot from before the batch, and each write is tied to the batch id. Retries are therefore
    idempotent: a failed batch recomputes the same rows and performs only the missing writes.
    ``source`` exposes the current contents of the input feeds, for dimension lookups.
    """

    spark: SparkSession
    id: int
    version: int
    source: Feeds | KafkaFeeds
    topics: Feeds
    tables_location: str
    state_location: str
    cleanup: ExitStack

    @property
    def is_first(self) -> bool:
        """Whether this is the first batch, which usually contains the feed's full history."""
        return self.id == 0

    def table(self, spec: TableSpec) -> StoredTable:
        """Return an output table. The batch may write to it once."""
        return StoredTable(
            spec, self.spark, self.tables_location, self.version, self.settle
        )

    def state(self, spec: TableSpec) -> StoredTable:
        """Return one of the stage's state tables. The batch may write to it once."""
        return StoredTable(
            spec, self.spark, self.state_location, self.version, self.settle
        )

    def publish(self, messages: DataFrame, in_order: Sequence[str] = ()) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        self.topics.publish(messages, self.version, in_order)

    def append(self, feed: str, records: DataFrame) -> None:
        """Append typed records to a feed stored alongside the topics."""
        self.topics.append(feed, records, self.version)

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently, since small ones are latency-bound, and return their results."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def narrow(self, history: DataFrame, df: DataFrame, on: str) -> DataFrame:
        """Filter a dimension's history to the keys in ``df``, scanning the other versions at most once.

        The first batch gets the history unfiltered.
        """
        if self.is_first:
            return history
        key_count, bounds = compute_key_bounds(df.select(on))
        return self.settle(semi_join(history.where(bounds), df, on, key_count))

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch ends."""
        self.cleanup.callback(df.unpersist)
        return df.persist()

    def settle(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame to a temporary table that lasts until the batch ends.

        Unlike caching, this truncates the lineage, so plans built on several lookups stay small. If the result is
        empty, the optimizer prunes its branches from downstream plans.
        """
        temp_dir = self.cleanup.enter_context(
            Folder(self.spark, self.state_location).draft()
        )
        # A partitioned write of an empty DataFrame creates no data files, which avoids a separate count.
        df.withColumn("present", F.lit(True)).write.partitionBy("present").parquet(
            temp_dir.path
        )
        if not temp_dir.has_data():
            return create_empty_df(self.spark, df.schema)
        return self.spark.read.schema(df.schema).parquet(
            f"{temp_dir.path}/present=true"
        )
