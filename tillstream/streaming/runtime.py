"""Shared runtime for streaming jobs: storage locations, checkpoints and idempotent micro-batches."""

import logging
import time
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.model.sales import SLOT_SECONDS
from tillstream.session import (
    EXECUTION_DEFAULTS,
    borrowed_defaults,
    new_workspace,
    is_local_mode,
    session_settings,
)
from tillstream.sources import kafka
from tillstream.sources.feeds import Feeds
from tillstream.sources.folders import Folder
from tillstream.sources.tables import StoredTable, TableSpec, batch_version
from tillstream.streaming.micro_batch import MicroBatch

# A stage either starts a streaming query, or runs batch work and returns None.
Stage = Callable[["Job"], StreamingQuery | None]

ENDS = "ends"

# Streaming defaults, applied only to settings that the session has not configured.
_STREAM_DEFAULTS = {
    **EXECUTION_DEFAULTS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Topics are mostly JSON, which zstd compresses to half the size of Snappy. A split then holds many more rows.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.files.maxPartitionBytes": "32m",
    # The JVM does not JIT-compile larger methods, so Spark must split the generated code for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# A local filesystem has atomic renames, and Hadoop already checksums its files. Spark's default handling of both
# spawns several shell commands per checkpoint file there.
_LOCAL_STATE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """The storage locations and run mode shared by a job's streaming stages.

    ``input`` is a folder of feeds or ``kafka://host:port``. Tables are written to ``output`` and published topics to
    ``output/feeds``. ``state`` holds each stage's checkpoint and state tables; rerunning with the same
    locations resumes the job. With ``follow`` the stages poll every five seconds; otherwise they stop after processing
    all available input. ``batch_limit`` caps the files or Kafka records that one micro-batch reads from a feed.

    Some stages buffer the latest rows because a later message could still change them. A ``final`` run signals the
    end of input and flushes those rows.
    """

    spark: SparkSession
    input: str
    output: str
    state: str
    follow: bool = False
    batch_limit: int | None = None
    final: bool = False

    def __post_init__(self):
        if self.follow and self.final:
            raise ValueError("a feed that is being followed has no end")

    @classmethod
    def one_off(cls, spark: SparkSession, location: str) -> "Job":
        """Create a final job over the feeds at ``location``, with output and state in a new shared-folder workspace."""
        workspace = new_workspace(spark, "stream")
        return cls(
            spark, location, f"{workspace}/output", f"{workspace}/state", final=True
        )

    @property
    def source(self) -> Feeds | kafka.KafkaFeeds:
        """The input feeds."""
        feeds_cls = kafka.KafkaFeeds if self.input.startswith(kafka.SCHEME) else Feeds
        return feeds_cls(self.spark, self.input, self.batch_limit)

    @property
    def topics_location(self) -> str:
        """The folder of the feeds that the job's stages publish."""
        return f"{self.output}/feeds"

    @property
    def topics(self) -> Feeds:
        """The feeds that the job's stages publish."""
        return Feeds(self.spark, self.topics_location, self.batch_limit)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return one of the job's output tables."""
        return spec.at(self.spark, self.output)

    def state_table(self, stage: str, spec: TableSpec) -> StoredTable:
        """Return one of a stage's state tables."""
        return spec.at(self.spark, f"{self.state}/{stage}")

    def checkpoint(self, stage: str) -> Folder:
        """Return the checkpoint folder where Spark stores a stage's offsets and state."""
        return Folder(self.spark, f"{self.state}/{stage}/checkpoint")

    def ends(self, stage: str) -> DataFrame:
        """Return a stream of end-of-input markers: one row with ``ENDS`` set for each final run of a stage.

        Like any other message, a marker is read once, and replayed if its batch is retried.
        """
        marker_dir = Folder(self.spark, f"{self.state}/{stage}/ends")
        marker_dir.create()
        if self.final:
            (marker_dir / uuid.uuid4().hex).write_text("end of input")
        return self.spark.readStream.text(marker_dir.path).select(
            F.lit(True).alias(ENDS)
        )

    def run(self, *steps: Stage | Sequence[Stage]) -> "Job":
        """Run stages in the given order, upstream first. Stages grouped in a list run concurrently.

        With ``follow``, all stages run until one stops or fails.
        """
        if self.final and self.batch_limit:
            # Drain the backlog first, so that the end-of-input marker is not read ahead of the remaining batches.
            replace(self, final=False).run(*steps)
        queries: list[StreamingQuery] = []
        try:
            for step in steps:
                for stage in [step] if callable(step) else step:
                    if query := stage(self):
                        queries.append(query)
                if not self.follow:
                    for query in queries:
                        query.awaitTermination()
            while self.follow and not any(
                query.awaitTermination(1) for query in queries
            ):
                continue
        finally:
            for query in queries:
                query.stop()
        return self

    def start(
        self,
        stage: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch, DataFrame], None],
        output_mode: str = "append",
        first_batch: int = 0,
    ) -> StreamingQuery:
        """Start a stage that passes each micro-batch of ``stream`` to ``handler``.

        To take over existing output, set ``first_batch`` so that new batch ids follow those already written.
        """
        self._claim_output(stage, takes_over=first_batch > 0)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with self._micro_batch(
                stage, first_batch + batch_id, batch_df.sparkSession
            ) as batch:
                handler(batch, batch_df)
            _log.info(
                "%s finished micro-batch %d in %.1f s",
                stage,
                batch.id,
                time.monotonic() - start_time,
            )

        return self.launch(
            stage,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def launch(self, stage: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream writer with the job's trigger and the stage's checkpoint."""
        trigger = (
            {"processingTime": f"{SLOT_SECONDS} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        checkpoint = self.checkpoint(stage)
        defaults = {
            **_STREAM_DEFAULTS,
            **(_LOCAL_STATE_DEFAULTS if checkpoint.is_local() else {}),
            **self._partitions_of_one_process(),
        }
        # The query name appears in Spark's logs and metrics. The suffix distinguishes the same stage across jobs.
        named_writer = writer.queryName(
            f"{stage}_{zlib.crc32(self.state.encode()):08x}"
        )
        # A query copies the session config at startup, so the caller's settings can be restored afterwards.
        with borrowed_defaults(self.spark, defaults):
            return (
                named_writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint.path)
                .start()
            )

    @contextmanager
    def _micro_batch(
        self, stage: str, batch_id: int, spark: SparkSession
    ) -> Iterator[MicroBatch]:
        # Spark disables adaptive query execution for stateful streams; the batch work here needs its skew handling.
        with session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), ExitStack() as cleanup:
            yield MicroBatch(
                spark,
                batch_id,
                version=batch_version(batch_id),
                source=replace(self, spark=spark).source,
                topics=Feeds(spark, self.topics_location, writer=stage),
                tables_location=self.output,
                state_location=f"{self.state}/{stage}",
                cleanup=cleanup,
            )

    def _partitions_of_one_process(self) -> dict[str, str]:
        """Return config for one shuffle partition per core in local mode, as each partition has its own state store."""
        cores = self.spark.sparkContext.defaultParallelism
        return (
            {"spark.sql.shuffle.partitions": str(cores)}
            if is_local_mode(self.spark)
            else {}
        )

    def _claim_output(self, stage: str, takes_over: bool) -> None:
        """Reject existing output with a new checkpoint: batch ids would restart and their writes would be skipped."""
        stage_marker = Folder(self.spark, f"{self.output}/_stages/{stage}")
        checkpoint = self.checkpoint(stage)
        if stage_marker.exists() and not checkpoint.exists() and not takes_over:
            raise ValueError(
                f"{stage} wrote to {self.output} with another state location than {self.state}"
            )
        checkpoint.create()
        stage_marker.create()
