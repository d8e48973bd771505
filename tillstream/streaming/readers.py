"""Feed readers with configurable starting positions."""

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.joins import union_all
from tillstream.sources.folders import Folder
from tillstream.sources.schemas import feed_schema
from tillstream.sources.tables import VERSIONS_PER_BATCH, TableSpec
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job

START_POLICIES = ("earliest", "latest")

POSITIONS = TableSpec(
    "positions",
    "shard int, resumed_after bigint, messages bigint, first_seq bigint, saved_seq bigint",
)

_REPLAY = "replay"

# The starting point of a replay's checkpoint: the positions to resume after, and the id of its first micro-batch.
_ORIGIN = TableSpec("origin", "skip_to map<int, bigint>, first_batch bigint")


def get_last_positions_before(feed: DataFrame, cutoff: Column) -> dict[int, int]:
    """Return each shard's last position that arrived before ``cutoff``, if any. The cutoff may vary by shard."""
    return dict(
        feed.where(F.col("arrived_at") < cutoff)
        .groupBy("shard")
        .agg(F.max("seq"))
        .collect()
    )


def start_replay(job: Job, feed: str, positions: Mapping[int, int]) -> StreamingQuery:
    """Copy a raw feed's messages after each shard's given ``seq`` to the job's output feed of the same name.

    Shards without a position are read from the beginning. New positions are committed to ``POSITIONS`` after the
    messages are written. Committed positions take precedence over ``positions``, even if the state location is lost.
    """
    origin_table = job.state_table(_REPLAY, _ORIGIN)
    if not origin_table.last_version():
        origin_table.replace(_build_origin_df(job, positions))
    start_positions, first_batch = origin_table.read().first()
    resumed_after = _to_map_column(start_positions)[F.col("shard")]

    def copy_batch(batch: MicroBatch, messages: DataFrame) -> None:
        should_consume = F.coalesce(F.col("seq") > resumed_after, F.lit(True))
        batch.append(feed, batch.keep(messages).where(should_consume))
        progress_df = messages.groupBy("shard").agg(
            F.max(resumed_after).alias("resumed_after"),
            F.count_if(should_consume).alias("messages"),
            F.min(F.when(should_consume, F.col("seq"))).alias("first_seq"),
            F.max(F.greatest("seq", resumed_after)).alias("saved_seq"),
        )
        positions_table = batch.table(POSITIONS)
        agg_funcs = {
            "resumed_after": F.min,
            "messages": F.sum,
            "first_seq": F.min,
            "saved_seq": F.max,
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        positions_table.replace(
            union_all(positions_table.read(), progress_df)
            .groupBy("shard")
            .agg(*agg_exprs)
        )

    return job.start(
        _REPLAY, job.source.stream(feed), copy_batch, first_batch=first_batch
    )


def get_reader_table_spec(feed: str, name: str) -> TableSpec:
    """Return the spec of the table where reader ``name`` stores the messages it consumes from a feed."""
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(
            f"a reader's name may hold letters, digits, '_' and '-', got {name!r}"
        )
    return TableSpec(f"{feed}_taken_by_{name}", feed_schema(feed))


def start_reader(
    job: Job, feed: str, name: str, start: str = "earliest"
) -> StreamingQuery:
    """Start a named reader that has its own checkpoint and stores every message it consumes.

    With ``start='latest'``, the first run skips the messages already in the feed. All later messages are
    consumed, including those added while the reader is stopped.
    """
    if start not in START_POLICIES:
        raise ValueError(f"start must be one of {START_POLICIES}, got {start!r}")
    spec = get_reader_table_spec(feed, name)
    subscription_marker = Folder(job.spark, f"{job.state}/{spec.name}/subscribed")
    if start == "latest" and not subscription_marker.exists():
        seek_job = replace(job, follow=False, batch_limit=None)
        seek_job.start(
            spec.name, seek_job.source.stream(feed), lambda batch, messages: None
        ).awaitTermination()
    subscription_marker.create()
    return job.start(
        spec.name,
        job.source.stream(feed),
        lambda batch, messages: batch.table(spec).append(messages),
    )


def _build_origin_df(job: Job, requested_positions: Mapping[int, int]) -> DataFrame:
    table = job.table(POSITIONS)
    committed_positions = dict(table.read().select("shard", "saved_seq").collect())
    # Skip one batch id: that batch may have written its messages without committing their positions.
    first_batch = (
        table.last_version() // VERSIONS_PER_BATCH + 1 if committed_positions else 0
    )
    start_positions = _to_map_column(
        {
            **{int(shard): seq for shard, seq in requested_positions.items()},
            **committed_positions,
        }
    )
    return job.spark.range(1).select(
        start_positions.alias("skip_to"), F.lit(first_batch).alias("first_batch")
    )


def _to_map_column(positions: Mapping[int, int]) -> Column:
    return F.create_map(
        *[F.lit(value) for entry in positions.items() for value in entry]
    ).cast("map<int, bigint>")
