"""Streaming deduplication that keeps the first record per key, even with late or out-of-order duplicates.

``dropDuplicates`` keeps an arbitrary duplicate within a micro-batch, shuffles all of them to one task, and evicts
keys when used with a watermark. Both approaches here avoid these problems, and pre-aggregate before any shuffle.

Ids can recur at any time, so :func:`start_deduplication` tracks them in Spark's state store, where the cost of a
batch is proportional to its size. Keys scoped to a day don't need unbounded state:
:func:`upsert_first_records` checks them against the matching date partitions of a stored table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.joins import join_null_safe, union_all
from tillstream.operators.sieve import sieve_of, sift
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.session import max_group_rows
from tillstream.sources.schemas import create_empty_df
from tillstream.sources.tables import StoredTable
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import ENDS, Job

# True for a row that supersedes a record from an earlier batch, e.g. when a feed is read out of order. The job must
# then undo the effects of the superseded record.
REPLACES = "replaces"


class DeduplicatedBatch(NamedTuple):
    """The deduplicated records of one micro-batch. ``rows`` has the stream's columns plus ``REPLACES``.

    ``ends`` signals the end of input to stages that wait for it.
    """

    rows: DataFrame
    replacements: int
    ends: bool

    def displaced_in(self, table: StoredTable, on: Sequence[str]) -> DataFrame:
        """Return the stored rows this batch supersedes. Skips the table read in the usual case of no replacements."""
        return (
            table.lookup(self.rows.where(REPLACES), on)
            if self.replacements
            else create_empty_df(table.spark, table.schema)
        )


def start_deduplication(
    job: Job,
    stage: str,
    stream: DataFrame,
    key: Sequence[str],
    handler: Callable[[MicroBatch, DeduplicatedBatch], None],
    order: str = "seq",
    awaits_end: bool = False,
) -> StreamingQuery:
    """Start a stage that passes the row with the lowest ``order`` for each key to ``handler`` once.

    ``order`` distinguishes rows with the same key. Only the key and ``order`` enter the state store, not full rows.
    """

    def process_batch(batch: MicroBatch, rows_and_verdicts: DataFrame) -> None:
        deduped_df = _deduplicate_batch(
            batch, batch.keep(rows_and_verdicts), [*key, ENDS], order
        )
        row_count, replacement_count, end_of_input = deduped_df.agg(
            F.count(order), F.count_if(REPLACES), F.count(ENDS) > 0
        ).first()
        rows = deduped_df.where(F.isnull(ENDS) if row_count else F.lit(False)).drop(
            ENDS
        )
        if not replacement_count:
            # A literal lets the optimizer prune every plan branch that handles replacements.
            rows = rows.withColumn(REPLACES, F.lit(False))
        if row_count or end_of_input:
            handler(batch, DeduplicatedBatch(rows, replacement_count, end_of_input))

    first_seen_keys = _select_first_seen_keys(stream, key, order).withColumn(
        ENDS, F.lit(None).cast("boolean")
    )
    if awaits_end:
        first_seen_keys = first_seen_keys.unionByName(
            job.ends(stage).withColumn(REPLACES, F.lit(False)), allowMissingColumns=True
        )
    rows_and_verdicts = first_seen_keys.unionByName(stream, allowMissingColumns=True)
    return job.start(stage, rows_and_verdicts, process_batch, output_mode="update")


def upsert_first_records(
    batch: MicroBatch, table: StoredTable, rows: DataFrame, order: str = "seq"
) -> DataFrame:
    """Upsert the row with the lowest ``order`` for each key into a date-partitioned table.

    Returns the rows that were inserted or that superseded a stored row, with a ``REPLACES`` column.
    """
    key = table.spec.key
    candidates = deduplicate_keep_first(rows, key, order)
    if table.last_version():
        batch.keep(candidates)
    existing_df = table.lookup(candidates).select(*key, F.col(order).alias("_stored"))
    joined_df = join_null_safe(candidates, existing_df, key).withColumn(
        REPLACES, F.col("_stored").isNotNull()
    )
    upserts = joined_df.where(
        ~F.col(REPLACES) | (F.col(order) < F.col("_stored"))
    ).drop("_stored")
    table.upsert(upserts)
    return upserts


def _select_first_seen_keys(
    stream: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the keys whose lowest ``order`` so far is in the current micro-batch, with a ``REPLACES`` column."""
    # In a streaming query this is the batch timestamp, which is checkpointed and stable across retries.
    batch_timestamp = F.current_timestamp()
    grouped = stream.select(*key, order, batch_timestamp.alias("batch")).groupBy(*key)
    key_state = grouped.agg(
        F.min_by("batch", order).alias("winner"),
        (F.min("batch") != F.max("batch")).alias(REPLACES),
    )
    return key_state.where(F.col("winner") == batch_timestamp).drop("winner")


def _deduplicate_batch(
    batch: MicroBatch, rows_and_verdicts: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Deduplicate a batch with :func:`_judged_rows`, caching or materializing the aggregation for reuse.

    Most keys are new and occur once, so they need no deduplication. For a large batch, the remaining keys are found
    from the key columns alone, and only rows that may match them are shuffled.
    """
    if rows_and_verdicts.count() <= max_group_rows(batch.spark):
        return batch.keep(_judged_rows(rows_and_verdicts, key, order))
    needs_dedup = (F.count(order) != 1) | F.coalesce(F.max(REPLACES), F.lit(True))
    keys_to_dedup = (
        rows_and_verdicts.groupBy(*key)
        .agg(needs_dedup.alias("_contested"))
        .where("_contested")
    )
    possible_duplicates, remaining_df = sift(
        rows_and_verdicts, batch.settle(sieve_of(keys_to_dedup, key)), key
    )
    unique_df = remaining_df.where(F.col(order).isNotNull()).withColumn(
        REPLACES, F.lit(False)
    )
    return union_all(
        batch.settle(_judged_rows(possible_duplicates, key, order)), unique_df
    )


def _judged_rows(
    rows_and_verdicts: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the batch's first row for each key that has a verdict, i.e. a marker row with ``REPLACES`` set.

    Marker rows have a null ``order``, so ``min_by`` never selects them.
    """
    agg_exprs = [
        F.min_by(name, order).alias(name)
        for name in rows_and_verdicts.columns
        if name not in (*key, REPLACES)
    ]
    deduped_df = rows_and_verdicts.groupBy(*key).agg(
        *agg_exprs, F.max(REPLACES).alias(REPLACES)
    )
    return deduped_df.where(F.col(REPLACES).isNotNull())
