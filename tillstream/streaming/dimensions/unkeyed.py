"""Sync dimension tables from unkeyed feeds, where a row's versions span shards with no global ordering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.versions import deduplicate_keep_latest
from tillstream.sources.records import parse_bodies
from tillstream.sources.schemas import (
    SHARD_POSITION_SCHEMA,
    SHOP_TABLES,
    get_key_column,
)
from tillstream.sources.tables import TableSpec
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job


def build_unkeyed_table_spec(table: str) -> TableSpec:
    """Build the spec for storing the latest row per key of a shop table.

    Offsets are not comparable across shards, so versions are ordered by arrival time first.
    """
    if table not in SHOP_TABLES:
        raise ValueError(
            f"table must be one of {', '.join(SHOP_TABLES)}, got {table!r}"
        )
    schema_ddl = f"{SHOP_TABLES[table]}, {SHARD_POSITION_SCHEMA}"
    order_cols = ("arrived_at", "shard_offset", "shard")
    return TableSpec(
        f"unkeyed_{table}",
        schema_ddl,
        key=(get_key_column(table),),
        newest_by=order_cols,
    )


def start_unkeyed_sync(job: Job, feed: str, table: str) -> StreamingQuery:
    """Start upserting the JSON rows of ``table`` from ``feed``. An older version never overwrites a newer one.

    A shard's checkpoint offset advances only after its messages have been written.
    """
    spec = build_unkeyed_table_spec(table)

    def upsert_batch(batch: MicroBatch, df: DataFrame) -> None:
        batch.table(spec).upsert(
            deduplicate_keep_latest(df, spec.key, F.struct(*spec.newest_by))
        )

    records = parse_bodies(job.source.stream_shards(feed), SHOP_TABLES[table])
    return job.start(spec.name, records.dropna(subset=list(spec.key)), upsert_batch)
