"""Helpers for building test messages and writing them as Parquet feeds."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.sources.schemas import RAW_FEEDS, RECORD_FEEDS, feed_schema, struct_of

ALL_FEEDS = (*RECORD_FEEDS, *RAW_FEEDS)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon UTC on 2024-03-01."""
    return NOON + timedelta(seconds=seconds)


def make_message(seq: int, seconds: float | None = None, **columns) -> dict:
    """Build a message arriving at ``at(seconds)``, or ``at(seq)`` by default. Omitted columns are written as null."""
    return {
        "seq": seq,
        "arrived_at": at(seq if seconds is None else seconds),
        "shard": 0,
        **columns,
    }


def make_cdc_event(seq: int, table: str, kind: str = "insert", **row) -> dict:
    """Build a single-row CDC event whose event time and arrival time are both ``at(seq)``."""
    return make_message(
        seq,
        body=json.dumps(
            {"table": table, "type": kind, "ts": int(at(seq).timestamp()), "data": row}
        ),
    )


def write_feeds(location: Path, **feeds: list[dict]) -> str:
    """Append one Parquet file to each given feed. Any other feed that does not exist yet is created empty."""
    for name in ALL_FEEDS:
        feed_dir = Path(location) / f"{name}.parquet"
        if name in feeds or not feed_dir.exists():
            feed_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                feeds.get(name, []), to_arrow_schema(struct_of(feed_schema(name)))
            )
            temp_path = feed_dir / f"_{uuid.uuid4().hex}.parquet"
            pq.write_table(arrow_table, temp_path)
            temp_path.rename(feed_dir / temp_path.name[1:])
    return str(location)
