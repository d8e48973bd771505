"""Shared DataFrame helpers for vectorised text processing, joins, materialisation and bounded sampling."""

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.ragged import run_offsets
from tillstream.operators.joins import broadcast_if_small
from tillstream.session import materialize, session_settings

ColumnBatch = Mapping[str, Any]

# Vectorised code uses tens of bytes of memory per byte of text, so tasks process their rows in chunks of this size.
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitised_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.hash(sanitised_text())


def annotate(
    docs: DataFrame, func: Callable[..., ColumnBatch], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` to every row, replacing existing columns of the same name.

    ``func`` receives each chunk's texts and ``extra_cols`` as Arrow arrays and returns the new columns.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield to_record_batch(func(*chunk.columns), arrow_schema).to_struct_array()

    annotations = F.arrow_udf(annotate_batches, spark_schema)(
        F.struct(sanitised_text().alias("text"), *extra_cols)
    )
    # Wrap the UDF in explode() so the optimizer cannot inline it into downstream filters and evaluate it twice.
    return with_struct_fields(docs, F.explode(F.array(annotations)))


def flat_map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column. Each call may return any number of rows."""
    arrow_schema = arrow_schema_of(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(chunk), arrow_schema)
            for chunk in _iter_chunks(batches)
        )

    return df.withColumn("text", sanitised_text()).mapInArrow(map_batches, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` as the struct ``output_col``. ``join_keys`` maps its column names to expressions on ``df``.

    The struct prevents column name collisions. The join is null-safe and allows Spark to split skewed keys.
    """
    join_conditions = [
        expr.eqNullSafe(F.col(output_col)[name]) for name, expr in join_keys.items()
    ]
    return df.join(
        lookup_df.select(F.struct("*").alias(output_col)), join_conditions, how
    )


def anti_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Anti-join a materialised table using :func:`lookup_join`, broadcasting it if small to avoid a shuffle."""
    return lookup_join(
        df,
        broadcast_if_small(lookup_df.select(*join_keys), lookup_df.count()),
        join_keys,
        unique_column_name(),
        "left_anti",
    )


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_column{uuid.uuid4().int}"


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` distinct texts."""
    text_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52))
    fraction = 2 * size / max(docs.count(), 1)
    return (
        docs.select(sanitised_text().alias("text"))
        .where(text_hash < fraction * (1 << 52))
        .distinct()
        .orderBy(text_hash)
        .limit(size)
    )


def arrow_schema_of(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.RecordBatch.from_pydict(dict(columns), schema)


def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into contiguous chunks of about ``_CHUNK_BYTES``, counting ``text`` bytes plus row overhead."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    return [
        batch[start:end]
        for start, end in pairwise(
            run_offsets(cumulative_bytes // _CHUNK_BYTES).tolist()
        )
    ]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _release_memory()
        yield from split_batch(batch)


def _release_memory() -> None:
    """Return unused memory to the OS, so that reused workers do not retain each operator's peak allocation."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)
