"""Helpers for comparing Spark results with the SQL definitions, run by DuckDB over the same files."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.definitions import get_sql_definition, with_shared_views
from tillstream.sources.schemas import struct_of

JSON_COLUMNS = ("message", "image")

_SPARK_TYPES = {"integer": "int", "varchar": "string"}


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from test rows, using Arrow to avoid starting a Python worker."""
    schema = struct_of(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(location) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed at ``location``."""
    connection = duckdb.connect()
    for feed in Path(location).glob("*.parquet"):
        files = feed / "**/*.parquet" if feed.is_dir() else feed
        connection.execute(
            f"CREATE VIEW \"{feed.stem}\" AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def fetch_sql_rows(location, sql: str) -> list[tuple]:
    """Run a ``SELECT``, which may reference the shared views, and return its rows."""
    return connect_duckdb(location).execute(with_shared_views(sql)).fetchall()


def parse_message_bodies(messages_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse the JSON body of each published message into columns, as a downstream consumer would."""
    parsed_df = messages_df.withColumn(
        "body", F.from_json("body", struct_of(schema_ddl))
    )
    return parsed_df.select(*messages_df.drop("body").columns, "body.*")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _normalise_rows(zip(*columns, strict=True), df.columns)


def assert_matches_sql(df: DataFrame, location, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result. Doubles are compared with a tolerance."""
    result = connect_duckdb(location).execute(sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    actual = collect_sorted_rows(df)
    expected = _normalise_rows(result.fetchall(), df.columns)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(df: DataFrame, location, query: Callable) -> None:
    """Assert that ``df`` matches the result of the query's SQL definition over the feeds at ``location``."""
    assert_matches_sql(df, location, get_sql_definition(query))


def _normalise_rows(rows, column_names: list[str]) -> list[tuple]:
    normalised_rows = [tuple(map(_normalise_value, row, column_names)) for row in rows]
    return sorted(
        normalised_rows, key=lambda row: [(value is None, value) for value in row]
    )


def _normalise_value(value, name: str):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if name in JSON_COLUMNS and value is not None:
        parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        return json.dumps(
            parsed,
            sort_keys=True,
            default=lambda number: f"number {number.normalize()}",
        )
    return value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
