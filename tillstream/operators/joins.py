"""Skew-tolerant equi-joins that spread hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
A side that was just deduplicated on the join key needs no further shuffle, which silently disables that
optimization. Null-safe equality hashes differently from the plain key, so each side gets its own exchange.
Spark then uses runtime statistics to broadcast a side that turns out to be small, or else to split hot keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import max_broadcast_keys


def join_null_safe(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``other`` to ``df`` on columns with the same name, using null-safe equality. ``df`` may be skewed."""
    key_aliases = {name: f"_other_{name}" for name in _normalize_column_names(on)}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``on`` columns have a match in ``keys``.

    ``key_count`` is the row count of ``keys``, if known. If it is small, ``keys`` is broadcast to avoid shuffling ``df``.
    """
    return join_null_safe(df, _prepare_join_keys(keys, on, key_count), on, "left_semi")


def anti_join(
    df: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``on`` columns have no match in ``keys``. See :func:`semi_join` for ``key_count``."""
    return join_null_safe(df, _prepare_join_keys(keys, on, key_count), on, "left_anti")


def broadcast_if_small(df: DataFrame, row_count: int | None) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is known and at most ``spark.tillstream.maxBroadcastKeys``."""
    return F.broadcast(df) if _is_broadcastable(df, row_count) else df


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _is_broadcastable(df: DataFrame, row_count: int | None) -> bool:
    return row_count is not None and row_count <= max_broadcast_keys(df.sparkSession)


def _prepare_join_keys(
    keys: DataFrame, on: str | Sequence[str], key_count: int | None
) -> DataFrame:
    """Broadcast the join keys if they are known to be few. Otherwise deduplicate them, as duplicates would cause skew."""
    keys = keys.select(*_normalize_column_names(on))
    return F.broadcast(keys) if _is_broadcastable(keys, key_count) else keys.distinct()


def _normalize_column_names(on: str | Sequence[str]) -> Sequence[str]:
    return [on] if isinstance(on, str) else on
