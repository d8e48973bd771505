"""Deduplication of feeds to one row per key.

These operators use aggregations, so each task pre-aggregates before the shuffle and a key with
millions of duplicates costs no more than any other. Each column is aggregated separately, which lets
Spark push column pruning down to the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Tied rows must be identical."""
    return _deduplicate(df, keys, order_by, F.min_by)


def deduplicate_and_filter(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return each key's first row if it matches a selective ``condition``. ``seq`` must be unique in the feed.

    The predicate is pushed down to the scan, so only matching rows are read and shuffled in full. For all other
    rows only the key and ``seq`` are needed, to exclude matches that are later duplicates.
    """
    first_seqs = df.groupBy(*keys).agg(F.min("seq").alias("seq")).select("seq")
    return df.where(condition).join(first_seqs, "seq").select(*df.columns)


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the entire row with the highest ``order_by`` for each key. Tied rows must be identical."""
    return _deduplicate(df, keys, order_by, F.max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_fn(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
