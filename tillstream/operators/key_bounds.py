"""Predicates for partition pruning and file skipping, derived from a set of lookup keys."""

from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

# Integers are bucketed by this many leading bits, which maps the full 64-bit range to fewer than 60,000 buckets.
_BUCKET_BITS = 10
_MAX_RANGES = 16


def compute_key_bounds(keys: DataFrame) -> tuple[int, Column]:
    """Return the row count of ``keys`` and a predicate that matches every key and can be pushed down to a Parquet scan.

    Timestamps use a single min/max range. Integers use several ranges, so that one old id among recent ones doesn't force
    a read of every file in between. Dates have low cardinality, so they use an IN list. Strings are not filtered.
    """
    date_cols, timestamp_cols, int_cols = (
        [field.name for field in keys.schema if isinstance(field.dataType, data_type)]
        for data_type in (DateType, TimestampType, IntegralType)
    )
    stats = keys.agg(
        F.count("*").alias("_rows"),
        *[
            F.bool_or(F.isnull(name)).alias(f"_null_{name}")
            for name in [*date_cols, *timestamp_cols, *int_cols]
        ],
        *[F.collect_set(F.unix_date(name)).alias(name) for name in date_cols],
        *[
            F.array(F.unix_micros(F.min(name)), F.unix_micros(F.max(name))).alias(name)
            for name in timestamp_cols
        ],
        *[F.array(F.min(name), F.max(name)).alias(name) for name in int_cols],
        *[
            F.collect_set(_bucket_bounds(name)).alias(f"_cells_{name}")
            for name in int_cols
        ],
    ).first()
    predicates = {
        **{name: F.unix_date(name).isin(stats[name]) for name in date_cols},
        **{
            name: F.col(name).between(
                *[F.timestamp_micros(F.lit(bound)) for bound in stats[name]]
            )
            for name in timestamp_cols
        },
        **{
            name: F.col(name).between(*stats[name])
            & _in_bucket_ranges(name, stats[f"_cells_{name}"])
            for name in int_cols
        },
    }
    condition = F.lit(True)
    for name, predicate in predicates.items():
        condition &= (
            (predicate | F.isnull(name)) if stats[f"_null_{name}"] else predicate
        )
    return stats["_rows"], condition


def compute_covering_ranges(
    df: DataFrame, value: Column, day: Column, max_ranges: int = 64
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` ranges that cover every ``value``, which must increase with ``day``.

    Each day gets its own range. If there are too many days, the ranges separated by the smallest gaps are merged.
    """
    bounds = df.groupBy(day).agg(
        F.min(value).alias("first"), F.max(value).alias("last")
    )
    window = Window.orderBy("first")
    bounds = bounds.withColumn(
        "gap", F.col("first").cast("double") - F.lag("last").over(window)
    )
    bounds = bounds.withColumn(
        "opens",
        F.row_number().over(Window.orderBy(F.desc_nulls_first("gap"), "first"))
        <= max_ranges,
    )
    ranges = bounds.withColumn("range", F.count_if("opens").over(window)).groupBy(
        "range"
    )
    return [
        (low, high)
        for _, low, high in ranges.agg(F.min("first"), F.max("last")).collect()
    ]


def _bucket_bounds(name: str) -> Column:
    """Return the smallest and largest integers with the same leading bits as the column's value, or null for null."""
    value = F.col(name).cast("long")
    num_low_bits = F.greatest(
        F.floor(F.log2(F.abs(value.cast("double")))) + 1 - _BUCKET_BITS, F.lit(0)
    )
    mask = F.pow(F.lit(2), num_low_bits).cast("long") - 1
    return F.when(
        value.isNotNull(),
        F.array(value.bitwiseAND(F.bitwise_not(mask)), value.bitwiseOR(mask)),
    )


def _in_bucket_ranges(name: str, buckets: list[list[int]]) -> Column:
    """Return whether the column is in one of the ranges formed by merging ``buckets`` across all but the widest gaps."""
    buckets = sorted(buckets)
    lower_bounds = [low for low, _ in buckets]
    upper_bounds = list(accumulate((high for _, high in buckets), max))
    gaps = sorted(
        (lower_bounds[i] - upper_bounds[i - 1], i) for i in range(1, len(buckets))
    )
    if not (
        split_indices := sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 1)
    ):
        return F.lit(True)
    index_ranges = pairwise([0, *split_indices, len(buckets)])
    return reduce(
        or_,
        (
            F.col(name).between(lower_bounds[start], upper_bounds[end - 1])
            for start, end in index_ranges
        ),
    )
