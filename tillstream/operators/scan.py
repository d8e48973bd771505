"""Running totals, row numbers and ranks within ordered groups of any size."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.money import zero_if_null
from tillstream.operators.hot_groups import HotGroups
from tillstream.operators.joins import join_null_safe, union_all, anti_join
from tillstream.session import checkpoint, max_group_rows

MAX_SEGMENTS = 20_000

_SEGMENT = "_segment"
_UNSEGMENTED = -1

_SortDirection = Callable[[str], Column]


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per segment; ``combine`` merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 for an empty window."""
    return RunningAggregate(
        F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right), value
    )


def highest(value: Column | str) -> RunningAggregate:
    """Return a running maximum of ``value``, which ignores nulls and is null for an empty window."""
    return RunningAggregate(F.max, F.greatest, value)


def lowest(value: Column | str) -> RunningAggregate:
    """Return a running minimum of ``value``, which ignores nulls and is null for an empty window."""
    return RunningAggregate(F.min, F.least, value)


class GroupScan:
    """Skew-tolerant running aggregates over the preceding or following rows in each group.

    A window function sorts an entire group in one task, so group sizes are counted first. Groups within
    ``spark.tillstream.maxGroupRows`` use a plain window. Only the larger (hot) groups are range-partitioned into
    evenly sized segments by (group, order). Each segment is scanned independently, and for a group that spans
    several segments the result is combined with the partial aggregates of its other segments.

    ``order`` is ascending and should be unique within a group, since ties can't be split across segments. To skip
    the count, pass precomputed ``hot`` groups, or the number of ``segments`` to split all rows into. Pass
    :attr:`rows`, or a DataFrame derived from it, to the methods, and select the required columns at the end.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        segments: int | None = None,
        hot: HotGroups | None = None,
    ):
        self._by, self._order = list(by), list(order)
        if segments is None:
            hot = hot or HotGroups(rows, by)
            segments = estimate_segment_count(rows.sparkSession, hot.hot_rows)
        self.is_segmented = segments > 1
        if not self.is_segmented:
            self.rows = rows
        elif hot and hot.hot_rows < hot.all_rows:
            segmented = self._cut(hot.only(rows), segments)
            unsegmented = anti_join(
                rows, segmented.select(*by).distinct(), by, hot.count
            )
            self.rows = union_all(
                segmented, unsegmented.withColumn(_SEGMENT, F.lit(_UNSEGMENTED))
            )
        else:
            self.rows = self._cut(rows, segments)

    def earlier(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add columns that aggregate the rows before each row in its group."""
        return self._scan(rows, columns, F.asc)

    def later(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add columns that aggregate the rows after each row in its group."""
        return self._scan(rows, columns, F.desc)

    def _cut(self, rows: DataFrame, segments: int) -> DataFrame:
        partitioned = rows.repartitionByRange(segments, *self._by, *self._order)
        # Range boundaries are sampled, so checkpoint to keep them the same for all downstream steps.
        return checkpoint(partitioned.withColumn(_SEGMENT, F.spark_partition_id()))

    def _scan(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: _SortDirection,
    ) -> DataFrame:
        input_cols = rows.columns
        partition_cols = self._by
        carry_in = dict.fromkeys(columns, F.lit(None))
        if self.is_segmented:
            partition_cols = [*self._by, _SEGMENT]
            # Only a segment's first group can start in another segment, so the broadcast has under MAX_SEGMENTS rows.
            rows = join_null_safe(
                rows,
                F.broadcast(self._carried_in(rows, columns, direction)),
                partition_cols,
            )
            carry_in = {name: F.col(name) for name in columns}
        window = _preceding_rows_window(
            partition_cols, [direction(name) for name in self._order]
        )
        running_aggs = [
            spec.combine(carry_in[name], spec.aggregate(spec.value).over(window)).alias(
                name
            )
            for name, spec in columns.items()
        ]
        return rows.select(*input_cols, *running_aggs)

    def _carried_in(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: _SortDirection,
    ) -> DataFrame:
        """For each segment of a group after its first, return the aggregates over the group's preceding segments."""
        partials = rows.where(F.col(_SEGMENT) != _UNSEGMENTED).groupBy(
            *self._by, _SEGMENT
        )
        partials = partials.agg(
            *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
        )
        window = _preceding_rows_window(self._by, [direction(_SEGMENT)])
        running_aggs = [
            spec.aggregate(name).over(window).alias(name)
            for name, spec in columns.items()
        ]
        has_previous = (F.count("*").over(window) > 0).alias("_continues")
        return (
            partials.select(*self._by, _SEGMENT, has_previous, *running_aggs)
            .where("_continues")
            .drop("_continues")
        )


def estimate_segment_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of segments needed to stay within the per-task row limit, capped at ``MAX_SEGMENTS``."""
    return min(math.ceil(row_count / max_group_rows(spark)) or 1, MAX_SEGMENTS)


def with_rank(rows: DataFrame, amount_col: str) -> DataFrame:
    """Add ``place``, the descending rank: 1 plus the number of rows with a larger ``amount_col``."""
    rows = checkpoint(rows)
    segments = estimate_segment_count(rows.sparkSession, rows.count())
    if segments == 1:
        return rows.withColumn(
            "place", F.rank().over(Window.orderBy(F.desc(amount_col)))
        )
    value_counts = (
        rows.groupBy(amount_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("falling", -F.col(amount_col))
    )
    scan = GroupScan(value_counts, [], ["falling"], segments)
    ranks = scan.earlier(scan.rows, larger=total("ties"))
    return join_null_safe(
        rows,
        ranks.select(amount_col, (F.col("larger") + 1).cast("int").alias("place")),
        amount_col,
    )


def _preceding_rows_window(by: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
