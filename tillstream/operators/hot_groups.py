"""Skew detection: find the few groups too large for one task, so that only they use a more expensive plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import zero_if_null
from tillstream.operators.joins import semi_join, anti_join
from tillstream.session import max_group_rows


class HotGroups:
    """The groups in ``rows`` whose size exceeds ``threshold``, which defaults to ``spark.tillstream.maxGroupRows``.

    The constructor runs one Spark job that reads only the key columns. It computes the number of hot groups
    (``count``), the number of rows in them (``hot_rows``) and the total row count (``all_rows``).
    """

    def __init__(
        self, rows: DataFrame, by: Sequence[str], threshold: int | None = None
    ):
        group_sizes = rows.groupBy(*by).agg(F.count("*").alias("_size"))
        size = F.col("_size")
        is_hot = size > (threshold or max_group_rows(rows.sparkSession))
        totals = group_sizes.agg(
            F.count_if(is_hot),
            zero_if_null(F.sum(F.when(is_hot, size))),
            zero_if_null(F.sum(size)),
        )
        self.count, self.hot_rows, self.all_rows = totals.first()
        self._by = by
        self._keys = group_sizes.where(is_hot)

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group. Accepts any DataFrame with the key columns."""
        return semi_join(rows, self._keys, self._by, self.count)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that don't belong to a hot group."""
        return anti_join(rows, self._keys, self._by, self.count) if self.count else rows
