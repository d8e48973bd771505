"""Point-in-time lookups: each row meets the version of its key that was in force at its own time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.hot_groups import HotGroups
from tillstream.operators.joins import union_all
from tillstream.operators.scan import GroupScan, highest
from tillstream.session import max_group_rows

# A join compares each row with every version of its key, which is the cheapest way up to about this many.
MAX_PROBED_VERSIONS = 256


def histories_are_short(histories: Mapping[str, DataFrame]) -> bool:
    """Whether no key has many versions in any of several histories, given by key column. One job measures all."""
    keys = [
        history.select(F.lit(on).alias("history"), F.col(on).alias("key"))
        for on, history in histories.items()
    ]
    return not _find_long_histories(union_all(*keys)).count


def join_all_as_of_arrival(
    rows: DataFrame, histories: Mapping[str, DataFrame], known_short: bool = False
) -> DataFrame:
    """Apply :func:`as_known_on_arrival` for each of several histories, given by key column."""
    known_short = known_short or histories_are_short(histories)
    for on, history in histories.items():
        rows = join_as_of_arrival(rows, history, on, known_short)
    return rows


def join_as_of_arrival(
    rows: DataFrame, history: DataFrame, on: str, known_short: bool = False
) -> DataFrame:
    """Add the columns of the highest-``seq`` version of ``on`` that arrived no later than each row.

    Both frames have ``on``, ``seq`` and ``arrived_at``; the other columns of ``history`` are added, as nulls
    if no version was known yet. Histories are measured first, unless they are ``known_short``. Short ones become
    validity intervals for a plain join, which needs no sort of ``rows``. A long one would be probed whole for
    every row of its key, so the rows and versions of such keys are merged along time instead.
    """
    added = [name for name in history.columns if name not in (on, "seq", "arrived_at")]
    versions = history.where(F.col(on).isNotNull()).select(
        on, "arrived_at", F.struct("seq", *added).alias("version")
    )
    busy = None if known_short else _find_long_histories(history.select(on))
    if busy and busy.count:
        joined = union_all(
            _join_intervals(busy.others(rows), busy.others(versions), on, "arrived_at"),
            merge_as_of(
                busy.only(rows), busy.only(versions), on, "arrived_at", row_id="seq"
            ),
        )
    else:
        joined = _join_intervals(rows, versions, on, "arrived_at")
    return joined.select(
        *rows.columns, *[F.col("version")[name].alias(name) for name in added]
    )


def merge_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    time: str,
    row_id: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add ``version``: the largest such struct among the key's ``versions`` whose ``time`` is not later.

    The work is linear in both inputs, whatever they hold under one key. ``version`` has a ``seq`` field,
    and ``row_id`` names a column that tells rows apart. ``hot`` is passed on to :class:`GroupScan`.
    """
    timeline = rows.withColumns(
        {"_is_row": F.lit(True), "_tie": F.col(row_id)}
    ).unionByName(
        versions.withColumns({"_is_row": F.lit(False), "_tie": F.col("version.seq")}),
        allowMissingColumns=True,
    )
    scan = GroupScan(timeline, [on], [time, "_is_row", "_tie"], hot=hot)
    merged = scan.earlier(scan.rows, _in_force=highest("version"))
    return merged.where("_is_row").select(
        *rows.columns, F.col("_in_force").alias("version")
    )


def _find_long_histories(keys: DataFrame) -> HotGroups:
    return HotGroups(
        keys.dropna(),
        keys.columns,
        min(MAX_PROBED_VERSIONS, max_group_rows(keys.sparkSession)),
    )


def _join_intervals(
    rows: DataFrame, versions: DataFrame, on: str, time: str
) -> DataFrame:
    history = Window.partitionBy(on).orderBy(time, "version.seq")
    intervals = versions.select(
        F.col(on).alias("_key"),
        F.col(time).alias("_from"),
        F.lead(time).over(history).alias("_until"),
        F.max("version")
        .over(history.rowsBetween(Window.unboundedPreceding, 0))
        .alias("version"),
    )
    in_force = (F.col("_from") <= F.col(time)) & (
        F.col("_until").isNull() | (F.col(time) < F.col("_until"))
    )
    return rows.join(
        intervals, F.col(on).eqNullSafe(F.col("_key")) & in_force, "left"
    ).select(*rows.columns, "version")
