"""Dimension tables, including derived user labels and denormalised SKU names."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.people import age_band, age_on, gender_label
from tillstream.functions.times import utc_day
from tillstream.operators.as_of import join_all_as_of_arrival
from tillstream.operators.joins import join_null_safe
from tillstream.operators.versions import deduplicate_keep_latest
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import feed_schema, get_key_column
from tillstream.sources.tables import StoredTable, TableSpec


class NameSource(NamedTuple):
    """The source of a denormalised SKU name: ``link`` is the join key used to look up ``column`` in ``feed``."""

    link: str
    feed: str
    column: str


SKU_NAMES = {
    "category3_name": NameSource("category3_id", "base_category3", "name"),
    "spu_name": NameSource("spu_id", "spu_info", "spu_name"),
    "tm_name": NameSource("tm_id", "base_trademark", "tm_name"),
}

SKU_JOIN_KEYS = tuple(source.link for source in SKU_NAMES.values())


def _build_dimension_spec(name: str, feed: str, *label_cols: str) -> TableSpec:
    schema = ", ".join(
        [feed_schema(feed), *[f"{column} string" for column in label_cols]]
    )
    return TableSpec(name, schema, key=(get_key_column(feed),), newest_by=("seq",))


# Target table for each dimension feed. The row with the highest seq is kept, regardless of write order.
DIMENSIONS = {
    "base_province": _build_dimension_spec("dim_province", "base_province"),
    "base_trademark": _build_dimension_spec("dim_trademark", "base_trademark"),
    "base_category3": _build_dimension_spec("dim_category", "base_category3"),
    "spu_info": _build_dimension_spec("dim_spu", "spu_info"),
    "user_info": _build_dimension_spec(
        "dim_user", "user_info", "age_group", "gender_name"
    ),
    "sku_info": _build_dimension_spec("dim_sku", "sku_info", *SKU_NAMES),
}


# Takes (history, rows, join key) and returns at least the history versions that those rows reference.
KeyFilter = Callable[[DataFrame, DataFrame, str], DataFrame]


def whole_history(history: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    """Return ``history`` unfiltered. This is the ``KeyFilter`` for batch jobs, which reference most keys anyway."""
    return history


def build_dimension_rows(
    feed: str, changes: DataFrame, feeds: Feeds, narrow: KeyFilter = whole_history
) -> DataFrame:
    """Build the rows to upsert from a dimension feed's ``changes``: the latest per key, enriched for users and SKUs."""
    latest = deduplicate_keep_latest(changes, DIMENSIONS[feed].key)
    if feed == "user_info":
        return with_user_labels(latest)
    if feed == "sku_info":
        return join_all_as_of_arrival(
            latest, read_name_histories(changes, feeds, narrow=narrow)
        )
    return latest


def get_or_load_dimension(feed: str, feeds: Feeds, location: str) -> StoredTable:
    """Return the feed's dimension table at ``location``, running a full load if it does not exist yet."""
    table = DIMENSIONS[feed].at(feeds.spark, location)
    return (
        table
        if table.last_version()
        else table.replace(build_dimension_rows(feed, feeds.read(feed), feeds))
    )


def with_user_labels(users: DataFrame) -> DataFrame:
    """Add ``gender_name`` and ``age_group``. Age is computed as of the arrival date to keep reruns deterministic."""
    age = age_on(F.col("birthday"), utc_day("arrived_at"))
    return users.withColumns(
        {"age_group": age_band(age), "gender_name": gender_label(F.col("gender"))}
    )


def read_name_histories(
    skus: DataFrame,
    feeds: Feeds,
    names: Collection[str] = SKU_NAMES,
    narrow: KeyFilter = whole_history,
) -> dict[str, DataFrame]:
    """Read the name histories needed to enrich ``skus``, indexed by join key."""
    histories = {
        SKU_NAMES[name].link: _read_name_history(feeds, name) for name in names
    }
    # Only the SPU (product family) history grows with the shop. Categories and trademarks are too few to need filtering.
    if "spu_id" in histories:
        histories["spu_id"] = narrow(histories["spu_id"], skus, "spu_id")
    return histories


def with_current_names(
    rows: DataFrame, feeds: Feeds, names: Collection[str] = SKU_NAMES
) -> DataFrame:
    """Add the latest category, SPU and trademark names for the ids in ``rows``."""
    for name in names:
        join_key = SKU_NAMES[name].link
        rows = join_null_safe(
            rows,
            deduplicate_keep_latest(_read_name_history(feeds, name), [join_key]).select(
                join_key, name
            ),
            join_key,
        )
    return rows


def _read_name_history(feeds: Feeds, name: str) -> DataFrame:
    join_key, feed, column = SKU_NAMES[name]
    return feeds.read(feed).select(
        "seq",
        "arrived_at",
        F.col(get_key_column(feed)).alias(join_key),
        F.col(column).alias(name),
    )
