"""Batch views over the shop's full history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_time, utc_day
from tillstream.model.facts import enrich_lines
from tillstream.model.sales import (
    JOIN_WINDOW_SECONDS,
    is_within_join_window,
    prepare_lines,
    prepare_orders,
    huge_orders,
    join_lines_to_orders,
    join_and_allocate_payments,
)
from tillstream.operators.amount_split import AllocationRule
from tillstream.operators.hot_groups import HotGroups
from tillstream.operators.joins import join_null_safe
from tillstream.operators.versions import (
    deduplicate_and_filter,
    deduplicate_keep_first,
    deduplicate_keep_latest,
)
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import get_key_column

_LINE_AMOUNT_COLUMNS = ("order_detail_id", "order_id", "seq", "arrived_at", "gross")
_ORDER_AMOUNT_COLUMNS = (
    "order_id",
    "order_arrived_at",
    "original_total_amount",
    "final_total_amount",
)


class Shop:
    """Deduplicated views of the feeds at one location.

    Feeds have at-least-once delivery. Orders and lines keep their first record; dimensions keep their latest version.
    All views are lazy, and only the columns that a job uses are read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.feeds = Feeds(spark, location)

    def orders(self) -> DataFrame:
        """Return one row per ``order_id``, with ``created_at`` and its date ``dt``, both null for an invalid timestamp."""
        return _prepare_dated_orders(
            deduplicate_keep_first(self._order_messages(), ["id"])
        )

    def dated_orders(self) -> DataFrame:
        """Return orders with a valid creation time."""
        return self.orders().where(F.col("created_at").isNotNull())

    def buyer_orders(self) -> DataFrame:
        """Return orders with a valid creation time and a non-null ``user_id``."""
        return self.dated_orders().where(F.col("user_id").isNotNull())

    def orders_of_days(self, start_date: date, end_date: date) -> DataFrame:
        """Return orders created in a short, inclusive date range.

        Timestamp strings sort chronologically, so predicate pushdown can skip other dates.
        """
        create_time = F.col("create_time")
        in_date_range = (create_time >= start_date.isoformat()) & (
            create_time < (end_date + timedelta(days=1)).isoformat()
        )
        condition = in_date_range & F.col("created_at").isNotNull()
        return _prepare_dated_orders(
            deduplicate_and_filter(self._order_messages(), ["id"], condition)
        )

    def lines(self) -> DataFrame:
        """Return one order line per ``order_detail_id``, with its ``gross``."""
        return prepare_lines(
            deduplicate_keep_first(self.feeds.read("order_detail"), ["id"])
        )

    def lines_where(self, condition: Column) -> DataFrame:
        """Return lines that match a selective predicate on the raw feed columns."""
        return prepare_lines(
            deduplicate_and_filter(self.feeds.read("order_detail"), ["id"], condition)
        )

    def sales(self) -> DataFrame:
        """Return the inner join of lines and their orders."""
        return join_lines_to_orders(self.lines(), self.orders())

    def live_sales(self) -> DataFrame:
        """Return sales that fall within the streaming join window."""
        return self.sales().where(is_within_join_window())

    def huge_orders(self) -> HotGroups:
        """Find orders that may have too many lines for one task, estimated from a single column of the raw feed."""
        return huge_orders(self.feeds.read("order_detail"))

    def shares(self, rule: AllocationRule) -> DataFrame:
        """Return each sale's share of its order's payment, without applying the join window."""
        lines = self.lines().select(*_LINE_AMOUNT_COLUMNS)
        return join_and_allocate_payments(
            lines,
            self.orders().select(*_ORDER_AMOUNT_COLUMNS),
            rule,
            self.huge_orders(),
        )

    def branded_live_sales(self) -> DataFrame:
        """Return sales within the join window, with the allocated amount and trademark that the streaming jobs assign."""
        enriched = enrich_lines(
            self.lines().select(*_LINE_AMOUNT_COLUMNS, "sku_id"),
            self.feeds,
            names=["tm_name"],
        )
        lines = enriched.select(*_LINE_AMOUNT_COLUMNS, "tm_id", "tm_name")
        orders = self.orders().select(*_ORDER_AMOUNT_COLUMNS)
        return join_and_allocate_payments(
            lines, orders, AllocationRule.LIVE, self.huge_orders(), JOIN_WINDOW_SECONDS
        )

    def users(self) -> DataFrame:
        """Return the latest version of each user, keyed by ``user_id``."""
        return self._current("user_info", "user_id")

    def skus(self) -> DataFrame:
        """Return the latest version of each SKU, keyed by ``sku_id``."""
        return self._current("sku_info", "sku_id")

    def categories(self) -> DataFrame:
        """Return the latest version of each leaf category, keyed by ``category3_id``."""
        return self._current("base_category3", "category3_id").withColumnRenamed(
            "name", "category3_name"
        )

    def provinces(self) -> DataFrame:
        """Return the latest version of each province, keyed by ``province_id``."""
        return self._current("base_province", "province_id").withColumnRenamed(
            "name", "province_name"
        )

    def with_trademark(self, df: DataFrame) -> DataFrame:
        """Add the current ``tm_id`` of each row's SKU, or null if unknown."""
        return join_null_safe(df, self.skus().select("sku_id", "tm_id"), "sku_id")

    def _order_messages(self) -> DataFrame:
        return self.feeds.read("order_info").withColumn(
            "created_at", parse_time(F.col("create_time"))
        )

    def _current(self, feed: str, key: str) -> DataFrame:
        versions = self.feeds.read(feed).withColumnRenamed(get_key_column(feed), key)
        return deduplicate_keep_latest(versions, [key]).drop("seq", "arrived_at")


def _prepare_dated_orders(deduplicated_orders: DataFrame) -> DataFrame:
    return prepare_orders(deduplicated_orders).withColumn("dt", utc_day("created_at"))
