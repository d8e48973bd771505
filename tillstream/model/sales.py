"""Sales (order lines joined to their orders), the wide table that stores them, and the trademark report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TOTAL_TYPE, line_gross
from tillstream.functions.times import MICROS_PER_SECOND, time_bucket_start, utc_day
from tillstream.operators.amount_split import AllocationRule, allocate_payment
from tillstream.operators.hot_groups import HotGroups
from tillstream.operators.joins import join_null_safe, broadcast_if_small, union_all
from tillstream.operators.scan import estimate_segment_count, with_rank
from tillstream.sources.feeds import build_message_columns
from tillstream.sources.schemas import ADD, RETRACT, struct_of
from tillstream.sources.tables import TableSpec

# Streaming jobs use five-second time buckets and join orders and lines that arrive within 100 seconds of each other.
SLOT_SECONDS = 5
JOIN_WINDOW_SECONDS = 100

WIDE_TOPIC = "DWS_ORDER_WIDE"

WIDE_ROW_SCHEMA = """order_detail_id bigint, order_id bigint, order_status string, create_time string, user_id bigint,
    sku_id bigint, sku_price decimal(18,2), sku_num bigint, sku_name string, benefit_reduce_amount decimal(18,2),
    original_total_amount decimal(18,2), feight_fee decimal(18,2), final_total_amount decimal(18,2),
    final_detail_amount decimal(18,2), if_first_order string, province_name string, province_area_code string,
    user_age_group string, user_gender string, dt date, spu_id bigint, tm_id bigint, category3_id bigint,
    spu_name string, tm_name string, category3_name string"""

# In addition to the wide row, the table stores the line's seq and the later of the line and order arrival times.
ORDER_WIDE = TableSpec(
    "order_wide",
    f"{WIDE_ROW_SCHEMA}, seq bigint, known_at timestamp",
    key=("dt", "order_id", "order_detail_id"),
    partition_by="dt",
)

LINE_SHARES = TableSpec(
    "line_shares",
    """order_detail_id bigint, order_id bigint, gross decimal(38,2), running_gross decimal(38,2),
    final_detail_amount decimal(18,2), took_remainder boolean""",
    key=("order_id", "order_detail_id"),
)

TRADEMARK_REPORT = TableSpec(
    "trademark_report",
    """stat_time timestamp, tm_id bigint, tm_name string, line_count bigint, amount decimal(38,2),
    first_order_amount decimal(38,2), stat_date date""",
    key=("stat_date", "stat_time", "tm_id", "tm_name"),
    partition_by="stat_date",
)


def prepare_orders(order_info: DataFrame) -> DataFrame:
    """Rename order columns to avoid collisions with line columns."""
    return order_info.withColumnsRenamed(
        {"id": "order_id", "seq": "order_seq", "arrived_at": "order_arrived_at"}
    )


def prepare_lines(order_detail: DataFrame) -> DataFrame:
    """Rename line columns to avoid collisions with order columns, and add ``gross``."""
    renamed = order_detail.withColumnsRenamed(
        {"id": "order_detail_id", "create_time": "line_create_time"}
    )
    return renamed.withColumn("gross", line_gross())


def join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join lines to their orders and add ``known_at``, the later of the two arrival times."""
    return _with_known_at(
        join_null_safe(
            lines.where(F.col("order_id").isNotNull()), orders, "order_id", "inner"
        )
    )


def huge_orders(lines: DataFrame) -> HotGroups:
    """Count lines per order to find hot orders, which have too many lines for one task."""
    return HotGroups(lines.where(F.col("order_id").isNotNull()), ["order_id"])


def join_and_allocate_payments(
    lines: DataFrame,
    orders: DataFrame,
    rule: AllocationRule,
    hot_orders: HotGroups,
    window_seconds: int | None = None,
) -> DataFrame:
    """Join lines to their orders and allocate each order's payment across its lines.

    If ``window_seconds`` is given, a line must arrive within that many seconds of its order.

    For regular orders, the join and the allocation share one shuffle. There are few ``hot_orders``, so they are
    broadcast instead, and their lines are processed in segments.
    """

    def allocate(joined: DataFrame, num_segments: int) -> DataFrame:
        sales = _with_known_at(
            joined.where(is_within_join_window(window_seconds))
            if window_seconds
            else joined
        )
        return allocate_payment(sales, rule, num_segments)

    regular_sales = allocate(
        hot_orders.others(lines).join(orders, "order_id"), num_segments=1
    )
    if not hot_orders.count:
        return regular_sales
    hot_order_lines = lines.join(
        broadcast_if_small(hot_orders.only(orders), hot_orders.count), "order_id"
    )
    return union_all(
        regular_sales,
        allocate(
            hot_order_lines,
            estimate_segment_count(lines.sparkSession, hot_orders.hot_rows),
        ),
    )


def arrival_lag_micros() -> Column:
    """Return the microseconds from the order's arrival to the line's, negative if the line arrived first."""
    return F.unix_micros("arrived_at") - F.unix_micros("order_arrived_at")


def is_within_join_window(seconds: int = JOIN_WINDOW_SECONDS) -> Column:
    """Return whether a line and its order arrived within the streaming join window."""
    return F.abs(arrival_lag_micros()) <= seconds * MICROS_PER_SECOND


def to_sale_messages(sales: DataFrame, action: str = ADD) -> DataFrame:
    """Convert sales to messages for the wide topic, using the wide row columns present in ``sales``.

    Retractions negate the allocated amount, so even a consumer that just sums message bodies gets the correct total.
    """
    if action == RETRACT and "final_detail_amount" in sales.columns:
        sales = sales.withColumn("final_detail_amount", -F.col("final_detail_amount"))
    columns = [
        name for name in struct_of(WIDE_ROW_SCHEMA).names if name in sales.columns
    ]
    message_columns = build_message_columns(WIDE_TOPIC, "order_id", columns, action)
    return sales.select("seq", F.col("known_at").alias("arrived_at"), *message_columns)


def to_trademark_report_rows(
    sales: DataFrame, line_count: Column | int = 1
) -> DataFrame:
    """Convert each sale to an unaggregated trademark report row. Use a ``line_count`` of -1 for retractions.

    ``first_order_amount`` is null for sales without the first-order flag.
    """
    amount = F.col("final_detail_amount")
    is_first_order = (
        F.col("if_first_order") == "1"
        if "if_first_order" in sales.columns
        else F.lit(None)
    )
    return sales.select(
        time_bucket_start("known_at", SLOT_SECONDS).alias("stat_time"),
        "tm_id",
        "tm_name",
        F.lit(line_count).alias("line_count"),
        amount.alias("amount"),
        (amount * is_first_order.cast("tinyint")).alias("first_order_amount"),
        utc_day("known_at").alias("stat_date"),
    )


def report_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum trademark report rows."""
    amount_sums = [
        F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
        for name in ("amount", "first_order_amount")
    ]
    return [F.sum("line_count").alias("line_count"), *amount_sums]


def rank_trademarks(report: DataFrame) -> DataFrame:
    """Aggregate report rows by trademark id and name, and add ``place``, the rank by amount."""
    totals = report.groupBy("tm_id", "tm_name").agg(*report_aggregates())
    return with_rank(totals, "amount").orderBy("place", "tm_id", "tm_name")


def _with_known_at(sales: DataFrame) -> DataFrame:
    return sales.withColumn("known_at", F.greatest("arrived_at", "order_arrived_at"))
