"""Real-time order metrics: per-buyer totals, 100-second sliding windows and daily running totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import money_sum, zero_if_null
from tillstream.functions.times import parse_time, time_bucket_start, utc_day
from tillstream.model.sales import JOIN_WINDOW_SECONDS, SLOT_SECONDS
from tillstream.operators.joins import join_null_safe
from tillstream.operators.key_bounds import compute_key_bounds
from tillstream.sources.tables import TableSpec
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.rollup import Additions, Rollup, start_additions
from tillstream.streaming.runtime import Job

BUYER_STATE = TableSpec(
    "buyer_state",
    """user_id bigint, if_consumed string, first_order_id bigint, consumed_at timestamp, last_order_id bigint,
    order_count bigint, amount decimal(38,2), first_seq bigint, last_seq bigint""",
    key=("user_id",),
)

ORDER_WINDOWS = TableSpec(
    "order_windows",
    """window_start timestamp, window_end timestamp, order_count bigint, amount decimal(38,2),
    largest decimal(18,2), dt date""",
    key=("dt", "window_start", "window_end"),
    partition_by="dt",
)

DAY_TOTALS = TableSpec(
    "running_day_totals",
    "minute_start timestamp, order_count bigint, buyers bigint, amount decimal(38,2), dt date",
    key=("dt", "minute_start"),
    partition_by="dt",
)

_MINUTE_SUMS = TableSpec(
    "minute_sums",
    "dt date, minute_start timestamp, order_count bigint, amount decimal(38,2)",
    key=("dt", "minute_start"),
)

_FIRST_MINUTES = TableSpec(
    "first_minutes",
    "dt date, user_id bigint, minute_start timestamp",
    key=("dt", "user_id"),
    partition_by="dt",
)


def start_buyer_state(job: Job) -> StreamingQuery:
    """Start tracking each buyer's first and last order, order count and amount. Duplicate orders count once."""
    return _start_rollup(
        job, Rollup(BUYER_STATE, _to_buyer_rows, _buyer_aggregates), "user_id"
    )


def start_order_windows(job: Job) -> StreamingQuery:
    """Start tracking order count, total and max amount over 100-second arrival-time windows with a 5-second slide."""
    return _start_rollup(
        job, Rollup(ORDER_WINDOWS, _to_window_rows, _window_aggregates)
    )


def start_day_totals(job: Job) -> StreamingQuery:
    """Start tracking day-to-date orders, distinct buyers and amount by minute. A late order recomputes its day."""
    minute_start = time_bucket_start(parse_time(F.col("create_time")), 60)
    orders = job.source.stream("order_info").select(
        "id",
        "seq",
        "user_id",
        minute_start.alias("minute_start"),
        F.col("final_total_amount").alias("amount"),
    )
    return start_additions(job, DAY_TOTALS.name, orders, _update_day_totals)


def buyer_state_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream all orders and return the state of every buyer."""
    return (
        Job.one_off(spark, location)
        .run(start_buyer_state)
        .table(BUYER_STATE)
        .read()
        .drop("first_seq", "last_seq")
    )


def sliding_order_window(spark: SparkSession, location: str) -> DataFrame:
    """Stream all orders and return every non-empty sliding window."""
    return (
        Job.one_off(spark, location)
        .run(start_order_windows)
        .table(ORDER_WINDOWS)
        .read()
        .drop("dt")
    )


def running_day_totals(spark: SparkSession, location: str) -> DataFrame:
    """Stream all orders and return the running totals for every minute with at least one order."""
    return (
        Job.one_off(spark, location)
        .run(start_day_totals)
        .table(DAY_TOTALS)
        .read()
        .drop("dt")
    )


def _start_rollup(job: Job, rollup: Rollup, *extra_columns: str) -> StreamingQuery:
    def update_rollup(batch: MicroBatch, orders: Additions) -> None:
        rollup.update(batch, batch.table(rollup.spec), orders)

    amount = F.col("final_total_amount").alias("amount")
    messages = job.source.stream("order_info").select(
        "id", "seq", "arrived_at", amount, *extra_columns
    )
    return start_additions(job, rollup.spec.name, messages, update_rollup)


def _order_aggregates() -> list[Column]:
    return [
        F.sum("order_count").alias("order_count"),
        money_sum("amount").alias("amount"),
    ]


def _to_buyer_rows(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("id").alias("first_order_id"),
        F.col("arrived_at").alias("consumed_at"),
        F.col("seq").alias("first_seq"),
        F.col("id").alias("last_order_id"),
        F.col("seq").alias("last_seq"),
        F.lit(1).alias("order_count"),
        "amount",
    )


def _buyer_aggregates() -> list[Column]:
    first_order_aggs = [
        F.min_by(name, "first_seq").alias(name)
        for name in ("first_order_id", "consumed_at", "first_seq")
    ]
    last_order_aggs = [
        F.max_by(name, "last_seq").alias(name) for name in ("last_order_id", "last_seq")
    ]
    return [
        F.lit("1").alias("if_consumed"),
        *first_order_aggs,
        *last_order_aggs,
        *_order_aggregates(),
    ]


def _to_window_rows(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by time slot, so only slot totals are expanded into their 20 overlapping windows."""
    order_metrics = orders.withColumns(
        {"order_count": F.lit(1), "largest": F.col("amount")}
    )
    slot_totals = order_metrics.groupBy(
        time_bucket_start("arrived_at", SLOT_SECONDS).alias("slot")
    ).agg(*_window_aggregates())
    windowed_df = slot_totals.withColumn(
        "window",
        F.window("slot", f"{JOIN_WINDOW_SECONDS} seconds", f"{SLOT_SECONDS} seconds"),
    )
    start = F.col("window.start")
    end = F.col("window.end")
    return windowed_df.withColumns(
        {"window_start": start, "window_end": end, "dt": utc_day(start)}
    )


def _window_aggregates() -> list[Column]:
    return [*_order_aggregates(), F.max("largest").alias("largest")]


def _to_minute_rows(orders: DataFrame) -> DataFrame:
    valid_orders = orders.where(F.col("minute_start").isNotNull())
    return valid_orders.withColumns(
        {"dt": utc_day("minute_start"), "order_count": F.lit(1)}
    )


def _first_minute_aggregates() -> list[Column]:
    return [F.min("minute_start").alias("minute_start")]


def _update_day_totals(batch: MicroBatch, orders: Additions) -> None:
    """Recompute the running totals for the affected dates.

    Each buyer is counted at the minute of their first order of the day, turning the distinct count into a running sum.
    """
    minute_sums = batch.state(_MINUTE_SUMS)
    first_minutes = batch.state(_FIRST_MINUTES)
    updated_minutes = Rollup(_MINUTE_SUMS, _to_minute_rows, _order_aggregates).update(
        batch, minute_sums, orders
    )
    Rollup(_FIRST_MINUTES, _to_minute_rows, _first_minute_aggregates).update(
        batch, first_minutes, orders
    )
    _, date_filter = compute_key_bounds(updated_minutes.select("dt"))

    buyers = first_minutes.read().where(date_filter)
    new_buyer_counts = buyers.groupBy("minute_start").agg(
        F.count("user_id").alias("buyers")
    )
    minute_totals = join_null_safe(
        minute_sums.read().where(date_filter), new_buyer_counts, "minute_start"
    )
    day_window = Window.partitionBy("dt").orderBy("minute_start")
    running_totals = {
        name: F.sum(zero_if_null(name)).over(day_window)
        for name in ("order_count", "buyers", "amount")
    }
    table = batch.table(DAY_TOTALS)
    table.revise(
        table.read().where(date_filter),
        batch.keep(minute_totals.withColumns(running_totals)),
    )
