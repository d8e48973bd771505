"""Alerts for orders whose lines are not complete 100 seconds after the order arrived."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from tillstream.functions.times import MICROS_PER_SECOND, add_seconds
from tillstream.model.sales import JOIN_WINDOW_SECONDS
from tillstream.operators.joins import join_null_safe, union_all, anti_join
from tillstream.sources.feeds import build_message_columns
from tillstream.sources.schemas import ADD, RETRACT, is_known_empty
from tillstream.sources.tables import TableSpec
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.orders.arrivals import (
    Arrivals,
    order_ids,
    start_order_amounts,
)
from tillstream.streaming.runtime import Job

ALERT_TOPIC = "ALERT_INCOMPLETE_ORDER"

ALERTS = TableSpec(
    "incomplete_orders",
    "order_id bigint, deadline timestamp, line_count bigint, missing_amount decimal(38,2)",
    key=("order_id",),
)

# Saved after each micro-batch: the arrival-time watermark, in epoch microseconds, up to which orders have been
# evaluated, and whether the end of input has triggered evaluation of the remaining orders.
_PROGRESS = TableSpec("progress", "judged_until bigint, ended boolean")

_FAR_FUTURE_MICROS = 2**62
_WINDOW_MICROS = JOIN_WINDOW_SECONDS * MICROS_PER_SECOND


def start_order_alerts(job: Job, stall_seconds: int = 100) -> StreamingQuery:
    """Evaluate each order once the feeds advance past its deadline, and publish alerts for incomplete orders.

    Arrival times drive the watermark and each micro-batch reads all available input, so processing a backlog raises
    no false alerts. Once orders are ``stall_seconds`` ahead of the lines, they advance the watermark, because the
    alerts must also detect a stalled line feed. At the end of input, all deadlines are treated as expired.
    """
    handler = partial(_evaluate_due_orders, stall_seconds * MICROS_PER_SECOND)
    return start_order_amounts(
        replace(job, batch_limit=None), "order_alerts", handler, awaits_end=True
    )


def incomplete_order_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream all orders and lines, expire the remaining deadlines, and return the alerts."""
    return Job.one_off(spark, location).run(start_order_alerts).table(ALERTS).read()


def _evaluate_due_orders(
    stall_micros: int, batch: MicroBatch, orders: Arrivals, lines: Arrivals
) -> None:
    progress_table = batch.state(_PROGRESS)
    prev_watermark, end_of_input = progress_table.read().first() or (
        -_FAR_FUTURE_MICROS,
        False,
    )
    if end_of_input and is_known_empty(order_ids(orders.new, lines.new)):
        return
    line_arrival = F.unix_micros("arrived_at").alias("line")
    arrivals = union_all(
        lines.new.select(line_arrival), lines.displaced.select(line_arrival)
    )
    arrivals = arrivals.unionByName(
        orders.new.select("order_arrived_at"), allowMissingColumns=True
    )
    stream_time = F.greatest(
        F.max("line"), F.max(F.unix_micros("order_arrived_at")) - stall_micros
    )
    min_line_arrival, watermark = arrivals.agg(
        F.min("line"),
        F.greatest(stream_time - _WINDOW_MICROS - 1, F.lit(prev_watermark)),
    ).first()

    cutoff = _FAR_FUTURE_MICROS if orders.ends else watermark
    due_dfs = [
        orders.new.where(F.unix_micros("order_arrived_at") <= cutoff),
        orders.earlier_during((prev_watermark + 1, cutoff)),
    ]
    if (
        min_line_arrival is not None
        and min_line_arrival - _WINDOW_MICROS <= prev_watermark
    ):
        # An out-of-order line may have met the deadline of an order that was already evaluated.
        due_dfs.append(
            orders.earlier(
                order_ids(lines.new, lines.displaced),
                (min_line_arrival - _WINDOW_MICROS, prev_watermark),
            )
        )
    _reconcile_alerts(batch, union_all(*due_dfs), orders.displaced, lines)
    progress_df = (
        batch.spark.range(1)
        .select(F.lit(watermark), F.lit(orders.ends))
        .toDF(*_PROGRESS.column_names)
    )
    batch.together(orders.save, lines.save, lambda: progress_table.replace(progress_df))


def _reconcile_alerts(
    batch: MicroBatch,
    due_orders: DataFrame,
    superseded_orders: DataFrame,
    lines: Arrivals,
) -> None:
    """Publish new alerts for ``due_orders`` and retract alerts that no longer apply."""
    due_orders = batch.keep(
        due_orders.withColumn(
            "deadline", add_seconds("order_arrived_at", JOIN_WINDOW_SECONDS)
        )
    )
    table = batch.table(ALERTS)
    columns = table.schema.names
    existing_alerts = table.lookup(order_ids(due_orders, superseded_orders))
    alerts = batch.keep(
        _find_incomplete_orders(
            due_orders, union_all(lines.new, lines.earlier(due_orders))
        )
    )
    changes = union_all(
        anti_join(alerts, existing_alerts, columns).withColumn("action", F.lit(ADD)),
        anti_join(existing_alerts, alerts, columns).withColumn(
            "action", F.lit(RETRACT)
        ),
    )
    message_columns = build_message_columns(
        ALERT_TOPIC, "order_id", columns, F.col("action")
    )
    batch.publish(
        changes.select(F.col("deadline").alias("arrived_at"), *message_columns)
    )
    table.revise(existing_alerts, alerts)


def _find_incomplete_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    on_time_lines = join_null_safe(lines, orders, "order_id", "inner").where(
        F.col("arrived_at") <= F.col("deadline")
    )
    line_totals = on_time_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), money_sum("gross").alias("gross")
    )
    evaluated_orders = join_null_safe(orders, line_totals, "order_id").select(
        "order_id",
        "deadline",
        zero_if_null("line_count").alias("line_count"),
        (zero_if_null("original_total_amount") - zero_if_null("gross"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("missing_amount"),
    )
    return evaluated_orders.where(
        (F.col("line_count") == 0) | (F.col("missing_amount") != 0)
    )
