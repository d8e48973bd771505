"""Check that in-order feeds are published without corrections, regardless of when the jobs are stopped."""

import json
import uuid
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.feed_files import at, make_cdc_event, make_message, write_feeds
from tillstream.model.sales import ORDER_WIDE, TRADEMARK_REPORT
from tillstream.streaming.boards.net_sales import NET_SALES, start_net_sales
from tillstream.streaming.boards.trademark_leaders import (
    LEADERBOARD,
    start_trademark_leaders,
)
from tillstream.streaming.orders.alerts import ALERT_TOPIC, start_order_alerts

TEN = Decimal(10)


def make_order(order_id: int, seconds: int, create_time: str = "12:00:00") -> dict:
    totals = {"original_total_amount": TEN, "final_total_amount": TEN}
    return make_message(
        seconds,
        id=order_id,
        user_id=7,
        create_time=f"2024-03-01 {create_time}",
        **totals,
    )


def line(line_id: int, seconds: int, **overrides) -> dict:
    return make_message(
        seconds,
        id=line_id,
        **{
            "order_id": line_id,
            "sku_id": 1,
            "sku_num": 1,
            "order_price": TEN,
            **overrides,
        },
    )


def read_topic_fields(job, topic: str, *fields: str) -> list[tuple]:
    """Return the given fields of each message body in a topic, as an external consumer would read them."""
    messages = (
        job.topics.declare(topic)
        .read(topic)
        .orderBy("revision", "key", "action")
        .collect()
    )
    return [
        tuple(json.loads(row.body).get(field) for field in fields) for row in messages
    ]


def read_latest_part(job, spec, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        job.spark.read.parquet(job.table(spec).paths()[-1]).selectExpr(*columns)
    )


def test_follow_and_final_are_mutually_exclusive(job):
    with pytest.raises(ValueError, match="no end"):
        replace(job, follow=True, final=True)


def test_dimension_updates_rewrite_only_affected_leaderboard_hours(job):
    def run_leaderboard(**feeds) -> list[tuple]:
        write_feeds(job.input, **feeds)
        leaderboard_df = job.run(start_trademark_leaders).table(LEADERBOARD).read()
        return collect_sorted_rows(
            leaderboard_df.selectExpr("hour(hour_start)", "tm_id", "tm_name")
        )

    order_lines = [
        line(sku, sku, sku_id=sku, create_time=f"2024-03-01 0{sku}:30:00")
        for sku in (1, 5)
    ]
    skus = [make_message(sku, id=sku, tm_id=sku) for sku in (1, 5)]
    assert run_leaderboard(order_detail=order_lines, sku_info=skus) == [
        (1, 1, None),
        (5, 5, None),
    ]
    assert run_leaderboard(sku_info=[make_message(9, id=1, tm_id=2)]) == [
        (1, 2, None),
        (5, 5, None),
    ]
    assert read_latest_part(job, LEADERBOARD, "hour(hour_start)") == [(1,), (1,)]
    assert run_leaderboard(base_trademark=[make_message(1, tm_id=5, tm_name="B")]) == [
        (1, 2, None),
        (5, 5, "B"),
    ]
    assert read_latest_part(job, LEADERBOARD, "hour(hour_start)") == [(5,)]


def test_single_cdc_event_updates_net_sales_for_affected_day_only(job):
    def run_net_sales(*events: dict) -> list[tuple]:
        write_feeds(job.input, cdc_object_feed=list(events))
        report_df = job.run(start_net_sales).table(NET_SALES).read()
        return collect_sorted_rows(report_df.where("dt = date'2024-03-01'").drop("dt"))

    def make_status_event(seq: int, order_id: int, status: str) -> dict:
        return make_cdc_event(
            seq,
            "order_info",
            id=order_id,
            order_status=status,
            create_time=f"2024-03-0{order_id} 10:00:00",
        )

    line_fields = {"sku_id": 1, "sku_num": "2", "order_price": 5}
    line_events = [
        make_cdc_event(n, "order_detail", id=n, order_id=n // 10, **line_fields)
        for n in (10, 11, 20)
    ]
    assert run_net_sales(
        *line_events, make_status_event(30, 1, "PAID"), make_status_event(31, 2, "DONE")
    ) == [(None, 2, 1, 20)]
    assert run_net_sales(make_cdc_event(40, "sku_info", id=1, tm_id=7)) == [
        (7, 2, 1, 20)
    ]
    assert run_net_sales(make_cdc_event(50, "order_detail", "delete", id=11)) == [
        (7, 1, 1, 10)
    ]
    assert run_net_sales(make_status_event(60, 1, "REFUNDED")) == []
    assert read_latest_part(job, NET_SALES, "day(dt)") == [(1,)]


def test_alert_fires_after_deadline_and_is_not_retracted_by_late_line(job):
    def run_alerts(final: bool = False, **feeds) -> list[tuple]:
        write_feeds(job.input, **feeds)
        return read_topic_fields(
            replace(job, final=final).run(start_order_alerts),
            ALERT_TOPIC,
            "order_id",
            "line_count",
        )

    assert (
        run_alerts(
            order_info=[make_order(1, 0), make_order(2, 90)],
            order_detail=[line(1, 100, sku_num=0)],
        )
        == []
    )
    assert run_alerts(order_detail=[line(9, 101, order_id=1)]) == [(1, 1)]
    assert run_alerts(final=True) == run_alerts(final=True) == [(1, 1), (2, 0)]


def test_stalled_line_feed_triggers_alerts(job):
    write_feeds(job.input, order_info=[make_order(1, 0), make_order(2, 86_400)])
    assert read_topic_fields(job.run(start_order_alerts), ALERT_TOPIC, "order_id") == [
        (1,)
    ]


def test_out_of_order_line_backlog_does_not_trigger_false_alerts(job):
    write_feeds(job.input, order_info=[make_order(1, 0)], order_detail=[line(2, 500)])
    write_feeds(job.input, order_detail=[line(1, 5)])
    assert (
        read_topic_fields(
            replace(job, batch_limit=1).run(start_order_alerts), ALERT_TOPIC
        )
        == []
    )
