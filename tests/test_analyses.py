"""Test analytical queries on small inputs against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

from tests.compare import collect_sorted_rows
from tests.feed_files import at, make_cdc_event, make_message, write_feeds
from tillstream.plans.audits.orders import first_order_flag_audit, join_window_coverage
from tillstream.plans.raw.app_usage import app_release_health, page_transitions
from tillstream.plans.raw.conversion import cart_conversion, purchase_funnel
from tillstream.plans.raw.orders import (
    booked_amount_by_status,
    typed_orders_from_changes,
)

DAY = date(2024, 3, 1)


def make_log_event(
    seconds: int, user_id: int, page: str | None = None, **fields
) -> dict:
    """Build a log message for the user's device: a page view if ``page`` is given, otherwise an app start."""
    event = {"page": {"name": page}} if page else {"start": {}}
    common = {"mid": f"device {user_id}", "uid": str(user_id), "vc": "1.0"}
    body = {
        "common": common,
        "ts": int(at(seconds).timestamp() * 1000),
        **event,
        **fields,
    }
    return make_message(seconds * 10 + user_id, seconds, body=json.dumps(body))


def test_join_window_is_inclusive_on_both_sides(spark, tmp_path):
    order_lines = [
        make_message(
            n, gap_seconds, id=n, order_id=1, sku_num=n, order_price=Decimal(10)
        )
        for n, gap_seconds in ((1, -5), (3, 6))
    ]
    feeds_dir = write_feeds(
        tmp_path, order_info=[make_message(1, 0, id=1)], order_detail=order_lines
    )
    coverage_df = join_window_coverage(spark, feeds_dir, (4, 5, 6))
    assert collect_sorted_rows(coverage_df) == [
        (4, 0, 0, 0, 0),
        (5, 1, 10, 0.5, 0.25),
        (6, 2, 40, 1, 1),
    ]


def test_first_order_flag_is_wrong_only_when_earlier_order_arrives_in_later_slot(
    spark, tmp_path
):
    order_specs = ((1, 1, 0, 11), (2, 1, 5, 10), (3, 2, 0, 11), (4, 2, 4, 10))
    orders = [
        make_message(
            order_id,
            seconds,
            id=order_id,
            user_id=user_id,
            create_time=f"2024-03-01 {hour}:00:00",
        )
        for order_id, user_id, seconds, hour in order_specs
    ]
    assert collect_sorted_rows(
        first_order_flag_audit(spark, write_feeds(tmp_path, order_info=orders))
    ) == [(1, 1, 2)]


def test_booked_amount_is_grouped_by_latest_order_status(spark, tmp_path):
    change_specs = (
        ("insert", 1, "UNPAID", 10),
        ("insert", 2, "PAID", 5),
        ("update", 1, "PAID", 99),
        ("update", 3, "DONE", 1),
    )
    create_time = f"{DAY} 10:00:00"
    cdc_events = [
        make_cdc_event(
            seq,
            "order_info",
            operation,
            id=order_id,
            order_status=status,
            final_total_amount=amount,
            create_time=create_time,
        )
        for seq, (operation, order_id, status, amount) in enumerate(change_specs)
    ]
    feeds_dir = write_feeds(tmp_path, cdc_object_feed=cdc_events)
    assert collect_sorted_rows(booked_amount_by_status(spark, feeds_dir)) == [
        (DAY, "PAID", 2, 15)
    ]


def test_release_health_deduplicates_redelivered_logs(spark, tmp_path):
    error_event = make_log_event(3, 1, "cart", err={})
    logs = [
        make_log_event(1, 1, start={"load_ms": 100}),
        make_log_event(2, 2, start={"load_ms": "300"}),
        error_event,
        error_event,
    ]
    assert collect_sorted_rows(
        app_release_health(spark, write_feeds(tmp_path, app_log=logs))
    ) == [(DAY, "1.0", 2, 200, 1, 2, 0.5)]


def test_page_transition_requires_same_device_within_30_minutes(spark, tmp_path):
    logs = [
        make_log_event(0, 1, "home"),
        make_log_event(1800, 1, "cart"),
        make_log_event(3601, 1, "home"),
        make_log_event(10, 2, "home"),
        make_log_event(12, 2, "cart"),
    ]
    transitions_df = page_transitions(spark, write_feeds(tmp_path, app_log=logs))
    assert collect_sorted_rows(transitions_df) == [
        ("home", "cart", 2, 901),
        (None, "home", 3, None),
    ]


def test_cart_conversion_requires_same_user_order_at_or_after_entry(spark, tmp_path):
    cart_entries = ((1, 7, 1), (5, 7, 1), (9, 7, 1), (2, 8, 1), (3, 7, 2), (4, None, 1))
    cdc_events = [
        *(
            make_cdc_event(
                seq, "CART_ENTRY", id=seq, user_id=user_id, sku_id=str(sku_id)
            )
            for seq, user_id, sku_id in cart_entries
        ),
        make_cdc_event(5, "order_info", id=1, user_id=7) | {"seq": 6},
        *(
            make_cdc_event(seq, "order_detail", id=seq, order_id=1, sku_id=1)
            for seq in (20, 21)
        ),
        make_cdc_event(30, "order_info", id=1, user_id=8),
    ]
    feeds_dir = write_feeds(tmp_path, cdc_object_feed=cdc_events)
    assert collect_sorted_rows(cart_conversion(spark, feeds_dir)) == [
        (1, 4, 2, 0.5),
        (2, 1, 0, 0),
    ]


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    in_order_events = [
        make_log_event(1, 1, "product"),
        make_log_event(2, 1),
        make_log_event(3, 1, "product"),
        make_log_event(4, 1, "cart"),
    ]
    cart_first_events = [
        make_log_event(1, 2),
        make_log_event(2, 2, "cart"),
        make_log_event(3, 2, "product"),
    ]
    orders = [
        make_cdc_event(4, "order_info", id=1, user_id=1, order_status="PAID"),
        make_cdc_event(5, "order_info", id=2, user_id=2),
    ]
    feeds_dir = write_feeds(
        tmp_path,
        app_log=[*in_order_events, *cart_first_events, make_log_event(86_400, 1)],
        cdc_object_feed=orders,
    )
    steps = [row[2:] for row in collect_sorted_rows(purchase_funnel(spark, feeds_dir))]
    assert steps == [
        (2, None),
        (2, 1),
        (1, 0.5),
        (1, 1),
        (1, 1),
        (1, None),
        (0, 0),
        (0, None),
        (0, None),
        (0, None),
    ]


def test_integer_field_rejects_quoted_and_unquoted_decimals(spark, tmp_path):
    cdc_events = [
        make_cdc_event(seq, "order_info", id=raw_id)
        for seq, raw_id in enumerate((5, "5", 5.0, "5.0"))
    ]
    typed_df = typed_orders_from_changes(
        spark, write_feeds(tmp_path, cdc_object_feed=cdc_events)
    )
    assert collect_sorted_rows(typed_df.select("id", "bad_fields")) == [
        (5, ""),
        (5, ""),
        (None, "id"),
        (None, "id"),
    ]
