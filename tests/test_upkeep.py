"""Tests for the output and idempotency of backfill and repair jobs."""

from decimal import Decimal
from pathlib import Path

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.feed_files import make_message, write_feeds
from tillstream.model.dimensions import DIMENSIONS
from tillstream.model.shop import Shop
from tillstream.plans.buyers.first_orders import CONSUMED_USERS, first_order_backfill
from tillstream.plans.raw.orders import (
    QUARANTINE,
    TYPED_ORDERS,
    typed_orders_from_changes,
)
from tillstream.plans.upkeep.sales import DAILY_SALES, load_sales, order_wide_backfill
from tillstream.plans.upkeep.skus import (
    PENDING_LINES,
    PRODUCT_LINES,
    late_sku_repair,
    sku_log_compaction,
    stale_sku_names,
)
from tillstream.plans.upkeep.users import user_age_band_refresh
from tillstream.streaming.dimensions.sync import DIMENSION_SYNCS


def snapshot_parquet_files(folder: str) -> set[tuple[Path, int]]:
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*.parquet")}


def read_table_rows(job, spec, *columns: str) -> list[tuple]:
    return collect_sorted_rows(job.table(spec).read().select(*columns))


def test_late_data_load_writes_only_affected_partitions_and_is_idempotent(job):
    def load_and_snapshot(**feeds) -> set:
        load_sales(
            job.table(DAILY_SALES),
            Shop(job.spark, write_feeds(job.input, **feeds)).sales(),
        )
        return snapshot_parquet_files(job.output)

    orders = [
        make_message(day, id=day, create_time=f"2024-03-0{day} 10:00:00")
        for day in (1, 2)
    ]
    files_before = load_and_snapshot(
        order_info=orders,
        order_detail=[
            make_message(1, id=1, order_id=1),
            make_message(2, id=2, order_id=2),
        ],
    )
    files_after = load_and_snapshot(order_detail=[make_message(3, id=3, order_id=2)])

    assert files_before < files_after
    assert {path.parent.name for path, _ in files_after - files_before} == {
        "dt=2024-03-02"
    }
    assert load_and_snapshot() == files_after
    assert read_table_rows(job, DAILY_SALES, "order_detail_id") == [(1,), (2,), (3,)]


def test_order_wide_backfill_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = collect_sorted_rows(
        order_wide_backfill(spark, awkward, output=str(tmp_path))
    )
    assert (
        collect_sorted_rows(order_wide_backfill(spark, awkward, output=str(tmp_path)))
        == first_run_rows
    )


def test_sku_log_compaction_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = collect_sorted_rows(
        sku_log_compaction(spark, awkward, output=str(tmp_path))
    )
    assert (
        collect_sorted_rows(sku_log_compaction(spark, awkward, output=str(tmp_path)))
        == first_run_rows
    )


def test_pending_lines_are_repaired_when_late_sku_arrives(job):
    def run_repair(**feeds) -> tuple[list, list]:
        late_sku_repair(job.spark, write_feeds(job.input, **feeds), output=job.output)
        return read_table_rows(
            job, PRODUCT_LINES, "order_detail_id", "tm_id"
        ), read_table_rows(job, PENDING_LINES, "order_detail_id")

    lines = [
        make_message(10 + sku_id, id=sku_id, sku_id=sku_id) for sku_id in (1, 2, 3)
    ]
    skus = [
        make_message(1, id=1, tm_id=10),
        make_message(50, id=2, tm_id=20),
        make_message(51, id=2, tm_id=21),
    ]
    assert run_repair(order_detail=lines, sku_info=skus) == (
        [(1, 10), (2, 20), (3, None)],
        [(3,)],
    )
    late_skus = [make_message(60, id=1, tm_id=11), make_message(61, id=3, tm_id=30)]
    assert run_repair(sku_info=late_skus) == ([(1, 10), (2, 20), (3, 30)], [])


def test_refreshed_sku_names_persist_until_resumed_stream_upserts_newer_version(job):
    skus = [make_message(5, id=1, tm_id=1), make_message(6, id=2, tm_id=1)]
    write_feeds(
        job.input,
        sku_info=skus,
        base_trademark=[make_message(1, tm_id=1, tm_name="old")],
    )
    job.run(DIMENSION_SYNCS["sku_info"])
    write_feeds(job.input, base_trademark=[make_message(10, tm_id=1, tm_name="new")])

    assert stale_sku_names(job.spark, job.input, output=job.output).count() == 2
    assert stale_sku_names(job.spark, job.input, output=job.output).isEmpty()
    write_feeds(job.input, sku_info=[make_message(20, id=2, tm_id=9)])
    job.run(DIMENSION_SYNCS["sku_info"])
    assert read_table_rows(job, DIMENSIONS["sku_info"], "id", "tm_name") == [
        (1, "new"),
        (2, None),
    ]


def test_age_band_refresh_writes_only_changed_users(job):
    write_feeds(
        job.input,
        user_info=[
            make_message(1, id=1, birthday="2004-06-01"),
            make_message(2, id=2, birthday="1970-01-01"),
        ],
    )
    user_age_band_refresh(job.spark, job.input, day="2024-12-31", output=job.output)

    user_spec = DIMENSIONS["user_info"]
    assert read_table_rows(job, user_spec, "id", "age_group") == [
        (1, "21岁到30岁"),
        (2, "30岁以上"),
    ]
    assert collect_sorted_rows(
        job.spark.read.parquet(job.table(user_spec).paths()[-1]).select("id")
    ) == [(1,)]


def test_first_order_backfill_stores_users_with_orders(job, awkward):
    first_order_backfill(job.spark, awkward, output=job.output)
    expected_sql = "SELECT DISTINCT user_id, '1' FROM first_orders WHERE user_id IS NOT NULL ORDER BY user_id"
    assert read_table_rows(
        job, CONSUMED_USERS, "user_id", "if_consumed"
    ) == fetch_sql_rows(awkward, expected_sql)


def test_malformed_order_is_quarantined_with_raw_body(job):
    # The second order is deliberately corrupted for the test.
    row_images = (
        '{"id": 1, "feight_fee": "6.00"}',
        '{"id": 2, "user_id": "n/a", "feight_fee": "6,00"}',
    )
    bodies = [
        f'{{"table": "order_info", "type": "insert", "data": {row_image}}}'
        for row_image in row_images
    ]
    write_feeds(
        job.input,
        cdc_object_feed=[
            make_message(seq, body=body) for seq, body in enumerate(bodies)
        ],
    )
    typed_orders_from_changes(job.spark, job.input, output=job.output)

    assert read_table_rows(job, TYPED_ORDERS, "id", "feight_fee") == [(1, Decimal(6))]
    assert read_table_rows(job, QUARANTINE, "bad_fields", "body") == [
        ("feight_fee,user_id", bodies[1])
    ]
