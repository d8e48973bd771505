"""Check that approximate results are within their error bounds of the exact values computed by DuckDB."""

import pytest

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tillstream.plans.audits.feeds import (
    DELAY_QUANTILES,
    arrival_delay_quantiles,
    dominant_key_estimates,
)
from tillstream.plans.devices.activity import DAY_SKETCHES, active_device_estimates
from tillstream.plans.products.trademarks import trademark_buyer_reach


@pytest.fixture(params=["given", "awkward"])
def shop(request, tables, awkward) -> str:
    return awkward if request.param == "awkward" else str(tables / "sf0.1")


def test_device_estimates_use_small_sketches_and_are_within_five_percent(
    spark, shop, tmp_path
):
    exact = fetch_sql_rows(
        shop,
        """SELECT grain, date_trunc(grain, dt)::DATE, count(DISTINCT mid)
        FROM (SELECT mid, dt, unnest(['day', 'week', 'month']) AS grain FROM actives) GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(
        active_device_estimates(spark, shop, output=str(tmp_path))
    )

    assert estimates == [
        (grain, start, pytest.approx(count, rel=0.05, abs=2))
        for grain, start, count in exact
    ]
    sketches = DAY_SKETCHES.at(spark, tmp_path).read().collect()
    assert len(sketches) == sum(grain == "day" for grain, _, _ in exact)
    assert all(len(row.sketch) < 40_000 for row in sketches)


def test_buyer_reach_is_within_five_percent_and_line_counts_are_exact(spark, shop):
    exact = fetch_sql_rows(
        shop,
        """SELECT tm_id, province_id, count(*), count(DISTINCT user_id) FROM sales JOIN skus ON skus.id = sku_id
        WHERE tm_id IS NOT NULL AND user_id IS NOT NULL AND province_id IS NOT NULL
        GROUP BY GROUPING SETS ((tm_id, province_id), (tm_id)) ORDER BY ALL""",
    )
    expected = [
        (*exact_values, pytest.approx(buyer_count, rel=0.05, abs=2))
        for *exact_values, buyer_count in exact
    ]
    assert collect_sorted_rows(trademark_buyer_reach(spark, shop)) == expected


def test_delay_quantiles_are_observed_values_within_rank_error(spark, shop):
    groups = fetch_sql_rows(
        shop,
        r"""WITH messages AS (
            SELECT 'start_log' AS feed, arrived_at, ts FROM start_log
            UNION ALL
            SELECT feed, arrived_at, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'))
            FROM (
                SELECT 'order_info' AS feed, arrived_at, create_time FROM order_info
                UNION ALL SELECT 'order_detail', arrived_at, create_time FROM order_detail
            )
            WHERE regexp_full_match(create_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        )
        SELECT feed, make_timestamp(epoch_us(arrived_at))::DATE, list_sort(list(epoch_ms(arrived_at) - ts))
        FROM messages WHERE ts IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(arrival_delay_quantiles(spark, shop))

    for (feed, day, delays), (*group_key, count, p50, p95, p99, max_delay) in zip(
        groups, estimates, strict=True
    ):
        assert (*group_key, count, max_delay) == (feed, day, len(delays), delays[-1])
        assert p50 <= p95 <= p99
        for quantile, estimate in zip(
            DELAY_QUANTILES.values(), (p50, p95, p99), strict=True
        ):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_dominant_keys_match_exact_counts_at_half_percent_threshold(spark, shop):
    exact = fetch_sql_rows(
        shop,
        """SELECT kind, key, count(*) AS seen
        FROM (
            SELECT 'device' AS kind, common.mid AS key FROM start_log
            UNION ALL SELECT 'user', user_id::VARCHAR FROM order_info
            UNION ALL SELECT 'sku', sku_id::VARCHAR FROM order_detail
        )
        WHERE key IS NOT NULL GROUP BY kind, key QUALIFY seen * 200 >= sum(seen) OVER (PARTITION BY kind)""",
    )
    assert collect_sorted_rows(dominant_key_estimates(spark, shop)) == sorted(exact)
