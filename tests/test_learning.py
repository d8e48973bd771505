"""Check that the models outperform simple baselines on the held-out final week, without data leakage."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.awkward_shop import awkward_feeds
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.feed_files import make_message, write_feeds
from tillstream.plans.learning.forecast import hourly_order_forecast
from tillstream.plans.learning.recommendations import sku_recommendations
from tillstream.plans.learning.repeat_purchase import repeat_purchase_score
from tillstream.plans.learning.segments import MEASURES, SEGMENT_CENTRES, buyer_segments

BUYER_ORDERS_SQL = "first_orders WHERE user_id IS NOT NULL AND dt IS NOT NULL"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, tables) -> str:
    return str(tables / request.param)


@pytest.fixture(scope="module")
def other_future(spark, tmp_path_factory) -> str:
    """Write the edge-case dataset with a burst of extra orders after the training cutoff."""
    feeds = awkward_feeds()
    ids = range(10_000, 10_090)
    order_fields = {"create_time": "2024-03-05 10:00:00", "province_id": 2}
    orders = [
        make_message(order_id, id=order_id, user_id=order_id % 30, **order_fields)
        for order_id in ids
    ]
    lines = [
        make_message(order_id, id=order_id, order_id=order_id, sku_id=2)
        for order_id in ids
    ]
    input_path = tmp_path_factory.mktemp("other-future")
    return write_feeds(
        input_path,
        order_info=feeds["order_info"] + orders,
        order_detail=feeds["order_detail"] + lines,
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_purchases_by_user(input_path: str, date_operator: str) -> dict[int, set[int]]:
    sql = f"""SELECT user_id, list(sku_id) FROM sales
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND dt {date_operator} '2024-03-04' GROUP BY ALL"""
    return {user: set(skus) for user, skus in fetch_sql_rows(input_path, sql)}


def validate_recommendations(
    recommendations_df, purchases: dict[int, set[int]]
) -> dict[int, list[int]]:
    """Assert that each user gets as many unpurchased SKUs as possible (up to 10), ranked by score, and return them."""
    catalogue = set().union(*purchases.values())
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(recommendations_df):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() <= purchases.keys()
    for user, purchased in purchases.items():
        ranks, skus, scores = (
            [rec[column] for rec in recs_by_user[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalogue) - len(purchased)) + 1))
        assert len(catalogue.intersection(skus) - purchased) == len(skus)
        assert scores == sorted(scores, reverse=True)
    return {user: [sku for _, sku, _ in rows] for user, rows in recs_by_user.items()}


def test_segments_are_compact_and_reproducible_from_saved_centroids(
    spark, sample, tmp_path
):
    buyers_pdf = (
        buyer_segments(spark, sample, output=str(tmp_path)).toArrow().to_pandas()
    )
    log_features = np.log1p(buyers_pdf[list(MEASURES)].astype(float).clip(lower=0))
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    means = features.groupby(buyers_pdf.segment).mean()

    def assign_clusters(centroids) -> np.ndarray:
        return (
            ((features.to_numpy()[:, None] - np.asarray(centroids)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )

    assert list(means.index) == [0, 1, 2, 3, 4]
    assert (assign_clusters(means) == buyers_pdf.segment).mean() >= 0.95
    assert (
        (features.to_numpy() - means.to_numpy()[buyers_pdf.segment]) ** 2
    ).sum() <= 0.4 * (features.to_numpy() ** 2).sum()
    saved_centroids = (
        SEGMENT_CENTRES.at(spark, tmp_path).read().orderBy("segment").collect()
    )
    assert (
        assign_clusters([row.centre for row in saved_centroids]) == buyers_pdf.segment
    ).all()


def test_segments_report_rfm_for_every_buyer_in_edge_case_dataset(spark, awkward):
    sql = f"""SELECT user_id, max(max(dt)) OVER () - max(dt), count(*), coalesce(sum(final_total_amount), 0)
        FROM {BUYER_ORDERS_SQL} GROUP BY user_id ORDER BY user_id"""
    assert collect_sorted_rows(
        buyer_segments(spark, awkward).drop("segment")
    ) == fetch_sql_rows(awkward, sql)


def test_buyers_with_identical_features_share_one_segment(spark, tmp_path):
    orders = [
        make_message(i, id=i, user_id=i, create_time="2024-03-01 12:00:00")
        for i in range(3)
    ]
    assert {
        row.segment
        for row in buyer_segments(
            spark, write_feeds(tmp_path, order_info=orders)
        ).collect()
    } == {0}


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, sample):
    buyers_pdf = repeat_purchase_score(spark, sample).toArrow().to_pandas()
    assert buyers_pdf.score.between(0, 1).all()
    assert (
        roc_auc(buyers_pdf.score, buyers_pdf.bought)
        >= roc_auc(buyers_pdf.prior_orders, buyers_pdf.bought) - 0.02
    )
    assert buyers_pdf.score.mean() == pytest.approx(buyers_pdf.bought.mean(), abs=0.15)


def test_repeat_purchase_scores_ignore_holdout_data(spark, awkward, other_future):
    sql = f"""SELECT user_id, count(*) FILTER (dt < '2024-03-04') AS prior_orders,
            bool_or(dt BETWEEN '2024-03-04' AND '2024-03-10')
        FROM {BUYER_ORDERS_SQL} GROUP BY user_id HAVING prior_orders > 0 ORDER BY user_id"""
    scored, rescored = (
        collect_sorted_rows(repeat_purchase_score(spark, path))
        for path in (awkward, other_future)
    )
    assert [row[:3] for row in scored] == fetch_sql_rows(awkward, sql)
    assert [row[3] for row in rescored] == pytest.approx([row[3] for row in scored])


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, tables):
    input_path = str(tables / "sf0.1")
    train = get_purchases_by_user(input_path, "<")
    holdout = get_purchases_by_user(input_path, ">=")
    model_recs = validate_recommendations(sku_recommendations(spark, input_path), train)
    buyer_counts = Counter(sku for skus in train.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_recs = {
        user: list(islice((sku for sku in best_sellers if sku not in purchased), 10))
        for user, purchased in train.items()
    }

    def count_hits(recs_by_user: dict[int, list[int]]) -> int:
        return sum(
            not holdout.get(user, set()).isdisjoint(skus)
            for user, skus in recs_by_user.items()
        )

    assert count_hits(model_recs) > count_hits(baseline_recs)


def test_recommendations_are_complete_for_heavy_buyers_and_ignore_holdout_data(
    spark, strained_spark, awkward, other_future
):
    purchases = get_purchases_by_user(awkward, "<")
    recs_by_user = validate_recommendations(
        sku_recommendations(strained_spark, awkward), purchases
    )
    assert (
        validate_recommendations(sku_recommendations(spark, other_future), purchases)
        == recs_by_user
    )


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, sample):
    hourly_pdf = hourly_order_forecast(spark, sample).toArrow().to_pandas()
    sql = """SELECT province_id, count(*) FILTER (dt BETWEEN '2024-02-12' AND '2024-03-03') / (21 * 24)
        FROM first_orders GROUP BY province_id"""
    mean_baseline = hourly_pdf.province_id.map(dict(fetch_sql_rows(sample, sql)))

    def compute_sse(predictions: pd.Series) -> float:
        return ((predictions - hourly_pdf.actual) ** 2).sum()

    assert hourly_pdf.forecast.between(0, np.inf, inclusive="left").all()
    assert compute_sse(hourly_pdf.forecast) <= min(
        0.8 * compute_sse(hourly_pdf.week_before), compute_sse(mean_baseline)
    )


def test_forecast_covers_every_hour_and_ignores_holdout_data(
    strained_spark, awkward, other_future
):
    sql = """WITH hours AS (SELECT province_id, date_trunc('hour', created_at) AS hour FROM first_orders),
        week AS (
            SELECT province_id, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-11', INTERVAL 1 HOUR)) AS start
            FROM (SELECT DISTINCT province_id FROM hours WHERE hour < '2024-03-04')
        )
        SELECT province_id, start, count(*) FILTER (hour = start), count(*) FILTER (hour = start - INTERVAL 7 DAY)
        FROM week JOIN hours USING (province_id) GROUP BY ALL ORDER BY ALL"""
    forecast, reforecast = (
        collect_sorted_rows(hourly_order_forecast(strained_spark, path))
        for path in (awkward, other_future)
    )
    assert [row[:4] for row in forecast] == fetch_sql_rows(awkward, sql)
    assert [row[4] for row in reforecast] == pytest.approx([row[4] for row in forecast])


def test_forecast_uses_full_order_history(spark, tmp_path):
    def add_orders_and_forecast(start_id: int, create_time: str) -> dict[int, float]:
        orders = [
            make_message(
                start_id + n, id=start_id + n, province_id=1, create_time=create_time
            )
            for n in range(10)
        ]
        rows = collect_sorted_rows(
            hourly_order_forecast(
                spark, write_feeds(tmp_path, order_info=orders), cut="2025-03-03"
            )
        )
        return {start.hour: forecast for _, start, _, _, forecast in rows if forecast}

    assert add_orders_and_forecast(100, "2024-03-04 09:00:00") == {9: 10}
    assert add_orders_and_forecast(200, "2024-01-08 20:00:00") == pytest.approx(
        {9: 20 / 3, 20: 10 / 3}
    )
