"""Tests for dashboard query parameters and relevance search."""

import math
import re

import pytest

from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.feed_files import make_message, write_feeds
from tillstream.plans.dashboard.headline import (
    dashboard_totals,
    hourly_actives_vs_yesterday,
    hourly_amount_vs_yesterday,
)
from tillstream.plans.dashboard.ranking import trademark_range_ranking
from tillstream.plans.dashboard.search import sale_search_by_relevance, sale_search_page


@pytest.mark.parametrize(
    ("query", "parameters"),
    [
        (dashboard_totals, {"day": "2024-02-30"}),
        (hourly_actives_vs_yesterday, {"day": "today"}),
        (hourly_amount_vs_yesterday, {"day": "2024-3-1"}),
        (trademark_range_ranking, {"start": ""}),
        (trademark_range_ranking, {"end": ""}),
        (sale_search_page, {"page": 0}),
        (sale_search_by_relevance, {"words": " ,!"}),
    ],
)
def test_rejects_malformed_parameters(spark, awkward, query, parameters):
    with pytest.raises(ValueError):
        query(spark, awkward, **parameters)


def test_empty_keyword_matches_all_order_lines_with_sku_name_for_day(spark, awkward):
    hits = fetch_sql_rows(
        awkward,
        "SELECT id FROM sales WHERE dt = '2024-02-26' AND sku_name IS NOT NULL ORDER BY id",
    )
    page_df = sale_search_page(
        spark, awkward, day="2024-02-26", keyword="", page=3, size=4
    )
    assert len(hits) > 12
    assert [(row.order_detail_id, row.total) for row in page_df.collect()] == [
        (line_id, len(hits)) for (line_id,) in hits[8:12]
    ]


def test_dictionary_word_does_not_match_on_single_character(spark, tmp_path):
    sku_names = ("台灯", "台式电脑", "Clamp", "Lamp")
    order_lines = [
        make_message(line_id, id=line_id, order_id=1, sku_name=name)
        for line_id, name in enumerate(sku_names)
    ]
    feeds_dir = write_feeds(
        tmp_path, order_info=[make_message(1, id=1)], order_detail=order_lines
    )

    def search_sku_names(dictionary: list[str]) -> set[str]:
        return {
            row.sku_name
            for row in sale_search_by_relevance(
                spark, feeds_dir, "台灯 lamp", dictionary
            ).collect()
        }

    assert search_sku_names(["台灯"]) == {"台灯", "Lamp"}
    assert search_sku_names([]) == {"台灯", "台式电脑", "Lamp"}


def test_search_ranks_by_descending_bm25_over_all_sales(spark, awkward):
    sku_names = dict(
        fetch_sql_rows(
            awkward, "SELECT id, lower(sku_name) FROM sales WHERE sku_name IS NOT NULL"
        )
    )
    tokens = {
        line_id: re.findall(r"[a-z]+|\w", name) for line_id, name in sku_names.items()
    }
    mean_length = sum(map(len, tokens.values())) / len(tokens)
    expected = dict.fromkeys(sku_names, 0.0)
    for term in ("金色", "台灯", "desk", "lamp"):
        term_freqs = {
            line_id: (tokens[line_id] if term.isascii() else sku_names[line_id]).count(
                term
            )
            for line_id in sku_names
        }
        doc_freq = sum(tf > 0 for tf in term_freqs.values())
        idf = math.log(1 + (len(sku_names) - doc_freq + 0.5) / (doc_freq + 0.5))
        for line_id, tf in term_freqs.items():
            expected[line_id] += (
                idf
                * tf
                * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * len(tokens[line_id]) / mean_length))
            )

    result_df = sale_search_by_relevance(spark, awkward, "金色台灯 desk lamp").select(
        "order_detail_id", "score"
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        {line_id: score for line_id, score in expected.items() if score}
    )
    scores = [row.score for row in result_df.collect()]
    assert scores == sorted(scores, reverse=True)
