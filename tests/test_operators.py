"""Compare the generic operators with brute-force results on skewed data, where one key has a third of the rows."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_FLOOR, Decimal
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import create_df, collect_sorted_rows
from tests.feed_files import at
from tillstream.operators import scan as scans
from tillstream.operators.amount_split import AllocationRule, allocate_payment
from tillstream.operators.as_of import join_as_of_arrival
from tillstream.operators.baskets import (
    find_frequent_pairs,
    count_neighbours,
    compute_page_rank,
)
from tillstream.operators.components import connected_components
from tillstream.operators.heavy_hitters import find_heavy_hitters
from tillstream.operators.joins import join_null_safe, semi_join, anti_join
from tillstream.operators.paging import paginate
from tillstream.operators.scan import GroupScan, highest, total, with_rank
from tillstream.operators.sessions import merge_sessions
from tillstream.operators.versions import (
    deduplicate_and_filter,
    deduplicate_keep_first,
    deduplicate_keep_latest,
)
from tillstream.session import checkpoint, max_group_rows

SALE_SCHEMA = """order_id bigint, seq bigint, gross decimal(38,2), original_total_amount decimal(18,2),
    final_total_amount decimal(18,2)"""


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    """Parametrize over both sessions to exercise each operator's default and hot-key code paths."""
    return request.getfixturevalue(request.param)


def generate_skewed_keys(rng: random.Random, count: int) -> list[int | None]:
    return [
        rng.choice((0, rng.choice((None, *range(1, 12))), rng.randint(1, 12)))
        for _ in range(count)
    ]


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "id int, seq int, a string, b int",
        [(1, 2, "x", 2), (1, 1, None, 1), (1, 3, "z", None)],
    )
    assert collect_sorted_rows(deduplicate_keep_first(df, ["id"])) == [(1, 1, None, 1)]
    assert collect_sorted_rows(deduplicate_keep_latest(df, ["id"])) == [
        (1, 3, "z", None)
    ]


def test_deduplicate_and_filter_drops_key_when_first_record_fails_filter(spark):
    df = create_df(
        spark,
        "id int, seq int, name string",
        [(1, 1, "desk"), (1, 2, "lamp"), (2, 3, "lamp"), (2, 4, "lamp")],
    )
    assert collect_sorted_rows(
        deduplicate_and_filter(df, ["id"], F.col("name") == "lamp")
    ) == [(2, 3, "lamp")]


def test_null_join_keys_match_each_other_but_not_zero(spark):
    left_df = create_df(spark, "id int", [(0,), (1,), (None,)])
    right_df = create_df(spark, "id int, name string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, "id")) == [
        (0, None),
        (1, "one"),
        (None, "none"),
    ]
    assert collect_sorted_rows(
        semi_join(left_df, right_df.union(right_df), "id", key_count=4)
    ) == [(1,), (None,)]
    assert collect_sorted_rows(anti_join(left_df, right_df, "id")) == [(0,)]


def test_group_scan_aggregates_preceding_and_following_rows(any_spark):
    rng = random.Random(2)
    rows = [
        (key, seq, rng.choice((None, -3, 1, 5, seq)))
        for seq, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    scan = GroupScan(
        create_df(any_spark, "key int, seq int, value int", rows), ["key"], ["seq"]
    )
    result_df = scan.later(
        scan.earlier(scan.rows, before=total("value")), after=highest("value")
    )

    def get_values(group_key, seqs):
        return [
            value
            for key, seq, value in rows
            if key == group_key and seq in seqs and value is not None
        ]

    assert collect_sorted_rows(result_df.select("seq", "before", "after")) == [
        (
            seq,
            sum(get_values(key, range(seq))),
            max(get_values(key, range(seq + 1, 300)), default=None),
        )
        for key, seq, _ in rows
    ]


def test_skewed_group_is_split_into_bounded_partitions(strained_spark):
    scan = GroupScan(
        strained_spark.range(600).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    partition_counts_df = scan.rows.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 2 * max_group_rows(
        strained_spark
    )


def test_only_skewed_groups_are_checkpointed(strained_spark, monkeypatch):
    checkpoint_row_counts = []
    monkeypatch.setattr(
        scans,
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or checkpoint(df),
    )
    input_df = strained_spark.range(600).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 100)
    )
    scan = GroupScan(input_df, ["key"], ["id"])
    numbered_df = scan.earlier(scan.rows, before=total(F.lit(1)))
    assert checkpoint_row_counts == [200]
    keys = [i % 100 if i % 3 else None for i in range(600)]
    assert collect_sorted_rows(numbered_df.select("id", "before")) == [
        (i, keys[:i].count(key)) for i, key in enumerate(keys)
    ]


def test_tied_amounts_have_same_rank(any_spark):
    amounts = random.Random(3).choices(range(-20, 20), k=100)
    ranked_df = with_rank(create_df(any_spark, "amount int", zip(amounts)), "amount")
    assert collect_sorted_rows(ranked_df) == sorted(
        (amount, 1 + sum(other > amount for other in amounts)) for amount in amounts
    )


def test_as_of_join_matches_highest_seq_available_at_arrival(any_spark):
    rng = random.Random(4)
    history = [
        (key, seq, at(rng.randint(0, 40)), f"v{seq}")
        for seq, key in enumerate(generate_skewed_keys(rng, 150))
    ]
    rows = [
        (key, seq, at(rng.randint(-2, 42)))
        for seq, key in enumerate(generate_skewed_keys(rng, 200))
    ]
    schema = "key bigint, seq bigint, arrived_at timestamp"
    versions_df = create_df(any_spark, f"{schema}, name string", history)
    joined_df = join_as_of_arrival(
        create_df(any_spark, schema, rows), versions_df, "key"
    )

    def lookup_name(join_key, as_of):
        names = [
            name
            for key, _, arrived_at, name in history
            if key is not None and key == join_key and arrived_at <= as_of
        ]
        return names[-1] if names else None

    assert collect_sorted_rows(joined_df.select("seq", "name")) == [
        (seq, lookup_name(key, as_of)) for key, seq, as_of in rows
    ]


@pytest.mark.parametrize(
    ("rule", "last_share"),
    [(AllocationRule.BALANCED, "33.34"), (AllocationRule.LIVE, "33.33")],
)
def test_only_balanced_rule_allocates_rounding_remainder_for_discounted_order(
    spark, rule, last_share
):
    sales_df = create_df(
        spark,
        SALE_SCHEMA,
        [(1, seq, Decimal(40), Decimal(120), Decimal(100)) for seq in range(3)],
    )
    shares = collect_sorted_rows(
        allocate_payment(sales_df, rule).select("seq", "final_detail_amount")
    )
    assert shares == [
        (0, Decimal("33.33")),
        (1, Decimal("33.33")),
        (2, Decimal(last_share)),
    ]


@pytest.mark.parametrize("rule", AllocationRule)
def test_payment_allocation_matches_sequential_reference(any_spark, rule):
    """Refund lines can make the cumulative gross amount equal the order total multiple times."""
    rng = random.Random(5)
    totals = {
        order_id: (Decimal(rng.choice((0, 3, 3, -3))), Decimal(rng.randint(1, 3)))
        for order_id in range(13)
    }
    totals[0] = (Decimal(3), Decimal(2))
    lines = [
        (order_id or 0, seq, Decimal(rng.randint(-2, 2)))
        for seq, order_id in enumerate(generate_skewed_keys(rng, 300))
    ]

    running_gross = Counter()
    allocated = Counter()
    expected = []
    for order_id, seq, gross in lines:
        original, final = totals[order_id]
        running_gross[order_id] += gross
        if running_gross[order_id] == (
            original if rule is AllocationRule.BALANCED else final
        ):
            share = final - allocated[order_id]
        else:
            share = original and (gross * final / original + Decimal("0.005")).quantize(
                Decimal("0.01"), ROUND_FLOOR
            )
        allocated[order_id] += share
        expected.append((seq, share))

    sales_df = create_df(
        any_spark, SALE_SCHEMA, [(*line, *totals[line[0]]) for line in lines]
    )
    assert (
        collect_sorted_rows(
            allocate_payment(sales_df, rule).select("seq", "final_detail_amount")
        )
        == expected
    )


def test_session_gap_threshold_is_inclusive(spark):
    spans = [
        ("a", 0, 0, 1),
        ("a", 10, 10, 1),
        ("a", 21, 80, 5),
        ("a", 45, 45, 1),
        ("a", 90, 90, 1),
        ("b", -1, -1, 1),
    ]
    sessions_df = merge_sessions(
        create_df(
            spark, "mid string, first_ts bigint, last_ts bigint, events int", spans
        ),
        "mid",
        10,
    )
    assert collect_sorted_rows(sessions_df) == [
        ("a", 0, 10, 2),
        ("a", 21, 90, 7),
        ("b", -1, -1, 1),
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(6).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        *star,
        (300, 300),
        (300, None),
    ]
    components_df = connected_components(create_df(spark, "one int, other int", edges))
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 60)
    ] + [(node, 100) for node in range(101, 200)]


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    """Generate many small baskets, most containing item 0, and two large ones covering most of the catalogue."""
    rng = random.Random(7)
    small_baskets = [
        {rng.choice((0, rng.randint(-8, 8))) for _ in range(rng.randint(1, 5))}
        for _ in range(80)
    ]
    return [
        *small_baskets,
        set(range(-300, 300)),
        set(range(-400, 0)),
        {2**40},
        {2**41, -(2**41)},
    ]


@pytest.fixture(scope="module")
def contents(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket bigint, item bigint", rows)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(baskets, contents, min_baskets):
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert collect_sorted_rows(find_frequent_pairs(contents, min_baskets)) == expected


def test_neighbour_counts_and_page_rank_match_full_graph_reference(baskets, contents):
    edges = defaultdict(Counter)
    for items in baskets:
        for item, neighbour in permutations(items, 2):
            edges[item][neighbour] += 1
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(6):
        score_per_weight = {
            item: score / edges[item].total() for item, score in scores.items()
        }
        contributions = {
            item: sum(
                score_per_weight[other] * weight
                for other, weight in edges[item].items()
            )
            for item in edges
        }
        scores = {
            item: 0.15 / len(edges) + 0.85 * contribution
            for item, contribution in contributions.items()
        }

    neighbour_counts = {
        item: len(edges.get(item, ())) for items in baskets for item in items
    }
    assert dict(count_neighbours(contents).collect()) == neighbour_counts
    assert dict(compute_page_rank(contents, 6).collect()) == pytest.approx(
        scores, rel=1e-9
    )


def test_heavy_hitters_are_found_among_many_rare_values(spark):
    values = [
        *range(100, 1540),
        *[0] * 500,
        *[1] * 20,
        *[2] * 19,
        *[3] * 21,
        *[None] * 900,
    ]
    df = create_df(
        spark, "value int", zip(random.Random(8).sample(values, len(values)))
    )
    assert collect_sorted_rows(find_heavy_hitters(df, share=0.01)) == [
        (0, 500),
        (1, 20),
        (3, 21),
    ]


def test_paginate_splits_rows_into_ordered_pages(spark):
    df = spark.range(25).repartition(4)
    pages = [paginate(df, "id", page, size=10).collect() for page in (1, 2, 3, 4)]
    assert [len(page) for page in pages] == [10, 10, 5, 0]
    assert [tuple(row) for page in pages for row in page] == [
        (i, 25) for i in range(25)
    ]
    with pytest.raises(ValueError):
        paginate(df, "id", page=0, size=10)
