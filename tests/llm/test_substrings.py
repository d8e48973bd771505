"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import create_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    generate_words,
)
from tillstream.llm.substrings.prefixes import group_by_prefix
from tillstream.llm.substrings.removal import (
    find_duplicate_substrings,
    deduplicate_substrings,
)
from tillstream.llm.substrings.tree import find_deepest_repeats


def assert_matches_brute_force(
    spark, rows: list[tuple], window_words: int, group_size: int
) -> None:
    cleaned_rows = deduplicate_substrings(
        create_documents_df(spark, rows), window_words, group_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(brute_force.split(row.text)))
        for row in cleaned_rows
    ]
    assert sort_nulls_last(actual) == sort_nulls_last(
        brute_force.remove_duplicate_substrings(rows, window_words)
    )
    assert any(row.n_removed for row in cleaned_rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=12)
)
def test_each_leaf_gets_longest_match_with_lower_doc_id(leaves):
    doc_ids = [doc_id for doc_id, _ in leaves]
    depths = [depth for _, depth in leaves[:-1]] + [0]
    expected = {}
    for leaf, doc_id in enumerate(doc_ids):
        candidate_leaves = (
            other for other in range(len(doc_ids)) if doc_ids[other] < doc_id
        )
        if depth := max(
            (
                min(depths[min(leaf, other) : max(leaf, other)])
                for other in candidate_leaves
            ),
            default=0,
        ):
            expected[leaf] = depth
    assert sorted(
        (leaf, depth) for leaf, depth, _ in find_deepest_repeats(doc_ids, depths)
    ) == sorted(expected.items())


def test_removes_fifty_word_duplicates_from_later_documents_including_edge_cases(spark):
    passage = generate_words(200, 1)
    long_passage = generate_words(120_000, 905)
    rows = [
        *EDGE_CASE_ROWS,
        (5, " ".join([*generate_words(30, 2), *passage, *passage])),
        (
            6,
            " ".join(
                [*generate_words(30, 3), *passage[20:69], "break", *passage[100:150]]
            ),
        ),
        (7, "\n".join(passage)),
        (8, " ".join(passage).upper()),
        (4, " ".join(passage[140:])),
        (9, generate_text(80, 9)),
        (9, generate_text(80, 9)),
        (9, " ".join(passage[:60])),
        (950, " ".join([*long_passage[:70_000], "break", *long_passage[70_000:]])),
        (None, " ".join(passage)),
    ]
    assert_matches_brute_force(spark, rows, 50, 10_000)


@pytest.mark.parametrize(("window_words", "group_size"), [(9, 6), (12, 1000), (1, 3)])
def test_finds_overlapping_repeats_in_two_word_vocabulary_for_any_group_size(
    strained_spark, window_words, group_size
):
    rng = random.Random(window_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", (3, 1), k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        strained_spark,
        [*rows, (60, "a " * 80), (61, "a b " * 40)],
        window_words,
        group_size,
    )


def test_preserves_remaining_whitespace_and_reports_duplicate_source(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "one two three four"), (2, " Title\n\none two  three four\nThe\tend ")],
    )
    row = collect_by_id(deduplicate_substrings(docs_df, window_words=3))[2]
    assert (row.text, row.removed, row.score) == (
        " Title\n\nThe\tend ",
        [(1, 5)],
        "extra",
    )
    assert {
        row[0]
        for row in collect_sorted_rows(
            find_duplicate_substrings(docs_df, window_words=3).select("source")
        )
    } == {1}


def test_prefixes_extend_only_until_groups_fit_size_limit(spark):
    rows = [
        (doc_id, [doc_id < 8, doc_id // 4], doc_id, False) for doc_id in range(10)
    ] + [(doc_id, [1, 0], 99, True) for doc_id in range(9)]
    rows = [
        (doc_id, [int(prefix) for prefix in prefixes], *rest)
        for doc_id, prefixes, *rest in rows
    ]
    suffixes_df = create_df(
        spark, "doc_id bigint, prefixes array<int>, head bigint, is_hot boolean", rows
    )
    groups_df = (
        group_by_prefix(suffixes_df, levels=2, group_size=4)
        .groupBy("group")
        .agg(F.count("*"), F.min("source"))
    )
    assert collect_sorted_rows(groups_df.drop("group")) == [
        *[(1, 0)] * 9,
        (2, None),
        (4, None),
        (4, None),
    ]
