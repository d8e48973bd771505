"""Tests for SuperMinHash signatures, and for near-duplicate clustering against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    generate_words,
)
from tillstream.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillstream.llm.ragged import Ragged
from tillstream.llm.superminhash import (
    Banding,
    compute_signatures,
    draw_values_and_swaps,
)


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def test_early_stopping_signature_matches_full_permutations():
    num_slots = 16
    sizes = np.array([1, 0, 3, 20, 300])
    sets = Ragged.of_sizes(
        np.random.default_rng(1).integers(-(2**62), 2**62, sizes.sum()), sizes
    )
    expected = np.full((len(sizes), num_slots), np.iinfo(np.int64).max)
    for set_index, element in zip(sets.owners(), sets.values):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            (value,), (swap_index,) = draw_values_and_swaps(
                np.array([element]), rank, num_slots
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], value
            )
    assert (compute_signatures(sets, num_slots) == expected).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 64
    unions = np.random.default_rng(2).integers(-(2**62), 2**62, (num_pairs, 40))
    subsets = [
        Ragged.of_sizes(part.reshape(-1), np.full(num_pairs, 30))
        for part in (unions[:, :30], unions[:, 10:])
    ]
    estimates = (
        compute_signatures(subsets[0], num_slots)
        == compute_signatures(subsets[1], num_slots)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / num_slots)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


def test_clusters_match_brute_force_including_edge_cases(spark):
    base_words = generate_words(24, 1)
    long_doc_words = generate_words(120_000, 905)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:21])),
        (3, " ".join(base_words[4:])),
        (4, "\n".join(base_words).upper()),
        (5, "The  largest\tID"),
        (6, "the largest"),
        (7, apply_random_edits(long_doc_words, 50, 7)),
        (8, generate_text(30, 8)),
        (9, generate_text(30, 8)),
        (9, generate_text(30, 9)),
        (10, generate_text(30, 9)),
        (11, "É"),
        (12, "é"),
        (None, " ".join(base_words)),
    ]
    actual = collect_sorted_rows(
        group_near_duplicates(
            create_documents_df(spark, rows), SimilarityConfig(threshold=0.85)
        )
    )
    assert actual == sort_nulls_last(brute_force.near_duplicate_groups(rows, "0.85"))
    assert {(2, 17, 1, False), (3, 16, 3, True), (10, 26, 8, False)} <= set(actual)


def test_clusters_much_larger_than_block_size_stay_connected(strained_spark):
    loose_base = generate_words(150, 1)
    tight_base = generate_words(300, 2)
    chain_base = generate_words(300, 3)
    texts = [
        *(apply_random_edits(loose_base, 1 + seed % 4, seed) for seed in range(60)),
        *(apply_random_edits(tight_base, 1, seed) for seed in range(60)),
        *(" ".join(chain_base[start : start + 100]) for start in range(0, 200, 8)),
        *[" ".join(tight_base)] * 40,
    ]
    random.Random(4).shuffle(texts)
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        group_near_duplicates(
            create_documents_df(strained_spark, rows), SimilarityConfig(block_size=8)
        )
    )
    assert actual == sort_nulls_last(brute_force.near_duplicate_groups(rows, "0.8"))
    assert 3 < sum(is_kept for *_, is_kept in actual) < 60


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(60, 1)
    other_text = generate_text(60, 2)
    docs = create_documents_df(
        spark,
        [
            (2, text),
            (1, text),
            (1, text),
            (3, f"{text} more"),
            (4, other_text),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, text),
        (4, other_text),
        (5, None),
        (None, text),
    ]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(
            create_documents_df(spark, []), SimilarityConfig(threshold=0)
        )
