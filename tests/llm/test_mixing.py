"""Tests that source weights satisfy the mixing target and that sampled rows match the weights."""

import math
from collections import Counter

import pytest

from tests.compare import create_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tillstream.llm.mixing import MixTarget, mix_sources, source_weights

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_TOKEN_COUNTS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}
ROWS = [
    (
        doc_id,
        generate_text(5 + doc_id % 30, doc_id),
        None if doc_id <= 20 else "web" if doc_id % 4 else "books",
    )
    for doc_id in range(600)
]


def collect_source_weights(spark, target: MixTarget) -> list:
    return source_weights(
        create_df(spark, "source string, tokens bigint", SOURCE_TOKEN_COUNTS.items()),
        target,
    ).collect()


def normalised_entropy(sources: list) -> float:
    return -sum(
        source.weight * math.log(source.weight) for source in sources
    ) / math.log(len(sources))


def test_exponent_meets_target_entropy_without_overshooting(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=0.7, max_epochs=1000))
    raw_weights = [source.tokens**source.exponent for source in sources]
    assert [source.weight for source in sources] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    assert 0.7 <= normalised_entropy(sources) < 0.700001


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    sources = collect_source_weights(spark, MixTarget(entropy=1, max_epochs=3))
    assert max(source.quota / source.tokens for source in sources) == pytest.approx(
        3, abs=0.002
    )
    assert all(source.quota <= 3 * source.tokens for source in sources)


def test_rejects_infeasible_token_budget(spark):
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(spark, MixTarget(token_budget=5_000_000))


def test_fills_source_quotas_in_permuted_blocks_regardless_of_partitioning(
    spark, strained_spark
):
    target = MixTarget(entropy=0.85, max_epochs=10, block_tokens=60)
    columns = ("doc_id", "source", "n_tokens", "weight", "epoch", "block", "position")
    mixture_df = mix_sources(
        create_documents_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA), target
    ).select(*columns)
    rows = mixture_df.collect()
    token_budget = sum(len(text.split()) for _, text, _ in ROWS)

    for source, weight in {(row.source, row.weight) for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            0 <= weight * token_budget - sum(row.n_tokens for row in source_rows) < 35
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        }
        assert max(distinct_counts) - min(distinct_counts) == 1
        assert len({row.position for row in source_rows}) == len(
            {(row.epoch, row.block) for row in source_rows}
        )
        assert [
            row.epoch for row in sorted(source_rows, key=lambda row: row.position)
        ] == sorted(row.epoch for row in source_rows)
    null_source_rows = sorted(
        (row for row in rows if row.source is None),
        key=lambda row: (row.position, row.doc_id),
    )
    assert [row.block for row in null_source_rows if row.epoch == 0] != [
        row.block for row in null_source_rows if row.epoch == 1
    ]
    assert all(0 <= row.position < 1 for row in rows)

    repartitioned_df = mix_sources(
        create_documents_df(
            strained_spark, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA
        ).repartition(7),
        target,
    )
    assert collect_sorted_rows(
        repartitioned_df.select("doc_id", "epoch", "block")
    ) == sort_nulls_last((row.doc_id, *row[4:6]) for row in rows)


def test_keeps_each_nonblank_edge_case_row_once_when_target_is_already_met(
    spark, capsys
):
    rows = [
        (doc_id, text, (None, "a")[index % 2])
        for index, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    mixture_df = mix_sources(
        create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), MixTarget(entropy=0)
    )
    expected = [
        (doc_id, len(brute_force.split(text)), 0, "extra")
        for doc_id, text, _ in rows
        if brute_force.split(text)
    ]
    assert collect_sorted_rows(
        mixture_df.select("doc_id", "n_tokens", "epoch", "tokens")
    ) == sort_nulls_last(expected)
    mixture_df.explain()
    assert "Python" not in capsys.readouterr().out
