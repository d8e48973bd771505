"""Tests that decontamination detects verbatim and perturbed benchmark items without flagging merely similar text."""

import numpy as np
import pytest

from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillstream.llm.bloom import BloomFilter
from tillstream.llm.decontamination.leaks import drop_contaminated, flag_contaminated

# The questions and the names in them are synthetic.
QUESTION_TEMPLATE = """{0} walks {1} {2} to the market and {3} walks {4} {5} to the lake. If {6} gives {7} a lift for {8} {9},
    how far has {10} come when {11} gets home?"""
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 12, "miles", "Tom", "Ann", 3, "miles", "Tom", "he"
)
SHORT_QUESTION = "What is the capital of Peru?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "1 2 Yes"),
    (None, generate_text(30, 1)),
]
BENCHMARK_SCHEMA = "item_id bigint, text string"

PERTURBED_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Lou",
    "7.5",
    "km",
    "Émile",
    "forty",
    "km",
    "Mary Lou",
    "Émile",
    "7.5",
    "km",
    "Mary Lou",
    "she",
)

TEXTS = {
    "verbatim": f"{generate_text(50, 2)} {ORIGINAL_QUESTION} {generate_text(50, 3)}",
    "capitals": f"{generate_text(9, 2)} {ORIGINAL_QUESTION}".upper(),
    "plain": ORIGINAL_QUESTION.lower().replace(",", "").replace(".", " –"),
    "swapped": PERTURBED_QUESTION,
    "twice": f"{PERTURBED_QUESTION}\n{QUESTION_TEMPLATE.format('Bo', 1, 'm', 'Cy', 2, 'm', 'Bo', 'Cy', 1, 'm', 'Bo', 'he')}",
    "at the end of a long text": f"{generate_text(100_000, 4)} {ORIGINAL_QUESTION}",
    "part of an item": " ".join(generate_text(30, 1).split()[5:19]),
    "short": f"Quiz: {SHORT_QUESTION}",
    "inconsistent": QUESTION_TEMPLATE.format(
        "Al", 1, "km", "Bo", 2, "feet", "Cy", "Di", 9, "yards", "Ed", "he"
    ),
    "a few words": " ".join(generate_text(30, 1).split()[:9]),
    "clean": generate_text(300, 5),
    "only slots": "3 4 No",
}
CLEAN_CASES = {"inconsistent", "a few words", "clean", "only slots"}


@pytest.fixture(scope="module")
def flags(spark):
    docs = create_documents_df(spark, [*enumerate(TEXTS.values()), *EDGE_CASE_ROWS])
    return flag_contaminated(
        docs, create_documents_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).cache()


def test_flags_only_contaminated_documents(flags):
    rows_by_id = collect_by_id(flags)
    assert {
        name for doc_id, name in enumerate(TEXTS) if not rows_by_id[doc_id].contaminated
    } == CLEAN_CASES
    assert flags.count() == len(TEXTS) + len(EDGE_CASE_ROWS)
    assert not any(rows_by_id[doc_id].contaminated for doc_id, _ in EDGE_CASE_ROWS)


def test_distinguishes_verbatim_from_perturbed_matches(flags):
    rows_by_id = collect_by_id(flags)
    for name, is_perturbed in (("verbatim", False), ("swapped", True), ("twice", True)):
        assert rows_by_id[list(TEXTS).index(name)][1:] == (
            True,
            1,
            1,
            1.0,
            is_perturbed,
        )


def test_drops_rows_by_text_not_id_and_preserves_schema(strained_spark):
    docs = create_documents_df(
        strained_spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, "ok"),
            (None, PERTURBED_QUESTION),
            (None, "ok"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, create_df(strained_spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "ok"),
        (2, None),
        (2, None),
        (None, "ok"),
    ]


def test_empty_benchmark_flags_nothing(spark):
    flags_df = flag_contaminated(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_sorted_rows(flags_df) == [(1, False, 0, None, 0.0, False)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 20_000)
    )
    bloom = BloomFilter.of(create_df(spark, "key bigint", zip(keys.tolist())))
    assert bloom.holds(keys).all()
    assert bloom.holds(absent_keys).mean() < 0.001
