"""Tests for PII detection by pattern, context cue and repeated mention. All names, numbers and secrets are synthetic."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tillstream.llm.pii.crf import Beliefs, Weights
from tillstream.llm.pii.detection import detect_pii, fit_tagger, redact
from tillstream.llm.pii.examples import generate_synthetic_examples
from tillstream.llm.pii.patterns import find_structured_spans
from tillstream.llm.pii.tokens import TokenGraph
from tillstream.llm.ragged import Ragged

TEXT_FRAGMENTS = (
    *"a_@.1 -+(é",
    "x.y",
    "255",
    "256",
    "1.2.",
    "4111 1111 1111 1111",
    "5550100",
)
TEXT_WITHOUT_CUES = f"{generate_text(300, 1)}. Everyone greeted Okafor warmly. {generate_text(300, 2)}. They said that OKAFOR left for Lisbon."


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *(
                    (doc_id, generate_text(40, doc_id).capitalize())
                    for doc_id in range(100)
                ),
            ],
        )
    )


def extract_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(pa.array([text]), 0.8)[0]
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_brute_force(text):
    assert find_structured_spans(text) == brute_force.find_structured_pii(text)


def test_long_character_runs_avoid_quadratic_time():
    text = f"{'a' * 500_000} {'0' * 500_000}7.1.1.1 b@c.de"
    assert [span.kind for span in find_structured_spans(text)] == ["email", "ip"]


def test_undamped_belief_propagation_is_exact_on_acyclic_graph():
    unary, chain, skip = np.split(np.random.default_rng(1).normal(size=(10, 3)), [4, 7])
    skip = skip + skip.T
    graph = TokenGraph(
        [np.arange(4)],
        4,
        np.array([1, 0, 1, 0], bool),
        Ragged(np.array([1, 3]), np.array([0, 2])),
    )
    expected = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        edge_score = chain[labels[:2]] + chain[labels[2:]] + skip[labels[1::2]]
        expected[labels, range(4)] += np.exp(unary[range(4), labels].sum() + edge_score)
    marginals = Beliefs(graph, Weights(unary, chain, skip, inward=1)).marginals()
    assert marginals == pytest.approx(expected / expected.sum(axis=0))


def test_cue_propagates_to_distant_mentions_only_via_skip_edges(tagger):
    text_with_cue = f"Yesterday Mr Okafor arrived. {TEXT_WITHOUT_CUES}"
    assert extract_entities(tagger, text_with_cue) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert extract_entities(tagger, TEXT_WITHOUT_CUES) == []
    linear_chain_tagger = replace(
        tagger, weights=replace(tagger.weights, skip=np.zeros_like(tagger.weights.skip))
    )
    assert extract_entities(linear_chain_tagger, text_with_cue) == [("name", "Okafor")]


def test_repeated_mentions_are_tagged_only_when_cue_is_present(tagger):
    mentions = "Everyone greeted Smith warmly today. " * 200
    assert extract_entities(tagger, mentions) == []
    assert (
        extract_entities(tagger, f"{mentions} Mr Smith smiled.")
        == [("name", "Smith")] * 201
    )


def test_cue_does_not_propagate_across_documents(tagger):
    assert (
        tagger.spans(
            pa.array(["Mr Okafor came. Dear", "Okafor left. We saw Okafor there."]), 0.8
        )[1]
        == []
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples([], count=200, seed=1)
    predicted_spans = tagger.spans(
        pa.array([example.text for example in examples]), 0.8
    )
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predicted_spans, examples)
    )
    assert true_positives > 0.95 * sum(map(len, predicted_spans))
    assert true_positives > 0.9 * sum(len(example.spans) for example in examples)


def test_spans_use_code_point_offsets_and_list_structured_pii_first(spark, tagger):
    text = "🎁 é password=hunter22x, +1 (620) 555-0100, my name is Élodie Marchand, 10.0.0.256 or a.b@example.com"
    rows_by_id = collect_by_id(
        detect_pii(create_documents_df(spark, [(1, text), *EDGE_CASE_ROWS]), tagger)
    )
    assert [
        (kind, text[start:end]) for kind, start, end in rows_by_id.pop(1).spans
    ] == [
        ("email", "a.b@example.com"),
        ("phone", "+1 (620) 555-0100"),
        ("name", "Élodie Marchand"),
        ("secret", "hunter22x"),
    ]
    assert all(row.spans == [] for row in rows_by_id.values())


def test_redaction_changes_only_pii(spark, tagger):
    long_text = generate_text(100_000, 3)
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{long_text} 4111 1111 1111 1111 and x@10.1.2.3!")],
    )
    redacted_df = redact(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == sort_nulls_last(
        [*EDGE_CASE_ROWS, (1, f"{long_text} [CARD] and [EMAIL]!")]
    )
