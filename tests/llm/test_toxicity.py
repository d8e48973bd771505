"""Tests for toxicity scoring on held-out texts. The insults are synthetic."""

import random

import pytest

from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    generate_words,
)
from tillstream.llm.toxicity.classifier import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("blockwit", "gobshank", "mudbrain", "wümpel", "clodpuff")


def text(doc_id: int, is_toxic: bool) -> str:
    rng = random.Random(doc_id)
    words = generate_words(rng.randint(30, 200), doc_id)
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit_model(spark, config: TrainingConfig):
    rows = [(doc_id, text(doc_id, doc_id % 5 == 0)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (0, 1), (1, None), (None, 1), (-7, 1), (901, 0)]
    return fit_toxicity(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]),
        create_documents_df(spark, labels, LABEL_SCHEMA),
        config,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, TrainingConfig())


def test_classifies_held_out_texts(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, text(doc_id, doc_id % 2 == 1).upper())
            for doc_id in range(1000, 1200)
        ],
    )
    assert score_toxicity(docs_df, model).where("predicted = doc_id % 2").count() >= 196


def test_supports_multi_word_windows(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, text(doc_id, doc_id % 2 == 1)) for doc_id in range(1000, 1200)]
    )
    assert (
        score_toxicity(docs_df, fit_model(spark, TrainingConfig(window_words=2)))
        .where("predicted = doc_id % 2")
        .count()
        >= 180
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(20_000, 1)} {' '.join(INSULTS * 100)}"),
    ]
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert [(row.doc_id, row.predicted, row.kept) for row in scored_rows] == [
        (doc_id, doc_id == 1, "extra") for doc_id, _ in rows
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if not row.text} == {0}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_documents_df(
        spark, [(1, generate_text(50, 1)), (2, text(2, True))]
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_sorted_rows(scored_df.select("predicted")) == [(0,), (0,)]
