"""Tests for rank-order language identification against a reference implementation that counts n-grams."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillstream.llm.language import (
    identify_languages,
    filter_known_languages,
    fit_profiles,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# The languages are synthetic. "x" and "y" have identical training text to force a tie.
SYLLABLES = {
    "ka": "ka ki ko ta to mi na ru".split(),
    "öl": "öl sch ü ein ber ung ß".split(),
    "ру": "да не то ры ж".split(),
}
TRAINING_ROWS = [
    *(
        (doc_id, generate_text(200, doc_id, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(5)
    ),
    (20, "zzz qqq zzz", "y"),
    (21, "zzz qqq zzz", "x"),
    (22, None, "nothing"),
    (23, "123", "nothing"),
    (24, "untagged words", None),
]


def rank_ngrams(texts: list[str | None], profile_size: int) -> dict[str, int]:
    counts = Counter()
    for text in texts:
        letters = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        )
        padded = " ".join(["", *letters.split(), ""])
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    ngrams = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ngrams[:profile_size])}


def find_nearest_language(
    text: str | None, profiles: dict[str, dict], profile_size: int
) -> tuple[str, float]:
    if not (doc_ranks := rank_ngrams([text], 100)):
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                for ngram, rank in doc_ranks.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, 1 - distance / (len(doc_ranks) * profile_size)


def test_predictions_and_scores_match_out_of_place_distance_including_edge_cases(spark):
    unseen_texts = [
        generate_text(12, 99, syllables).title() for syllables in SYLLABLES.values()
    ]
    docs = create_documents_df(
        spark, [*enumerate([*unseen_texts, "zzz", "k"]), *EDGE_CASE_ROWS]
    )
    rows = identify_languages(
        docs,
        fit_profiles(
            create_documents_df(spark, TRAINING_ROWS, LABELLED_DOCUMENT_SCHEMA),
            size=120,
        ),
        100,
    ).collect()

    texts_by_lang = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in (*SYLLABLES, "x", "y")
    }
    profiles = {
        lang: rank_ngrams(lang_texts, 120) for lang, lang_texts in texts_by_lang.items()
    }
    assert [row.lang_pred for row in rows[:4]] == [*SYLLABLES, "x"]
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.lang_pred, row.score) == pytest.approx(
            find_nearest_language(row.text, profiles, 120)
        )


def test_drops_texts_without_letters_or_in_unknown_script(spark):
    docs = create_documents_df(
        spark,
        enumerate(
            [generate_text(80, 99, SYLLABLES["ka"]), "台灯 水壶 手机", "12 34", None]
        ),
    )
    filtered_df = filter_known_languages(
        docs,
        fit_profiles(
            create_documents_df(spark, TRAINING_ROWS, LABELLED_DOCUMENT_SCHEMA)
        ),
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("doc_id = 0")
    )


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "words")]),
        fit_profiles(create_documents_df(spark, [], LABELLED_DOCUMENT_SCHEMA)),
    )
    assert collect_sorted_rows(predictions_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(
            create_documents_df(spark, TRAINING_ROWS, LABELLED_DOCUMENT_SCHEMA),
            size=20,
            max_languages=2,
        )
