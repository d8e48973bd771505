"""Tests for license detection by name and by notice text, including required key phrases."""

import pytest

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tillstream.llm.licenses.notices import NOTICES, Notice
from tillstream.llm.licenses.scan import scan_licenses

MIT_NOTICE = max((notice.text for notice in NOTICES if notice.label == "mit"), key=len)
BSD_NOTICE = next(notice.text for notice in NOTICES if notice.label == "bsd-3-clause")


def test_labels_each_notice_without_matching_similar_licenses(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(40, doc_id)} {notice.text} {generate_text(40, -doc_id)}",
        )
        for doc_id, notice in enumerate(NOTICES)
    ]
    rows_by_id = collect_by_id(scan_licenses(create_documents_df(spark, rows)))
    for doc_id, notice in enumerate(NOTICES):
        assert set(rows_by_id[doc_id].labels.split(",")) == {
            notice.label,
            *rows_by_id[doc_id].base_labels.split(","),
        } - {""}
        assert rows_by_id[doc_id].score == pytest.approx(1)


def test_matches_variants_unless_reordered_or_missing_key_phrase(spark):
    texts = [
        "\n * ".join(
            MIT_NOTICE.upper()
            .replace("MERGE,", "")
            .replace("PERSONS", "ALL OTHER PEOPLE")
            .split(", ")
        ),
        MIT_NOTICE.replace("free of charge", "for a fee"),
        " ".join(sorted(MIT_NOTICE.split())),
        f"{MIT_NOTICE} {generate_text(100_000, 1)} {BSD_NOTICE.replace('the copyright holder', 'Example Widgets Ltd')}",
    ]
    rows_by_id = collect_by_id(
        scan_licenses(create_documents_df(spark, enumerate(texts)))
    )
    assert [rows_by_id[doc_id].labels for doc_id in range(4)] == [
        "mit",
        "",
        "",
        "bsd-3-clause,mit",
    ]
    assert 0.7 < rows_by_id[0].score < 1


def test_mentions_match_brute_force_including_edge_cases(spark):
    texts = [
        "MIT_License; cc-by CC BY\nApache\tLICENSE",
        "ends with mit",
        "license first",
        "mité license",
        "cc",
        "by",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scanned_df = scan_licenses(create_documents_df(spark, rows).coalesce(1))
    actual = collect_sorted_rows(
        scanned_df.select(
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
    )
    assert actual == sort_nulls_last(
        (doc_id, *brute_force.license_mentions(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            scanned_df.where("labels != base_labels or score != 0 or kept != 'extra'")
        )
        == []
    )


def test_rejects_single_word_notice(spark):
    with pytest.raises(ValueError, match="two different words"):
        scan_licenses(create_documents_df(spark, []), [Notice("free", "Free", ())])
