"""Test word and line counts against brute force, and compression ratio thresholds on synthetic low-quality text."""

import base64
import random

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    generate_words,
)
from tillstream.llm.quality import assess_quality

PROSE_ROWS = [(100 + i, generate_text(15 + i * i // 8, i)) for i in range(150)]


def random_base64(size: int) -> str:
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_counts_match_brute_force_including_edge_cases(spark):
    rng, fragments = random.Random(1), ["a ", "b ", "é#", "\n", "\r\n", " \n", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    boundary_texts = [
        generate_text(9, 1),
        generate_text(10, 1),
        *(f"a b c d e {generate_text(count, 1)} a b c d e" for count in (39, 40)),
    ]
    rows = [*enumerate([*texts, *boundary_texts]), *EDGE_CASE_ROWS]
    actual = [
        row[:7]
        for row in collect_sorted_rows(assess_quality(create_documents_df(spark, rows)))
    ]
    assert actual == sort_nulls_last(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )


def test_keeps_prose_of_varied_length_and_rejects_junk_with_reason(spark):
    listing = " ".join(f"available-product-number-{number}" for number in range(400))
    junk_by_reason = {
        "repetitive": listing,
        "incompressible": random_base64(6000),
        "repetitive chunks": f"{generate_text(1200, 1)} {listing[:4200]}",
        "incompressible chunks": generate_text(3000, 2)[:6144]
        + random_base64(2300).lower()[:3072],
        "repeated words": "the same five words again " * 20,
        "too short": "hello",
    }
    rows_by_id = collect_by_id(
        assess_quality(
            create_documents_df(
                spark, [*enumerate(junk_by_reason.values()), *PROSE_ROWS]
            )
        )
    )
    assert [
        (rows_by_id[doc_id].kept, rows_by_id[doc_id].reason)
        for doc_id in range(len(junk_by_reason))
    ] == [(False, reason) for reason in junk_by_reason]
    assert all(rows_by_id[doc_id].kept for doc_id, _ in PROSE_ROWS)
    assert rows_by_id[100].lowest_ratio > rows_by_id[249].highest_ratio


def test_rejects_menus_and_symbol_noise_but_keeps_prose_with_some_symbols(spark):
    rng = random.Random(2)
    noisy_texts = [" | ".join(generate_words(count, 1)) for count in (60, 3000)]
    noisy_texts += [
        " ".join(word + 3 * rng.choice("#*$%&") for word in generate_words(count, 2))
        for count in (20, 3000)
    ]
    clean_texts = [
        "The R&D budget rose by 5% to $40 million in the last year.",
        " ".join(f"{generate_text(60, price)} ${price}" for price in range(30)),
    ]
    rows_by_id = collect_by_id(
        assess_quality(
            create_documents_df(
                spark, [*enumerate([*noisy_texts, *clean_texts]), *PROSE_ROWS]
            )
        )
    )
    assert [rows_by_id[doc_id].kept for doc_id in range(6)] == [False] * len(
        noisy_texts
    ) + [True] * len(clean_texts)
    assert rows_by_id[0].reason == rows_by_id[1].reason == "symbol noise"
    assert rows_by_id[100].symbol_cost == 0


def test_duplicate_texts_do_not_skew_thresholds(spark):
    duplicates = [(doc_id, random_base64(1000)) for doc_id in range(100)]
    assert (
        collect_sorted_rows(
            assess_quality(
                create_documents_df(spark, [*duplicates, *PROSE_ROWS])
            ).where("kept != (doc_id >= 100)")
        )
        == []
    )
