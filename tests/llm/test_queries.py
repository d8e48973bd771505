"""Test the queries and pipeline on the sample tables against brute force, reference SQL or held-out labels."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import sort_nulls_last
from tests.side_by_side import started_cases
from tillstream.llm import queries
from tillstream.llm.frames import materialise

ALL_QUERIES = (
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.document_licenses,
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.repeated_passage_removal,
    queries.source_mixture,
    queries.archived_pages,
    corpus_pipeline.run,
)


def read_column_pairs(
    data_dir: str, table: str, key_col: str, value_col: str
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=[key_col, value_col])
            .to_pydict()
            .values()
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_contaminated_ids(rows: list[tuple], data_dir: str) -> set[int]:
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize(text)
        for _, text in read_column_pairs(data_dir, "benchmark", "item_id", "text")
    ]
    return {
        doc_id
        for doc_id, text in rows
        if any(map(normalize(text).__contains__, benchmark_texts))
    }


@pytest.fixture(scope="module")
def sample(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple]:
    return sorted(read_column_pairs(sample, "documents", "doc_id", "text"))


def test_near_duplicate_groups(spark, sample, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample)
    ) == brute_force.near_duplicate_groups(texts, "0.85")


def test_benchmark_contamination(spark, sample, texts):
    contaminated_df = queries.benchmark_contamination(spark, sample).where(
        "contaminated"
    )
    assert (
        {row.doc_id for row in contaminated_df.collect()}
        == find_contaminated_ids(texts, sample)
        != set()
    )


def test_personal_data_spans(spark, sample, texts):
    for (_, text), row in zip(
        texts,
        collect_sorted_rows(queries.personal_data_spans(spark, sample)),
        strict=True,
    ):
        spans = brute_force.find_structured_pii(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256(serialized_spans))
        assert row[6].startswith(serialized_spans)
        assert row[6] == "" or re.search("[0-9]", text)


def test_document_licenses(spark, sample, texts):
    actual = collect_sorted_rows(queries.document_licenses(spark, sample))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.license_mentions(text)) for doc_id, text in texts
    ]


def test_document_quality(spark, sample, texts):
    actual = collect_sorted_rows(queries.document_quality(spark, sample))
    assert [row[:7] for row in actual] == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts
    ]
    labels = dict(read_column_pairs(sample, "labels", "doc_id", "quality"))
    low_quality_kept, high_quality_kept = (
        [row[7] for row in actual if not row[6] and labels.get(row[0]) == quality]
        for quality in (0, 1)
    )
    assert all(high_quality_kept) and len(high_quality_kept) > 100
    assert sum(low_quality_kept) < 0.15 * len(low_quality_kept)


def test_held_out_language_accuracy(spark, sample):
    labels = dict(read_column_pairs(sample, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, sample).where("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        > 0.98 * len(held_out)
        > 100
    )


def test_held_out_toxicity_precision_and_recall(spark, tables):
    labels = dict(read_column_pairs(tables / "sf0.1", "labels", "doc_id", "toxic"))
    held_out = (
        queries.document_toxicity(spark, str(tables / "sf0.1"))
        .where("held_out")
        .collect()
    )
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in held_out if row.doc_id in labels
    ]
    assert pairs.count((1, 1)) > 0.9 * sum(toxic for _, toxic in pairs)
    assert pairs.count((1, 1)) > 0.8 * sum(predicted for predicted, _ in pairs)


def test_repeated_passage_removal(spark, sample, texts):
    expected = [
        (*counts, sha256(cleaned_text))
        for *counts, cleaned_text in brute_force.remove_duplicate_substrings(texts, 50)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_removal(spark, sample)) == expected
    )


def test_archived_pages(spark, sample):
    assert_matches_definition(
        queries.archived_pages(spark, sample), sample, queries.archived_pages
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample, texts):
    docs_df = queries.read_table(spark, sample, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == queries.read_table(spark, sample, "documents").dtypes
        docs_df = materialise(stage(spark, docs_df, sample))
        outputs[name] = collect_sorted_rows(docs_df.select("doc_id", "text"))

    assert set(outputs["language_id"]) <= set(texts) and len(
        outputs["language_id"]
    ) > 0.99 * len(texts)
    groups = brute_force.near_duplicate_groups(outputs["language_id"], "0.8")
    assert outputs["near_dedup"] == [
        row for row, (*_, is_kept) in zip(outputs["language_id"], groups) if is_kept
    ]
    contaminated_ids = find_contaminated_ids(outputs["near_dedup"], sample)
    assert outputs["decontamination"] == [
        row for row in outputs["near_dedup"] if row[0] not in contaminated_ids
    ]
    for (doc_id, text), redacted_row in zip(
        outputs["decontamination"], outputs["pii"], strict=True
    ):
        assert redacted_row == (doc_id, text) or re.search("[0-9]", text)
        assert brute_force.find_structured_pii(redacted_row[1]) == []
    assert set(outputs["source_mixing"]) < set(outputs["pii"])
    assert sort_nulls_last(outputs["source_mixing"]) == collect_sorted_rows(
        corpus_pipeline.run(spark, sample).select("doc_id", "text")
    )


@pytest.fixture(scope="module")
def runs_on_nothing(request, spark, sample, tmp_path_factory):
    empty_tables_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_schema(Path(sample, f"{name}.parquet")).empty_table(),
            empty_tables_dir / f"{name}.parquet",
        )
    with started_cases(
        request,
        lambda query: query(spark.newSession(), str(empty_tables_dir)).collect(),
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(query, runs_on_nothing, request):
    assert runs_on_nothing[request.node.name].result() == []
