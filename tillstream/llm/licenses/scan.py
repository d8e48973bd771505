"""Scans a corpus for licences in two passes: compute the IDF of each licence word, then match the notices."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import ColumnBatch, annotate, flat_map_chunks
from tillstream.llm.licenses.index import (
    NoticeIndex,
    encode_words,
    find_phrase_positions,
    hash_words,
)
from tillstream.llm.licenses.notices import FAMILY_PHRASES, NOTICES, Notice
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import Vocabulary

_FINDINGS_SCHEMA = """n_words long, n_base long, first_word long, last_word long, base_labels string,
    labels string, score double"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    phrases: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = 0.7,
    slack: int = 8,
) -> DataFrame:
    """Annotate each row with the licences mentioned or quoted anywhere in its text.

    ``n_base`` counts the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the start positions of the
    first and last occurrence, and ``base_labels`` lists their labels. ``labels`` also includes the ``notices`` that
    match on all key phrases and on at least ``min_score`` of their words, weighted by IDF over all of ``docs``.
    ``score`` is the highest such fraction. Labels are deduplicated, sorted and comma-separated.

    A null or empty text has no words, no labels and score 0. Ties between notices go to the label that sorts first.
    Duplicate rows each count towards the IDF. Existing columns are preserved unless they share an output column's name.
    """
    if (
        not notices
        or hash_words([notice.text for notice in notices]).distinct().sizes().min() < 2
    ):
        raise ValueError(
            "give at least one notice, each with two different words or more"
        )
    notice_texts = [
        text for notice in notices for text in (notice.text, *notice.key_phrases)
    ]
    vocabulary = Vocabulary(hash_words([*notice_texts, *phrases]).values)
    index = NoticeIndex(
        notices, vocabulary, _idf(docs, notices, vocabulary), min_score, slack
    )
    return annotate(
        docs, partial(_scan_texts, vocabulary, index, phrases), _FINDINGS_SCHEMA
    )


def _idf(
    docs: DataFrame, notices: Sequence[Notice], vocabulary: Vocabulary
) -> np.ndarray:
    """Compute the inverse document frequency of each vocabulary word, counting the notices as documents too."""

    def count_documents(chunk: pa.RecordBatch) -> ColumnBatch:
        return {
            "word": np.arange(len(vocabulary)),
            "texts": _document_frequencies(vocabulary, chunk["text"]),
        }

    partial_counts = flat_map_chunks(
        docs.select("text"), count_documents, "word long, texts long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("texts").alias("texts")).toArrow()
    doc_counts = _document_frequencies(vocabulary, [notice.text for notice in notices])
    doc_counts[totals["word"].to_numpy()] += totals["texts"].to_numpy()
    return np.log1p(doc_counts[0] / np.maximum(doc_counts, 1))


def _document_frequencies(
    vocabulary: Vocabulary, texts: pa.Array | Sequence[str]
) -> np.ndarray:
    """Count the texts containing each word. Index 0, the out-of-vocabulary ID, stores the total number of texts."""
    word_ids = encode_words(vocabulary, texts)
    counts = np.bincount(
        word_ids.where(word_ids.values > 0).distinct().values, minlength=len(vocabulary)
    )
    counts[0] = len(texts)
    return counts


def _mentions(
    vocabulary: Vocabulary, phrases: Mapping[str, str], texts: Ragged
) -> list[list[tuple[int, str]]]:
    """Return the start position and label of every phrase occurrence in each text."""
    mentions = [[] for _ in range(len(texts))]
    encoded_phrases = encode_words(vocabulary, list(phrases))
    for phrase_idx, label in enumerate(phrases.values()):
        positions = find_phrase_positions(texts.values, encoded_phrases[phrase_idx])
        for position, text_idx in zip(
            positions, np.searchsorted(texts.offsets, positions, side="right") - 1
        ):
            if (
                position + len(encoded_phrases[phrase_idx])
                <= texts.offsets[text_idx + 1]
            ):
                mentions[text_idx].append((position - texts.offsets[text_idx], label))
    return mentions


def _scan_texts(
    vocabulary: Vocabulary,
    index: NoticeIndex,
    phrases: Mapping[str, str],
    texts: pa.Array,
) -> ColumnBatch:
    word_ids = encode_words(vocabulary, texts)
    mentions_by_text = _mentions(vocabulary, phrases, word_ids)
    matches_by_text = index.matches(word_ids)
    phrase_labels = [{label for _, label in mentions} for mentions in mentions_by_text]
    notice_labels = [{match.label for match in matches} for matches in matches_by_text]
    return {
        "n_words": word_ids.sizes(),
        "n_base": [len(mentions) for mentions in mentions_by_text],
        "first_word": [
            min(mentions)[0] if mentions else None for mentions in mentions_by_text
        ],
        "last_word": [
            max(mentions)[0] if mentions else None for mentions in mentions_by_text
        ],
        "base_labels": [",".join(sorted(labels)) for labels in phrase_labels],
        "labels": [
            ",".join(sorted(mentioned | matched))
            for mentioned, matched in zip(phrase_labels, notice_labels)
        ],
        "score": [
            max((match.score for match in matches), default=0.0)
            for matches in matches_by_text
        ],
    }
