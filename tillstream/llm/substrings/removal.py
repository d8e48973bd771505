"""Finds and removes duplicate passages with a prefix-partitioned suffix tree.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011),
suffixes are partitioned by their first word, and a prefix with too many suffixes is extended until its groups fit in
memory. Each group is an independent subtree, where internal nodes at least one window deep represent duplicates.

Words and windows are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    ColumnBatch,
    annotate,
    flat_map_chunks,
    lookup_join,
    materialise,
    text_key,
    unique_column_name,
    sanitised_text,
)
from tillstream.llm.ragged import Ragged, run_offsets
from tillstream.llm.substrings.prefixes import group_by_prefix
from tillstream.llm.substrings.suffixes import anchors_of, prefix_lengths, suffixes_of
from tillstream.llm.substrings.tree import repeats_in_subtrees
from tillstream.llm.words import Words
from tillstream.operators.joins import join_null_safe

_SUFFIX_SCHEMA = "doc_id long, text_key int, start int, prefixes array<int>, is_hot boolean, head long, tail binary"
_DUPLICATE_SCHEMA = "doc_id long, text_key int, start int, words int, source long"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def deduplicate_substrings(
    docs: DataFrame, window_words: int = 50, group_size: int = 10_000
) -> DataFrame:
    """Remove from each ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, against the full original texts. Retained
    words keep their trailing whitespace. Adds ``n_words``, ``n_removed`` and the ``removed`` word ranges.

    Null text becomes empty, and text shorter than a window is unchanged. Duplicates within a document, or among rows
    that share an id, are retained. Rows with a null id are excluded from matching. All rows are returned, and other
    columns are preserved unless their names collide with the added ones.
    """
    spans = find_duplicate_substrings(docs, window_words, group_size).groupBy(
        "doc_id", "text_key"
    )
    spans = materialise(
        spans.agg(F.collect_set(F.struct("start", "words")).alias("spans"))
    )
    lookup_column = unique_column_name()
    docs_with_spans = lookup_join(
        docs, spans, {"doc_id": F.col("doc_id"), "text_key": text_key()}, lookup_column
    )
    return annotate(
        docs_with_spans, _cut, _REMOVAL_SCHEMA, F.col(lookup_column)["spans"]
    ).drop(lookup_column)


def find_duplicate_substrings(
    docs: DataFrame, window_words: int = 50, group_size: int = 10_000
) -> DataFrame:
    """Find passages of at least ``window_words`` words that also occur in a ``source`` document with a smaller id.

    Each passage has ``doc_id``, its row's ``text_key``, its ``start`` and its length in ``words``. Together they cover all
    duplicate windows; long duplicates are returned as overlapping spans. Each subtree has at most ``group_size`` leaves.
    """
    if window_words < 1 or group_size < 1:
        raise ValueError("windows and groups need a size of at least 1")
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    docs_with_anchors = join_null_safe(
        docs, _find_shared_anchors(docs, window_words, group_size), "doc_id", "inner"
    )
    suffixes = materialise(
        flat_map_chunks(
            docs_with_anchors.withColumn("text_key", text_key()),
            partial(suffixes_of, window_words),
            _SUFFIX_SCHEMA,
        )
    )
    grouped_df = group_by_prefix(
        suffixes, len(prefix_lengths(window_words)), group_size
    ).drop("prefixes", "is_hot")
    subtrees = (
        grouped_df.repartition("group")
        .sortWithinPartitions("group", "head", "tail")
        .drop("group")
    )
    return subtrees.mapInArrow(
        partial(repeats_in_subtrees, window_words), _DUPLICATE_SCHEMA
    )


def _find_shared_anchors(
    docs: DataFrame, window_words: int, group_size: int
) -> DataFrame:
    """Return the anchors each ``doc_id`` has in common with others (``shared``), and their ``varied`` and ``hot`` subsets."""

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    anchors = materialise(
        flat_map_chunks(
            docs,
            partial(anchors_of, window_words),
            "doc_id long, anchor long, before long",
        )
    )
    flags = {
        "shared": has_multiple_values("doc_id"),
        "varied": has_multiple_values("before"),
        "hot": F.count("*") > group_size,
    }
    shared_anchors = materialise(
        anchors.groupBy("anchor")
        .agg(*[condition.alias(flag) for flag, condition in flags.items()])
        .where("shared")
    )
    anchor_sets = [
        F.collect_set(F.when(F.col(flag), F.col("anchor"))).alias(flag)
        for flag in flags
    ]
    return materialise(
        join_null_safe(anchors, shared_anchors, "anchor", "inner")
        .groupBy("doc_id")
        .agg(*anchor_sets)
    )


def _cut(texts: pa.Array, spans: pa.Array) -> ColumnBatch:
    words = Words.of(texts)
    starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    n_boundaries = len(words.starts) + 1
    span_coverage = np.cumsum(
        np.bincount(starts, minlength=n_boundaries)
        - np.bincount(starts + sizes, minlength=n_boundaries)
    )
    is_removed = words.per_text(span_coverage[:-1] > 0)
    n_removed = is_removed.sums()
    removed_ranges = [
        _marked_ranges(is_removed, text_index) if count else []
        for text_index, count in enumerate(n_removed.tolist())
    ]
    return {
        "text": [
            _remove_word_ranges(words, text_index, ranges)
            for text_index, ranges in enumerate(removed_ranges)
        ],
        "n_words": words.counts(),
        "n_removed": n_removed,
        "removed": removed_ranges,
    }


def _marked_ranges(mask: Ragged, text_index: int) -> list[tuple[int, int]]:
    boundaries = run_offsets(mask[text_index]).tolist()
    return [
        (start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if mask[text_index][start]
    ]


def _remove_word_ranges(
    words: Words, text_index: int, ranges: list[tuple[int, int]]
) -> bytes:
    """Return the text with the given word ranges and their trailing whitespace removed."""
    starts = words.per_text(words.starts)[text_index]
    text_end = words.text_offsets[text_index + 1] - 1
    byte_offsets = [
        starts[word_index] if word_index < len(starts) else text_end
        for word_range in ranges
        for word_index in word_range
    ]
    boundaries = [words.text_offsets[text_index], *byte_offsets, text_end]
    return b"".join(
        words.data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
