"""Detects contamination by joining documents to benchmark items on template windows and checking slot consistency.

A reparameterised question substitutes each name, number and unit consistently throughout. Windows that align with an
item therefore count only if the mapping from the item's slot values to the document's is nearly one-to-one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.decontamination.templates import (
    LITERAL,
    Canonicaliser,
    Spellings,
    Templates,
)
from tillstream.llm.frames import (
    ColumnBatch,
    flat_map_chunks,
    lookup_join,
    materialise,
    text_key,
    anti_join,
)
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import hash_windows
from tillstream.operators.joins import join_null_safe

_WINDOW_SCHEMA = "place long, window long, fillers array<long>"


@dataclass(frozen=True)
class ContaminationRules:
    """Match thresholds: consistent windows must cover ``min_words`` of an item, or ``min_share`` of a short item.

    An item shorter than ``window_words`` forms a single window. Windows with fewer than ``min_literals`` literal
    (non-slot) words are too generic and are skipped.
    """

    window_words: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per match between a document and an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_key``, ``item_id``, ``matched_words``, ``coverage`` (fraction of the item
    matched), ``consistency`` (minimum over accepted alignments) and ``reparameterised`` (whether any slot differs).
    """
    items = materialise(
        benchmark.select("item_id", text_key().alias("item_key"), "text").distinct()
    )
    canonicaliser = _build_canonicaliser(items)
    item_id_type = items.schema["item_id"].dataType.simpleString()
    item_schema = (
        f"item_id {item_id_type}, item_key int, item_words long, {_WINDOW_SCHEMA}"
    )
    item_windows = materialise(
        flat_map_chunks(
            items, partial(_item_windows, canonicaliser, rules), item_schema
        )
    )

    width = F.least("item_words", F.lit(rules.window_words))
    widths = [row[0] for row in item_windows.select(width).distinct().collect()]
    extract_windows = partial(
        _document_windows,
        canonicaliser,
        BloomFilter.of(item_windows.select("window")),
        widths,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    doc_windows = flat_map_chunks(
        texts, extract_windows, f"doc_id long, text_key int, {_WINDOW_SCHEMA}"
    )
    item_windows = item_windows.withColumnsRenamed(
        {"place": "item_place", "fillers": "originals"}
    )
    window_matches = join_null_safe(doc_windows, item_windows, "window", "inner")

    group_keys = ("doc_id", "text_key", "item_id", "item_key", "item_words")
    aligned = window_matches.groupBy(
        *group_keys, F.col("place") - F.col("item_place")
    ).agg(
        _collect_distinct_elements(
            F.sequence("item_place", F.col("item_place") + width - 1)
        ).alias("covered"),
        _collect_distinct_elements(F.arrays_zip("originals", "fillers")).alias("swaps"),
    )
    num_distinct = F.least(
        F.size(F.array_distinct("swaps.originals")),
        F.size(F.array_distinct("swaps.fillers")),
    )
    aligned = aligned.withColumn(
        "consistency",
        F.coalesce(F.try_divide(num_distinct, F.size("swaps")), F.lit(1.0)),
    )
    matched = aligned.where(F.col("consistency") >= rules.min_consistency).groupBy(
        *group_keys
    )
    matched = matched.agg(
        F.size(_collect_distinct_elements(F.col("covered")))
        .cast("long")
        .alias("matched_words"),
        F.min("consistency").alias("consistency"),
        F.bool_or(
            F.exists("swaps", lambda pair: pair["originals"] != pair["fillers"])
        ).alias("reparameterised"),
    )
    matched = matched.withColumn(
        "coverage", F.col("matched_words") / F.col("item_words")
    )
    is_contaminated = (F.col("matched_words") >= rules.min_words) | (
        F.col("coverage") >= rules.min_share
    )
    return matched.where(is_contaminated).drop("item_key", "item_words")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and a summary of :func:`find_contamination` for each input row's full text.

    The summary has ``n_items``, plus the ``item_id``, ``coverage`` and ``reparameterised`` of the item with the highest
    coverage; ties go to the largest ID. Null and empty texts never match, whether documents or items. Rows with a null
    or duplicate ID are each evaluated on their own text, and duplicate items count once. If the benchmark is empty, no
    rows are flagged. Other columns are ignored.
    """
    best_match = F.max(F.struct("coverage", "item_id", "reparameterised")).alias("best")
    summary = (
        find_contamination(docs, benchmark, rules)
        .groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("items"), best_match)
    )
    doc_keys = docs.select("doc_id", text_key().alias("text_key"))
    return lookup_join(
        doc_keys, summary, {name: F.col(name) for name in doc_keys.columns}, "leaks"
    ).select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks.items", F.lit(0)).alias("n_items"),
        "leaks.best.item_id",
        F.coalesce("leaks.best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("leaks.best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    matches = materialise(find_contamination(docs, benchmark, rules))
    return anti_join(docs, matches, {"doc_id": F.col("doc_id"), "text_key": text_key()})


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Each group covers one item, which bounds the result size."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _build_canonicaliser(items: DataFrame) -> Canonicaliser:
    def tokenise(chunk: pa.RecordBatch) -> ColumnBatch:
        spellings = Spellings.of(chunk["text"])
        return {
            "word": spellings.hashes.values,
            "is_capitalised": spellings.is_capitalised,
        }

    words = materialise(
        flat_map_chunks(
            items.select("text"), tokenise, "word long, is_capitalised boolean"
        ).distinct()
    )
    lower_case, capitalised = (
        words.where(F.col("is_capitalised") == value).select("word")
        for value in (False, True)
    )
    return Canonicaliser(BloomFilter.of(lower_case), BloomFilter.of(capitalised))


def _item_windows(
    canonicaliser: Canonicaliser, rules: ContaminationRules, chunk: pa.RecordBatch
) -> ColumnBatch:
    templates = canonicaliser.templates(chunk["text"])
    symbols = templates.symbols
    item_lengths = symbols.spread(symbols.sizes())
    widths = np.minimum(item_lengths, rules.window_words)
    hashes = np.zeros(len(widths), np.int64)
    for width in np.unique(widths).tolist():
        hashes[widths == width] = hash_windows(symbols.values, width)[widths == width]
    starts = np.flatnonzero(symbols.remaining() >= widths)
    indices = Ragged.ranges(starts, widths[starts])
    starts = starts[
        indices.with_values(templates.kinds[indices.values] == LITERAL).sums()
        >= rules.min_literals
    ]
    return {
        **_build_window_rows(chunk, templates, starts, widths[starts], hashes[starts]),
        "item_words": item_lengths[starts],
    }


def _document_windows(
    canonicaliser: Canonicaliser,
    wanted: BloomFilter,
    widths: Sequence[int],
    chunk: pa.RecordBatch,
) -> ColumnBatch:
    """Extract the windows that pass the benchmark's Bloom filter, to avoid shuffling those that cannot match."""
    templates = canonicaliser.templates(chunk["text"])
    candidates = [np.empty((3, 0), np.int64)]
    remaining = templates.symbols.remaining()
    for width in widths:
        hashes = hash_windows(templates.symbols.values, width)
        starts = np.flatnonzero(wanted.holds(hashes) & (remaining >= width))
        candidates.append(
            np.stack([starts, np.full(len(starts), width), hashes[starts]])
        )
    return _build_window_rows(chunk, templates, *np.concatenate(candidates, axis=1))


def _build_window_rows(
    chunk: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    widths: np.ndarray,
    hashes: np.ndarray,
) -> ColumnBatch:
    offsets = templates.symbols.offsets
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    symbol_indices = Ragged.ranges(starts, widths)
    slot_indices = symbol_indices.where(
        templates.kinds[symbol_indices.values] != LITERAL
    )
    return {
        **{
            name: chunk[name].take(text_indices)
            for name in chunk.schema.names
            if name != "text"
        },
        "place": starts - offsets[text_indices],
        "window": hashes,
        "fillers": slot_indices.with_values(
            templates.fillers[slot_indices.values]
        ).to_arrow(),
    }
