"""Selects and truncates the suffixes needed to build the suffix tree.

Indexing all suffixes would shuffle every word of the corpus fifty times. However, a maximal repeat can only start where
text shared across documents has differing left contexts. Anchors (minimizers) detect this cheaply: a window's anchor is
its half-length n-gram with the lowest hash, so identical windows have identical anchors, and adjacent windows usually
share one.

A suffix is emitted where a window's anchor occurs in multiple documents with differing left contexts, and extends up to
the next such window. Selection depends only on the window's content, so all copies of a passage are split identically.
"""

import numpy as np
import pyarrow as pa

from tillstream.llm.frames import ColumnBatch
from tillstream.llm.ragged import Ragged, prefix_sums
from tillstream.llm.words import (
    GOLDEN_RATIO_64,
    Vocabulary,
    Words,
    compute_positional_hash_terms,
    hash_windows,
)

# On average, one in this many windows also starts a new suffix, which keeps suffixes short within long repeats.
_MEAN_RUN_LENGTH = 128
_POSITION_BITS = 32


def prefix_lengths(window_words: int) -> list[int]:
    """Return the prefix lengths used to partition suffixes: the powers of two below ``window_words``."""
    return [1 << power for power in range((window_words - 1).bit_length())]


def anchors_of(window_words: int, chunk: pa.RecordBatch) -> ColumnBatch:
    """Return ``doc_id``, ``anchor`` and the left-context hash (``before``) for every anchor in a chunk's texts."""
    hashes = Words.of(chunk["text"]).hashes()
    ngram_hashes, anchor_starts = _select_anchors(hashes, window_words)
    anchor_starts = anchor_starts.where(anchor_starts.run_heads())
    context_size = _anchor_candidate_count(window_words)
    text_starts = anchor_starts.spread(hashes.offsets[:-1])
    cumulative_hashes = prefix_sums(
        compute_positional_hash_terms(hashes).values, np.int64
    )
    context_hashes = np.where(
        anchor_starts.values - text_starts >= context_size,
        hash_windows(hashes.values, context_size)[
            np.maximum(anchor_starts.values - context_size, 0)
        ],
        cumulative_hashes[anchor_starts.values] - cumulative_hashes[text_starts],
    )
    return {
        "doc_id": chunk["doc_id"].take(anchor_starts.owners()),
        "anchor": ngram_hashes[anchor_starts.values],
        "before": context_hashes,
    }


def suffixes_of(window_words: int, chunk: pa.RecordBatch) -> ColumnBatch:
    """Extract suffixes from texts annotated with their ``shared``, ``varied`` and ``hot`` anchors.

    Each suffix holds hashes of its ``prefixes``, its first window (``head``) and each subsequent word (``tail``).
    A window with a hot anchor (``is_hot``) has no tail, so that all its copies map to a single leaf.
    """
    hashes = Words.of(chunk["text"]).hashes()
    ngram_hashes, anchor_starts = _select_anchors(hashes, window_words)
    text_indices = anchor_starts.owners()
    starts = np.flatnonzero(hashes.remaining() >= window_words)
    anchor_keys = ngram_hashes[anchor_starts.values] + text_indices * GOLDEN_RATIO_64

    def is_anchor_in(column: str) -> np.ndarray:
        anchor_sets = Ragged.from_arrow(chunk[column])
        return (
            Vocabulary(
                anchor_sets.values + anchor_sets.owners() * GOLDEN_RATIO_64
            ).numbers(anchor_keys)
            > 0
        )

    hashes_by_level, length = [hashes.values], 1
    for next_length in [*prefix_lengths(window_words), window_words][1:]:
        hashes_by_level.append(hash_windows(hashes_by_level[-1], next_length, length))
        length = next_length
    is_shared = is_anchor_in("shared")
    is_hot = is_anchor_in("hot")
    may_continue = np.roll(is_shared & ~is_hot, 1) & (anchor_starts.positions() > 0)
    continues_run = (
        is_shared
        & may_continue
        & ~is_hot
        & ~is_anchor_in("varied")
        & (hashes_by_level[-1][starts] % _MEAN_RUN_LENGTH != 0)
    )

    run_starts = np.flatnonzero(~continues_run)
    selected = run_starts[is_shared[run_starts]]
    run_lengths = np.diff(run_starts, append=len(starts))[is_shared[run_starts]]
    tails = Ragged.ranges(starts[selected] + window_words, run_lengths - 1)
    tail_buffers = [
        None,
        pa.py_buffer(8 * tails.offsets),
        pa.py_buffer(hashes.values[tails.values]),
    ]
    prefixes = (
        np.array(
            [level_hashes[starts[selected]] for level_hashes in hashes_by_level[:-1]]
        )
        .astype(np.int32)
        .T.reshape(-1)
    )
    return {
        "doc_id": chunk["doc_id"].take(text_indices[selected]),
        "text_key": chunk["text_key"].take(text_indices[selected]),
        "start": anchor_starts.positions()[selected],
        "prefixes": Ragged.of_sizes(
            prefixes, np.full(len(selected), len(hashes_by_level) - 1)
        ).to_arrow(),
        "is_hot": is_hot[selected],
        "head": hashes_by_level[-1][starts[selected]],
        "tail": pa.Array.from_buffers(pa.large_binary(), len(selected), tail_buffers),
    }


def _anchor_candidate_count(window_words: int) -> int:
    """Return the number of candidate anchor n-grams per window."""
    return window_words // 2 + 1


def _select_anchors(hashes: Ragged, window_words: int) -> tuple[np.ndarray, Ragged]:
    """Return the n-gram hash at each word and, per text, the word index at which each window's anchor starts."""
    n_candidates = _anchor_candidate_count(window_words)
    ngram_hashes = hash_windows(hashes.values, window_words - n_candidates + 1)
    sliding_min = ngram_hashes << _POSITION_BITS | np.arange(len(ngram_hashes))
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        sliding_min[:-step] = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    return ngram_hashes, hashes.with_values(
        sliding_min & (1 << _POSITION_BITS) - 1
    ).where(hashes.remaining() >= window_words)
