"""Builds suffix subtrees from their sorted leaves and extracts duplicate passages from the deep internal nodes.

In sorted order, the lowest common ancestor of two adjacent leaves has a depth equal to their longest common prefix
(LCP) length. A single pass with a stack of open nodes therefore traverses the tree in post-order while holding only one
path in memory (Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.ragged import Ragged, run_offsets


@dataclass
class _Node:
    """An internal node ``depth`` words deep, with its subtree's minimum doc id (``first``) and that doc's ``leaves``."""

    depth: int
    first: int
    leaves: list[int]


def find_deepest_repeats(
    doc_ids: Sequence[int], lcp_lengths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (leaf, depth, minimum doc id) for each leaf's deepest ancestor that is shared with a smaller doc id.

    ``doc_ids`` holds the document of each leaf, in suffix order. ``lcp_lengths[i]`` is the LCP length of leaves ``i``
    and ``i + 1``, or 0 if it is below the minimum match length or there is no next leaf.
    """
    stack: list[_Node] = []
    for leaf, (doc_id, depth) in enumerate(zip(doc_ids, lcp_lengths)):
        min_doc_id, leaves = doc_id, [leaf]
        while stack and stack[-1].depth >= depth:
            node = stack.pop()
            if node.first == min_doc_id:
                node.leaves += leaves
                leaves = node.leaves
                continue
            duplicates = node.leaves
            if node.first < min_doc_id:
                duplicates, leaves, min_doc_id = leaves, node.leaves, node.first
            yield from ((duplicate, node.depth, min_doc_id) for duplicate in duplicates)
        if depth:
            stack.append(_Node(depth, min_doc_id, leaves))


def repeats_in_subtrees(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate passages as batches of ``doc_id``, ``text_key``, ``start``, ``words`` and ``source``.

    Suffixes must be sorted by group, head and tail. Leaves with the same head are buffered across batches and processed
    together. Leaves with a precomputed ``source`` have no tail, so they do not need to be co-located.
    """
    pending = []
    for batch in batches:
        resolved = batch.filter(pc.less(batch["source"], batch["doc_id"]))
        yield _build_passage_batch(
            resolved, np.full(len(resolved), window_words), resolved["source"]
        )
        if leaves := pa.concat_batches(
            [*pending, batch.filter(batch["source"].is_null())]
        ):
            last_run_start = run_offsets(leaves["head"].to_numpy())[-2]
            pending = [leaves[last_run_start:]]
            yield _find_duplicate_passages(window_words, leaves[:last_run_start])
    yield from (_find_duplicate_passages(window_words, leaves) for leaves in pending)


def _build_passage_batch(
    leaves: pa.RecordBatch, word_counts: np.ndarray, source_ids: pa.Array
) -> pa.RecordBatch:
    locations = leaves.select(["doc_id", "text_key", "start"])
    return locations.append_column(
        "words", pa.array(word_counts, pa.int32())
    ).append_column("source", source_ids)


def _find_duplicate_passages(
    window_words: int, leaves: pa.RecordBatch
) -> pa.RecordBatch:
    lcp_lengths = _common_prefix_lengths(window_words, leaves)
    candidates = np.flatnonzero(lcp_lengths + np.roll(lcp_lengths, 1))
    repeats = find_deepest_repeats(
        leaves["doc_id"].to_numpy()[candidates].tolist(),
        lcp_lengths[candidates].tolist(),
    )
    leaf_indices, word_counts, source_ids = (
        np.array(list(repeats), np.int64).reshape(-1, 3).T
    )
    return _build_passage_batch(
        leaves.take(candidates[leaf_indices]), word_counts, pa.array(source_ids)
    )


def _common_prefix_lengths(window_words: int, leaves: pa.RecordBatch) -> np.ndarray:
    """Return the LCP length, in words, of each leaf and the next, or 0 if it is shorter than a window."""
    word_hashes = np.frombuffer(b"".join(leaves["tail"].to_pylist()), np.int64)
    tails = Ragged.of_sizes(
        word_hashes, pc.binary_length(leaves["tail"]).to_numpy() // 8
    )
    head_matches = np.flatnonzero(np.diff(leaves["head"].to_numpy()) == 0)
    tail_lcp = np.minimum(tails.sizes()[head_matches], tails.sizes()[head_matches + 1])
    word_indices = Ragged.ranges(tails.offsets[head_matches], tail_lcp)
    is_mismatch = (
        word_hashes[word_indices.values]
        != word_hashes[
            word_indices.values + word_indices.spread(tails.sizes()[head_matches])
        ]
    )
    np.minimum.at(
        tail_lcp,
        word_indices.owners()[is_mismatch],
        word_indices.positions()[is_mismatch],
    )
    lcp_lengths = np.zeros(len(leaves), np.int64)
    lcp_lengths[head_matches] = window_words + tail_lcp
    return lcp_lengths
