"""Vectorised word tokenisation and 64-bit hashing of words and word n-grams."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.ragged import Ragged, prefix_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_CONTINUATION = build_byte_class_table(rb"[\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """A batch of texts joined by newlines in ``data``, with the byte range of every word."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenise non-null texts into runs of bytes in ``byte_class``. ``lower`` lowercases ASCII letters only."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so an eight-byte read from anywhere in the last word stays in bounds.
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(byte_class), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = (
            prefix_sums(np.array([len(text) + 1 for text in encoded]), np.int64) + 1
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def per_text(self, word_values: np.ndarray) -> Ragged:
        """Group a flat array of per-word values by text."""
        return Ragged(word_values, self.offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return self.per_text(hash_byte_ranges(self.data, self.starts, self.ends))

    def places_of(self, byte_class: bytes) -> Ragged:
        """Return the positions in ``data`` of the bytes in ``byte_class``, grouped by text."""
        positions = np.flatnonzero(np.frombuffer(self.data.translate(byte_class), bool))
        offsets = np.searchsorted(positions, self.text_offsets)
        return Ragged(positions[offsets[0] : offsets[-1]], offsets - offsets[0])

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        continuations = self.places_of(UTF8_CONTINUATION)
        text_indices = np.searchsorted(self.text_offsets, positions, side="right") - 1
        num_continuations = (
            np.searchsorted(continuations.values, positions)
            - continuations.offsets[text_indices]
        )
        return positions - self.text_offsets[text_indices] - num_continuations


class Vocabulary:
    """Maps a set of hashes to ids starting at 1. Out-of-vocabulary hashes map to 0."""

    _SCREEN_MASK = (1 << 18) - 1

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.unique(hashes)
        self._screen = np.zeros(self._SCREEN_MASK + 1, bool)
        self._screen[self._hashes & self._SCREEN_MASK] = True

    @classmethod
    def of(cls, words: Iterable[str]) -> "Vocabulary":
        """Build a vocabulary from the given words."""
        return cls(Words.of(pa.array(list(words), pa.string())).hashes().values)

    def __len__(self) -> int:
        """Return the number of ids, including the out-of-vocabulary id 0."""
        return len(self._hashes) + 1

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the id of each hash."""
        ids = np.zeros(len(hashes), np.int64)
        candidates = np.flatnonzero(self._screen[hashes & self._SCREEN_MASK])
        positions = np.searchsorted(self._hashes, hashes[candidates], side="right")
        ids[candidates] = positions * (
            self._hashes[positions - 1] == hashes[candidates]
        )
        return ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range. ``data`` must extend at least eight bytes past the last range."""
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        (int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(sizes > 8)
    block_ids = Ragged.ranges(1, (sizes[long_ranges] - 1) // 8)
    positions = block_ids.spread(starts[long_ranges]) + 8 * block_ids.values
    blocks = (
        int64_view[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(block_ids.spread(ends[long_ranges]) - positions, 8)
        ]
    )
    hashes[long_ranges] = mix64(
        hashes[long_ranges]
        + block_ids.with_values(mix64(mix64(blocks) + block_ids.values)).sums()
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash the window of ``width`` words at each position by combining hashes of ``input_width``-word windows.

    Text boundaries are ignored, so the caller must filter out windows that cross one.
    """
    while input_width < width:
        step = min(input_width, width - input_width)
        combined = hashes * GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
        hashes = mix64(combined)
        input_width = input_width + step
    return hashes


def compute_positional_hash_terms(hashes: Ragged) -> Ragged:
    """Return per-word terms whose prefix sums are order-sensitive hashes of each text's prefixes."""
    return hashes.with_values(
        mix64(hashes.values + hashes.positions() * GOLDEN_RATIO_64)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes = Words.of(texts, lower=True).hashes()
    shingles = hash_windows(hashes.values, width).copy()
    is_valid = hashes.remaining() >= width
    short_texts = np.flatnonzero((hashes.sizes() > 0) & (hashes.sizes() < width))
    shingles[hashes.offsets[short_texts]] = compute_positional_hash_terms(
        hashes.take(short_texts)
    ).sums()
    is_valid[hashes.offsets[short_texts]] = True
    return hashes.with_values(shingles).where(is_valid).distinct()
