"""Trains toxic and ordinary zstandard dictionaries and compares how well they compress text windows."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillstream.llm.ragged import Ragged
from tillstream.llm.words import ALPHANUMERIC, Words, hash_windows

# A window's outcome encodes two values: whether the toxic dictionary compresses it to the size of a single match, and
# its gain, the bytes saved relative to the ordinary dictionary.
_MATCH_BYTES = 3
NUM_GAIN_LEVELS = 9
NUM_OUTCOMES = 2 * NUM_GAIN_LEVELS

# Each task caches outcomes to avoid recompressing windows. The cache is cleared once it exceeds this size.
_MAX_CACHED_WINDOWS = 250_000

# zstandard stores a block uncompressed unless it saves several bytes. This padding clears that threshold, so every
# saved byte is measurable. 0xFE never occurs in UTF-8, so the padding costs the same under any dictionary.
_PADDING = b"\xfe" * 24
# Prepended to every window so that a match at the start of a word saves more than a match in the middle of one.
_PREFIX = b"[{"
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 5,
    "hash_log": 14,
    "chain_log": 14,
}


@dataclass(frozen=True)
class TextWindows:
    """The distinct windows in a batch of texts, lowercased and space-padded, and each text's indices into that list."""

    distinct: list[bytes]
    numbers: Ragged

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "TextWindows":
        """Extract a sliding window of ``width`` words at every word. Windows are truncated at the end of a text."""
        words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
        hashes = words.hashes()
        widths = np.minimum(hashes.remaining(), width)
        keys = np.choose(
            widths - 1,
            [hash_windows(hashes.values, size) for size in range(1, width + 1)],
        )
        encoded = pa.array(keys).dictionary_encode()
        window_ids = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[window_ids] = np.arange(len(window_ids))
        ranges = zip(
            words.starts[positions].tolist(),
            words.ends[positions + widths[positions] - 1].tolist(),
        )
        return cls(
            [b" %b " % words.data[start:end] for start, end in ranges],
            hashes.with_values(window_ids),
        )


@dataclass(frozen=True)
class DictionaryPair:
    """Toxic and ordinary compression dictionaries, trained on windows of ``window_words`` words."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    _measured: dict[bytes, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def outcomes(self, texts: pa.Array) -> Ragged:
        """Encode the two compressed lengths of every window in each text as an integer below ``NUM_OUTCOMES``."""
        windows = TextWindows.of(texts, self.window_words)
        cache = self._measured
        if len(cache) > _MAX_CACHED_WINDOWS:
            cache.clear()
        uncached = [window for window in windows.distinct if window not in cache]
        padded = [_PREFIX + window + _PADDING for window in uncached]
        toxic_sizes = _compressed_lengths(self.toxic, padded)
        ordinary_sizes = _compressed_lengths(self.ordinary, padded)
        outcomes = (toxic_sizes <= _MATCH_BYTES) * NUM_GAIN_LEVELS + np.clip(
            ordinary_sizes - toxic_sizes, 0, NUM_GAIN_LEVELS - 1
        )
        cache.update(zip(uncached, outcomes.tolist()))
        return windows.numbers.with_values(
            np.fromiter(map(cache.get, windows.distinct), np.int64)[
                windows.numbers.values
            ]
        )


def train_dictionary(window_counts: Sequence[tuple[str, int]], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` bytes, weighting each window by the logarithm of its count.

    The zstandard trainer splits segments mid-word and fails on very few samples, so any remaining space is filled
    with the windows that the trained dictionary does not contain in full.
    """
    repeats = range(max((count.bit_length() for _, count in window_counts), default=0))
    samples = [
        _PREFIX + window.encode()
        for repeat in repeats
        for window, count in window_counts
        if count >> repeat
    ]
    try:
        trained = zstandard.train_dictionary(
            max_bytes, samples, k=64, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        trained = b""
    return b"".join(
        [
            trained,
            *(window for window in dict.fromkeys(samples) if window not in trained),
        ]
    )[:max_bytes]


def _compressed_lengths(dictionary: bytes, padded: list[bytes]) -> np.ndarray:
    """Return each window's compressed length. The dictionary's entropy tables are ignored to avoid language bias."""
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary + b"\xff" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, padded)), np.int64, len(padded)) - len(
        compress(_PADDING)
    )
