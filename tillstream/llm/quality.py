"""Quality filters based on word counts, line counts and zstandard compression ratio thresholds.

Prose of a given length has a predictable compression ratio. Text that compresses much better is repetitive, and text
that compresses much worse is encoded data or noise. The ratio is computed for the whole document and for fixed-size
chunks, which catch low-quality sections that the document average would hide. Each length bucket has its own
thresholds, set around the corpus median for that bucket.

Menus and symbol noise can pass these thresholds, since their symbols add about as much to the compressed size as to the
raw size. Each text is therefore also compressed without its symbols, to measure their share of its information content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import ColumnBatch, annotate, materialise
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import (
    GOLDEN_RATIO_64,
    UTF8_CONTINUATION,
    Vocabulary,
    Words,
    build_byte_class_table,
    hash_byte_ranges,
    hash_windows,
)

_SYMBOL_BYTES = b"#*$%&|<>"
_SYMBOLS = build_byte_class_table(b"[%s]" % _SYMBOL_BYTES)
_LINE_END = build_byte_class_table(rb"\n")

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIOS_SCHEMA = (
    "n_bytes long, ratio double, chunk_ratios array<float>, symbol_cost long"
)
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_COLUMNS), _RATIOS_SCHEMA]
)

_BUCKETS_PER_DOUBLING = 2
_NUM_LENGTH_BUCKETS = 32 * _BUCKETS_PER_DOUBLING
# Prior weight, as a number of texts, used to shrink each bucket's median towards the prose baseline.
_PRIOR_TEXTS = 20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`. ``lowest`` and ``highest`` are multiples of the expected ratio.

    Symbols may account for ``max_symbol_share`` of the compressed size plus ``free_symbol_bytes``, so that a short text
    is not rejected for mentioning a few prices.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    lowest: float = 0.65
    highest: float = 1.3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    max_symbol_share: float = 0.04
    free_symbol_bytes: int = 6
    level: int = 3


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics, a ``kept`` flag and the rejection reason for each input row.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in n-grams that occur more than once in the text.
    ``base_failed`` flags too few words or too many repeated words. ``symbol_cost`` is the number of bytes that symbols
    add to the compressed text. ``reason`` is null for documents that are ``kept``.

    Null text is treated as empty and rejected as too short. Texts are never truncated. Null and duplicate ids pass
    through, duplicate texts count once towards the thresholds, and other columns are ignored. Empty input yields no rows.
    """
    metrics_df = annotate(
        docs.select("doc_id", "text"), partial(_compute_metrics, rules), _METRICS_SCHEMA
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = metrics_df.withColumns(
        {"text_hash": F.xxhash64("text"), "base_failed": too_short | too_many_repeats}
    )
    metrics_df = materialise(metrics_df.drop("text"))

    factors = _compute_bucket_factors(metrics_df.where(~F.col("base_failed")))
    expected_ratio = _expected_compression_ratio(F.col("n_bytes"), factors)
    expected_chunk_ratio = _expected_compression_ratio(
        F.lit(rules.chunk_bytes), factors
    )
    max_outlier_chunks = rules.max_odd_chunk_share * F.size("chunk_ratios")
    n_low_chunks = F.size(
        F.filter(
            "chunk_ratios", lambda ratio: ratio < rules.lowest * expected_chunk_ratio
        )
    )
    n_high_chunks = F.size(
        F.filter(
            "chunk_ratios", lambda ratio: ratio > rules.highest * expected_chunk_ratio
        )
    )
    max_symbol_cost = rules.free_symbol_bytes + rules.max_symbol_share * F.col(
        "ratio"
    ) * F.col("n_bytes")
    reason = (
        F.when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(F.col("ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("highest_ratio"), "incompressible")
        .when(n_low_chunks > max_outlier_chunks, "repetitive chunks")
        .when(n_high_chunks > max_outlier_chunks, "incompressible chunks")
        .when(F.col("symbol_cost") > max_symbol_cost, "symbol noise")
    )
    assessed_df = metrics_df.withColumns(
        {
            "lowest_ratio": rules.lowest * expected_ratio,
            "highest_ratio": rules.highest * expected_ratio,
        }
    )
    assessed_df = assessed_df.withColumn("reason", reason).withColumn(
        "kept", F.col("reason").isNull()
    )
    diagnostic_columns = (
        "reason",
        "ratio",
        "lowest_ratio",
        "highest_ratio",
        "symbol_cost",
    )
    return assessed_df.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", *diagnostic_columns
    )


def _baseline_compression_ratio(n_bytes: Column) -> Column:
    """Return the baseline ratio for Latin-script prose. Short texts compress worse because they offer less context."""
    return 0.38 + 4.8 / F.sqrt(n_bytes + 1)


def _length_bucket(n_bytes: Column) -> Column:
    return F.floor(_BUCKETS_PER_DOUBLING * F.log2(n_bytes + 1)).cast("int")


def _expected_compression_ratio(n_bytes: Column, factors: list[float]) -> Column:
    return (
        _baseline_compression_ratio(n_bytes) * F.lit(factors)[_length_bucket(n_bytes)]
    )


def _compute_bucket_factors(metrics_df: DataFrame) -> list[float]:
    """Return the smoothed median ratio of each length bucket's distinct texts, as a multiple of the baseline."""
    # Round to keep the frequency table used by the exact median small.
    factor = F.round(F.col("ratio") / _baseline_compression_ratio(F.col("n_bytes")), 2)
    texts = metrics_df.select(
        "text_hash",
        _length_bucket(F.col("n_bytes")).alias("band"),
        factor.alias("factor"),
    ).distinct()
    smoothed_median = (F.median("factor") * F.count("*") + _PRIOR_TEXTS) / (
        F.count("*") + _PRIOR_TEXTS
    )
    factors = dict(texts.groupBy("band").agg(smoothed_median).collect())
    return [factors.get(bucket, 1.0) for bucket in range(_NUM_LENGTH_BUCKETS)]


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> ColumnBatch:
    words = Words.of(texts)
    word_bytes = words.per_text(words.ends - words.starts).sums()
    return {
        "n_words": words.counts(),
        "word_chars": word_bytes - words.places_of(UTF8_CONTINUATION).sizes(),
        "n_symbols": words.places_of(_SYMBOLS).sizes(),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words.hashes(), rules.repeat_window),
        **_compression_ratios(rules, texts.cast(pa.large_binary()).to_pylist()),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = words.places_of(_LINE_END)
    starts = np.append(words.text_offsets[0], ends.values[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends.values
    )
    line_hashes = ends.with_values(
        hash_byte_ranges(words.data, starts, ends.values)
    ).where(has_word)
    return line_hashes.sizes() - line_hashes.distinct().sizes()


def _count_repeated_words(hashes: Ragged, window_words: int) -> np.ndarray:
    starts = np.flatnonzero(hashes.remaining() >= window_words)
    keys = (
        hash_windows(hashes.values, window_words) + hashes.owners() * GOLDEN_RATIO_64
    )[starts]
    sorted_keys = np.sort(keys)
    repeat_starts = starts[
        Vocabulary(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]).numbers(keys)
        > 0
    ]
    is_repeated = np.zeros(len(hashes.values), bool)
    for offset in range(window_words):
        is_repeated[repeat_starts + offset] = True
    return hashes.with_values(is_repeated).sums()


def _compression_ratios(rules: QualityRules, texts: list[bytes]) -> ColumnBatch:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes

    def compute_chunk_ratios(text: bytes) -> list[float]:
        """Return each chunk's compression ratio. The last chunk overlaps the previous one to keep sizes equal."""
        starts = (
            min(start, len(text) - chunk_size)
            for start in range(0, len(text), chunk_size)
        )
        return (
            [
                len(compress(text[start : start + chunk_size])) / chunk_size
                for start in starts
            ]
            if len(text) > chunk_size
            else []
        )

    def compute_symbol_cost(text: bytes) -> int:
        """Return the compressed bytes added by symbols, normalising whitespace so leftover gaps have no effect."""
        stripped = text.translate(None, _SYMBOL_BYTES)
        if len(stripped) == len(text):
            return 0
        with_symbols, without_symbols = (
            len(compress(b" ".join(variant.split()))) for variant in (text, stripped)
        )
        return max(with_symbols - without_symbols, 0)

    return {
        "n_bytes": [len(text) for text in texts],
        "ratio": [len(compress(text)) / len(text) if text else None for text in texts],
        "chunk_ratios": [compute_chunk_ratios(text) for text in texts],
        "symbol_cost": [compute_symbol_cost(text) for text in texts],
    }
