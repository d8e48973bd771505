"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, in descending order of frequency. The
distance between a document and a language is the sum of the rank differences of the n-grams in the document's profile.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import ColumnBatch, annotate, flat_map_chunks
from tillstream.llm.ragged import Ragged, prefix_sums

UNDETERMINED = "und"

# Each n-gram is packed into one integer, with 21 bits per code point and the first code point in the highest bits.
_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[l, g]`` is the rank of ``grams[g]`` for ``languages[l]``, or -1 if absent. ``grams`` is sorted."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 300
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``, using the full text of every row.

    Rows with no language or no letters are ignored, and rows are not deduplicated. Ties go to the shorter n-gram, then
    to code point order. Every task loads all profiles, so exceeding ``max_languages`` full ones raises ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    counts = flat_map_chunks(
        labelled, _count_by_language, "lang string, gram long, uses long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    ranked = counts.select("lang", "gram", rank.alias("place")).where(
        F.col("place") <= size
    )
    rows = ranked.limit(size * max_languages + 1).toArrow()
    if len(rows) > size * max_languages:
        raise ValueError(f"the rows name more than {max_languages} languages")
    languages, language_indices = np.unique(
        rows["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams)), -1, np.min_scalar_type(-size))
    ranks[language_indices, ngram_indices] = rows["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Add the closest language as ``lang_pred``, with a ``score`` from 0 (no shared n-grams) to 1 (identical ranks).

    Predictions use the full text and no other column. If the text is null or has no letters, or there are no profiles,
    the result is ``und`` with score 0. Ties go to the language that sorts first. All rows and columns are preserved,
    except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return annotate(
        docs,
        partial(_predict_language, profiles, document_grams),
        "lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows for which :func:`identify_languages` finds a language with at least ``min_score``."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_letters(texts: list[str]) -> Ragged:
    """Return each text's letters as lowercase code points, with one separator before, between and after words."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    char_map = np.bincount(code_points)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if chr(code_point).isalpha()
            else _WORD_SEPARATOR
        )
    letters = Ragged.of_sizes(
        char_map[code_points], np.array([len(text) + 2 for text in texts])
    )
    return letters.where((letters.values != _WORD_SEPARATOR) | letters.run_heads())


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams in each text, returning parallel arrays of text index, n-gram and count, shorter n-grams first.

    Only the longest n-grams need sorting, because that also groups the shorter n-grams that are their prefixes.
    """
    letters = _extract_letters(texts)
    packed = letters.values
    remaining = letters.remaining()
    for offset in range(1, _MAX_NGRAM_LENGTH):
        packed = packed << _CODE_POINT_BITS
        packed[:-offset] |= letters.values[offset:] * (remaining[:-offset] > offset)
    ngrams = letters.with_values(packed).sorted()
    run_starts = np.arange(len(packed))
    results = []
    for _ in range(_MAX_NGRAM_LENGTH):
        is_run_start = ngrams.run_heads()
        ngrams = ngrams.where(is_run_start)
        run_starts = run_starts[is_run_start]
        is_valid = (ngrams.values & (1 << _CODE_POINT_BITS) - 1 != 0) & (
            ngrams.values != _WORD_SEPARATOR
        )
        results.append(
            (
                ngrams.owners()[is_valid],
                ngrams.values[is_valid],
                np.diff(run_starts, append=len(packed))[is_valid],
            )
        )
        ngrams = ngrams.with_values(ngrams.values >> _CODE_POINT_BITS)
    return tuple(np.concatenate(column) for column in zip(*reversed(results)))


def _count_by_language(chunk: pa.RecordBatch) -> ColumnBatch:
    text_indices, ngrams, counts = _count_ngrams(chunk["text"].to_pylist())
    languages = chunk["lang"].dictionary_encode()
    counts_table = pa.table(
        {"lang": languages.indices.take(text_indices), "gram": ngrams, "uses": counts}
    )
    totals = counts_table.group_by(["lang", "gram"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return {
        "lang": languages.dictionary.take(totals["lang"].to_numpy()),
        "gram": totals["gram"].to_numpy(),
        "uses": totals["uses_sum"].to_numpy(),
    }


def _document_profiles(texts: list[str], size: int) -> Ragged:
    text_indices, ngrams, counts = _count_ngrams(texts)
    # Pack text index, descending count and position into one integer key, so that a plain sort is stable.
    position_bits = len(ngrams).bit_length()
    max_count = counts.max(initial=0)
    order = (
        np.sort(
            (text_indices * max_count + max_count - counts) << position_bits
            | np.arange(len(ngrams))
        )
        & (1 << position_bits) - 1
    )
    num_distinct = np.bincount(text_indices, minlength=len(texts))
    top_indices = Ragged.ranges(
        prefix_sums(num_distinct, np.int64)[:-1], np.minimum(num_distinct, size)
    )
    return top_indices.with_values(ngrams[order[top_indices.values]])


def _predict_language(
    profiles: LanguageProfiles, document_grams: int, texts: pa.Array
) -> ColumnBatch:
    if not profiles.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    doc_profiles = _document_profiles(
        texts.to_pylist(), min(document_grams, profiles.size)
    )
    ngram_indices = (
        np.searchsorted(profiles.grams, doc_profiles.values, side="right") - 1
    )
    is_known = profiles.grams[ngram_indices] == doc_profiles.values
    doc_ranks = doc_profiles.positions()
    distances = np.empty((len(profiles.languages), len(texts)))
    for language_idx, language_ranks in enumerate(profiles.ranks):
        ranks = language_ranks[ngram_indices]
        rank_distances = np.where(
            is_known & (ranks >= 0), np.abs(ranks - doc_ranks), profiles.size
        )
        distances[language_idx] = doc_profiles.with_values(rank_distances).sums()
    has_letters = doc_profiles.sizes() > 0
    nearest = np.where(has_letters, distances.argmin(axis=0), len(profiles.languages))
    return {
        "lang_pred": pa.array([*profiles.languages, UNDETERMINED]).take(nearest),
        "score": has_letters
        * (
            1
            - distances.min(axis=0)
            / np.maximum(doc_profiles.sizes() * profiles.size, 1)
        ),
    }
