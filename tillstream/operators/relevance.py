"""BM25 relevance scoring of short texts against a search query.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.search_terms import split_terms, term_count, token_count

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def score_by_relevance(
    df: DataFrame, text_col: str, query: str, vocabulary: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``text_col`` contains a term of ``query``, adding ``matched_terms`` and ``score``.

    Rare terms score higher than common ones, and short texts higher than long ones. Each word in ``vocabulary``
    is treated as a single term, so it does not match texts that only share one of its characters. Corpus
    statistics are computed in a single aggregation, and nothing is persisted.
    """
    terms = (
        df.sparkSession.range(1)
        .select(F.array_distinct(split_terms(F.lit(query), vocabulary)))
        .first()[0]
    )
    if not terms:
        raise ValueError(f"nothing to search for in {query!r}")
    term_freqs = {
        f"_count{index}": term_count(F.lower(text_col), term)
        for index, term in enumerate(terms)
    }
    docs = df.dropna(subset=[text_col]).withColumns(
        {**term_freqs, "_length": token_count(F.col(text_col))}
    )

    term_matches = [F.col(name) > 0 for name in term_freqs]
    doc_count, avg_length, *doc_freqs = docs.agg(
        F.count("*"), F.avg("_length"), *map(F.count_if, term_matches)
    ).first()
    relative_length = F.col("_length") / (avg_length or 1)
    score = sum(
        _idf(doc_freq, doc_count) * _saturated_tf(F.col(name), relative_length)
        for name, doc_freq in zip(term_freqs, doc_freqs, strict=True)
    )
    matched = F.concat_ws(
        " ",
        *[
            F.when(is_match, term)
            for is_match, term in zip(term_matches, terms, strict=True)
        ],
    )
    return docs.where(matched != "").select(
        *df.columns, matched.alias("matched_terms"), score.alias("score")
    )


def _idf(doc_freq: int, doc_count: int) -> float:
    return math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def _saturated_tf(term_freq: Column, relative_length: Column) -> Column:
    length_norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length)
    return term_freq * (_SATURATION + 1) / (term_freq + length_norm)
