"""Tokenization and keyword matching for product names that mix Chinese and Latin script."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAN = r"\p{IsHan}"
_LETTER = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_HAN}]]"
_TOKEN = f"{_HAN}|{_LETTER}+"

# Matches any position not inside a run of letters. Chinese has no spaces, so every position in Chinese text matches.
_WORD_BOUNDARY = f"(?:(?<!{_LETTER})|(?!{_LETTER}))"


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether the text contains the keyword, ignoring ASCII case. An empty keyword matches any string."""
    return text.rlike(f"(?i){re.escape(keyword)}")


def split_terms(text: Column, vocabulary: Sequence[str]) -> Column:
    """Tokenize text into lowercase terms: the longest vocabulary match, else a Latin word or one Chinese character."""
    sorted_terms = sorted(
        {word.lower() for word in vocabulary if word},
        key=lambda word: (-len(word), word),
    )
    return F.regexp_extract_all(
        F.lower(text),
        F.lit("|".join([*map(_whole_term_pattern, sorted_terms), _TOKEN])),
        0,
    )


def term_count(lower_text: Column, term: str) -> Column:
    """Count occurrences of a term in lowercase text, excluding matches inside longer Latin words."""
    return F.when(
        lower_text.contains(term),
        F.regexp_count(lower_text, F.lit(_whole_term_pattern(term))),
    ).otherwise(0)


def token_count(text: Column) -> Column:
    """Count the tokens in the text, where each Latin word or Chinese character is one token."""
    return F.regexp_count(text, F.lit(_TOKEN))


def _whole_term_pattern(term: str) -> str:
    return f"{_WORD_BOUNDARY}{re.escape(term)}{_WORD_BOUNDARY}"
