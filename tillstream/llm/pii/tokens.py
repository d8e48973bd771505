"""Token features and repeated-mention groups for the PII random field tagger."""

from dataclasses import dataclass

import numpy as np

from tillstream.llm.ragged import Ragged, run_offsets
from tillstream.llm.words import (
    GOLDEN_RATIO_64,
    Vocabulary,
    Words,
    build_byte_class_table,
    hash_byte_ranges,
)

_NO_TOKEN, _LOWER, _TITLE, _UPPER, _DIGITS, _LOWER_MIXED, _MIXED = range(7)
_NUM_CASE_CLASSES = 7
_LENGTH_BOUNDARIES = (2, 3, 4, 5, 6, 8, 12, 16, 24)
_LENGTH_CLASS = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(_LENGTH_BOUNDARIES[-1] + 1), side="right"
)
_NUM_SHAPES = _NUM_CASE_CLASSES * (len(_LENGTH_BOUNDARIES) + 1)

# Token separators are classified by their first character. Class 0 covers all other characters.
_SEPARATOR_GROUPS = (
    b" ",
    b"\n\r",
    b".!?",
    b",;",
    b"-",
    b":",
    b"=",
    b"'\"",
    b"()",
    b"_/",
)
_NUM_SEPARATOR_CLASSES = len(_SEPARATOR_GROUPS) + 1
_SPACE = 1
_LINE_BREAK = 2
_FULL_STOP = 3
_COMMA = 4
_SEPARATOR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_SEPARATOR_GROUPS, 1) if byte in chars)
        for byte in range(256)
    ]
)

_HAS_LOWER, _HAS_UPPER, _HAS_DIGIT = 1, 2, 4
_BYTE_FLAGS = bytes(
    lower * _HAS_LOWER + upper * _HAS_UPPER + digit * _HAS_DIGIT
    for lower, upper, digit in zip(
        build_byte_class_table(b"[a-z]"),
        build_byte_class_table(b"[A-Z]"),
        build_byte_class_table(b"[0-9]"),
    )
)


def _build_capital_lookup() -> np.ndarray:
    """Build an uppercase lookup indexed by a token's first two bytes. Covers one- and two-byte UTF-8 characters."""
    table = np.zeros((256, 256), bool)
    for code_point in range(0x800):
        table[tuple(chr(code_point).encode())] = chr(code_point).isupper()
    return table


_IS_CAPITAL = _build_capital_lookup()


@dataclass(frozen=True)
class TokenGraph:
    """Features and links for a batch of texts, flattened into one token sequence.

    ``features`` holds one array per feature template, with an index below ``feature_count`` for each token. A token is
    linked to its predecessor unless ``opens`` marks it as the start of a line or clause. Each list in ``mentions``
    holds the occurrences of the same rare name or code within one text.
    """

    features: list[np.ndarray]
    feature_count: int
    opens: np.ndarray
    mentions: Ragged

    @classmethod
    def of(cls, tokens: Words, vocabulary: Vocabulary) -> "TokenGraph":
        """Build the graph. ``vocabulary`` holds lowercased common words; other tokens are represented only by shape."""
        case = _classify_case(tokens)
        sep_after = _classify_trailing_separators(tokens)
        sep_before = np.roll(sep_after, 1)
        has_previous = sep_before != _LINE_BREAK
        has_next = sep_after != _LINE_BREAK

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * has_previous

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values, -1) * has_next

        lowercased = tokens.data.lower()
        hashes = hash_byte_ranges(lowercased, tokens.starts, tokens.ends)
        word_ids = vocabulary.numbers(hashes)
        vocab_size = len(vocabulary)
        is_adjacent_repeat = (hashes == lag(hashes)) | (hashes == lead(hashes))
        # Length is informative for numbers and codes, but not for words.
        length_class = _LENGTH_CLASS[
            np.minimum(tokens.ends - tokens.starts, _LENGTH_BOUNDARIES[-1])
        ]
        shape = (
            np.where(case >= _DIGITS, length_class, word_ids > 0) * _NUM_CASE_CLASSES
            + case
        )
        code_shape = shape * (case >= _DIGITS)
        starts_clause = (
            (sep_before == _LINE_BREAK)
            | (sep_before == _FULL_STOP)
            | (sep_before == _COMMA)
        )
        # Propagate the left context across consecutive capitalised words, as in "my name is Ann Lee".
        extends_name = (
            (case == _TITLE)
            & (lag(case) == _TITLE)
            & (lag(word_ids) == 0)
            & ~starts_clause
        )
        left_context = (
            lag(word_ids),
            lag(lag(word_ids) * ~starts_clause) * (sep_before != _FULL_STOP),
            sep_before == _FULL_STOP,
        )
        prev_word, second_prev_word, starts_sentence = (
            np.where(extends_name, lag(feature), feature) for feature in left_context
        )
        context = (
            prev_word * starts_sentence,
            prev_word * ~starts_sentence,
            second_prev_word,
            lead(word_ids),
            lead(lead(word_ids)),
        )
        templates = [
            (word_ids, vocab_size),
            *(
                (neighbour * _NUM_CASE_CLASSES + case, vocab_size * _NUM_CASE_CLASSES)
                for neighbour in context
            ),
            (is_adjacent_repeat * _NUM_SHAPES + shape, 2 * _NUM_SHAPES),
            (lag(code_shape) * _NUM_SHAPES + shape, _NUM_SHAPES * _NUM_SHAPES),
            (lead(code_shape) * _NUM_SHAPES + shape, _NUM_SHAPES * _NUM_SHAPES),
            (
                (lag(case) * _NUM_SEPARATOR_CLASSES + sep_before) * _NUM_SHAPES + shape,
                _NUM_CASE_CLASSES * _NUM_SEPARATOR_CLASSES * _NUM_SHAPES,
            ),
            (
                (lead(case) * _NUM_SEPARATOR_CLASSES + sep_after) * _NUM_SHAPES + shape,
                _NUM_CASE_CLASSES * _NUM_SEPARATOR_CLASSES * _NUM_SHAPES,
            ),
        ]
        offsets = np.cumsum([0, *(cardinality for _, cardinality in templates)])
        features = [values + offset for (values, _), offset in zip(templates, offsets)]
        rare_indices = np.flatnonzero(
            (word_ids == 0)
            & (case != _LOWER)
            & (tokens.ends - tokens.starts > 2)
            & ~is_adjacent_repeat
        )
        return cls(
            features,
            int(offsets[-1]),
            starts_clause,
            _group_similar_tokens(tokens, lowercased, rare_indices),
        )


def _classify_case(tokens: Words) -> np.ndarray:
    data = np.frombuffer(tokens.data, np.uint8)
    flags = np.bitwise_or.reduceat(
        np.frombuffer(tokens.data.translate(_BYTE_FLAGS), np.uint8), tokens.starts
    )
    base_case = np.array(
        [_LOWER, _LOWER, _UPPER, _LOWER, _DIGITS, _LOWER_MIXED, _MIXED, _MIXED]
    )[flags]
    return np.where(
        (base_case == _LOWER)
        & _IS_CAPITAL[data[tokens.starts], data[tokens.starts + 1]],
        _TITLE,
        base_case,
    )


def _classify_trailing_separators(tokens: Words) -> np.ndarray:
    data = np.frombuffer(tokens.data, np.uint8)
    first_class = _SEPARATOR_CLASS[data[tokens.ends]]
    is_multibyte = np.roll(tokens.starts, -1) - tokens.ends > 1
    separators = np.where(
        (first_class == _SPACE) & is_multibyte,
        _SEPARATOR_CLASS[data[tokens.ends + 1]],
        first_class,
    )
    separators[
        np.searchsorted(tokens.starts, np.flatnonzero(data == ord("\n"))) - 1
    ] = _LINE_BREAK
    return separators


def _group_similar_tokens(
    tokens: Words, lowercased: bytes, token_indices: np.ndarray
) -> Ragged:
    """Return groups of two or more matching tokens within each text, ignoring case and a trailing "s"."""
    starts = tokens.starts[token_indices]
    ends = tokens.ends[token_indices]
    stem_hashes = hash_byte_ranges(
        lowercased,
        starts,
        ends - (np.frombuffer(lowercased, np.uint8)[ends - 1] == ord("s")),
    )
    keys = (
        stem_hashes
        + np.searchsorted(tokens.offsets, token_indices, side="right") * GOLDEN_RATIO_64
    )
    order = np.argsort(keys, kind="stable")
    groups = Ragged(token_indices[order], run_offsets(keys[order]))
    return groups.take(np.flatnonzero(groups.sizes() > 1))
