"""Test tokenization, hashing and ragged arrays against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import Vocabulary, Words, build_shingle_sets, hash_windows

hypothesis_settings = settings(deadline=None, database=None)

TEXTS = st.lists(st.text("aAb \n\t\x00é🎁", max_size=40), max_size=5)


def has_same_equality_pattern(left: list, right: list) -> bool:
    """Return whether ``left[i] == left[j]`` exactly when ``right[i] == right[j]``."""
    return [left.index(value) for value in left] == [
        right.index(value) for value in right
    ]


@hypothesis_settings
@given(TEXTS)
def test_word_offsets_are_correct_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(texts, pa.string()))
    starts, ends = (
        words.per_text(words.code_points(offsets))
        for offsets in (words.starts, words.ends)
    )
    actual = [
        [text[start:end] for start, end in zip(starts[i], ends[i])]
        for i, text in enumerate(texts)
    ]
    assert actual == [brute_force.split(text) for text in texts]
    assert has_same_equality_pattern(
        words.hashes().values.tolist(),
        [word for text_words in actual for word in text_words],
    )


def test_long_words_differing_by_one_byte_are_distinct():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(Vocabulary.of(variants)) == 41


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12))
def test_window_hashes_match_only_for_equal_windows(words, width):
    expected = brute_force.word_ngrams(words, width)
    hashes = hash_windows(Words.of(pa.array([" ".join(words)])).hashes().values, width)
    assert has_same_equality_pattern(hashes[: len(expected)].tolist(), expected)


@hypothesis_settings
@given(TEXTS)
def test_shingle_set_sizes_match_brute_force(texts):
    expected = [
        size
        for _, size, _, _ in brute_force.near_duplicate_groups(
            list(enumerate(texts)), "1"
        )
    ]
    assert (
        build_shingle_sets(pa.array(texts, pa.string()), 5).sizes().tolist() == expected
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-3, 3))))
def test_ragged_sums_distinct_and_take(lists):
    ragged = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.sums().tolist() == [sum(values) for values in lists]
    assert ragged.distinct().to_arrow().to_pylist() == [
        sorted(set(values)) for values in lists
    ]
    assert (
        ragged.take(np.arange(len(lists))[::-1]).to_arrow().to_pylist() == lists[::-1]
    )
