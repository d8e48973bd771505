"""A positional inverted index of the rare words in licence notices.

Only each notice's highest-IDF words are indexed, with their positions. Enough are included that a text needs at least
two of them to reach the minimum score. Each posting that matches a word in a text implies a start offset for the
notice. When two different words agree on that offset, the span is checked for key phrases and aligned with the notice.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa

from tillstream.llm.licenses.notices import Notice
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import ALPHANUMERIC, Vocabulary, Words


@dataclass(frozen=True)
class Match:
    """A notice found at words ``start`` to ``end``, with matched IDF as a sum (``weight``) and fraction (``score``)."""

    label: str
    start: int
    end: int
    score: float
    weight: float


def hash_words(texts: pa.Array | Sequence[str]) -> Ragged:
    """Hash each text's words (runs of digits, letters and non-ASCII characters), lowercasing ASCII letters."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    return Words.of(texts, ALPHANUMERIC, lower=True).hashes()


def encode_words(vocabulary: Vocabulary, texts: pa.Array | Sequence[str]) -> Ragged:
    """Encode each text's words as vocabulary IDs."""
    hashes = hash_words(texts)
    return hashes.with_values(vocabulary.numbers(hashes.values))


def find_phrase_positions(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of every occurrence of ``phrase`` in ``words``."""
    positions = np.flatnonzero(
        words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        positions = positions[words[positions + offset] == phrase[offset]]
    return positions


class NoticeIndex:
    """Finds notices in texts. ``slack`` is how many words a variant may insert or delete between two rare words."""

    def __init__(
        self,
        notices: Sequence[Notice],
        vocabulary: Vocabulary,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self._labels = [notice.label for notice in notices]
        self._words = encode_words(vocabulary, [notice.text for notice in notices])
        self._key_phrases = [
            encode_words(vocabulary, notice.key_phrases) for notice in notices
        ]
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        positions = np.flatnonzero(
            np.concatenate([self._rarest(self._words[i]) for i in range(len(notices))])
        )
        positions = positions[np.argsort(self._words.values[positions])]
        self._postings = Ragged.of_sizes(
            positions,
            np.bincount(self._words.values[positions], minlength=len(vocabulary)),
        )

    def matches(self, texts: Ragged) -> list[list[Match]]:
        """Return the notice matches in each encoded text, resolving overlaps by highest ``weight * score``."""
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, notice_idx, start, end in self._candidates(texts):
            if match := self._verify(notice_idx, texts[text_idx][start:end], start):
                matches_by_text[text_idx].append(match)
        return [_remove_overlaps(matches) for matches in matches_by_text]

    def _rarest(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the rarest words, enough that any one plus all unselected words is below ``min_score``."""
        unique_words, inverse, counts = np.unique(
            words, return_inverse=True, return_counts=True
        )
        order = np.argsort(-self._idf[unique_words], kind="stable")
        weights = (self._idf[unique_words] * counts)[order]
        upper_bounds = (
            weights.sum() - np.cumsum(weights) + np.maximum.accumulate(weights)
        )
        return np.isin(
            inverse,
            order[
                : np.count_nonzero(upper_bounds >= self._min_score * weights.sum()) + 1
            ],
        )

    def _candidates(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, notice index, start, end) where two rare words have roughly the expected spacing."""
        positions = np.flatnonzero(self._postings.sizes()[texts.values])
        postings = self._postings.take(texts.values[positions])
        positions = postings.spread(positions)
        text_idx = np.searchsorted(texts.offsets, positions, side="right") - 1
        start = (
            positions
            - texts.offsets[text_idx]
            - self._words.positions()[postings.values]
        )
        hits = np.stack(
            [
                text_idx,
                self._words.owners()[postings.values],
                start,
                texts.values[positions],
            ]
        )
        text_idx, notice_idx, start, word_id = hits[:, np.lexsort(hits[::-1])]
        is_aligned = (
            (np.diff(text_idx) == 0)
            & (np.diff(notice_idx) == 0)
            & (np.diff(start) <= self._slack)
            & (np.diff(word_id) != 0)
        )
        candidates = np.stack([text_idx, notice_idx, start // self._slack])[
            :, np.flatnonzero(is_aligned)
        ]
        for text_idx, notice_idx, bucket in np.unique(candidates, axis=1).T.tolist():
            start = bucket * self._slack
            notice_length = len(self._words[notice_idx])
            margin = self._slack + notice_length // 4
            yield text_idx, notice_idx, max(
                start - margin, 0
            ), start + self._slack + notice_length + margin

    def _verify(self, notice_idx: int, span: np.ndarray, start: int) -> Match | None:
        key_phrases = self._key_phrases[notice_idx]
        words = self._words[notice_idx]
        if not all(
            len(find_phrase_positions(span, key_phrases[i]))
            for i in range(len(key_phrases))
        ):
            return None
        blocks = SequenceMatcher(
            None, words.tolist(), span.tolist(), autojunk=False
        ).get_matching_blocks()[:-1]
        weight = sum(
            self._idf[words[block.a : block.a + block.size]].sum() for block in blocks
        )
        score = min(weight / self._idf[words].sum(), 1.0)
        if score < self._min_score:
            return None
        return Match(
            self._labels[notice_idx],
            start + blocks[0].b,
            start + blocks[-1].b + blocks[-1].size,
            score,
            weight,
        )


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.weight * match.score, match.label, match.start),
    ):
        positions = range(match.start, match.end)
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            selected.append(match)
            covered_positions.update(positions)
    return selected
