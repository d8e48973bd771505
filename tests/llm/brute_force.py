"""Brute-force reference implementations of the corpus operators. They are exact but not designed to scale."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list, width: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(width))))


def near_duplicate_groups(rows: list[tuple], threshold: str) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, kept flag) per row by comparing all pairs that share a shingle."""
    word_lists = [split(lower_ascii(text)) for _, text in rows]
    shingle_sets = [set(word_ngrams(words, min(len(words), 5))) for words in word_lists]
    inverted_index, components = defaultdict(list), {
        doc_id: doc_id for doc_id, _ in rows
    }
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    for i, j in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if Fraction(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        ) >= Fraction(threshold):
            min_root, max_root = sorted(
                (components[rows[i][0]], components[rows[j][0]])
            )
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], doc_id == components[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def remove_duplicate_substrings(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words joined by spaces) per row."""
    first_doc_ids, result = {}, []
    for doc_id, text in rows:
        for ngram in word_ngrams(split(text), width) if doc_id is not None else ():
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split(text)
        ngrams = word_ngrams(words, width) if doc_id is not None else ()
        starts = [
            start for start, ngram in enumerate(ngrams) if first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def quality_counts(text: str | None) -> tuple:
    """Count words, their code points, symbols, duplicate lines and words in repeated 5-grams, and flag rule failures."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def license_mentions(text: str | None) -> tuple:
    """Return the word count, mention count, word offsets of the first and last mentions, and license labels."""
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    mentions = [
        (start, phrases[" ".join(ngram)])
        for width in (2, 4)
        for start, ngram in enumerate(word_ngrams(words, width))
        if " ".join(ngram) in phrases
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_structured_pii(text: str | None) -> list[tuple]:
    """Return (PII type, start, end) for each email address, IP address, card number and phone number."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        values = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in values) % 10 == 0

    formats = (
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    )
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in formats
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
