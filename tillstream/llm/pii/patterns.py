"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """An entity span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _passes_luhn_check(match: re.Match) -> bool:
    if not 16 <= len(digits := _digits(match)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# The email and IP patterns also consume incomplete matches, which their validators reject. Otherwise the search would
# restart at every character of such a run and take quadratic time on long ones.
_PII_PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], object]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _passes_luhn_check),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_digits(match)) <= 15,
    ),
}

STRUCTURED_PII_TYPES = tuple(_PII_PATTERNS)

# A text without any of these characters cannot contain structured PII.
PREFILTER_PATTERN = "[0-9@]"


def find_structured_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost non-overlapping matches that pass validation, ordered by type, then start."""
    return [
        Span(entity_type, *match.span())
        for entity_type, (pattern, is_valid) in _PII_PATTERNS.items()
        if entity_type != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
