"""Converts texts to templates: lowercase words without punctuation, with typed slots for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import (
    ALPHANUMERIC,
    Vocabulary,
    Words,
    compute_positional_hash_terms,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
_NUMBER_WORDS = Vocabulary.of(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)

# Units of length, mass, volume, time and money with a regular -s plural, followed by other forms and abbreviations.
_REGULAR_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree""".split()
_OTHER_UNITS = "inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph yen percent"
_UNITS = Vocabulary.of(
    [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS.split()]
)

# Substituting a name can also change its pronouns, so they are all normalised to one symbol.
_PRONOUNS = Vocabulary.of("he she him her his hers himself herself".split())
_PRONOUN = UNIT + 1

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Spellings:
    """Tokenised texts: the hash of each lowercased word, and whether the original starts with a capital or a digit."""

    hashes: Ragged
    is_capitalised: np.ndarray
    is_numeral: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        """Tokenise texts into runs of Unicode letters and digits."""
        texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
        original = Words.of(texts, ALPHANUMERIC)
        lowercased = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
        first_byte, second_byte, lower_first_byte, lower_second_byte = (
            np.frombuffer(words.data, np.uint8)[words.starts + offset]
            for words in (original, lowercased)
            for offset in (0, 1)
        )
        is_capitalised = (first_byte != lower_first_byte) | (first_byte >= 0x80) & (
            second_byte != lower_second_byte
        )
        return cls(lowercased.hashes(), is_capitalised, first_byte <= ord("9"))


@dataclass(frozen=True)
class Templates:
    """The template ``symbols`` of each text, with slot types in ``kinds`` and hashed slot values in ``fillers``."""

    symbols: Ragged
    kinds: np.ndarray
    fillers: np.ndarray


@dataclass(frozen=True)
class Canonicaliser:
    """Builds templates using Bloom filters of the benchmark's lowercase and capitalised words.

    A word is treated as a name if it never appears in lowercase in the benchmark and is capitalised in either the text
    or the benchmark. An all-uppercase or all-lowercase copy of an item therefore produces the same template.
    """

    lower_case: BloomFilter
    capitalised: BloomFilter

    def templates(self, texts: pa.Array) -> Templates:
        """Build templates, merging adjacent words of one slot type, e.g. "Mary Ann", "1,250.75" or "twenty five"."""
        spellings = Spellings.of(texts)
        words = spellings.hashes
        kinds = words.with_values(self._kinds(spellings))
        is_symbol_start = kinds.run_heads() | (kinds.values == LITERAL)
        words_by_symbol = Ragged(
            words.values, np.append(np.flatnonzero(is_symbol_start), len(words.values))
        )
        symbols = words.where(is_symbol_start)
        kinds = kinds.values[is_symbol_start]
        slot_indices = np.flatnonzero(kinds)
        fillers = np.zeros(len(kinds), np.int64)
        fillers[slot_indices] = compute_positional_hash_terms(
            words_by_symbol.take(slot_indices)
        ).sums()
        symbols.values[_PRONOUNS.numbers(symbols.values) > 0] = _PRONOUN
        symbols.values[slot_indices] = kinds[slot_indices]
        return Templates(symbols, kinds, fillers)

    def _kinds(self, spellings: Spellings) -> np.ndarray:
        words = spellings.hashes.values
        kinds = np.full(len(words), LITERAL, np.int8)
        candidates = np.flatnonzero(
            spellings.is_capitalised | self.capitalised.holds(words)
        )
        kinds[
            candidates[
                ~self.lower_case.holds(words[candidates])
                & (_PRONOUNS.numbers(words[candidates]) == 0)
            ]
        ] = NAME
        kinds[_UNITS.numbers(words) > 0] = UNIT
        kinds[spellings.is_numeral | (_NUMBER_WORDS.numbers(words) > 0)] = NUMBER
        return kinds
