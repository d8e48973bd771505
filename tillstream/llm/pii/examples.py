"""Generate labelled training examples for an unlabelled corpus by mixing synthetic PII with the corpus's own lines.

All names, addresses, numbers and secrets are randomly generated. Person names appear once with a context cue and again
without one, in the same templates as non-person entities. This is how the CRF learns its skip-edge weights.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from tillstream.llm.pii.patterns import Span

ENTITY_TYPES = ("name", "address", "number", "secret")


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


# Templates with context cues for PII, in English, German, French and Spanish.
_NAME_CUES = """Mr {name} agreed.|Mr. {name} came by.|Mrs {name} said so.|Mrs. {name} wrote back.|Ms {name} called.
    |Ask Ms. {name} first.|We saw Dr {name} today.|Dr. {name} signed it.|Prof. {name} spoke.|My name is {name}.
    |Her name is {name}.|Name: {name}|Dear {name},|Kind regards, {name}|Yours sincerely, {name}
    |Please contact {name} for details.|The patient {name} was seen.|Signed: {name}|Herr {name} war da.
    |Frau {name} schrieb.|Mein Name ist {name}.|Monsieur {name} est venu.|Madame {name} a signé.|Je m'appelle {name}.
    |El señor {name} llegó.|La señora {name} firmó.|Me llamo {name}."""
_OTHER_CUES = """She lives at {address}.|Address: {address}|Send it to {address} by Friday.
    |They moved to {address} in May.
    |Call {phone} after six.|Call me at {phone}.|Phone: {phone}|Tel. {phone}|My number is {phone}.|SSN: {social}
    |His social security number is {social}.|Account number {digits} was closed.|Passport no. {digits}
    |password: {password}|password={password}|The password is {password}.|Passwort: {password}|secret = "{key}"
    |token = "{key}"|token: {key}|api_key={key}|The access key is {key}.|Authorization: Bearer {key}
    |Use {access_id} here."""

# An abbreviated title looks like a one-word sentence followed by another, so these need the most hard negatives.
_ABBREVIATED_CUES = "Dr. {name}.|Dr. {name} is here.|Dr. {name}, of course."

# Templates without PII, followed by ambiguous templates that fit both person and non-person entities.
_NEGATIVE_TEMPLATES = """It was built in {year}.|About {count} people came.|See page {count} for details.|It costs {count}.{count}
    |The date is {year}-{count}-{count}.|Order {digits} has shipped.|Released as version {count}.{count}.
    |The checksum is {hash}.|Fixed in commit {hash}.|Model {model} is new.|The name of the game is patience.
    |Choose a password that is long.|It was a token of thanks.|Please contact the office.|The road was closed.
    |The {thing} Public Library is open.|It is under the {thing} License.|They call it a secret.|The street is quiet.
    |The capital is {thing}.|Die Stadt ist {thing}.|La ville de {thing}.|Es la ciudad de {thing}.|It is. {thing} was.
    |{figures}|{figures}|The scores were {figures}.|From {year}-{year}.|({count}) {count}|{count}.{count}.{count}"""
_MENTION_TEMPLATES = """Then {it} was in the news.|{it} is well known.|We talked about {it} all day.|Nobody had heard of {it}.
    |Later {it} came up again.|That is a picture of {it}.|{it} was there too.|They like {it} a lot.
    |The {word} {word} {it} {word} the {word}.|{it} {word} {word}.|{it} {word}.|It {word} {it}.|{it}.|And {it}'s {word}.
    |A {word} {word}, {it} and the {word}.|The {word} {it} for the {word}.|{it} and {word}.
    |It {word} to {it}, {word}."""

_STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
_ENTITY_TYPE_BY_PLACEHOLDER = {
    "name": "name",
    "address": "address",
    **dict.fromkeys(("phone", "social", "digits"), "number"),
    **dict.fromkeys(("password", "key", "access_id"), "secret"),
}

_Phrase = list[tuple[str, str | None]]


def generate_synthetic_examples(
    lines: Sequence[str], count: int = 600, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, distributing the corpus ``lines`` across them as non-PII text."""
    generator = _ExampleGenerator(random.Random(seed))
    return [generator.example(lines[i::count]) for i in range(count)]


class _ExampleGenerator:
    """Generates random values and renders them into phrase templates."""

    def __init__(self, rng: random.Random):
        self._chance = rng

    def example(self, lines: Sequence[str]) -> Example:
        rng, values = self._chance, self._values()
        phrases = [
            self._phrase(_OTHER_CUES, values, _ENTITY_TYPE_BY_PLACEHOLDER),
            self._phrase(_NEGATIVE_TEMPLATES, self._values(), {}),
        ]
        if rng.random() < 0.8:
            phrases.append(
                self._phrase(_NAME_CUES, values, _ENTITY_TYPE_BY_PLACEHOLDER)
            )
            phrases += self._mentions(values["name"], "name", rng.choice((0, 1, 2, 3)))
        non_person_name = " ".join(
            self._word() for _ in range(rng.choice((1, 1, 2, 3)))
        )
        phrases += self._mentions(non_person_name, None, rng.choice((1, 1, 2, 3, 6)))
        filler_words = re.findall(
            r"\w+", " ".join([self._word(), "the", "so", *lines]).lower()
        )
        phrases += [
            self._decoy(cues, filler_words)
            for cues in (_NAME_CUES, _ABBREVIATED_CUES, _ABBREVIATED_CUES)
        ]
        if rng.random() < 0.1:
            phrases.append(
                [
                    (
                        " ".join(
                            [rng.choice(filler_words).title()] * rng.randint(2, 20)
                        ),
                        None,
                    )
                ]
            )
        phrases += [[(f"\n{line}\n", None)] for line in lines]
        rng.shuffle(phrases)

        text, spans = "", []
        for phrase in phrases:
            for segment, entity_type in phrase:
                spans += (
                    [Span(entity_type, len(text), len(text) + len(segment))]
                    if entity_type
                    else []
                )
                text += segment
            text += " " if text.endswith(".") and rng.random() < 0.6 else "\n"
        return Example(text, spans)

    def _decoy(self, cues: str, filler_words: Sequence[str]) -> _Phrase:
        """Build a hard negative by randomising a template's cue words, so the model cannot rely on shape alone."""

        def replace_word(match: re.Match) -> str:
            replacement = (
                self._chance.choice(filler_words)
                if self._chance.random() < 0.8
                else self._word().lower()
            )
            return replacement.title() if match[0].istitle() else replacement

        phrase = self._phrase(cues, self._values(), _ENTITY_TYPE_BY_PLACEHOLDER)
        return [
            (segment if entity_type else re.sub(r"\w+", replace_word, segment), None)
            for segment, entity_type in phrase
        ]

    def _mentions(
        self, name: str, entity_type: str | None, count: int
    ) -> list[_Phrase]:
        variants = [name, *name.split()]
        variants = (
            variants if self._chance.random() < 0.5 else [self._chance.choice(variants)]
        )
        values = (
            {"it": self._chance.choice(variants), "word": self._word().lower()}
            for _ in range(count)
        )
        return [
            self._phrase(_MENTION_TEMPLATES, mention, {"it": entity_type})
            for mention in values
        ]

    def _phrase(
        self,
        templates: str,
        values: dict[str, str],
        entity_types: dict[str, str | None],
    ) -> _Phrase:
        """Render a random template as labelled segments.

        Out-of-vocabulary words are often inserted before the template and after its last placeholder, so that cues are
        learned independently of their surrounding context.
        """
        template = self._chance.choice(templates.split("|")).strip()
        oov_words = f"{self._word()} {self._word()}".lower()
        if self._chance.random() < 0.5:
            template = re.sub(r'(}"?)[^}]*$', rf"\1 {oov_words}.", template)
        if self._chance.random() < 0.4:
            template = f"{oov_words.capitalize()} {template}"
        segments = []
        for text, placeholder, _, _ in string.Formatter().parse(template):
            segments += [
                (text, None),
                (values.get(placeholder, ""), entity_types.get(placeholder)),
            ]
        return segments

    def _values(self) -> dict[str, str]:
        rng = self._chance
        first_name = self._word()
        last_name = self._word()
        hex_digits = string.hexdigits[:16]
        alphabet = rng.choice((hex_digits, string.ascii_letters + string.digits))
        phone_format = rng.choice(
            (
                "###-###-####",
                "(###) ###-####",
                "###-####",
                "0### ### ####",
                "0## #######",
            )
        )
        return {
            "name": rng.choice(
                (last_name, f"{first_name} {last_name}", f"{first_name} {last_name}")
            ),
            "thing": self._word(),
            "address": f"{rng.randint(1, 10 ** rng.randint(1, 4))} {self._word()} {rng.choice(_STREET_SUFFIXES)}",
            "phone": self._digits(phone_format),
            "social": self._digits("###-##-####"),
            "digits": self._code(string.digits, 8, 12),
            "password": rng.choice(
                (self._word() + self._digits("##"), self._code(alphabet, 8, 20))
            ),
            "key": self._code(alphabet, 20, 48),
            "access_id": self._code(string.ascii_uppercase + string.digits, 18, 22),
            "hash": self._code(hex_digits, 7, 40),
            "model": self._code(string.ascii_uppercase, 1, 3)
            + self._code(string.digits, 1, 4),
            "year": str(rng.randint(1800, 2030)),
            "count": self._count(),
            "figures": rng.choice("  ,-").join(
                self._count() for _ in range(rng.choice((2, 2, 5)))
            ),
        }

    def _count(self) -> str:
        return str(self._chance.randint(0, 10 ** self._chance.randint(1, 3)))

    def _word(self) -> str:
        syllables = range(self._chance.randint(3, 4))
        return "".join(
            self._chance.choice("bdfgklmnprstvz") + self._chance.choice("aeiou")
            for _ in syllables
        ).title()

    def _digits(self, pattern: str) -> str:
        return "".join(
            self._chance.choice(string.digits) if char == "#" else char
            for char in pattern
        )

    def _code(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._chance.choices(
                alphabet, k=self._chance.randint(min_length, max_length)
            )
        )
