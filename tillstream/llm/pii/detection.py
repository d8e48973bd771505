"""Detect and redact personally identifiable information (PII) in a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import ColumnBatch, annotate, sample_texts
from tillstream.llm.pii.crf import Beliefs, Weights, train
from tillstream.llm.pii.examples import (
    ENTITY_TYPES,
    Example,
    generate_synthetic_examples,
)
from tillstream.llm.pii.patterns import PREFILTER_PATTERN, Span, find_structured_spans
from tillstream.llm.pii.tokens import TokenGraph
from tillstream.llm.words import ALPHANUMERIC, Vocabulary, Words

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

# A word must occur in this many examples to enter the vocabulary. Rarer words are represented only by their shape.
_MIN_EXAMPLES = 3
_LINE_WORDS = 20


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII, and the other labels map to the entity types in ``kinds``."""

    kinds: Sequence[str]
    vocabulary: Vocabulary
    weights: Weights

    @classmethod
    def trained_on(
        cls, examples: Sequence[Example], entity_types: Sequence[str] = ENTITY_TYPES
    ) -> "Tagger":
        """Train a CRF on annotated examples held in memory."""
        texts = pa.array([example.text for example in examples])
        tokens = Words.of(texts, ALPHANUMERIC)
        starts = tokens.per_text(tokens.code_points(tokens.starts))
        labels = starts.with_values(np.zeros_like(starts.values))
        for i, example in enumerate(examples):
            for entity_type, start, end in example.spans:
                labels[i][(starts[i] >= start) & (starts[i] < end)] = (
                    entity_types.index(entity_type) + 1
                )
        lowercase_tokens = Words.of(texts, ALPHANUMERIC, lower=True)
        word_hashes, doc_frequencies = np.unique(
            lowercase_tokens.hashes().distinct().values, return_counts=True
        )
        vocabulary = Vocabulary(word_hashes[doc_frequencies >= _MIN_EXAMPLES])
        return cls(
            entity_types,
            vocabulary,
            train(
                TokenGraph.of(tokens, vocabulary), labels.values, len(entity_types) + 1
            ),
        )

    def spans(self, texts: pa.Array, min_probability: float) -> list[list[Span]]:
        """Predict the entity spans in each text.

        Consecutive tokens in a chain with the same predicted type form a span, which is kept if any of its tokens
        reaches ``min_probability``.
        """
        spans_by_text = [[] for _ in range(len(texts))]
        tokens = Words.of(texts, ALPHANUMERIC)
        if not len(tokens.starts):
            return spans_by_text
        graph = TokenGraph.of(tokens, self.vocabulary)
        marginals = Beliefs(graph, self.weights).marginals()
        pii_tokens = np.flatnonzero(marginals[0] < 0.5)
        labels = marginals[1:, pii_tokens].argmax(axis=0)
        is_boundary = (np.diff(pii_tokens, prepend=-2) > 1) | graph.opens[pii_tokens]
        first_indices = np.flatnonzero(is_boundary | (np.diff(labels, prepend=-1) != 0))
        last_indices = np.append(first_indices, len(pii_tokens))[1:] - 1
        is_confident = (
            np.maximum.reduceat(marginals[labels + 1, pii_tokens], first_indices)
            >= min_probability
        )
        labels = labels[first_indices[is_confident]]
        first_indices = pii_tokens[first_indices[is_confident]]
        last_indices = pii_tokens[last_indices[is_confident]]
        starts, ends = tokens.code_points(
            np.stack([tokens.starts[first_indices], tokens.ends[last_indices]])
        ).tolist()
        text_indices = np.searchsorted(tokens.offsets, first_indices, side="right") - 1
        for text_index, label, start, end in zip(text_indices, labels, starts, ends):
            spans_by_text[text_index].append(Span(self.kinds[label], start, end))
        return spans_by_text


def fit_tagger(docs: DataFrame, sample_lines: int = 1200) -> Tagger:
    """Train a CRF on synthetic PII mixed with up to ``sample_lines`` short lines sampled from ``docs``.

    The sampled lines serve as in-domain negative examples. For annotated texts, use :meth:`Tagger.trained_on`.
    """
    texts = sample_texts(docs, sample_lines)
    lines = F.regexp_extract_all(
        "text", F.lit(rf"\S{{1,40}}(?: \S{{1,40}}){{0,{_LINE_WORDS - 1}}}"), 0
    )
    line = F.get(lines, F.try_mod(F.crc32("text"), F.size(lines)).cast("int"))
    negative_lines = texts.select(line.alias("line")).where(
        ~F.col("line").rlike(PREFILTER_PATTERN)
    )
    return Tagger.trained_on(
        generate_synthetic_examples(
            sorted({row.line for row in negative_lines.collect()})
        )
    )


def detect_pii(
    docs: DataFrame, tagger: Tagger, min_probability: float = 0.8
) -> DataFrame:
    """Add ``spans`` with the ``kind`` and the ``start`` and ``end`` code point offsets of the PII in each full text.

    Structured types come first, then the tagger's, each sorted by start. Structured spans may overlap each other, but
    tagger spans that overlap one are dropped. Null and empty texts have no spans. Only the text is read, so identical
    texts get identical spans. All rows and columns are preserved, except that an existing ``spans`` is overwritten.
    """
    return annotate(
        docs,
        lambda texts: {"spans": _detect_spans(tagger, min_probability, texts)},
        _SPANS_SCHEMA,
    )


def redact(docs: DataFrame, tagger: Tagger, min_probability: float = 0.8) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a type placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts stay null, and all other columns are unchanged.
    """
    return annotate(
        docs,
        partial(_redact_texts, tagger, min_probability),
        "text string",
        F.col("text").isNull(),
    )


def _detect_spans(
    tagger: Tagger, min_probability: float, texts: pa.Array
) -> list[list[Span]]:
    spans_by_text = tagger.spans(texts, min_probability)
    spans_by_text = [
        sorted(spans, key=lambda span: tagger.kinds.index(span.kind))
        for spans in spans_by_text
    ]
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[i].as_py()
        structured_spans, is_covered = find_structured_spans(text), np.zeros(
            len(text), bool
        )
        for span in structured_spans:
            is_covered[span.start : span.end] = True
        spans_by_text[i] = structured_spans + [
            span
            for span in spans_by_text[i]
            if not is_covered[span.start : span.end].any()
        ]
    return spans_by_text


def _redact_texts(
    tagger: Tagger, min_probability: float, texts: pa.Array, is_null: pa.Array
) -> ColumnBatch:
    rows = zip(
        texts.to_pylist(),
        _detect_spans(tagger, min_probability, texts),
        is_null.to_pylist(),
    )
    return {
        "text": [
            None if text_is_null else _mask_spans(text, spans)
            for text, spans, text_is_null in rows
        ]
    }


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
