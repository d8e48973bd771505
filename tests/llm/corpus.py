"""Synthetic documents for the corpus operator tests, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """score kept spans labels n_words n_tokens n_shingles component_id lang_pred predicted text_key block
    buckets epoch weight position row found leaks window draw tokens digest key size count hub label fold""".split()

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()


def generate_words(
    num_words: int, seed: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate random words. Outputs for different seeds have no 5-gram in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(generate_words(num_words, seed, syllables))


# Covers null and blank text, text without letters, control and Unicode characters, very long text and a duplicate row.
EDGE_CASE_ROWS = [
    (-7, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "12 34 !!"),
    (904, "\x00 a b İSTANBUL ẞ 🎁 台灯 é   x"),
    (905, generate_text(120_000, 905)),
    (906, "z" * 700_000),
    (907, "the same row twice"),
    (907, "the same row twice"),
    (2**63 - 1, "the largest id"),
    (None, "a row without an id"),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    docs = create_df(spark, schema_ddl, rows)
    return docs.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
