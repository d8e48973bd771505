"""Check that the fast path for simple JSON bodies matches full parsing. The malformed inputs are synthetic."""

from pyspark.sql import functions as F

from tests.compare import create_df
from tillstream.functions.json_values import get_typed_columns
from tillstream.operators.json_bodies import with_document
from tillstream.sources import records
from tillstream.sources.schemas import struct_of

RECORD_SCHEMA = "id bigint, name string, price decimal(18,2), day date, moment timestamp, inner struct<id: bigint>"

NUMBERS = (
    "0",
    "-0",
    "7",
    "-7",
    "007",
    "5.0",
    "70.90",
    "-0.01",
    "1.005",
    "1.500",
    "1e2",
    "1.",
    ".5",
    "+1",
    "12,50",
)
LONG_NUMBERS = (
    "9" * 16 + ".99",
    "9" * 17,
    "9" * 18,
    str(2**63 - 1),
    str(2**63),
    "9" * 50,
)
TEXTS = (
    "",
    " ",
    "台灯 🎁",
    r"\u53f0",
    r"\ud83d",
    r"a\"b\\",
    r"\x",
    "a\nb",
    r"\",\"id\":9",
    "NaN",
    r"a\n" * 20_000,
)
TIMES = ("2024-03-01", "2024-02-30", "2024-03-01 12:00:00")
OTHER_VALUES = ("null", "true", "NaN", "[7]", '{"id": 7.0}', "'a'", "")
EDGE_CASE_BODIES = (
    None,
    "",
    "{}",
    "[]",
    '{"id":1} x',
    '{"id":1}}',
    '{"id":1,}',
    '{"id":1"a":2}',
)
FIELD_NAME_EDGE_CASES = ('{"ID":1}', r'{"\u0069d":1}')


def test_parse_bodies_matches_variant_parsing(spark):
    quoted_values = [f'"{text}"' for text in (*NUMBERS, *LONG_NUMBERS, *TEXTS, *TIMES)]
    bodies = [
        body
        for name in (*struct_of(RECORD_SCHEMA).names, "unknown")
        for value in (*NUMBERS, *LONG_NUMBERS, *OTHER_VALUES, *quoted_values)
        for body in (
            f'{{"{name}":{value}}}',
            f'{{"{name}": 3, "id": "4", "{name}": {value}}}',
        )
    ]
    messages_df = create_df(
        spark,
        "seq bigint, body string",
        enumerate([*bodies, *EDGE_CASE_BODIES, *FIELD_NAME_EDGE_CASES]),
    )
    documents_df = with_document(messages_df).where("document is not null")
    expected_df = documents_df.select(
        "seq", *get_typed_columns(F.col("document"), struct_of(RECORD_SCHEMA))
    )
    assert (
        records.parse_bodies(messages_df, RECORD_SCHEMA).collect()
        == expected_df.collect()
    )


def test_simple_bodies_do_not_require_variant_parsing(spark, monkeypatch):
    monkeypatch.setattr(
        records,
        "with_document",
        lambda df: df.withColumn("document", F.lit(None).cast("variant")),
    )
    bodies = [
        '{"id":2,"name":"a\\"b","price":7.00}',
        '{"price": "8", "weight": 0.125, "name": null, "id": "3"}',
    ]
    parsed_df = records.parse_bodies(
        create_df(spark, "body string", zip(bodies)), RECORD_SCHEMA
    )
    assert [row[:3] for row in parsed_df.collect()] == [(2, 'a"b', 7), (3, None, 8)]
