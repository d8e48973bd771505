"""Edge-case tests for column functions. The malformed inputs are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import create_df
from tillstream.functions import json_values, times
from tillstream.functions.money import proportional_share
from tillstream.functions.people import AGE_BANDS, age_band, age_on, gender_label
from tillstream.functions.search_terms import contains_keyword, split_terms, term_count
from tillstream.operators.json_bodies import with_document
from tillstream.sources.feeds import safe_folder_name
from tillstream.sources.schemas import struct_of


@pytest.fixture
def check(strained_spark):
    """Assert that a column function maps each dict key to its expected value in a non-UTC session."""

    def check_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = create_df(
            strained_spark, f"value {data_type}", [(value,) for value in cases]
        )
        results = (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


@pytest.fixture
def check_bodies(spark):
    """Assert that a column derived from ``body`` and its parsed ``document`` has the expected value for each body."""

    def check_cases(column, cases: dict) -> None:
        parsed_df = with_document(
            create_df(spark, "body string", [(body,) for body in cases])
        )
        assert dict(parsed_df.select("body", column).collect()) == cases

    return check_cases


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "1969-12-31 00:00:00": datetime(1969, 12, 31, tzinfo=UTC),
    }
    out_of_range = (
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "0000-00-00 00:00:00",
    )
    malformed = (
        None,
        "",
        "2024-03-01",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00.5",
        "2024-03-01 10:00:00\n",
    )
    check(times.parse_time, valid | dict.fromkeys(out_of_range + malformed))


def test_parse_day_accepts_only_valid_dates_in_exact_format(check):
    invalid = (
        None,
        "",
        "1900-02-29",
        "2000-2-29",
        " 2000-02-29",
        "2000-02-29 00:00:00",
        "0000-01-01",
    )
    check(times.parse_day, {"2000-02-29": date(2000, 2, 29)} | dict.fromkeys(invalid))


def test_epoch_millis_convert_to_utc_date_and_hour(check):
    days = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999: date(1970, 1, 1),
        2**63 - 1: None,
        None: None,
    }
    check(times.day_of_millis, days, "bigint")
    check(
        times.hour_of_millis,
        {-1: "23", 0: "00", 3_599_999: "00", 3_600_000: "01", None: None},
        "bigint",
    )


def test_time_buckets_are_epoch_aligned(check):
    def bucket_start_millis(millis):
        return F.unix_millis(times.time_bucket_start(F.timestamp_millis(millis), 5))

    check(bucket_start_millis, {-1: -5000, 0: 0, 4999: 0, 5000: 5000}, "bigint")


@pytest.mark.parametrize(
    "text", [None, "", "20240301", "2024-3-1", "2024-02-30", "2024-03-01 "]
)
def test_malformed_parameters_are_rejected(text):
    with pytest.raises(ValueError):
        times.parse_date_parameter(text)
    with pytest.raises(ValueError):
        times.parse_time_parameter(text)


def test_time_parameter_accepts_underscore_separator():
    assert times.parse_time_parameter("2024-03-01_10:20:30") == datetime(
        2024, 3, 1, 10, 20, 30, tzinfo=UTC
    )


def test_age_uses_365_day_years(check):
    ages = {
        "2004-03-06": 20,
        "2004-03-07": 19,
        "2024-03-01": 0,
        "2024-03-02": -1,
        "2004-02-30": None,
    }
    check(lambda birthday: age_on(birthday, F.lit(date(2024, 3, 1))), ages)


def test_middle_age_band_includes_20_and_30(check):
    young, middle, old = AGE_BANDS
    check(
        age_band,
        {-1: young, 19: young, 20: middle, 30: middle, 31: old, None: None},
        "int",
    )


def test_gender_label_maps_only_uppercase_m_to_male(check):
    check(
        gender_label,
        {"M": "男", "F": "女", "m": "女", "M ": "女", "": "女", None: "女"},
    )


def test_proportional_share_rounds_exactly_at_any_magnitude(spark):
    rng = random.Random(1)
    edge_cases = [
        (1, 2, 1),
        (-1, 2, 1),
        (1, -2, 1),
        (-1, -2, 1),
        (3, 2, -1),
        (5, 0, 7),
        (0, 3, 3),
    ]
    near_tie_cases = [
        (10**17 + offset, 2 * 10**17, 10**17 + 1) for offset in (-1, 0, 1)
    ]
    random_cases = [
        (
            rng.randint(-bound, bound),
            rng.choice((-1, 1)) * rng.randint(bound // 2, bound),
            rng.randint(-bound, bound),
        )
        for bound in (10, 10**4, 3 * 10**9, 10**17)
        for _ in range(200)
    ]
    cents = edge_cases + near_tie_cases + random_cases
    amounts = [tuple(Decimal(value).scaleb(-2) for value in row) for row in cents]
    df = create_df(
        spark, "part decimal(38,2), whole decimal(18,2), amount decimal(18,2)", amounts
    )

    shares = [
        share * 100
        for (share,) in df.select(proportional_share(*map(F.col, df.columns))).collect()
    ]
    expected = [
        whole and math.floor(Fraction(part * amount, whole) + Fraction(1, 2))
        for part, whole, amount in cents
    ]
    assert shares == expected


def test_body_must_be_single_valid_json_object(check_bodies):
    objects = ("{}", ' {\n"a": 1}\n', '{"a": 1, "a": 2}', '{"a": "\\u53f0"}')
    non_objects = (None, "", "null", "5", '"{}"', "[]", "[{}]")
    malformed = (
        "{",
        '{"a": 1',
        "{} {}",
        "{} x",
        "{},1",
        "{}]",
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    )
    cases = dict.fromkeys(objects, True) | dict.fromkeys(non_objects + malformed, False)
    check_bodies(F.col("document").isNotNull(), cases)


def test_get_string_returns_null_for_missing_or_non_string_fields(check_bodies):
    null_cases = (
        '{"a": 7}',
        '{"a": null}',
        '{"a": true}',
        '{"a": ["7"]}',
        '{"A": "7"}',
        '{"b": {"a": "7"}}',
    )
    string_cases = {'{"a": "7"}': "7", '{"a": ""}': ""}
    check_bodies(
        json_values.string(F.col("document"), "a"),
        string_cases | dict.fromkeys(null_cases),
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"7": 7, '"-7"': -7, str(2**63 - 1): 2**63 - 1},
            ("7.5", str(2**63), '" 7"', "true"),
        ),
        (
            "decimal(18,2)",
            {"7": 7, '"7.50"': Decimal("7.5"), "-0.1": Decimal("-0.1")},
            ("1.005", "1e2", "9" * 17),
        ),
    ],
)
def test_numbers_may_be_quoted_but_must_fit_target_type(
    check_bodies, data_type, readable, unreadable
):
    cases = readable | dict.fromkeys(
        (*unreadable, '"n/a"', '"12,50"', '""', "null", "[7]")
    )
    (column,) = json_values.get_typed_columns(
        F.col("document"), struct_of(f"a {data_type}")
    )
    check_bodies(column, {f'{{"a": {text}}}': value for text, value in cases.items()})


def test_extract_raw_object_preserves_text_and_selects_correct_field(check_bodies):
    row_image = json_values.extract_raw_object(
        F.col("body"), "data", json_values.get_field(F.col("document"), "data")
    )
    cases = {
        '{"data": {"price": 70.90, "name": "a}\\"b"}}': '{"price": 70.90, "name": "a}\\"b"}',
        '{"old": {"data": {"id": 1}}, "data": {"id": 2}}': '{"id":2}',
        '{"note": "\\"data\\": {}", "data": {"id": 2}}': '{"id": 2}',
        '{"data": {"id": 1}, "data": {"id": 2}}': '{"id":2}',
        '{"data": {"tags": {"a": 1}}}': '{"tags":{"a":1}}',
    }
    check_bodies(row_image, cases)


def test_keywords_match_literally_and_ignore_ascii_case_only(check):
    check(
        lambda name: contains_keyword(name, "lamp"),
        {"Desk LAMP": True, "Clamp": True, "lam p": False, None: None},
    )
    check(
        lambda name: contains_keyword(name, "é.(%"),
        {"é.(%": True, "É.(%": False, "éx(%": False},
    )
    check(lambda name: contains_keyword(name, ""), {"": True, "a": True})


def test_tokenizer_preserves_dictionary_words_and_matches_whole_latin_words(check):
    check(
        lambda text: split_terms(text, ["台灯"]),
        {"金色台灯Desk-Lamp 2": ["金", "色", "台灯", "desk", "lamp", "2"]},
    )
    check(
        lambda text: term_count(text, "lamp"), {"lamp, lamp台灯": 2, "clamp lamps": 0}
    )


def test_folder_names_are_sanitized_and_unique(spark):
    names = ["ODS_SKU", "", "../up", "a/b", "a:b", "a=b", "购物车", "购物袋", "x" * 300]
    folders = [
        row[0]
        for row in create_df(spark, "name string", zip(names))
        .select(safe_folder_name(F.col("name")))
        .collect()
    ]
    assert folders[0] == "ODS_SKU"
    assert len(set(folders)) == len(names)
    assert all(
        len(name) < 128 and name.isascii() and not set(name) & set("/.:=")
        for name in folders
    )
