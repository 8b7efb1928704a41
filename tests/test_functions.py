"""Tests for column functions on edge cases that break naive implementations."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import struct

from selvedge.functions import casts, dates, numbers, payloads, risk, text
from tests.helpers import evaluate_column_function


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_as_int_accepts_only_signed_ascii_digits_within_32_bits(spark):
    valid_cases = {
        " 7 ": 7,
        "+7": 7,
        "0007": 7,
        "\t-3\n": -3,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        "12.5",
        "12.",
        "1,250",
        "5e2",
        "2147483648",
        "3 pcs",
        "４２",
        "\x007",
        "\xa07",
        "-",
    ]
    assert_function_outputs(
        spark, casts.as_int, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_as_double_accepts_exponents_and_rejects_suffixes(spark):
    valid_cases = {
        "5e-2": 0.05,
        " -.5 ": -0.5,
        "3.": 3.0,
        "+1E3": 1000.0,
        "-Infinity": -math.inf,
    }
    invalid_inputs = [None, "", "0,35", "1d", "1f", "0x1p3", ".", "e5", "14 °C"]
    assert_function_outputs(
        spark, casts.as_double, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )
    assert math.isnan(evaluate_column_function(spark, casts.as_double, ["NaN"])[0])


def test_as_date_requires_complete_iso_date(spark):
    valid_cases = dict.fromkeys(
        ["2025-12-31", " 2025-12-31 ", "2025-12-31T23:30:00-05:00"], date(2025, 12, 31)
    )
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-12",
        "2026-02-30",
        "31/12/2025",
        "2025-12-311",
        "today",
    ]
    assert_function_outputs(
        spark, casts.as_date, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_as_timestamp_defaults_to_utc_without_offset(spark):
    cases = {
        "2025-07-06": datetime(2025, 7, 6),
        "2025-07-06 10:30": datetime(2025, 7, 6, 10, 30),
        "2025-07-06T10:30+02:00": datetime(2025, 7, 6, 8, 30),
        "2025-07-06T10:30:15.25": datetime(2025, 7, 6, 10, 30, 15, 250000),
        " 2025-07-06T10:30:15.123456789Z ": datetime(2025, 7, 6, 10, 30, 15, 123456),
        "2025-07-06T23:30:15-0500": datetime(2025, 7, 7, 4, 30, 15),
        "2025-07-06T10:30Z": datetime(2025, 7, 6, 10, 30),
        "2025-07-06 10:30-03\n": datetime(2025, 7, 6, 13, 30),
        **dict.fromkeys(
            [
                "2025-07-06Z",
                "2025-07-06T10",
                "2025-07-06T10:30.5",
                "2025-07-06T10:30:15 UTC",
            ]
        ),
        **dict.fromkeys(
            [None, "", "10:30", "2025", "now", "2026-02-30", "2025-07-06T25:00:00"]
        ),
    }
    assert_function_outputs(spark, casts.as_timestamp, cases)


def test_date_truncation_uses_utc(spark):
    timestamps = [
        datetime(2026, 5, 31, 23, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        date(2026, 5, 31),
        date(1969, 12, 31),
    ]
    assert evaluate_column_function(spark, dates.utc_week, timestamps, "timestamp") == [
        date(2026, 5, 25),
        date(1969, 12, 29),
    ]
    assert evaluate_column_function(
        spark, dates.utc_month, timestamps, "timestamp"
    ) == [date(2026, 5, 1), date(1969, 12, 1)]


def test_strip_matches_python_for_every_whitespace_character(spark):
    padded = [
        f"{chr(code_point)}a b{chr(code_point)}"
        for code_point in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate_column_function(spark, text.strip, padded) == [
        value.strip() for value in padded
    ]


def test_comments_are_cleaned_before_truncation(spark):
    cases = {
        "a\r\nb\0": "a  b",
        " it's \\ \t": " it's \\ \t",
        "\0" * 9 + "🧵" * 2001: "🧵" * 2000,
        None: None,
    }
    assert_function_outputs(spark, text.clean_comment, cases)


def test_remove_directives_preserves_unmatched_guillemets(spark):
    unclosed = "«" * 200_000
    assert_function_outputs(
        spark,
        text.remove_directives,
        {"«««x»»» hi": "»» hi", "a«x\ny»b «c": "ab «c", unclosed: unclosed},
    )
    assert_function_outputs(spark, text.remove_guillemets, {"»» hi": "hi", "»»": ""})


def test_json_parsing_requires_exactly_one_well_formed_value(spark):
    # The malformed documents are synthetic test data.
    valid = [
        "{}",
        "[]",
        "null",
        "5",
        '"x"',
        ' {"a": [1, {"b": null}]} ',
        '{"a": 1, "a": 2}',
    ]
    malformed = [None, "", "1 2", "1,2", "{} x", "{}{}", "{}]", '1,"0"]', '{"a":']
    malformed += [
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        "[DONE]",
        '{"a": [tru]}',
        '{"a": "x}',
        '{"a": 12',
        '{"a": 1}}',
    ]
    assert_function_outputs(
        spark,
        payloads.is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)},
    )
    parsed = evaluate_column_function(
        spark,
        lambda value: payloads.json_fields(value, "a: array<string>"),
        valid + malformed,
    )
    assert [fields is not None for fields in parsed] == [True] * len(valid) + [
        False
    ] * len(malformed)


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    documents = [
        json.dumps({"tags": tags, "language": "en"})
        for tags in ("x", "", 5, {"language": "fr"}, None)
    ]
    schema = "tags: array<string>, language: string"
    parsed = evaluate_column_function(
        spark, lambda value: payloads.json_fields(value, schema), documents
    )
    assert {(fields.tags, fields.language) for fields in parsed} == {(None, "en")}


def test_json_extraction_distinguishes_value_types(spark):
    def extract_number(document):
        return payloads.json_number(payloads.json_fields(document, "a: variant")["a"])

    values = ['"0.5"', "0.5", "1", "1e-1", "true", "null", "[1]", '"null"']
    documents = [f'{{"a": {value}}}' for value in values]
    parsed_strings = evaluate_column_function(
        spark, lambda value: payloads.string_field(value, "a"), documents
    )
    parsed_numbers = evaluate_column_function(spark, extract_number, documents)
    assert parsed_strings == ["0.5", None, None, None, None, None, None, "null"]
    assert parsed_numbers == [None, 0.5, 1.0, 0.1, None, None, None, None]


def test_first_number_ignores_signs_commas_and_units(spark):
    cases = {
        "4,200": 4,
        "-5": 5,
        "FW27: 900": 27,
        "1.5k": 1.5,
        "４２点": 42,
        "٣.٥": 3.5,
        "𝟗𝟗": 99,
        "7.": 7,
        "few": None,
    }
    assert_function_outputs(spark, numbers.first_number, cases)
    assert_function_outputs(
        spark, numbers.number_count, {"4,200": 2, "1.2.3": 2, "few": 0, None: 0}
    )


def test_two_places_matches_python_rounding(spark):
    ratios = [
        demand / stock
        for demand in range(-50, 1200)
        for stock in (8, 40, 200, 1000, 3000)
    ]
    ratios += [1e15 + 0.125, 1e300, 5e-324, math.inf]
    assert evaluate_column_function(spark, numbers.two_places, ratios, "double") == [
        round(ratio, 2) for ratio in ratios
    ]


def test_plain_decimal_uses_shortest_representation_without_exponent(spark):
    rng = random.Random(1)
    values = [
        0.0,
        4200.0,
        2.33,
        0.002,
        1e7,
        12345678.9,
        1e-4,
        1.25e-7,
        1e22,
        2e23,
        1e300,
    ]
    values += [
        float(f"{rng.randrange(10**12)}e{rng.randint(-20, 20)}") for _ in range(2000)
    ]
    expected = [format(Decimal(repr(value)), "f") for value in values]
    expected = [digits if "." in digits else f"{digits}.0" for digits in expected]
    assert evaluate_column_function(
        spark, numbers.plain_decimal, [*values, math.inf], "double"
    ) == [*expected, "inf"]


def test_risk_band_uses_ratio_rounded_to_two_decimals(spark):
    def assess_risk(demand_and_stock):
        ratio = risk.demand_ratio(demand_and_stock[0], demand_and_stock[1])
        return struct(ratio, risk.risk_band(ratio))

    cases = {
        (4200, 1800): (2.33, "high"),
        (1999, 1000): (2.0, "high"),
        (100, 100): (1.0, "moderate"),
        (199, 200): (0.99, "low"),
        (-10, 5): (-2.0, "low"),
        (0, 0): (math.inf, "high"),
        (5, -1): (math.inf, "high"),
        (None, 0): (None, "unknown"),
        (5, None): (None, "unknown"),
    }
    assert_function_outputs(spark, assess_risk, cases, "array<bigint>")


def test_duplicate_json_keys_keep_last_value_on_both_parser_paths(spark):
    documents = [
        '{"a": "first", "k": 1, "k": {"a": 1, "a": "{\\"a\\":"}, "\\u0061": "last", "b": {"c": 1, "c": 2}}',
        '{"id": 1, "id": 1, "a": "last", "b": "another shape"}',
    ]
    padded = [document + padding for document in documents for padding in ("", " ")]
    parsed = evaluate_column_function(
        spark,
        lambda value: payloads.json_fields(value, "a: string, b: struct<c: int>"),
        padded,
    )
    assert [(fields.a, fields.b and fields.b.c) for fields in parsed] == [
        ("last", 2)
    ] * 2 + [("last", None)] * 2
