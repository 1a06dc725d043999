from datetime import datetime

import pytest

from lotwise.functions.parsing import (
    finite,
    instant,
    parse_json_object,
    leading_integer,
    number,
    whole_number,
)
from lotwise.functions.text import (
    dollars,
    signed_percent,
    standard_account,
    title_case,
    tokens,
)
from tests.support import configured, evaluate


def assert_cases(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases), data_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_number_parses_only_plain_finite_values(any_mode):
    valid_cases = {
        "12": 12.0,
        " -1.5\t\r\n": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "999999999999999": 1e15 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1,250",
        "1_000",
        "1e15",
        "1e999",
    ]
    invalid_inputs += ["\f1", "\N{ARABIC-INDIC DIGIT ONE}"]
    assert_cases(
        any_mode,
        number,
        valid_cases | dict.fromkeys([*invalid_inputs, "1" * 50_000 + "x"]),
    )


def test_whole_number_rejects_fractional_values(any_mode):
    assert_cases(
        any_mode,
        whole_number,
        {"3": 3, "3.0": 3, "-2e2": -200, "3.5": None, "true": None, None: None},
    )


def test_leading_integer_stops_at_first_non_digit(any_mode):
    cases = {
        "2.7": 2,
        "1,250": 1,
        " -08x": -8,
        "+5": 5,
        "1e5": 1,
        "0" * 30 + "7": 7,
        "9" * 15: 10**15 - 1,
    }
    assert_cases(
        any_mode,
        leading_integer,
        cases | dict.fromkeys(["$9", "-", ".5", "", None, "1" + "0" * 15, "9" * 40]),
    )


def test_non_finite_and_out_of_range_doubles_become_null(spark):
    values = [1.5, -9e14, 1e15, float("nan"), float("-inf"), None]
    assert evaluate(spark, finite, values, "double") == [
        1.5,
        -9e14,
        None,
        None,
        None,
        None,
    ]


def test_dates_are_parsed_as_utc_timestamps(any_mode):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10 02:30:00\n": datetime(2024, 3, 10, 2, 30),
        "2024-06-01T12:00:00.25Z": datetime(2024, 6, 1, 12, 0, 0, 250_000),
        "2024-12-31 23:30:00-05": datetime(2025, 1, 1, 4, 30),
        "2025-01-01T00:15:00+00:30": datetime(2024, 12, 31, 23, 45),
        "2024-12-31 23:45:00-00:30": datetime(2025, 1, 1, 0, 15),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        "2024",
        "2024-1-5",
        "06/15/2021",
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01Z",
    ]
    invalid_inputs += [
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00+5",
        "2024-02-30 10:00:00+05",
        "0000-01-01",
    ]
    invalid_inputs += ["", None]
    assert_cases(any_mode, instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_json_object_requires_well_formed_object(spark):
    cases = {'{"a": [1]}': [1], ' {"b": 1, "a": []} ': [], '{"a": 5}': None}
    invalid_inputs = [
        '{"a": [1]',
        '{"a": [1], "b": [',
        '{"a": [1]} x',
        '{"a": [1]}}',
        '[{"a": [1]}]',
        "{'a': [1]}",
        "",
        None,
    ]
    assert_cases(
        spark,
        lambda text: parse_json_object(text, "struct<a:array<int>>")["a"],
        cases | dict.fromkeys(invalid_inputs),
    )


def test_title_case_follows_ascii_word_boundaries(spark):
    cases = {
        "O'NEIL-SMITH 3RD ST": "O'Neil-Smith 3rd St",
        "PEÑAVEL": "PeñAvel",
        "ÉLAN": "éLan",
        " a_b  c": " A_b  C",
    }
    assert_cases(spark, title_case, cases | {"": "", None: None})


def test_formats_whole_dollars_and_signed_percentages(any_mode):
    assert_cases(
        any_mode,
        dollars,
        {1234567.9: "$1,234,567", -1234.9: "-$1,234", -0.5: "$0", None: "—"},
        "double",
    )
    assert_cases(
        any_mode,
        lambda amount: dollars(amount, "+"),
        {0.0: "+$0", 50.0: "+$50", -50.0: "-$50"},
        "double",
    )
    assert_cases(
        any_mode,
        signed_percent,
        {25.0: "+25.0%", -3.04: "-3.0%", -0.0: "+0.0%", None: "—"},
        "double",
    )


def test_tokens_split_on_ascii_whitespace_only(spark):
    assert_cases(
        spark,
        tokens,
        {" a \t b\r\nc ": ["a", "b", "c"], "a\xa0b": ["a\xa0b"], " ": [], None: []},
    )


def test_account_numbers_are_normalized_to_nine_digits(spark):
    cases = {"011000100": "011000100", " 11-000 100\n": "011000100", "7": "000000007"}
    assert_cases(
        spark,
        standard_account,
        cases | dict.fromkeys(["TMP7", "1234567890", "-", "", None]),
    )
