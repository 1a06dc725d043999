"""Strict parsing of numbers, dates and JSON from string columns. Invalid values become null.

Spark's built-in casts are too permissive (``12d`` and ``NaN`` as numbers, ``2024`` as a date), so each cast is
guarded by a regex. Results do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.functions.text import WHITESPACE_PATTERN

# Values of this magnitude or greater are treated as corrupt.
MAX_QUANTITY = 1e15

NUMBER = r"(?>[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"(?<sign>[+-])(?<hours>[01][0-9]|2[0-3])(?::(?<minutes>[0-5][0-9]))?"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN, infinities and doubles of magnitude ``MAX_QUANTITY`` or greater with null."""
    value = as_column(value)
    return F.when(F.abs(value) < MAX_QUANTITY, value)


def number(text: ColumnOrName) -> Column:
    """Parse a decimal number, with optional sign and exponent, as a double."""
    text = as_column(text)
    # Fast path: nearly all amounts contain only digits and parse in a third of the time this way.
    is_digits = F.octet_length(text).between(1, 15) & ~text.rlike(r"\D")
    return F.when(is_digits, text.cast("bigint").cast("double")).when(
        text.rlike(full_match_pattern(NUMBER)), finite(text.try_cast("double"))
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse a number as a bigint; null if it has a nonzero fractional part."""
    value = number(text)
    return F.when(value % 1 == 0, value.cast("bigint"))


def leading_integer(text: ColumnOrName) -> Column:
    """Parse the leading integer, matching how the web apps parse amounts: ``2.7`` is 2, ``1,250`` is 1."""
    digits = F.regexp_substr(
        text, F.lit(rf"\A{WHITESPACE_PATTERN}*+[+-]?0*[0-9]{{1,15}}(?![0-9])")
    )
    return digits.try_cast("bigint")


def instant(text: ColumnOrName) -> Column:
    """Parse an ISO date, with optional time and offset, as a ``timestamp_ntz`` in UTC."""
    text = as_column(text)
    utc_pattern = full_match_pattern(f"{_DATE}(?:{_TIME}Z?)?")
    offset_pattern = full_match_pattern(f"(?<clock>{_DATE}{_TIME}){_OFFSET}")

    def extract_part(template: str, data_type: str) -> Column:
        return F.regexp_replace(text, offset_pattern, template).try_cast(data_type)

    offset = F.make_dt_interval(
        hours=extract_part("${sign}${hours}", "int"),
        mins=extract_part("${sign}0${minutes}", "int"),
    )
    return F.when(text.rlike(utc_pattern), text.try_cast("timestamp_ntz")).when(
        text.rlike(offset_pattern), extract_part("${clock}", "timestamp_ntz") - offset
    )


def extract_year(timestamp: ColumnOrName) -> Column:
    """Extract the year from a timestamp as a bigint."""
    return F.year(timestamp).cast("bigint")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def parse_json_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string containing exactly one JSON object as ``data_type``; null for any other input.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is also wrapped in
    an array followed by a sentinel (its own hash), and is valid only if the sentinel is the second of two elements.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    trailing_sentinels = F.slice(
        F.from_json(wrapped_json, "array<struct<_seal:bigint>>", _STRICT_JSON)["_seal"],
        2,
        2,
    )
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        f"value {data_type}",
        _STRICT_JSON,
    )
    return F.when(trailing_sentinels == F.array(sentinel), parsed["value"])
