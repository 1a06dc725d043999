"""String cleaning and formatting functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, as_column

WHITESPACE = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]"
MISSING_PLACEHOLDER = "—"
ACCOUNT_DIGITS = 9


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor ``''``. The result is never null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def or_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_blank(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def first_non_empty(*texts: ColumnOrName, default: str = "") -> Column:
    """Return the first string that is neither null nor ``''``, falling back to ``default``."""
    return F.coalesce(*map(or_null, texts), F.lit(default))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def tokens(text: ColumnOrName) -> Column:
    """Split a string on whitespace, returning an empty array for null."""
    return F.regexp_extract_all(or_blank(text), F.lit(r"[^ \t\r\n]+"), 0)


def title_case(text: ColumnOrName) -> Column:
    """Lower case, with a capital for each ASCII letter that starts a word: ``O'Neil-Smith 3rd St``."""
    words = F.split(F.lower(text), r"(?<![a-z0-9_])(?=[a-z])")

    def capitalize(word: Column) -> Column:
        initial = F.translate(F.substring(word, 1, 1), ascii_lowercase, ascii_uppercase)
        return F.concat(initial, F.substr(word, F.lit(2)))

    return F.array_join(F.transform(words, capitalize), "")


def dollars(amount: ColumnOrName, plus: str = "") -> Column:
    """Format whole dollars as ``$1,234`` or ``-$1,234``, and null as a dash. ``plus`` prefixes non-negative amounts."""
    amount = as_column(amount)
    whole_dollars = amount.cast("bigint")
    sign = F.when(whole_dollars < 0, "-").when(amount >= 0, plus).otherwise("")
    return F.coalesce(
        F.concat(sign, F.lit("$"), F.format_number(F.abs(whole_dollars), 0)),
        F.lit(MISSING_PLACEHOLDER),
    )


def signed_percent(percent: ColumnOrName) -> Column:
    """Format a percentage as ``+12.5%`` or ``-3.0%``, and null as a dash."""
    percent = as_column(percent)
    return F.when(
        percent.isNotNull(), F.format_string("%+.1f%%", percent + 0.0)
    ).otherwise(MISSING_PLACEHOLDER)


def standard_account(raw_id: ColumnOrName) -> Column:
    """Strip whitespace and hyphens from an account number and zero-pad it to nine digits; null if invalid."""
    digits = F.regexp_replace(raw_id, r"[ \t\r\n-]+", "")
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{ACCOUNT_DIGITS}}}\z"),
        F.lpad(digits, ACCOUNT_DIGITS, "0"),
    )
